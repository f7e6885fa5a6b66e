"""Removing lines that an earlier line already says, but for one word or one letter.

Two lines match if they are equal, or if one edit turns one into the other:
inserting, deleting or replacing one word, or one letter.  Either may make up at
most one EDIT_SHARE-th of the longer line, so a line of eight words may differ
in a word, a shorter one only in a letter, and a line of a few letters not at
all.  A digit or an ideograph is never taken for a mistyped letter, as another
one means something else, and neither is a space.

Lines that match share a deletion variant: the line with the edited part left
out.  Variants are hashed and grouped; lines that lose the same place to
the same variant all match each other, so the earliest of them settles the
group without comparing pairs.

Few lines need variants at all.  One edit leaves the first or the last half of
a line untouched, so only lines that share a half with a different line emit
theirs.  The hash of a variant is put together from running hashes of what lies
before and behind the gap, so that a long line costs little more than its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.stages import documents, stored

#: The edited word or letter is at most this part of the longer line's words or letters.
EDIT_SHARE = 8

_SPACE = " \t\n\x0b\f\r"
# Parts whose running hash is taken at a time.
_STRIDE = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work out ``value`` once for an expression that uses it for every element."""
    return F.transform(F.array(value), use)[0]


def _parts(line: Column) -> Column:
    """The word sequence and the letter sequence of a line, as far as an edit in them counts.

    Letters stand behind a space, which no word can equal.  One word less than
    an edit needs is enough, for the other line may have one more.
    """
    words = F.split(line, r"[\x20\x09-\x0D]+")
    letters = F.split(F.array_join(words, " "), "")
    few, long_enough = F.size(words) < EDIT_SHARE, F.size(letters) >= EDIT_SHARE - 1
    return F.filter(F.array(F.when(F.size(words) >= EDIT_SHARE - 1, words), F.when(few & long_enough, F.concat(F.array(F.lit(" ")), letters))),
                    lambda p: p.isNotNull())


def _half_keys(parts: Column) -> Column:
    """Hashes of the halves that an edit may leave whole, whether the other line is as long, longer or shorter."""
    def keys(n: Column) -> list[Column]:
        return [F.xxhash64(F.lit("first"), F.slice(parts, 1, n)), F.xxhash64(F.lit("last"), F.slice(parts, F.size(parts) - n + 1, n))]

    longer, shorter = (F.floor((F.size(parts) - i) / 2).cast("int") for i in (0, 1))
    return F.array_distinct(F.array(*keys(longer), *keys(shorter)))


def _xor(codes: Column) -> Column:
    return F.aggregate(codes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _before_each(codes: Column) -> Column:
    """For every element, all earlier ones combined."""
    def stride(i: Column) -> Column:
        return F.floor(i / _STRIDE).cast("int")

    def running(strides: Column) -> Column:
        return F.transform(strides, lambda _, k: _xor(F.slice(strides, F.lit(1), k)))

    strides = F.transform(F.sequence(F.lit(0), stride(F.size(codes))), lambda k: _xor(F.slice(codes, k * _STRIDE + 1, F.lit(_STRIDE))))
    return _let(_let(strides, running), lambda before: F.transform(
        codes, lambda _, i: F.get(before, stride(i)).bitwiseXOR(_xor(F.slice(codes, stride(i) * _STRIDE + 1, i % _STRIDE)))))


def _variants(parts: Column) -> Column:
    """A struct of the hash of all parts, and of the hashes without each of them (null for a letter that may not differ)."""
    def hashes(p: Column) -> Column:
        here, moved = p["here"], p["moved"]
        without = F.zip_with(_before_each(here), _before_each(moved), lambda a, b: a.bitwiseXOR(b))
        return F.struct(_xor(here).alias("whole"), _let(_xor(moved), lambda all_moved: F.transform(
            without, lambda x, i: x.bitwiseXOR(F.get(moved, i)).bitwiseXOR(all_moved))).alias("without"))

    # Each part is hashed with its place, and with the place it moves to once an earlier one is gone.
    return _let(F.struct(F.transform(parts, lambda w, i: F.xxhash64(w, i)).alias("here"),
                         F.transform(parts, lambda w, i: F.xxhash64(w, i - 1)).alias("moved")), hashes)


def _may_differ(parts: Column, at: Column) -> Column:
    return F.when(F.get(parts, F.lit(0)) == " ", (at > 0) & (F.size(parts) > EDIT_SHARE) & ~F.get(parts, at).rlike(r"[ \p{N}\p{IsHan}]")).otherwise(
        F.size(parts) >= EDIT_SHARE)


def _without(parts: Column, at: Column) -> Column:
    return F.concat(F.slice(parts, F.lit(1), at), F.slice(parts, at + 2, F.size(parts)))


def _close_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(id, earlier): lines of ``distinct`` that are one edit away from an earlier one."""
    halves = distinct.where(F.size("halves") > 0).select("id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = (halves.join(shared, "half").select("id").distinct()
              .groupBy("id.doc_id").agg(F.collect_list("id.line_no").alias("line_nos")))
    lines = stored(
        docs.join(wanted, "doc_id").withColumn("_lines", F.split("text", "\n"))
        .select("doc_id", "_lines", F.explode("line_nos").alias("line_no"))
        .select(F.struct("doc_id", "line_no").alias("id"), F.explode(_parts(F.btrim(F.get("_lines", F.col("line_no")), F.lit(_SPACE)))).alias("parts"))
        .select("id", "parts", (F.get("parts", F.lit(0)) != " ").alias("in_words")), "close-lines")
    hashed = stored(lines.select("id", _variants(F.col("parts")).alias("v"), F.transform("parts", lambda _, i: _may_differ(F.col("parts"), i)).alias("may"))
                    .select("id", "v.whole", F.transform("v.without", lambda x, i: F.when(F.get("may", i), x)).alias("without")), "line-variants")
    variants = hashed.select("id", F.posexplode("without").alias("at", "variant")).where("variant IS NOT NULL")
    whole = hashed.select(F.col("id").alias("short"), F.col("whole").alias("variant"))
    earliest = variants.groupBy("variant", "at").agg(F.min("id").alias("earlier"), F.count("*").alias("n")).where("n > 1")
    replaced = variants.join(earliest, ["variant", "at"]).where("earlier < id").select("id", "earlier", "at")
    grown = variants.join(whole, "variant").select(
        F.greatest("id", "short").alias("id"), F.least("id", "short").alias("earlier"), "at")
    pairs = replaced.unionAll(grown).groupBy("id", "earlier").agg(F.collect_set("at").alias("places"))
    both = (pairs.join(lines.toDF("id", "_a", "in_words"), "id").join(lines.toDF("earlier", "_b", "in_words"), ["earlier", "in_words"])
            .withColumn("at", F.explode("places")))
    cut = [_without(F.col(c), F.col("at")) for c in ("_a", "_b")]
    one_edit = (cut[0] == cut[1]) | (cut[0] == F.col("_b")) | (F.col("_a") == cut[1])
    return both.where(one_edit).groupBy("id").agg(F.min("earlier").alias("earlier"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, earlier) for every line that matches an earlier one.

    ``earlier`` is the (doc_id, line_no) of the first line that it matches; lines
    are ordered by doc_id and counted from 0.  White space around a line does
    not count.  Blank lines match nothing, and a null text has no lines.  A
    repeated row counts once.  Documents without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("line", F.btrim("line", F.lit(_SPACE))).where("line <> ''"))
    keyed = stored(lines.select(
        F.struct("doc_id", "line_no").alias("id"), F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), F.reverse("line")).alias("key_b"),
        F.flatten(F.transform(_parts(F.col("line")), _half_keys)).alias("halves")), "line-keys")
    same = ["key_a", "key_b"]
    firsts = keyed.groupBy(*same).agg(F.min(F.struct("id", "halves")).alias("first")).select(*same, "first.id", "first.halves")
    firsts = stored(firsts, "distinct-lines")
    close = stored(_close_lines(docs, firsts.select("id", "halves")), "close-pairs").toDF("first", "closer")
    settled = firsts.select(*same, F.col("id").alias("first")).join(close, "first", "left")
    return (keyed.select("id", *same).join(settled, same)
            .withColumn("earlier", F.coalesce("closer", "first")).where("earlier < id")
            .groupBy("id").agg(F.min("earlier").alias("earlier")).select("id.doc_id", "id.line_no", "earlier"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``; a text that loses all its lines is empty."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, and which of them repeat an earlier line."""
    docs = documents(spark, tables_dir)
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("removed_lines"))
    counts = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    return counts.join(gone, "doc_id", "left").select(
        "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
