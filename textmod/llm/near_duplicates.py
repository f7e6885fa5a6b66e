"""Near-duplicate documents by HyperMinHash.

A document is the set of its five-word shingles.  Shingle hashes are dealt to
128 registers; each keeps the smallest hash it was dealt, compressed to a count
of leading zeros and ten mantissa bits.  Four registers make a band, and
documents that agree in one of 32 bands share a bucket: two documents with a
similarity of 0.75 miss each other with a probability of about 5 in a million.

Equal sets are one class from the start.  Within a bucket, documents are not
compared in all pairs: each is first compared with one central document, and
buckets that became one component are finished.  Small buckets are then
compared in full, and what is left of the large ones where two documents of
different components share a shingle rare enough for the pair to reach the
threshold, which loses no link.  A comparison first estimates the similarity
from the registers, corrected for chance collisions, and then confirms it on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from textmod.llm.components import connected_components
from textmod.llm.stages import documents, stored
from textmod.llm.words import chunks, hash_words, mixed, utf8

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 128
BANDS = 32
MANTISSA_BITS = 10
#: Pairs whose estimate lies below this are not confirmed: four standard errors under the threshold.
LEAST_ESTIMATE = 0.59
#: Buckets of up to this many members are compared in all pairs.
SMALL_BUCKET = 8
# An empty register borrows from the filled one that comes first in its own random order.
_BORROW = np.argsort(np.random.default_rng(3).random((REGISTERS, REGISTERS)), axis=1).astype(np.uint8)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, sorted; a text of under five words is one shingle."""
    for a, b in chunks(texts):
        words = hash_words([t.lower() for t in texts[a:b]])
        starts, hashes = words.windows(SHINGLE_WORDS)
        cuts = np.searchsorted(starts, words.bounds)
        for i in range(b - a):
            own = hashes[cuts[i]:cuts[i + 1]]
            few = words.hashes[words.bounds[i]:words.bounds[i + 1]]
            if not len(own) and len(few):
                own = mixed(np.array([np.bitwise_xor.reduce(mixed(few + np.arange(len(few), dtype=np.uint64), len(few)))]))
            yield np.unique(own)


def registers(shingles: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of non-empty shingle sets, one row each."""
    row = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    hashes = mixed(np.concatenate(shingles), 1)
    lowest = np.full(len(shingles) * REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(lowest, row * REGISTERS + (hashes >> np.uint64(57)).astype(np.int64), hashes & np.uint64(2**57 - 1))
    lowest = lowest.reshape(-1, REGISTERS)
    filled = lowest != np.iinfo(np.uint64).max
    # A float's exponent counts the leading zeros, and its first bits are the mantissa kept.
    bits = (lowest.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    codes = (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    for i in np.flatnonzero(~filled.all(axis=1)):
        order = np.argmax(filled[i][_BORROW], axis=1)
        source = np.where(filled[i], np.arange(REGISTERS), _BORROW[np.arange(REGISTERS), order])
        codes[i] = codes[i][source]
    return codes


def bucket_keys(codes: np.ndarray) -> np.ndarray:
    """One key per band; a band's four 16-bit registers fill 64 bits exactly."""
    bands = np.ascontiguousarray(codes).view(np.uint64)
    return mixed(bands ^ mixed(np.arange(BANDS, dtype=np.uint64), 2), 3).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(utf8(batch["text"])))
        keys = np.zeros((len(sets), BANDS), dtype=np.int64)
        full = [i for i, s in enumerate(sets) if len(s)]
        for at in range(0, len(full), 512):
            part = full[at:at + 512]
            keys[part] = bucket_keys(registers([sets[i] for i in part]))
        sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                for f in (lambda s: s, lambda s: mixed(s, 4))]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), lists],
            ["doc_id", "n_shingles", "set_a", "set_b", "buckets"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(utf8(batch["text"])))
        for at in range(0, len(sets), 512):
            part = sets[at:at + 512]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, 512), pa.array([r.tobytes() for r in registers(part)], pa.binary()),
                 pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64()))], ["doc_id", "registers", "shingles"])


@F.pandas_udf(DoubleType())
def estimated_similarity(a, b):
    """Share of equal registers, less the share expected to be equal by chance."""
    import pandas as pd

    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    chance = 2.0**-MANTISSA_BITS / 3  # two minima share their leading zeros about one time in three
    return pd.Series(np.maximum(((left == right).mean(axis=1) - chance) / (1 - chance), 0))


def _draw(doc: str) -> Column:
    """A number from 0 to 1 that breaks ties between documents."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("pivot"), F.col(doc)), 11) / F.lit(2.0**53)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col(column).alias(f"_{name}"))

    likely = (pairs.join(side("a", "registers"), "a").join(side("b", "registers"), "b")
              .where(estimated_similarity("_a", "_b") >= LEAST_ESTIMATE).select("a", "b"))
    both = stored(likely, "likely-pairs").join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.where(100 * shared >= SIMILARITY_PERCENT * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def _open_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their roots, of the buckets that hold more than one component."""
    placed = members.join(labels, "doc_id")
    open_ = placed.groupBy("bucket").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low < _high")
    return stored(placed.join(open_.select("bucket"), "bucket"), "open-buckets")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """(a, b): every document with the most central document of its buckets.

    The documents that share the most buckets with others lie in the middle of
    their group, so that most of a group is linked to one of them.
    """
    central = members.groupBy("doc_id").agg((F.sum("size") + _draw("doc_id")).alias("_reach"))
    pivots = (members.join(central, "doc_id").groupBy("bucket")
              .agg(F.max_by("doc_id", "_reach").alias("_pivot"), F.max("_reach").alias("_reach")))
    return (members.join(pivots, "bucket").groupBy(F.col("doc_id").alias("a"))
            .agg(F.max_by("_pivot", "_reach").alias("b")).where("a <> b"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after joining the components that ``links`` connect."""
    names = labels.select(F.col("doc_id").alias("a"), F.col("root").alias("_a"))
    named = links.join(names, "a").join(names.toDF("b", "_b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    merged = connected_components(named).toDF("root", "_to")
    return stored(labels.join(merged, "root", "left").select("doc_id", F.coalesce("_to", "root").alias("root")), "labels")


def _rare_shingle_pairs(labels: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``labels`` (doc_id, root) in different components that can be similar enough.

    With the shingles of every document ordered from rare to common, a match
    at some position bounds what two documents share: no more than what either
    has left from there on.  Pairs are made only where that bound allows the
    threshold, which the first shingle shared by a similar pair always does.
    Most documents of a shingle belong to one large component by now; they are
    only looked up by the others, never with each other.
    """
    weights = labels.groupBy("root").agg(F.count("*").alias("_n")).select("root", (F.col("_n") + _draw("root")).alias("_weight"))
    rows = stored(labels.join(weights, "root").join(sets, "doc_id").select(
        "doc_id", "root", "_weight", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "open-shingles")
    shared = (rows.groupBy("shingle")
              .agg(F.count("*").alias("docs"), F.min("root").alias("_low"), F.max("root").alias("_high"),
                   F.max_by("root", "_weight").alias("main"))
              .where("docs > 1").select("shingle", "docs", "main", (F.col("_low") < F.col("_high")).alias("mixed")))
    own = Window.partitionBy("doc_id")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("docs", "shingle")) + 1
    entries = stored(rows.join(shared, "shingle").withColumn("left", left)
                     .where(F.col("mixed") & (100 * F.col("left") >= SIMILARITY_PERCENT * F.col("size")))
                     .select("shingle", "doc_id", "root", "size", "left", "main"), "rare-shingles")
    a, b = entries.where("root <> main").alias("a"), entries.alias("b")
    most = F.least("a.left", "b.left")
    possible = (100 + SIMILARITY_PERCENT) * most >= SIMILARITY_PERCENT * (F.col("a.size") + F.col("b.size"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & possible)
            .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct())


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(doc_id, root): the component of every document that shares a bucket."""
    labels = _merged(sets.select("doc_id", F.col("doc_id").alias("root")), _confirmed(_pivot_pairs(members), sets))

    small = _open_buckets(members.where(F.col("size") <= SMALL_BUCKET), labels)
    a, b = small.select("bucket", F.col("doc_id").alias("a"), F.col("root").alias("_a")), small.select(
        "bucket", F.col("doc_id").alias("b"), F.col("root").alias("_b"))
    labels = _merged(labels, _confirmed(a.join(b, "bucket").where("a < b and _a <> _b").select("a", "b").distinct(), sets))

    rest = _open_buckets(members.where(F.col("size") > SMALL_BUCKET), labels).select("doc_id", "root").distinct()
    return _merged(labels, _confirmed(_rare_shingle_pairs(rest, sets), sets))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of links reaches.  A
    null or blank text has no shingles, is linked with nothing and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<bigint>"),
                    "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    first = (signed.join(classes, same).where(F.col("doc_id") == F.col("first")).dropDuplicates(["doc_id"])
             .select("doc_id", F.explode("buckets").alias("bucket")))
    shared = first.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(first.join(shared, "bucket"), "buckets")
    wanted = members.select("doc_id").distinct()
    sets = stored(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        _full_sets, "doc_id long, registers binary, shingles array<bigint>"), "shingle-sets")
    roots = _linked(members, sets).toDF("first", "root")
    named = classes.join(roots, "first", "left").select(*same, F.coalesce("root", "first").alias("component_id"))
    return (signed.drop("buckets").join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether the document stands for it."""
    return near_duplicate_classes(documents(spark, tables_dir))
