"""Mixing sources to target weights.

Every source gets a word budget in proportion to its weight, but never more
than ``max_epochs`` times its own words; what a capped source cannot use goes
to the others by weight.  A source's documents are put in a reproducible
random order by hashing, running totals find the document at which the budget
ends, and the mix is then a pure function of a document and its source's cut:
whole passes over the source, plus the documents before the cut, plus the
first words of the document at the cut.  The table of cuts has one row per
source, so the corpus text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.llm.prefix_sums import add_total_before, hash_order
from textmod.llm.stages import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target of every source, from one row per source (source, source_size).

    Sources take the weights in turn, ordered by code point with null last.
    With sources sorted by how soon they reach their cap, the common level
    (words per unit of weight) is the largest of the levels that result from
    capping the first 0, 1, 2, ... of them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_epochs))
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(share)
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (ranked.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least("cap", F.col("_level") * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def mixing_cuts(docs: DataFrame, **targets) -> DataFrame:
    """One row per source: its target, its full passes, and the document and word at which the last pass ends."""
    slim = stored(docs.select("source", "doc_id", word_count(F.col("text")).alias("size"), _order()), "mix-sizes")
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    sources = stored(
        sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")), "mix-targets")
    named = slim.withColumnRenamed("source", "_source")
    numbered = (named.join(sources.select("source", "source_no", "rest"), F.col("_source").eqNullSafe(F.col("source")))
                .select("source_no", "doc_id", "size", "mix_order", "rest"))
    running = add_total_before(numbered, "source_no", ["mix_order", "doc_id", "size"], F.col("size"), "before")
    ends = (running.where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
            .groupBy("source_no")
            .agg(F.max(F.struct("mix_order", "doc_id", "size", (F.col("rest") - F.col("before")).alias("words"))).alias("cut")))
    return stored(sources.join(ends, "source_no", "left").drop("source_no", "budget", "rest"), "mix-cuts")


def _order() -> Column:
    return hash_order(F.lit("mix"), F.col("doc_id")).alias("mix_order")


def with_passes(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add each document's size, its full passes (``epochs``) and the words that the last pass takes (``last_words``)."""
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("mix_order", _order())
    cuts = cuts.withColumnRenamed("source", "_source")
    at = F.struct("mix_order", "doc_id", "size")
    cut = F.struct(F.col("cut.mix_order"), F.col("cut.doc_id"), F.col("cut.size"))
    last = (F.when(F.col("cut").isNull() | (at > cut), F.lit(0))
            .when(at < cut, F.col("size")).otherwise(F.col("cut.words")))
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("last_words", last.cast("long")).drop("_source", "cut", "mix_order"))


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The mix as documents: repeated once per pass, the one at a source's cut shortened to its first words.

    The columns are those of ``docs``.  Documents without words carry nothing
    into the mix and are left out.  A shortened text is its words joined by
    single spaces.
    """
    # The rows' own columns travel in a struct, so that none clashes with what is worked out here.
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    passes = with_passes(rows, mixing_cuts(docs, **targets))
    copies = F.concat(F.array_repeat(F.col("size"), F.col("epochs").cast("int")), F.array("last_words"))
    short = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})")), 1, F.col("_take").cast("int")), " ")
    taken = passes.where(F.col("size") > 0).withColumn("_take", F.explode(copies)).where(F.col("_take") > 0)
    text = F.when(F.col("_take") == F.col("size"), F.col("text")).otherwise(short)
    return taken.select(F.col("_row").withField("text", text).alias("_row")).select("_row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    return with_passes(docs, mixing_cuts(docs)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("last_words")).alias("taken"), "source")
