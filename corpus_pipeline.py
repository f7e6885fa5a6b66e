"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables folder)
and returns the documents that the next one works on; the last returns packed
token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm import decontamination, languages, mixing, near_duplicates, packing
from textmod.llm.stages import documents, stored
from textmod.sources.tables import read_table


#: A quotation of fewer words may be everyday language and does not cost a document its place.
LEAST_LEAK_WORDS = 5
#: Texts handed to Python at a time, at most.  Spark's own default of 10,000 costs every task
#: hundreds of megabytes where texts are long.
BATCH_TEXTS = 1_000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size; Spark reads it when a stage's result is written, after the stage returns."""
    if not 0 < int(spark.conf.get(_BATCH_CONF)) <= BATCH_TEXTS:
        spark.conf.set(_BATCH_CONF, BATCH_TEXTS)


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without a letter."""
    _use_small_batches(spark)
    # The rows' own columns travel in a struct, so that none clashes with the prediction's.
    rows = docs.select("text", F.struct("*").alias("_row"))
    judged = languages.with_language(rows, languages.fit_profiles(docs))
    return judged.where(F.col("lang_pred") != languages.UNDETERMINED).select("_row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the doc_id, or else a number made from the text, behind all doc_ids."""
    nameless = F.lit(2**63 - 1) - F.shiftrightunsigned(F.xxhash64("text"), 2)
    return docs.withColumn("_key", F.coalesce("doc_id", nameless))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class, the one with the smallest doc_id.

    Of several rows with one doc_id, one stays.  A document without a doc_id
    stays unless another one says the same.
    """
    _use_small_batches(spark)
    keyed = _keyed(docs)
    kept = near_duplicates.near_duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text")).where("kept")
    return keyed.join(kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least LEAST_LEAK_WORDS words."""
    _use_small_batches(spark)
    keyed = _keyed(docs)
    leaks = decontamination.benchmark_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaking = leaks.where(F.col("n_words") >= LEAST_LEAK_WORDS).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(leaking, "_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or cut every source to its word budget."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mix into token sequences."""
    _use_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each before the next starts."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
