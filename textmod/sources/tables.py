"""Access to the moderation service's stored tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.  Readers return lazy DataFrames so that filters and column
selections of later steps reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_COMMENTS = "labelled_comments"
COMMENT_FEED = "comment_feed"
SCORE_REQUESTS = "score_requests"
REQUEST_LOG = "request_log"
TRAINING_RUNS = "training_runs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a file stream.

    The schema comes from the stored files, so the stream needs no inference.
    A single-file table is addressed through a glob so that the file source
    accepts it; a folder is streamed file by file as files arrive.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob_safe(path))


def _glob_safe(path: str) -> str:
    # A one-character class matches the same name but makes the path a glob,
    # which the file stream source requires for a single file.
    head, _, tail = path.rpartition("/")
    if not tail:
        return path
    return f"{head}/{tail[:-1]}[{tail[-1]}]"


def distinct_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies.

    ``dropDuplicates`` aggregates partially before its shuffle, so heavily
    repeated keys are collapsed on the map side.
    """
    return df.dropDuplicates(list(keys))


def labelled_corpus(labelled: DataFrame, key: str = "comment_id", text: str = "content", label: str = "label") -> DataFrame:
    """The training corpus: one row per comment, rows with a null text or label dropped."""
    return distinct_by_key(
        labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()), key
    )


def corpus_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_corpus(read_table(spark, tables_dir, LABELLED_COMMENTS))


def feed_comments(feed: DataFrame) -> DataFrame:
    """Feed comments to score: one row per comment_id with non-null content."""
    return distinct_by_key(feed.where(F.col("content").isNotNull()), "comment_id")
