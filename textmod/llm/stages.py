"""Reading corpus tables and cutting lineage between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmod.session import fresh_path
from textmod.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so the
    loss of an executor repeats one step and not the whole job, and a result
    that several steps read is computed once.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
