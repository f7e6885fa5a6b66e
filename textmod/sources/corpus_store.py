"""A stored labelled corpus that batches are merged into by key.

The store is a Parquet table partitioned into hash buckets of the key.  A
merge finds the batch rows that are new or changed (an anti-join on every
column, nulls equal), and rewrites only the buckets they touch: stored rows of
those buckets that the batch does not replace, plus the batch rows.  A batch
that changes nothing writes nothing, so a repeated merge is a no-op.

The first rows merged settle how many buckets the store has, so that a large
corpus gets many small ones and a merge of a few keys rewrites a small part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from textmod.session import path_exists, workspace_root

#: Rows that a bucket is planned for; one task rewrites a bucket as one file.
ROWS_PER_BUCKET = 250_000
# Partition columns: the number of buckets, the same for the whole store, and the row's own.
_PLACE = ["_buckets", "_bucket"]


def _placed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    return df.withColumn("_buckets", F.lit(buckets)).withColumn("_bucket", bucket)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored rows, read with the store's schema (a store of no rows has no file to infer it from)."""
    full = StructType(list(schema.fields))
    for name in _PLACE:
        full = full.add(name, IntegerType())
    return spark.read.schema(full).parquet(path)


def merge_into(spark: SparkSession, path: str, batch: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Insert new keys and replace changed rows of ``batch`` in the store; returns rows written.

    ``batch`` holds one row per key (repeated rows must be identical copies).
    ``path`` is a store that this function created; only its bucket folders
    touched by the batch are rewritten, with their rows kept or replaced.
    ``rows_per_bucket`` counts only while the store has no rows.
    """
    columns = batch.columns
    batch = batch.dropDuplicates([key])
    stored = _read(spark, path, batch.schema) if path_exists(spark, path) else None
    some = stored.select("_buckets").first() if stored is not None else None
    if some is None:
        rows = batch.count()
        _placed(batch, key, rows // rows_per_bucket + 1).repartition("_bucket").write.mode("append").partitionBy(*_PLACE).parquet(path)
        return rows
    batch = _placed(batch, key, some["_buckets"])
    same = F.lit(True)
    for c in columns:
        same = same & batch[c].eqNullSafe(stored[c])
    # Materialise the changes once: they decide whether anything is written.
    workspace_root(spark)
    changes = batch.join(stored, same, "left_anti").checkpoint(eager=True)
    if changes.isEmpty():
        return 0
    touched = changes.select("_bucket").distinct()
    kept = stored.join(F.broadcast(touched), "_bucket", "left_semi").join(changes.select(key), key, "left_anti")
    # Cut the lineage to the store before overwriting the buckets it reads.
    rewritten = kept.unionByName(changes).repartition("_bucket").checkpoint(eager=True)
    (
        rewritten.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_PLACE)
        .parquet(path)
    )
    return rewritten.count()


def read_corpus(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The stored corpus (columns of ``schema``) without its bucket columns."""
    return _read(spark, path, spark.createDataFrame([], schema).schema).drop(*_PLACE)
