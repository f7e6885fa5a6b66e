"""Run history: an append-only table of training runs, partitioned by experiment.

Each run carries its experiment, schedule slot, parameters, hold-out metrics,
split sizes and model path.  Appending is idempotent: rows whose run_id is
already stored are skipped, so replaying a job never duplicates a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from textmod.session import path_exists, workspace_root

RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("interval_start", TimestampType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("num_features", IntegerType()),
        StructField("num_trees", IntegerType()),
        StructField("max_depth", IntegerType()),
        StructField("f1_score", DoubleType()),
        StructField("precision", DoubleType()),
        StructField("recall", DoubleType()),
        StructField("auc", DoubleType()),
        StructField("train_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("model_path", StringType()),
        StructField("experiment", StringType()),
    ]
)


def conform(runs: DataFrame) -> DataFrame:
    """Cast and order run rows to the history schema; missing columns become null."""
    cols = []
    for f in RUN_SCHEMA.fields:
        c = F.col(f.name) if f.name in runs.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return runs.select(*cols)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The stored history (empty when nothing has been appended yet).

    The schema is given explicitly so that experiment names stay strings.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(path).select(*RUN_SCHEMA.names)


def append_runs(spark: SparkSession, path: str, runs: DataFrame) -> int:
    """Append runs whose run_id is not stored yet; returns how many were added.

    New rows are found with an anti-join against the stored run_ids and
    materialised before the write, because the write adds to the table the
    anti-join reads.
    """
    rows = conform(runs).dropDuplicates(["run_id"])
    stored = read_runs(spark, path).select("run_id")
    fresh = rows.join(stored, "run_id", "left_anti").select(*[f.name for f in RUN_SCHEMA.fields])
    workspace_root(spark)
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        # Folder names cannot hold an empty value, so they carry a prefixed copy of the name.
        named = fresh.withColumn("experiment_folder", F.concat(F.lit("name-"), F.coalesce("experiment", F.lit(""))))
        named.write.mode("append").partitionBy("experiment_folder").parquet(path)
    return n
