"""Dataset preparation job: cut, shuffle and write the training datasets as CSV.

The corpus is ranked once per class by comment_id.  test holds positions
[0, a) of each class, train_1 [a, b) and train_2 [a, end), so train_1 is a
subset of train_2 and neither shares a comment with test.  Each dataset is
numbered in a reproducible shuffled order and written as its own folder of
headed CSV files (``dataset=<name>``), which reads back unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import datasets
from textmod.sources.csv import read_csv, write_csv

log = logging.getLogger(__name__)

DATASET_CSV_SCHEMA = "position bigint, comment_id bigint, Content string, Label int, dataset string"


def prepare_and_write(spark: SparkSession, corpus: DataFrame, a: int, b: int, seed: int, out_path: str,
                      key: str = "comment_id", text: str = "content", label: str = "label") -> DataFrame:
    counts = datasets.class_counts(corpus, label, key).collect()
    log.info("rows per label: %s", {r[label]: r["n"] for r in counts})
    built = datasets.build_datasets(corpus.select(key, text, label), label, key, a, b, seed)
    rows = built.select("position", key, F.col(text).alias("Content"), F.col(label).alias("Label"), "dataset")
    write_csv(rows, out_path, partition_by=["dataset"])
    back = read_csv(spark, out_path, DATASET_CSV_SCHEMA)
    return back.select("dataset", "position", F.col(key), F.col("Content").alias(text), F.col("Label").alias(label))
