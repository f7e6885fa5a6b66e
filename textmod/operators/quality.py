"""Corpus and feed hygiene: repeated rows, conflicting labels, leakage, copied texts.

All of these are grouped aggregates.  Texts that are pasted thousands of times
form hot groups; every aggregate here is combinable (counts, min, max), so
Spark collapses a hot group on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions.numeric import split_side
from textmod.functions.text import normalized_text


def dedupe_corpus(labelled: DataFrame, key: str = "comment_id") -> DataFrame:
    """One row per key; rows equal in the key are copies.  Null texts and labels are kept."""
    return labelled.dropDuplicates([key])


def label_conflicts(corpus: DataFrame, text: str = "content", label: str = "label") -> DataFrame:
    """Texts (byte for byte) carried by comments of both labels, with the count per label."""
    return (
        corpus.groupBy(text)
        .agg(F.count_if(F.col(label) == 0).alias("n_label_0"), F.count_if(F.col(label) == 1).alias("n_label_1"))
        .where((F.col("n_label_0") > 0) & (F.col("n_label_1") > 0))
    )


def split_leakage(corpus: DataFrame, key: str = "comment_id", text: str = "content", seed: int = 42,
                  train_percent: int = 80) -> DataFrame:
    """Normalized texts held by comments on both sides of the key-hash train/test split."""
    side = split_side(key, seed, train_percent)
    return (
        corpus.select(normalized_text(text).alias("normalized_text"), side.alias("_side"))
        .groupBy("normalized_text")
        .agg(F.count_if(F.col("_side") == "train").alias("train_rows"),
             F.count_if(F.col("_side") == "test").alias("test_rows"))
        .where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
    )


def text_keyed_split(corpus: DataFrame, key: str = "comment_id", text: str = "content", seed: int = 42,
                     train_percent: int = 80) -> DataFrame:
    """Split about 80/20 by the MD5 bucket of the normalized text, so copies share a side."""
    return corpus.select(key, split_side(normalized_text(text), seed, train_percent).alias("split"))


def duplicate_text_groups(comments: DataFrame, text: str = "content", label: str = "label") -> DataFrame:
    """Normalized texts shared by at least two comments, with their label mix."""
    l = F.col(label)
    return (
        comments.groupBy(normalized_text(text).alias("normalized_text"))
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_if(l == 0).alias("n_label_0"),
            F.count_if(l == 1).alias("n_label_1"),
            F.count_if(l.isNull()).alias("n_label_null"),
        )
        .where(F.col("n_comments") >= 2)
    )


def repeated_feed_texts(feed: DataFrame, min_comments: int = 5, text: str = "content") -> DataFrame:
    """Texts posted under at least ``min_comments`` comment_ids: counts, authors, first and last post."""
    return (
        feed.groupBy(text)
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_distinct("author_id").alias("n_authors"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
        .where(F.col("n_comments") >= min_comments)
    )
