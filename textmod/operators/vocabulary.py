"""Comparing the words of two collections of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.operators.features import filtered_tokens


def token_counts(base: DataFrame, other: DataFrame, text: str) -> DataFrame:
    """(token, corpus_count, feed_count): how often each non-empty filtered token occurs in either collection."""
    sides = [filtered_tokens(df.select(text), text, "_ft").select(F.lit(i).alias("side"), F.explode("_ft").alias("token"))
             for i, df in enumerate((base, other))]
    return (sides[0].unionAll(sides[1]).where("token <> ''").groupBy("token")
            .agg(F.count_if(F.col("side") == 0).alias("corpus_count"), F.count_if(F.col("side") == 1).alias("feed_count")))


def vocabulary_drift(counts: DataFrame) -> DataFrame:
    """Add each token's part of the Jensen-Shannon divergence (in bits) between both collections."""
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("corpus_count", "feed_count")]).first()
    p, q = (F.coalesce(F.try_divide(F.col(c), F.lit(totals[c])), F.lit(0.0)) for c in ("corpus_count", "feed_count"))
    middle = (p + q) / 2
    terms = [F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0) for x in (p, q)]
    return counts.withColumn("divergence", (terms[0] + terms[1]) / 2)
