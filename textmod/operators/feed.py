"""Reports over the moderated comment feed.

Inputs are feed comments with a ``hate_probability`` from the classifier.  A
comment is flagged when the service's verdict is toxic.  One automated account
posts a large share of the feed; per-author counts are combinable, so that
account's rows are summed on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.operators.model import is_flagged
from textmod.functions.timeparts import utc_date, utc_hour


def _flag_counts(scored: DataFrame, *keys) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(is_flagged()).alias("flagged"),
    )


def author_toxicity(scored: DataFrame) -> DataFrame:
    """Per author: comments, flagged comments and the flagged share."""
    return _flag_counts(scored, "author_id").withColumn(
        "flagged_share", F.col("flagged") / F.col("comments")
    )


def authors_to_block(scored: DataFrame, min_flagged: int = 10, min_share: float = 0.5) -> DataFrame:
    """Authors with at least ``min_flagged`` flagged comments making up at least ``min_share`` of theirs."""
    return author_toxicity(scored).where(
        (F.col("flagged") >= min_flagged) & (F.col("flagged_share") >= F.lit(min_share))
    )


def hourly_flag_rate(scored: DataFrame) -> DataFrame:
    """Per UTC posting hour: comments, flagged comments and the flagged share."""
    return _flag_counts(scored, utc_hour("posted_at").alias("hour_start")).withColumn(
        "flagged_share", F.col("flagged") / F.col("comments")
    )


def author_hourly_flags(scored: DataFrame) -> DataFrame:
    """Per author and UTC posting hour: comments and flagged comments."""
    return _flag_counts(scored, "author_id", utc_hour("posted_at").alias("hour_start"))


def lag_seconds(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))).cast("double") / 1_000_000.0


def feed_ingest_lag(feed: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per UTC posting hour: comments, comments ingested over an hour late and the largest lag."""
    lag = lag_seconds("ingested_at", "posted_at")
    return feed.groupBy(utc_hour("posted_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(lag > late_after_seconds).alias("late_comments"),
        F.max(lag).alias("max_lag_seconds"),
    )


def approx_text_length_quantiles(feed: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000,
                                 text: str = "content") -> DataFrame:
    """Approximate quantiles of text length in code points (rank error about n / accuracy)."""
    qs = [float(q) for q in quantiles]
    agg = feed.agg(F.percentile_approx(F.char_length(text), qs, accuracy).alias("_v"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("length_chars"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.length_chars").cast("bigint").alias("length_chars"))


def score_drift(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC posting day: comments, mean hate probability, flagged share and approximate quantiles.

    A shift of these between days, with no retraining in between, points to a
    change in the feed rather than in the model.
    """
    p = F.col("hate_probability")
    agg = scored.groupBy(utc_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(p).alias("mean_hate_probability"),
        F.avg(is_flagged().cast("double")).alias("flagged_share"),
        F.percentile_approx(p, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("day", "comments", "mean_hate_probability", "flagged_share",
                      F.col("_q")[0].alias("p50_hate_probability"), F.col("_q")[1].alias("p90_hate_probability"))
