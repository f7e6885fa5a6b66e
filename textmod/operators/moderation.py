"""What human moderators make of the live scorer's verdicts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions.numeric import round_half_up
from textmod.functions.timeparts import utc_date
from textmod.operators.model import NORMAL_LABEL, TOXIC_LABEL, VERDICT_THRESHOLD


def latest_rulings(decisions: DataFrame) -> DataFrame:
    """(comment_id, ruling): the latest toxic or normal decision on each comment."""
    newest = F.max_by("decision", F.struct("decided_at", "decision_id"))
    return decisions.where(F.col("decision").isin("toxic", "normal")).groupBy("comment_id").agg(newest.alias("ruling"))


def flag_precision(verdicts: DataFrame, decisions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per UTC day and model version: comments flagged, reviewed and confirmed, and the confirmed share of those reviewed."""
    flagged = (verdicts.where(F.col("hate_probability") > threshold)
               .select(utc_date("scored_at").alias("day"), "model_version", "comment_id").distinct())
    counts = (flagged.join(latest_rulings(decisions), "comment_id", "left").groupBy("day", "model_version")
              .agg(F.count(F.lit(1)).alias("flagged"), F.count("ruling").alias("reviewed"),
                   F.count_if(F.col("ruling") == "toxic").alias("confirmed")))
    return counts.withColumn("precision", F.when(F.col("reviewed") > 0, F.col("confirmed") / F.col("reviewed")))


def corpus_with_rulings(corpus: DataFrame, comments: DataFrame, decisions: DataFrame) -> DataFrame:
    """``corpus`` (comment_id, content, label) plus the feed comments that moderators ruled on.

    A toxic ruling becomes label 1 and a normal one label 0.  Where a comment
    is in both, the ruling replaces the old row.  ``corpus`` and ``comments``
    hold one row per comment_id.
    """
    ruled = comments.join(latest_rulings(decisions), "comment_id").select(
        "comment_id", "content", (F.col("ruling") == "toxic").cast("int").alias("label"))
    kept = corpus.select("comment_id", "content", "label").join(ruled.select("comment_id"), "comment_id", "left_anti")
    return kept.unionByName(ruled)


def live_verdicts(verdicts: DataFrame) -> DataFrame:
    """(comment_id, model_version, old_hate_probability): the latest verdict on each comment that has a score."""
    newest = F.max_by(F.struct("model_version", "hate_probability"), F.struct("scored_at", "verdict_id"))
    return (verdicts.where(F.col("hate_probability").isNotNull()).groupBy("comment_id").agg(newest.alias("_live"))
            .select("comment_id", "_live.model_version", F.col("_live.hate_probability").alias("old_hate_probability")))


def verdict_changes(scored: DataFrame, verdicts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Comments whose live verdict differs from the one that ``scored`` (comment_id, hate_probability) gives.

    The live score is toxic above ``threshold``.  New scores are unrounded and
    judged as the scoring service does.
    """
    def name(toxic):
        return F.when(toxic, TOXIC_LABEL).otherwise(NORMAL_LABEL)

    both = scored.select("comment_id", "hate_probability").join(live_verdicts(verdicts), "comment_id")
    return both.select(
        "comment_id", "model_version", "old_hate_probability", round_half_up("hate_probability").alias("new_hate_probability"),
        name(F.col("old_hate_probability") > threshold).alias("old_label"),
        name(F.col("hate_probability") > VERDICT_THRESHOLD).alias("new_label")).where("old_label <> new_label")


def review_sample(comments: DataFrame, verdicts: DataFrame, size: int = 500, seed: int = 42) -> DataFrame:
    """Draw comments for review, likely toxic ones more often, with the number that each stands for.

    Every comment gets its live hate probability (at least 0.01) divided by a
    hashed draw between 0 and 1, and the ``size`` largest win.  Compared with the
    best loser, that tells how likely a comment was to be drawn, so sums of
    ``stands_for`` over the sample estimate counts over all comments.
    """
    digest = F.md5(F.concat(F.lit(f"review:{seed}:"), F.col("comment_id").cast("string")))
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 1) / 2**32
    weight = F.greatest("hate_probability", F.lit(0.01))
    known = comments.where(F.col("content").isNotNull()).select("comment_id")
    ranked = (live_verdicts(verdicts).join(known, "comment_id").select("comment_id", F.col("old_hate_probability").alias("hate_probability"))
              .withColumn("weight", weight).withColumn("priority", F.col("weight") / draw)
              .orderBy(F.desc("priority"), "comment_id").limit(size + 1))
    place = F.row_number().over(Window.orderBy(F.desc("priority"), "comment_id"))  # over size + 1 rows
    ranked = ranked.withColumn("place", place)
    best_loser = F.coalesce(F.max(F.when(F.col("place") > size, F.col("priority"))).over(Window.partitionBy()), F.lit(0.0))
    drawn = ranked.withColumn("stands_for", F.greatest(F.lit(1.0), best_loser / F.col("weight"))).where(F.col("place") <= size)
    return comments.join(F.broadcast(drawn), "comment_id").select("comment_id", "content", "hate_probability", "stands_for")


def _isotonic(scores: pd.DataFrame) -> pd.DataFrame:
    """Calibrated value of every distinct score of one model version, from the rulings at each."""
    scores = scores.sort_values("hate_probability")
    ruled = scores[scores["ruled"] > 0]
    blocks: list[list[float]] = []  # toxic rulings, rulings, distinct scores
    for toxic, n in zip(ruled["toxic"], ruled["ruled"]):
        blocks.append([toxic, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    fitted = [toxic / n for toxic, n, times in blocks for _ in range(int(times))]
    values = np.interp(scores["hate_probability"], ruled["hate_probability"], fitted) if fitted else np.full(len(scores), None)
    return scores[["model_version", "hate_probability"]].assign(calibrated_probability=values)


def calibrated_scores(verdicts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add to every scored verdict the rate at which moderators confirm comments with such a score.

    Per model version, the rate is the best-fitting one that never falls as the
    score rises, with straight lines between ruled scores.  It is fitted on
    counts per distinct score, of which there are few however many verdicts.
    """
    scored = verdicts.where(F.col("hate_probability").isNotNull())
    ruling = latest_rulings(decisions).select("comment_id", (F.col("ruling") == "toxic").cast("int").alias("toxic"))
    per_score = scored.join(ruling, "comment_id", "left").groupBy("model_version", "hate_probability").agg(
        F.count("toxic").alias("ruled"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    fitted = per_score.groupBy("model_version").applyInPandas(_isotonic, "model_version string, hate_probability double, calibrated_probability double")
    return scored.join(fitted, ["model_version", "hate_probability"]).select(
        "verdict_id", "comment_id", "model_version", "hate_probability", "calibrated_probability")


def missed_comments(comments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Comments with text that no verdict has a score for, with their number of failed verdicts."""
    tried = verdicts.groupBy("comment_id").agg(F.count_distinct("verdict_id").alias("failed_attempts"), F.count("hate_probability").alias("_scored"))
    return (comments.where(F.col("content").isNotNull()).join(tried, "comment_id", "left").where("coalesce(_scored, 0) = 0").drop("_scored")
            .withColumn("failed_attempts", F.coalesce("failed_attempts", F.lit(0))))
