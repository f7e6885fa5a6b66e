"""Telling real differences between classifiers from chance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.operators.metrics import evaluation_report

METRICS = ("f1_score", "precision", "recall", "auc")
RESAMPLES = 4000


def sign_test(a: int, b: int) -> float:
    """Exact two-sided p-value for a against b wins, if either side were as likely to win."""
    n, k = a + b, min(a, b)
    if n == 0:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    tail = 0.0
    while k >= 0 and term > tail * 1e-18:
        tail += term
        term *= k / (n - k + 1)
        k -= 1
    return min(1.0, 2 * tail)


def paired_outcomes(both: DataFrame, label: str, first: str, second: str) -> DataFrame:
    """One row: rows that both predictions get right, only the first, only the second, and neither."""
    a, b = F.col(first) == F.col(label), F.col(second) == F.col(label)
    return both.agg(*[F.count_if(c).alias(name) for name, c in (
        ("both_right", a & b), ("only_first", a & ~b), ("only_second", ~a & b), ("both_wrong", ~a & ~b))])


def _resampled_metrics(label: np.ndarray, predicted: np.ndarray, group: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """The four hold-out metrics of rows with weights; ``group`` numbers the distinct scores in ascending order."""
    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    found = dict.fromkeys(METRICS[:3], 0.0)
    total = weights.sum()
    for k in (0, 1):
        real, said = label == k, predicted == k
        hit, support = weights[real & said].sum(), weights[real].sum()
        precision, recall = ratio(hit, weights[said].sum()), ratio(hit, support)
        for name, value in zip(METRICS, (ratio(2 * precision * recall, precision + recall), precision, recall)):
            found[name] += support / total * value
    positive, negative = (np.bincount(group, weights * (label == k)) for k in (1, 0))
    pairs = positive.sum() * negative.sum()
    wins = positive @ (np.cumsum(negative) - negative / 2)
    return (*found.values(), wins / pairs if pairs else math.nan)


def metric_intervals(scored: DataFrame, label: str, predicted: str, score: str, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """The four hold-out metrics of ``scored``, each with its 95% bootstrap interval: metric, value, lower, upper.

    Rows are first counted by label, prediction and score.  Every task gets
    these counts and draws its share of the resamples from them, so ``scored``
    should be a test set of bounded size.  A resample in which one label is missing
    has no auc.
    """
    spark = scored.sparkSession
    value = evaluation_report(scored, label, predicted, score, places=None).first()
    counts = (scored.groupBy(F.col(score).alias("score"), F.col(label).alias("label"), F.col(predicted).alias("predicted"))
              .agg(F.count("*").alias("n")).orderBy("score", "label", "predicted").toPandas())
    values = spark.createDataFrame([(i, m, value[m]) for i, m in enumerate(METRICS)], "place int, metric string, value double")
    if not len(counts):
        return values.select("metric", "value", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    rows = spark.sparkContext.broadcast((counts["label"].to_numpy(), counts["predicted"].to_numpy(),
                                         np.unique(counts["score"], return_inverse=True)[1], counts["n"].to_numpy()))

    def resample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, said, group, n = rows.value
        for frame in frames:
            drawn = [_resampled_metrics(labels, said, group, np.random.default_rng([seed, i]).multinomial(n.sum(), n / n.sum())) for i in frame["id"]]
            yield pd.DataFrame({"metric": np.tile(METRICS, len(drawn)), "drawn": np.ravel(drawn)})

    bound = "percentile_disc({}) WITHIN GROUP (ORDER BY drawn)"
    intervals = (spark.range(resamples).repartition(16, "id").mapInPandas(resample, "metric string, drawn double").where("NOT isnan(drawn)")
                 .groupBy("metric").agg(F.expr(bound.format(0.025)).alias("lower"), F.expr(bound.format(0.975)).alias("upper")))
    both_labels = F.col("value").isNotNull()
    return (values.join(intervals, "metric", "left").orderBy("place")
            .select("metric", "value", F.when(both_labels, F.col("lower")).alias("lower"), F.when(both_labels, F.col("upper")).alias("upper")))
