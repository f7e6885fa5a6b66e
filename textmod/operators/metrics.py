"""Hold-out evaluation of a binary classifier, as distributed aggregates.

Inputs are rows with a true label (0/1), a predicted label (0/1) and a score
(the probability of label 1).  Weighted precision, recall and F1 follow Spark's
MulticlassClassificationEvaluator: per-class values weighted by the true-class
shares, each ratio 0 when its denominator is 0.  The ROC AUC is exact: the
probability that a label-1 row outscores a label-0 row, ties counting one half.

Nothing here sorts the whole input on one task.  Rows are first collapsed to
one row per distinct score; running totals over those scores are computed in
quantile buckets, each bucket shifted by the totals of the buckets below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions.numeric import round_half_up
from textmod.operators.positions import quantile_bounds, with_buckets

RUNNING_BUCKETS = 64


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: n00, n01, n10, n11 (true label, predicted label)."""
    l, p = F.col(label), F.col(predicted)
    return df.agg(
        F.count_if((l == 0) & (p == 0)).alias("n00"),
        F.count_if((l == 0) & (p == 1)).alias("n01"),
        F.count_if((l == 1) & (p == 0)).alias("n10"),
        F.count_if((l == 1) & (p == 1)).alias("n11"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Rows per (true, predicted) pair, all four pairs present even when empty."""
    counts = confusion_counts(df, label, predicted)
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t).alias("label"), F.lit(q).alias("predicted"), F.col(f"n{t}{q}").alias("n"))
                    for t in (0, 1)
                    for q in (0, 1)
                ]
            )
        ).alias("c")
    ).select("c.label", "c.predicted", "c.n")


def class_metrics_columns() -> dict[str, Column]:
    """Per-class precision, recall and F1 over columns n00, n01, n10, n11."""
    n00, n01, n10, n11 = (F.col(c) for c in ("n00", "n01", "n10", "n11"))
    total = n00 + n01 + n10 + n11
    cols = {
        "w0": _ratio(n00 + n01, total),
        "w1": _ratio(n10 + n11, total),
        "p0": _ratio(n00, n00 + n10),
        "r0": _ratio(n00, n00 + n01),
        "p1": _ratio(n11, n01 + n11),
        "r1": _ratio(n11, n10 + n11),
    }
    return cols


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def weighted_metrics(counts: DataFrame) -> DataFrame:
    """Add weighted_precision, weighted_recall and weighted_f1 to a confusion-count row."""
    c = class_metrics_columns()
    out = counts
    for name, expr in c.items():
        out = out.withColumn(f"_{name}", expr)
    w0, w1 = F.col("_w0"), F.col("_w1")
    p0, r0, p1, r1 = F.col("_p0"), F.col("_r0"), F.col("_p1"), F.col("_r1")
    out = (
        out.withColumn("weighted_precision", w0 * p0 + w1 * p1)
        .withColumn("weighted_recall", w0 * r0 + w1 * r1)
        .withColumn("weighted_f1", w0 * _f1(p0, r0) + w1 * _f1(p1, r1))
    )
    return out.drop(*[f"_{n}" for n in c])


def per_class_metrics(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per class 0 and 1: support, predicted rows, precision, recall and F1."""
    c = class_metrics_columns()
    counts = confusion_counts(df, label, predicted)
    rows = []
    for k in (0, 1):
        p, r = c[f"p{k}"], c[f"r{k}"]
        support = F.col(f"n{k}0") + F.col(f"n{k}1")
        pred = F.col(f"n0{k}") + F.col(f"n1{k}")
        rows.append(
            F.struct(
                F.lit(k).alias("label"),
                support.alias("support"),
                pred.alias("predicted"),
                p.alias("precision"),
                r.alias("recall"),
                _f1(p, r).alias("f1"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def score_summary(df: DataFrame, label: str = "label", score: str = "score",
                  predicted: str | None = None) -> DataFrame:
    """One row per distinct score: pos and neg rows (and confusion counts when ``predicted`` is given)."""
    l = F.col(label)
    aggs = [F.count_if(l == 1).alias("pos"), F.count_if(l == 0).alias("neg")]
    if predicted:
        p = F.col(predicted)
        aggs += [
            F.count_if((l == 0) & (p == 0)).alias("n00"),
            F.count_if((l == 0) & (p == 1)).alias("n01"),
            F.count_if((l == 1) & (p == 0)).alias("n10"),
            F.count_if((l == 1) & (p == 1)).alias("n11"),
        ]
    return df.where(l.isin(0, 1) & F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(*aggs)


def with_totals_below(summary: DataFrame, cols: list[str], order: str = "score",
                      buckets: int = RUNNING_BUCKETS) -> DataFrame:
    """Add ``<col>_below``: the sum of ``col`` over rows with a strictly smaller ``order`` value.

    ``summary`` has one row per distinct ``order`` value.  Rows are cut into
    quantile buckets of ``order``; a window runs within each bucket, and bucket
    offsets come from a table of at most ``buckets`` rows.
    """
    n = max(buckets, int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if buckets > 1 else 1
    bounds = quantile_bounds(summary, F.col(order), n)
    bucketed = with_buckets(summary, F.col(order), bounds)
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        bucketed = bucketed.withColumn(f"_{c}_in", F.coalesce(F.sum(c).over(within), F.lit(0)))
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_{c}_tot") for c in cols])
    prev = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_{c}_tot").over(prev), F.lit(0)).alias(f"_{c}_off") for c in cols]
    )
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    for c in cols:
        joined = joined.withColumn(f"{c}_below", (F.col(f"_{c}_in") + F.col(f"_{c}_off")).cast("bigint"))
    return joined.drop("_bucket", *[f"_{c}_in" for c in cols], *[f"_{c}_off" for c in cols])


def _auc_from_running(running: DataFrame) -> Column:
    pos_total = F.sum("pos")
    neg_total = F.sum("neg")
    wins = F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg").cast("double") * 0.5))
    return F.when((pos_total > 0) & (neg_total > 0), wins / (pos_total.cast("double") * neg_total.cast("double")))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: the exact ROC AUC of ``score`` with label 1 positive, ties counting one half."""
    running = with_totals_below(score_summary(df, label, score), ["neg"])
    return running.agg(_auc_from_running(running).alias("auc"))


def approx_roc_auc(df: DataFrame, label: str = "label", score: str = "score", bins: int = 1000) -> DataFrame:
    """ROC AUC over at most ``bins`` equal-width score bins of [0, 1] (scores are probabilities).

    Scores in one bin count as tied, so the result is within the share of
    label-1/label-0 pairs falling in a common bin of the exact value.
    """
    binned = df.withColumn("_bin", F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)))
    summary = score_summary(binned, label, "_bin")
    running = with_totals_below(summary, ["neg"], buckets=1)
    return running.agg(_auc_from_running(running).alias("auc"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score v: tp and fp (rows with score >= v), tpr and fpr."""
    summary = score_summary(df, label, score)
    running = with_totals_below(summary, ["pos", "neg"])
    totals = summary.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_tot, n_tot = int(totals["P"] or 0), int(totals["N"] or 0)
    tp = F.lit(p_tot) - F.col("pos_below")
    fp = F.lit(n_tot) - F.col("neg_below")
    return running.select(
        F.col("score").alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        F.try_divide(tp.cast("double"), F.lit(p_tot).cast("double")).alias("tpr"),
        F.try_divide(fp.cast("double"), F.lit(n_tot).cast("double")).alias("fpr"),
    )


def threshold_sweep(df: DataFrame, label: str = "label", score: str = "score",
                    thresholds: list[float] | None = None) -> DataFrame:
    """Toxic-class tp, fp, fn, tn, precision, recall and F1 at each threshold (predict 1 when score > t).

    One aggregation pass with a pair of conditional counts per threshold.
    """
    ts = thresholds if thresholds is not None else [i / 20 for i in range(21)]
    l, s = F.col(label), F.col(score)
    aggs = [F.count_if(l == 1).alias("P"), F.count_if(l == 0).alias("N")]
    for i, t in enumerate(ts):
        aggs.append(F.count_if((l == 1) & (s > F.lit(t))).alias(f"tp{i}"))
        aggs.append(F.count_if((l == 0) & (s > F.lit(t))).alias(f"fp{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
          for i, t in enumerate(ts)]
    )
    long = wide.select("P", "N", F.explode(rows).alias("r")).select(
        "r.threshold", "r.tp", "r.fp",
        (F.col("P") - F.col("r.tp")).alias("fn"),
        (F.col("N") - F.col("r.fp")).alias("tn"),
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        long.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    )


def calibration_bins(df: DataFrame, label: str = "label", score: str = "score", bins: int = 10) -> DataFrame:
    """Rows, mean score and observed label-1 share in equal-width score bins (1.0 in the top bin)."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("toxic_share"),
    )


def evaluation_report(df: DataFrame, label: str = "label", predicted: str = "predicted",
                      score: str = "score", places: int | None = 3) -> DataFrame:
    """The four hold-out metrics in one row: f1_score, precision, recall (weighted) and auc.

    Confusion counts and AUC come from one per-score summary, so the input is
    read once.  Values are rounded half up to ``places`` (None keeps them raw).
    """
    running = with_totals_below(score_summary(df, label, score, predicted), ["neg"])
    row = running.agg(
        F.coalesce(F.sum("n00"), F.lit(0)).alias("n00"),
        F.coalesce(F.sum("n01"), F.lit(0)).alias("n01"),
        F.coalesce(F.sum("n10"), F.lit(0)).alias("n10"),
        F.coalesce(F.sum("n11"), F.lit(0)).alias("n11"),
        _auc_from_running(running).alias("_auc"),
    )
    m = weighted_metrics(row)
    r = (lambda c: round_half_up(c, places)) if places is not None else (lambda c: c)
    return m.select(
        r(F.col("weighted_f1")).alias("f1_score"),
        r(F.col("weighted_precision")).alias("precision"),
        r(F.col("weighted_recall")).alias("recall"),
        r(F.col("_auc")).alias("auc"),
    )
