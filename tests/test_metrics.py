import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors

from textmod.operators import metrics


def _fixture(spark):
    toxic = [0.9, 0.6, 0.4]
    normal = [0.7, 0.4, 0.3, 0.2, 0.1]
    rows = [(1, s, int(s > 0.5)) for s in toxic] + [(0, s, int(s > 0.5)) for s in normal]
    return spark.createDataFrame(rows, "label int, score double, predicted int")


def test_fixture_metrics(spark):
    df = _fixture(spark)
    m = metrics.weighted_metrics(metrics.confusion_counts(df)).first()
    assert (m.n00, m.n01, m.n10, m.n11) == (4, 1, 1, 2)
    assert m.weighted_precision == pytest.approx(0.75)
    assert m.weighted_recall == pytest.approx(0.75)
    assert m.weighted_f1 == pytest.approx(0.75)
    assert metrics.roc_auc(df).first().auc == pytest.approx(12.5 / 15)
    report = metrics.evaluation_report(df).first()
    assert (report.f1_score, report.precision, report.recall, report.auc) == (0.75, 0.75, 0.75, 0.833)


def test_class_never_predicted_counts_zero(spark):
    rows = [(0, 0.1, 0)] * 64 + [(1, 0.2, 0)] * 7
    df = spark.createDataFrame(rows, "label int, score double, predicted int")
    assert metrics.weighted_metrics(metrics.confusion_counts(df)).first().weighted_f1 == pytest.approx(0.854669, abs=1e-6)
    pc = {r.label: r for r in metrics.per_class_metrics(df).collect()}
    assert pc[1].precision == 0.0 and pc[1].f1 == 0.0 and pc[1].support == 7 and pc[1].predicted == 0


def _random(spark, n=4000, seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        y = int(rng.random() < 0.3)
        s = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * y, 0.2))), 2)
        rows.append((y, s, int(s > 0.5)))
    return rows, spark.createDataFrame(rows, "label int, score double, predicted int")


def test_metrics_equal_sparks_evaluators(spark):
    rows, df = _random(spark)
    ev_in = spark.createDataFrame(
        [(float(y), float(p), Vectors.dense([1 - s, s])) for y, s, p in rows], ["label", "prediction", "raw"]
    )
    m = metrics.weighted_metrics(metrics.confusion_counts(df)).first()
    for name, mine in [("weightedPrecision", m.weighted_precision), ("weightedRecall", m.weighted_recall), ("f1", m.weighted_f1)]:
        assert mine == pytest.approx(MulticlassClassificationEvaluator(metricName=name).evaluate(ev_in), abs=1e-12)
    exact = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(ev_in)
    assert metrics.roc_auc(df).first().auc == pytest.approx(exact, abs=1e-12)
    assert metrics.approx_roc_auc(df).first().auc == pytest.approx(exact, abs=0.01)


def test_auc_brute_force_with_ties_and_small_buckets(spark):
    rows, df = _random(spark, n=700, seed=9)
    pos = [s for y, s, _ in rows if y == 1]
    neg = [s for y, s, _ in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    summary = metrics.score_summary(df)
    running = metrics.with_totals_below(summary, ["neg"], buckets=5)
    auc = running.agg(metrics._auc_from_running(running).alias("a")).first().a
    assert auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    empty = spark.createDataFrame([(1, 0.5, 1)], "label int, score double, predicted int")
    assert metrics.roc_auc(empty).first().auc is None


def test_roc_curve_and_threshold_sweep_brute_force(spark):
    rows, df = _random(spark, n=500, seed=5)
    P = sum(y for y, _, _ in rows)
    N = len(rows) - P
    curve = {r.threshold: r for r in metrics.roc_curve(df).collect()}
    for v in {s for _, s, _ in rows}:
        tp = sum(1 for y, s, _ in rows if y == 1 and s >= v)
        fp = sum(1 for y, s, _ in rows if y == 0 and s >= v)
        assert (curve[v].tp, curve[v].fp) == (tp, fp)
        assert curve[v].tpr == pytest.approx(tp / P) and curve[v].fpr == pytest.approx(fp / N)
    for r in metrics.threshold_sweep(df).collect():
        tp = sum(1 for y, s, _ in rows if y == 1 and s > r.threshold)
        fp = sum(1 for y, s, _ in rows if y == 0 and s > r.threshold)
        assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, P - tp, N - fp)


def test_calibration_bins_put_one_in_top_bin(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 0.95), (0, 0.05)], "label int, score double")
    got = {r.bin: (r.rows, r.toxic_share) for r in metrics.calibration_bins(df).collect()}
    assert got == {9: (2, 0.5), 0: (1, 0.0)}


def test_confusion_matrix_has_all_pairs(spark):
    df = spark.createDataFrame([(1, 1)], "label int, predicted int")
    got = sorted(tuple(r) for r in metrics.confusion_matrix(df).collect())
    assert got == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 1)]
