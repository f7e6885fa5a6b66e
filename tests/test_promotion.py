"""Comparing models, with models fitted on comments made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from textmod.operators import comparison
from textmod.operators.model import ForestParams
from textmod.plans import promotion, scoring, training
from textmod.sources.models import load_model
from textmod.sources.runlog import read_runs

SMALL = ForestParams(num_trees=8, max_depth=5)


@pytest.mark.parametrize("a, b", [(0, 0), (3, 0), (1, 8), (5, 5), (40, 70), (300, 200)])
def test_sign_test_matches_the_sum_of_chances(a, b):
    n = a + b
    tail = sum(math.comb(n, i) for i in range(min(a, b) + 1))
    assert comparison.sign_test(a, b) == pytest.approx(min(1, 2 * tail / 2**n), rel=1e-9)


def test_sign_test_of_large_counts():
    z = 500 / math.sqrt(1_000_000)
    assert comparison.sign_test(500_250, 499_750) == pytest.approx(math.erfc(z / math.sqrt(2)), abs=1e-3)


def _comments(n, flipped=0.0, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.4
        words = rng.choices(["awful", "stupid", "bad"] if toxic else ["lovely", "kind", "good"], k=2) + rng.choices(["day", "page", "song"], k=3)
        rows.append((i, " ".join(words), int(toxic != (rng.random() < flipped))))
    return rows


def test_a_worse_model_does_not_serve_and_an_equal_one_does(spark, out_dir):
    schema = "comment_id long, content string, label int"
    spark.createDataFrame(_comments(900), schema).write.parquet(f"{out_dir}/labelled_comments.parquet")
    history, models = training.serving_store(spark, out_dir)
    training.retrain(spark, spark.read.parquet(f"{out_dir}/labelled_comments.parquet"), history, models, dt.datetime(2026, 3, 2), params=SMALL)
    serving = training.serving_model_path(spark, out_dir)
    # Trained on reversed labels for all comments of the training side, judged on right ones.
    from textmod.functions.numeric import split_side
    from pyspark.sql import functions as F

    good = spark.read.parquet(f"{out_dir}/labelled_comments.parquet")
    wrong = good.withColumn("label", F.when(split_side("comment_id") == "train", 1 - F.col("label")).otherwise(F.col("label")))
    worse = promotion.promote_if_no_worse(spark, out_dir, wrong, SMALL).first()
    assert not worse.promoted and worse.p_value < 0.05 and worse.only_serving_right > worse.only_candidate_right
    assert worse.serving_path == serving == training.serving_model_path(spark, out_dir)
    equal = promotion.promote_if_no_worse(spark, out_dir, good, SMALL).first()
    assert equal.promoted and equal.p_value == 1.0 and equal.candidate_path == training.serving_model_path(spark, out_dir)
    assert equal.test_rows == equal.both_right + equal.only_serving_right + equal.only_candidate_right + equal.both_wrong
    assert {r.model_path: r.status for r in read_runs(spark, history).collect()} == {
        serving: "FINISHED", worse.candidate_path: "REJECTED", equal.candidate_path: "FINISHED"}
    assert load_model(worse.candidate_path)


def test_retraining_on_moderated_comments_serves_the_feed(spark, sf001, out_dir, monkeypatch):
    """The grown corpus is trained on, and scorers of the original tables take up its model."""
    grown = scoring.moderated_corpus(spark, sf001, out_dir)
    fitted = []
    monkeypatch.setattr(training, "retrain", lambda spark, corpus, *rest, **more: fitted.append((corpus.count(), rest[0])))
    training.retrain_model(spark, sf001, corpus_dir=out_dir)
    assert fitted == [(grown.count(), training.serving_store(spark, sf001)[0])]


def test_intervals_cover_the_true_accuracy(spark):
    """Of 30 test sets with a true recall of 80%, few have an interval that misses it."""
    rng, missed = np.random.default_rng(3), 0
    for _ in range(30):
        label = rng.integers(0, 2, 250)
        predicted = np.where(rng.random(250) < 0.8, label, 1 - label)
        counts = np.ones(250, np.int64)
        drawn = [comparison._resampled_metrics(label, predicted, np.zeros(250, np.int64), np.random.default_rng(i).multinomial(250, counts / 250))[2]
                 for i in range(400)]
        low, high = np.quantile(drawn, [0.025, 0.975])
        missed += not low <= 0.8 <= high
    assert missed <= 5


def test_metric_intervals_hold_the_metrics(spark):
    rng = random.Random(2)
    rows = [(label, score, int(score > 0.5)) for label in (0, 1) for score in (round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * label, 0.2))), 2) for _ in range(300))]
    scored = spark.createDataFrame(rows, "label int, score double, predicted int")
    got = comparison.metric_intervals(scored, "label", "predicted", "score").collect()
    report = comparison.evaluation_report(scored, "label", "predicted", "score", None).first()
    assert [r.metric for r in got] == list(comparison.METRICS)
    for r in got:
        assert r.value == report[r.metric] and 0.02 < r.value - r.lower < 0.06 and 0.02 < r.upper - r.value < 0.06
    assert got == comparison.metric_intervals(scored.repartition(5), "label", "predicted", "score").collect()
    one_label = comparison.metric_intervals(scored.where("label = 1"), "label", "predicted", "score").collect()
    assert one_label[3][1:] == (None, None, None) and one_label[2].lower < one_label[2].value
    assert [r[2:] for r in comparison.metric_intervals(scored.limit(0), "label", "predicted", "score").collect()] == [(None, None)] * 4
