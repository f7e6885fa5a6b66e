"""Linear classifier, calibration, review samples and missed comments, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from textmod.operators import linear, metrics, moderation, vocabulary
from textmod.plans import linear as jobs
from textmod.plans import scoring, training
from textmod.sources.runlog import read_runs

T0 = dt.datetime(2026, 3, 2)
VERDICT = "verdict_id long, comment_id long, scored_at timestamp, model_version string, hate_probability double"
DECISION = "decision_id long, comment_id long, decided_at timestamp, decision string"


def test_linear_training_is_filed_apart_from_the_serving_model(spark, sf001):
    history = training.serving_store(spark, sf001)[0]
    before = read_runs(spark, history).where(F.col("experiment") == training.EXPERIMENT).count()
    scored = jobs.train_linear(spark, sf001).cache()
    runs = read_runs(spark, history)
    assert runs.where(F.col("experiment") == training.EXPERIMENT).count() == before
    run = runs.where(F.col("experiment") == jobs.LINEAR_EXPERIMENT).orderBy(F.desc("finished_at")).first()
    assert run.test_rows == scored.count() == scored.select("comment_id").distinct().count()
    assert metrics.roc_auc(scored, "label", "hate_probability").first().auc >= 0.7


def test_linear_scores_do_not_depend_on_word_order_or_case(spark):
    rows = [(i, "awful bad day" if i % 3 == 0 else "lovely kind page", int(i % 3 == 0), "clash") for i in range(60)]
    train = spark.createDataFrame(rows, "comment_id long, content string, label int, words string")
    model = linear.fit_linear(train, "content", "label")
    texts = [(0, "bad awful x"), (1, "X Bad AWFUL"), (2, "the and of"), (3, "")]
    got = {r.i: r for r in linear.score_linear(model, spark.createDataFrame(texts, "i int, text string"), "text").collect()}
    assert got[0].log_odds == got[1].log_odds > 0 > got[2].log_odds == pytest.approx(model.stages[-1].intercept)


def test_planted_wrong_labels_are_suspect_and_labels_do_not_judge_themselves(spark, out_dir):
    rng = random.Random(2)
    rows, wrong = [], set()
    for i in range(600):
        toxic = i % 5 < 2
        if rng.random() < 0.05:
            wrong.add(i)
        words = rng.choices(["awful", "stupid", "bad"] if toxic else ["lovely", "kind", "good"], k=3) + [f"w{rng.randrange(50)}"]
        rows.append((i, " ".join(words), int(toxic != (i in wrong))))
    tables = {}
    for name, table in {"a": rows, "b": [(i, t, y) for i, t, y in rows]}.items():
        spark.createDataFrame(table, "comment_id long, content string, label int").write.parquet(f"{out_dir}/{name}/labelled_comments.parquet")
        tables[name] = {r.comment_id: r for r in jobs.mislabelled_comments(spark, f"{out_dir}/{name}").collect()}
    suspects = {i for i, r in tables["a"].items() if r.suspect}
    assert len(tables["a"]) == 600 and len(suspects & wrong) >= 0.9 * len(wrong) and len(suspects - wrong) < 20
    fold = {i for i, r in tables["a"].items() if r.fold == 3}
    swapped = [(i, t, 1 - y if i in fold else y) for i, t, y in rows]
    spark.createDataFrame(swapped, "comment_id long, content string, label int").write.parquet(f"{out_dir}/c/labelled_comments.parquet")
    again = {r.comment_id: r for r in jobs.mislabelled_comments(spark, f"{out_dir}/c").collect()}
    assert all(again[i].hate_probability == pytest.approx(tables["a"][i].hate_probability, abs=1e-9) for i in fold)


def test_label_judgements_read_stored_folds(spark, out_dir, monkeypatch):
    monkeypatch.setattr(linear, "PASSES", 1)
    rows = [(i, f"{'awful' if i % 2 else 'kind'} w{i}", i % 2) for i in range(100)]
    spark.createDataFrame(rows, "comment_id long, content string, label int").write.parquet(f"{out_dir}/labelled_comments.parquet")
    judged = jobs.mislabelled_comments(spark, out_dir)
    # Comments are told apart and dealt to folds once, not again for each of them.
    assert "Exchange" not in judged._jdf.queryExecution().executedPlan().toString()
    assert judged.count() == 100


def test_calibration_never_falls_and_keeps_the_mean(spark):
    rng = random.Random(3)
    verdicts, decisions = [], []
    for i in range(400):
        score = round(rng.random(), 2)
        verdicts.append((i, i, T0, "v1" if i % 2 else "v2", score))
        if i % 3:
            decisions.append((i, i, T0, "toxic" if rng.random() < score**2 else "normal"))
    verdicts += [(900, 1, T0, "V1", 0.4), (901, 1, T0, "v1", None)]
    decisions += [(1000, 1, T0 + dt.timedelta(days=1), "unclear")]
    got = moderation.calibrated_scores(spark.createDataFrame(verdicts, VERDICT), spark.createDataFrame(decisions, DECISION)).collect()
    assert len(got) == 401
    ruled = {c: d == "toxic" for _, c, _, d in decisions[:-1]}
    for version in ("v1", "v2"):
        own = sorted((r.hate_probability, r.calibrated_probability) for r in got if r.model_version == version)
        assert [c for _, c in own] == sorted(c for _, c in own)
        judged = [(r.calibrated_probability, ruled[r.comment_id]) for r in got if r.model_version == version and r.comment_id in ruled]
        assert sum(c for c, _ in judged) == pytest.approx(sum(t for _, t in judged))
        # Least squares: no shift of a level towards its neighbours fits better.
        assert sum((c - t) ** 2 for c, t in judged) <= min(sum((min(1, c * k) - t) ** 2 for c, t in judged) for k in (0.95, 1.05)) + 1e-9
    assert [r.calibrated_probability for r in got if r.model_version == "V1"] == [float(ruled[1])] if 1 in ruled else [None]


def test_review_samples_estimate_the_feed_without_bias(spark):
    rng = random.Random(5)
    rows = [(i, f"text {i}", round(rng.random() ** 3, 3)) for i in range(1500)]
    comments = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None)], "comment_id long, content string").cache()
    verdicts = spark.createDataFrame([(i, i, T0, "v", p) for i, _, p in rows] + [(7000, 5000, T0, "v", 0.9), (7001, 6000, T0, "v", 0.9)], VERDICT).cache()
    marked = {i for i, _, p in rows if i % 4 == 0}
    estimates = []
    for seed in range(25):
        sample = moderation.review_sample(comments, verdicts, 150, seed).collect()
        assert len(sample) == 150
        estimates.append(sum(r.stands_for for r in sample if r.comment_id in marked))
    assert sum(estimates) / 25 == pytest.approx(len(marked), rel=0.12)
    assert {r.stands_for for r in moderation.review_sample(comments, verdicts, 2000).collect()} == {1.0}


def test_equal_collections_have_not_drifted_and_new_slang_ranks_first(spark):
    old = spark.createDataFrame([("river water level",)] * 20, "content string")
    assert vocabulary.vocabulary_drift(vocabulary.token_counts(old, old, "content")).agg(F.sum("divergence")).first()[0] == pytest.approx(0)
    new = old.unionAll(spark.createDataFrame([("Zorp zorp river",)] * 10, "content string"))
    drift = vocabulary.vocabulary_drift(vocabulary.token_counts(old, new, "content"))
    assert drift.orderBy(F.desc("divergence")).first().token == "zorp"
    assert vocabulary.vocabulary_drift(vocabulary.token_counts(old, old.limit(0), "content")).where("feed_count > 0").count() == 0


def test_missed_comments_are_scored_once(spark, sf001, out_dir):
    comments = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "")], "comment_id long, content string")
    verdicts = spark.createDataFrame([(1, 1, T0, "v", None), (1, 1, T0, "v", None), (2, 2, T0, "v", None), (3, 2, T0, "v", 0.1), (4, 9, T0, "v", None)], VERDICT)
    got = {(r.comment_id, r.failed_attempts) for r in moderation.missed_comments(comments, verdicts).collect()}
    assert got == {(1, 1), (4, 0)}
    first = scoring.score_missed_comments(spark, sf001, f"{out_dir}/missed").collect()
    again = scoring.score_missed_comments(spark, sf001, f"{out_dir}/missed")
    assert sorted(first) == sorted(again.collect()) and first
    assert again.join(scoring.score_comment_feed(spark, sf001), ["comment_id", "hate_probability", "label"]).count() == len(first)


def test_label_checks_hash_the_words_of_each_comment_once(spark, out_dir, monkeypatch):
    rows = [(i, f"{'awful' if i % 2 else 'lovely'} w{i}", i % 2) for i in range(60)]
    spark.createDataFrame(rows, "comment_id long, content string, label int").write.parquet(f"{out_dir}/labelled_comments.parquet")
    fits = []
    monkeypatch.setattr(jobs, "fit_linear", lambda *a, **k: fits.append(linear.fit_linear(*a, **k)) or fits[-1])
    plan = jobs.mislabelled_comments(spark, out_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len(fits) == jobs.FOLDS and all(len(model.stages) == 2 for model in fits)
    assert "content" not in plan
