"""Laws of the model-backed jobs over the stored tables (sf0.01)."""

import json

import pytest
from pyspark.sql import functions as F

from textmod.operators import metrics
from textmod.operators.model import ForestParams
from textmod.plans import scoring, streams, training
from textmod.sources.csv import write_csv
from textmod.sources.runlog import read_runs


@pytest.fixture(scope="module")
def forest_rows(spark, sf001):
    return training.train_forest(spark, sf001).cache()


def test_train_forest_votes_and_auc(forest_rows):
    rows = forest_rows.collect()
    assert rows and len({r.comment_id for r in rows}) == len(rows)
    for r in rows:
        assert r.votes_0 + r.votes_1 == pytest.approx(100.0, abs=1e-6)
        assert r.hate_probability == pytest.approx(r.votes_1 / 100.0, abs=1e-9)
        assert r.predicted_label == (1 if r.votes_1 > r.votes_0 else 0)
    auc = metrics.roc_auc(forest_rows, "label", "hate_probability").first().auc
    assert auc >= 0.75


def test_feed_verdicts_are_whole_and_consistent(spark, sf001, data_root):
    for tables in (sf001, f"{data_root}/odd"):
        out = scoring.score_comment_feed(spark, tables, None)
        feed = spark.read.parquet(f"{tables}/comment_feed.parquet")
        expected = feed.where("content IS NOT NULL").select("comment_id").distinct().count()
        assert out.count() == out.select("comment_id").distinct().count() == expected
        bad = out.where(F.abs(F.col("normal_probability") + F.col("hate_probability") - 1) > 0.001 + 1e-9).count()
        assert bad == 0
        joined = out.join(feed.select("comment_id", "content").dropDuplicates(["comment_id"]), "comment_id")
        per_text = joined.groupBy("content").agg(F.countDistinct("hate_probability").alias("n"))
        assert per_text.where("n > 1").count() == 0
        flagged = out.where(F.col("label") == "Toxic comment")
        assert flagged.where(F.col("hate_probability") < 0.501).count() == 0


def test_feed_reports_agree_with_the_verdicts(spark, sf001):
    from textmod.plans import streams

    verdicts = scoring.score_comment_feed(spark, sf001)
    total = verdicts.count()
    flagged = verdicts.where(F.col("label") == "Toxic comment").count()
    authors = scoring.author_toxicity(spark, sf001)
    a = authors.agg(F.sum("comments").alias("c"), F.sum("flagged").alias("f")).first()
    assert (a.c, a.f) == (total, flagged)
    assert authors.where(F.abs(F.col("flagged_share") - F.col("flagged") / F.col("comments")) > 1e-12).count() == 0
    blocked = scoring.authors_to_block(spark, sf001, 2, 0.3)
    expected = authors.where((F.col("flagged") >= 2) & (F.col("flagged_share") >= 0.3))
    assert sorted(blocked.collect()) == sorted(expected.collect())
    hourly = scoring.hourly_flag_rate(spark, sf001).agg(F.sum("comments").alias("c"), F.sum("flagged").alias("f")).first()
    assert (hourly.c, hourly.f) == (total, flagged)
    per_author_hour = streams.author_flags_stream(spark, sf001)
    assert per_author_hour.count() == per_author_hour.select("author_id", "hour_start").distinct().count()
    s = per_author_hour.agg(F.sum("comments").alias("c"), F.sum("flagged").alias("f")).first()
    assert (s.c, s.f) == (total, flagged)
    stream_verdicts = streams.score_feed_stream(spark, sf001)
    cols = ["comment_id", "author_id", "posted_at", "normal_probability", "hate_probability", "label"]
    assert sorted(stream_verdicts.select(*cols).collect()) == sorted(verdicts.select(*cols).collect())


def test_latency_percentiles_are_within_rank_tolerance(spark, sf001):
    from textmod.plans import service

    log = spark.read.parquet(f"{sf001}/request_log.parquet").dropDuplicates(["log_id"])
    ok = log.where("path = '/api/v1/predict' AND status = 200 AND latency_ms IS NOT NULL")
    by_hour = {}
    for r in ok.select(F.date_trunc("hour", "ts").alias("h"), "latency_ms").collect():
        by_hour.setdefault(r.h, []).append(r.latency_ms)
    got = service.approx_latency_percentiles(spark, sf001).collect()
    assert {r.hour_start for r in got} == set(by_hour)
    for r in got:
        values = sorted(by_hour[r.hour_start])
        n = len(values)
        assert r.calls == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_feed_score_drift_agrees_with_the_verdicts(spark, sf001):
    from textmod.functions.timeparts import utc_date

    drift = {r.day: r for r in scoring.feed_score_drift(spark, sf001).collect()}
    verdicts = scoring.score_comment_feed(spark, sf001)
    per_day = verdicts.groupBy(utc_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == "Toxic comment").cast("double")).alias("share")
    ).collect()
    assert {r.day for r in per_day} == set(drift)
    for r in per_day:
        d = drift[r.day]
        assert d.comments == r.n
        assert d.flagged_share == pytest.approx(r.share, abs=1e-12)
        assert 0.0 <= d.p50_hate_probability <= d.p90_hate_probability <= 1.0
        assert 0.0 <= d.mean_hate_probability <= 1.0


def test_feed_is_scored_once_per_model_and_snapshot(spark, data_root, out_dir):
    from textmod.plans.scoring import scored_feed

    # A private copy of the small tables, so that a changed feed can be tried.
    src = f"{data_root}/sf0.001"
    spark.read.parquet(f"{src}/labelled_comments.parquet").write.parquet(f"{out_dir}/labelled_comments.parquet")
    feed = spark.read.parquet(f"{src}/comment_feed.parquet")
    feed.write.parquet(f"{out_dir}/comment_feed.parquet")
    first = scored_feed(spark, out_dir)
    again = scored_feed(spark, out_dir)
    assert first.inputFiles() and first.inputFiles() == again.inputFiles()
    extra = feed.where("content IS NOT NULL").dropDuplicates(["comment_id"]).limit(5)
    extra.withColumn("comment_id", F.col("comment_id") + 10**9).write.mode("append").parquet(
        f"{out_dir}/comment_feed.parquet"
    )
    changed = scored_feed(spark, out_dir)
    assert set(changed.inputFiles()).isdisjoint(first.inputFiles())
    assert changed.count() == first.count() + 5


def test_scorers_use_the_retrained_model_and_only_the_current_feed(spark, data_root, out_dir):
    tables = f"{out_dir}/tables"
    for name in ("labelled_comments", "training_runs", "comment_feed"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    feed = spark.read.parquet(f"{tables}/comment_feed.parquet")
    before = training.serving_model_path(spark, tables)
    everything = scoring.score_comment_feed(spark, tables).count()
    run = training.retrain_model(spark, tables).first()
    assert training.serving_model_path(spark, tables) == run["model_path"] != before
    report = training.evaluate_saved_model(spark, tables).first()
    assert report["model_path"] == run["model_path"] and report["rows"] == report["tp"] + report["fp"] + report["fn"] + report["tn"]
    smaller = feed.where("posted_at < '2026-03-10'").toPandas()
    spark.createDataFrame(smaller, feed.schema).write.mode("overwrite").parquet(f"{tables}/comment_feed.parquet")
    left = scoring.score_comment_feed(spark, tables)
    want = {r.comment_id for r in spark.read.parquet(f"{tables}/comment_feed.parquet").where("content IS NOT NULL").collect()}
    assert {r.comment_id for r in left.collect()} == want and len(want) < everything


def test_training_from_a_keyless_csv(spark, data_root, out_dir):
    labelled = spark.read.parquet(f"{data_root}/sf0.001/labelled_comments.parquet")
    write_csv(labelled.select(F.col("content").alias("Content"), F.col("label").alias("Label")), f"{out_dir}/csv")
    small = ForestParams(num_trees=5, max_depth=4)
    first, again = (training.train_from_csv(spark, f"{out_dir}/csv", f"{out_dir}/store", small).first() for _ in range(2))
    assert first.rows == labelled.where("content IS NOT NULL AND label IS NOT NULL").count() == first.train_rows + first.test_rows
    assert first.test_rows == first.tp + first.fp + first.fn + first.tn
    assert first[:-1] == again[:-1] and first.model_path != again.model_path
    logged = read_runs(spark, f"{out_dir}/store/runs").collect()
    assert {(r.model_path, r.auc, r.num_trees) for r in logged} == {(r.model_path, r.auc, 5) for r in (first, again)}


def test_copies_in_a_keyless_csv_are_spread_over_the_fit(spark, out_dir, monkeypatch):
    rows = spark.range(6_000).selectExpr("concat('text ', id % 6) AS Content", "CAST(id % 2 AS int) AS Label")
    write_csv(rows, f"{out_dir}/csv")
    sizes, fit = [], training.clf.fit_classifier

    def fit_and_count(train, key, *args):
        sizes.extend(r["count"] for r in train.repartition(16, key).groupBy(F.spark_partition_id()).count().collect())
        return fit(train, key, *args)

    monkeypatch.setattr(training.clf, "fit_classifier", fit_and_count)
    result = training.train_from_csv(spark, f"{out_dir}/csv", f"{out_dir}/store", ForestParams(num_trees=2, max_depth=2)).first()
    assert result.rows == 6_000 and sum(sizes) == result.train_rows > 0
    assert len(sizes) == 16 and max(sizes) < 1.5 * result.train_rows / 16


def test_tuning_marks_one_setting_and_leaves_the_serving_history_alone(spark, data_root):
    tables = f"{data_root}/sf0.001"
    serving = training.serving_model_path(spark, tables)
    grid = tuple(ForestParams(num_trees=5, max_depth=d) for d in (2, 5))
    rows = training.tune_forest(spark, tables, grid).collect()
    assert [(r.num_trees, r.max_depth) for r in rows] == [(5, 2), (5, 5)]
    chosen, = (r for r in rows if r.chosen)
    assert chosen.auc == max(r.auc for r in rows)
    assert training.serving_model_path(spark, tables) == serving


def test_batch_scores_cover_the_corpus(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = training.score_batch(spark, tables).collect()
    corpus = spark.read.parquet(f"{tables}/labelled_comments.parquet").where("content IS NOT NULL AND label IS NOT NULL")
    assert {r.comment_id: r.comment for r in rows} == {r.comment_id: r.content for r in corpus.collect()}
    assert len(rows) == corpus.select("comment_id").distinct().count()
    for r in rows:
        assert sum(r.probability) == pytest.approx(1) and r.predicted_label == int(r.probability[1] > r.probability[0])


def test_a_saved_model_scores_as_before(spark, data_root):
    rows = training.model_save(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(r.hate_before == r.hate_after for r in rows)


def test_the_sample_comment_is_scored_by_the_reloaded_model(spark, data_root):
    row, = training.score_sample_comment(spark, f"{data_root}/sf0.001", "good morning").collect()
    assert row.comment == "good morning" and sum(row.probability) == pytest.approx(1)


def test_serving_model_reports(spark, data_root):
    tables = f"{data_root}/sf0.001"
    loaded, = training.model_load(spark, tables).collect()
    assert loaded.model_path == training.serving_model_path(spark, tables) and set(loaded.labels) == {"0", "1"}
    ranked = training.feature_importances(spark, tables).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len({r.bucket for r in ranked}) == len(ranked)
    values = [r.importance for r in ranked]
    assert values == sorted(values, reverse=True) and values[-1] > 0 and sum(values) == pytest.approx(1)


def test_request_stream_and_batch_score_the_same_requests(spark, data_root, out_dir):
    tables = f"{data_root}/sf0.001"
    batch = {r.request_id: json.loads(r.response) for r in scoring.score_requests_batch(spark, tables).collect()}
    for _ in range(2):  # a restart adds nothing
        rows = streams.score_request_stream(spark, tables, out_dir).collect()
        assert len(rows) == len(batch) > 0
    for r in rows:
        assert {r.normal_probability, r.hate_probability, r.label} <= _leaves(batch[r.request_id])


def _leaves(value) -> set:
    if isinstance(value, dict | list):
        return set().union(*map(_leaves, value.values() if isinstance(value, dict) else value))
    return {value}
