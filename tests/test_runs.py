import datetime as dt

from pyspark.sql import functions as F

from textmod.operators import runs
from textmod.plans import training
from textmod.sources.runlog import append_runs, read_runs

UTC = dt.timezone.utc


def _t(h):
    return dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(hours=h)


def _runs(spark):
    rows = [
        (1, "exp", _t(0), _t(1), "FINISHED", 0.8, 0.7, "m1"),
        (2, "exp", _t(6), _t(9), "FINISHED", 0.9, 0.6, "m2"),
        (3, "exp", _t(6), _t(9), "FINISHED", 0.9, 0.7, "m3"),
        (4, "exp", _t(18), None, "RUNNING", None, None, None),
        (5, "exp", _t(24), _t(30), "FAILED", None, None, None),
        (6, "Exp ", _t(0), _t(2), "FINISHED", 0.5, 0.5, "m6"),
    ]
    return spark.createDataFrame(
        rows, "run_id bigint, experiment string, interval_start timestamp, finished_at timestamp, status string, "
              "auc double, f1_score double, model_path string"
    ).withColumn("precision", F.lit(None).cast("double")).withColumn("recall", F.lit(None).cast("double"))


def test_latest_and_best_runs(spark):
    df = _runs(spark)
    latest = {r.experiment: r.run_id for r in runs.latest_model_run(df).collect()}
    assert latest == {"exp": 3, "Exp ": 6}
    best = {r.experiment: r.run_id for r in runs.best_model_run(df).collect()}
    assert best == {"exp": 3, "Exp ": 6}


def test_interval_status_fills_missing_slots(spark):
    got = {(r.experiment, r.interval_start.hour if r.interval_start.day == 2 else 24 + r.interval_start.hour): (r.runs, r.state)
           for r in runs.retrain_interval_status(_runs(spark)).collect()}
    assert got[("exp", 0)] == (1, "done")
    assert got[("exp", 6)] == (2, "done")
    assert got[("exp", 12)] == (0, "missing")
    assert got[("exp", 18)] == (1, "running")
    assert got[("exp", 24)] == (1, "failed")
    assert got[("Exp ", 0)] == (1, "done")


def test_append_runs_is_idempotent(spark, out_dir):
    path = f"{out_dir}/runs"
    df = _runs(spark)
    assert append_runs(spark, path, df) == 6
    assert append_runs(spark, path, df) == 0
    stored = read_runs(spark, path)
    assert stored.count() == 6
    assert {r.experiment for r in stored.collect()} == {"exp", "Exp "}


def test_slot_of():
    assert training.slot_of(dt.datetime(2026, 3, 2, 13, 59, tzinfo=UTC)) == dt.datetime(2026, 3, 2, 12, tzinfo=UTC)


def test_retrain_runs_once_per_slot(spark, out_dir):
    # Made-up labelled comments.
    rows = [(i, ("awful stupid" if i % 3 == 0 else "lovely kind") + f" w{i % 7}", int(i % 3 == 0)) for i in range(200)]
    corpus = spark.createDataFrame(rows, "comment_id bigint, content string, label int")
    params = training.clf.ForestParams(num_trees=5, max_depth=3)
    as_of = dt.datetime(2026, 4, 1, 7, 30, tzinfo=UTC)
    first = training.retrain(spark, corpus, f"{out_dir}/runs", f"{out_dir}/models", as_of, "exp", params).collect()
    assert len(first) == 1 and first[0].interval_start.replace(tzinfo=None) == dt.datetime(2026, 4, 1, 6)
    assert first[0].train_rows + first[0].test_rows == 200
    second = training.retrain(spark, corpus, f"{out_dir}/runs", f"{out_dir}/models", as_of, "exp", params).collect()
    assert second == []
    history = read_runs(spark, f"{out_dir}/runs").collect()
    assert len(history) == 1 and history[0].model_path == first[0].model_path


def test_retrain_on_a_balanced_cut(spark, out_dir):
    # Made-up labelled comments, one class three times the other.
    rows = [(i, ("awful stupid" if i % 4 == 0 else "lovely kind") + f" w{i % 7}", int(i % 4 == 0)) for i in range(400)]
    corpus = spark.createDataFrame(rows, "comment_id bigint, content string, label int")
    params = training.clf.ForestParams(num_trees=5, max_depth=3)
    as_of = dt.datetime(2026, 4, 2, 1, 0, tzinfo=UTC)
    out = training.retrain(spark, corpus, f"{out_dir}/runs", f"{out_dir}/models", as_of, "exp", params,
                           train_cut=(0, 30)).first()
    assert out.train_rows == 60
    assert out.test_rows == corpus.where(F.col("comment_id") >= 0).transform(
        lambda d: training.split_parts(d, "comment_id")[1]).count()
