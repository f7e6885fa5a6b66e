import datetime as dt
import os

from pyspark.sql import functions as F

from textmod.operators.moderation import flag_precision, verdict_changes
from textmod.plans import streams
from textmod.sources.requests import parse_requests
from textmod.sources.runlog import append_runs, read_runs


def test_flag_precision_uses_the_latest_ruling(spark):
    at = dt.datetime(2026, 3, 2, 12)
    verdicts = spark.createDataFrame(
        [(1, 10, at, "v1", 0.9), (1, 10, at, "v1", 0.9), (2, 11, at, "v1", 0.6), (3, 12, at, "v1", 0.7), (4, 13, at, "v1", 0.5),
         (5, 14, at, "v2", 0.8), (6, 15, at, "v2", None)],
        "verdict_id long, comment_id long, scored_at timestamp, model_version string, hate_probability double")
    decisions = spark.createDataFrame(
        [(1, 10, at, "toxic"), (2, 10, at, "normal"), (3, 11, at, "toxic"), (4, 11, at + dt.timedelta(1), "unclear")],
        "decision_id long, comment_id long, decided_at timestamp, decision string")
    got = {r.model_version: (r.flagged, r.reviewed, r.confirmed, r.precision) for r in flag_precision(verdicts, decisions).collect()}
    assert got == {"v1": (3, 2, 1, 0.5), "v2": (1, 0, 0, None)}


def test_verdict_changes_compare_with_the_latest_scored_verdict(spark):
    at = dt.datetime(2026, 3, 2, 12)
    verdicts = spark.createDataFrame(
        [(1, 10, at, "v1", 0.9), (2, 10, at, "v2", 0.5), (3, 10, at + dt.timedelta(1), "v3", None), (4, 11, at, "v1", 0.9),
         (4, 11, at, "v1", 0.9), (5, 12, at, "v1", 0.2), (6, 13, at, "v1", None)],
        "verdict_id long, comment_id long, scored_at timestamp, model_version string, hate_probability double")
    scored = spark.createDataFrame([(10, 0.7), (11, 0.5004), (12, 0.5004), (13, 0.9), (14, 0.9)],
                                   "comment_id long, hate_probability double")
    assert {tuple(r) for r in verdict_changes(scored, verdicts).collect()} == {
        (10, "v2", 0.5, 0.7, "Normal comment", "Toxic comment"), (11, "v1", 0.9, 0.5, "Toxic comment", "Normal comment")}


def test_bodies_that_close_the_wrapping_array_are_rejected(spark):
    bad = ['{"text": "x"}]', '{"text": "x"}] junk', '{"text": "x"}],[1', '{"text":"x"}}', '{"text":"x"},"end"]', '{"text":"x"},1']
    rows = spark.createDataFrame([(b,) for b in [*bad, ' {"text": "fine"} ']], "body string")
    got = {r.body: (r.valid, r.reason) for r in parse_requests(rows).collect()}
    assert all(got[b] == (False, "not_json") for b in bad)
    assert got[' {"text": "fine"} '] == (True, None)


def test_an_empty_experiment_name_is_kept(spark, out_dir):
    path = os.path.join(out_dir, "runs")
    append_runs(spark, path, spark.createDataFrame([(1, ""), (2, "a/b=c")], "run_id long, experiment string"))
    assert {(r.run_id, r.experiment) for r in read_runs(spark, path).collect()} == {(1, ""), (2, "a/b=c")}


def test_a_backlog_of_many_files_in_mixed_time_order_loses_no_calls(spark, sf001, out_dir):
    """More than 512 files, newest events first, as a compacted table may list them."""
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    log.repartitionByRange(600, F.desc("ts")).write.parquet(f"{out_dir}/request_log.parquet")
    got = streams.traffic_metrics(spark, out_dir, f"{out_dir}/state").agg(F.sum("requests")).first()[0]
    assert got == log.select("log_id").distinct().count()
