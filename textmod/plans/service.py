"""Jobs over the scoring service's requests, access log and training-run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmod.operators import runs, traffic
from textmod.session import fresh_path
from textmod.sources import requests as req
from textmod.sources.tables import REQUEST_LOG, SCORE_REQUESTS, TRAINING_RUNS, distinct_by_key, read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, tables_dir, SCORE_REQUESTS), "request_id")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, tables_dir, REQUEST_LOG), "log_id")


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request marked valid with its text, or invalid with a reason."""
    parsed = req.parse_requests(_requests(spark, tables_dir), keep=["request_id", "received_at"])
    return parsed.select("request_id", "received_at", "valid", "text", "reason")


def rejected_requests(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine invalid requests, with their reason, in a table of their own (new per run)."""
    parsed = req.parse_requests(_requests(spark, tables_dir), keep=["request_id", "received_at", "client", "body"])
    rejected = req.rejected_requests(parsed).select("request_id", "received_at", "client", "body", "reason")
    path = out_path or fresh_path(spark, "rejected_requests", _source(tables_dir))
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _source(tables_dir: str) -> str:
    from textmod.plans.training import source_id

    return source_id(tables_dir)


def traffic_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute call counts and latency histogram of the access log (batch)."""
    return traffic.traffic_metrics(_log(spark, tables_dir))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly latency percentiles of successful scoring calls."""
    return traffic.approx_latency_percentiles(_log(spark, tables_dir))


def request_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request matched against its access-log lines."""
    parsed = req.parse_requests(_requests(spark, tables_dir), keep=["request_id"])
    return traffic.request_log_reconciliation(parsed, _log(spark, tables_dir))


def rejections_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and rejections per client and day."""
    parsed = req.parse_requests(_requests(spark, tables_dir), keep=["request_id", "client", "received_at"])
    return traffic.rejections_by_client(parsed)


def model_version_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring calls, errors and mean latency per model version and day."""
    return traffic.model_version_traffic(_log(spark, tables_dir))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAINING_RUNS)


def latest_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model a scorer should load, per experiment."""
    return runs.latest_model_run(_runs(spark, tables_dir))


def best_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best finished run by hold-out AUC, per experiment."""
    return runs.best_model_run(_runs(spark, tables_dir))


def retrain_interval_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every 6-hour retraining slot, per experiment."""
    return runs.retrain_interval_status(_runs(spark, tables_dir))


def retrain_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each hold-out metric between consecutive finished runs, per experiment."""
    return runs.retrain_gain(_runs(spark, tables_dir))


def pod_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, server errors and timeouts per serving replica and hour."""
    return traffic.pod_error_rate(_log(spark, tables_dir))
