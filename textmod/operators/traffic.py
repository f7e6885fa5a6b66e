"""Scoring-service traffic: access-log metrics, latency, rejections and reconciliation.

The access log holds scoring calls and probe calls; rows arrive out of order
and some are repeated exactly (deduplicated by log_id upstream).  Windowed
counts use ts as event time and whole UTC minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions.timeparts import utc_date, utc_hour

PREDICT_PATH = "/api/v1/predict"
LATENCY_BOUNDS_MS = (100, 500, 1000, 5000)


def traffic_aggregates(latency: str = "latency_ms"):
    lat = F.col(latency)
    aggs = [
        F.count(F.lit(1)).alias("requests"),
        F.count(lat).alias("latency_count"),
        F.coalesce(F.sum(lat), F.lit(0.0)).alias("latency_sum_ms"),
    ]
    aggs += [F.count_if(lat <= F.lit(float(b))).alias(f"latency_le_{b}ms") for b in LATENCY_BOUNDS_MS]
    return aggs


def traffic_metrics(log: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per event-time window, method, path and status: calls and a latency histogram."""
    grouped = log.groupBy(F.window("ts", window).alias("w"), "method", "path", "status").agg(*traffic_aggregates())
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "method", "path", "status", "requests", "latency_count", "latency_sum_ms",
        *[f"latency_le_{b}ms" for b in LATENCY_BOUNDS_MS],
    )


def approx_latency_percentiles(log: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Hourly exact call count and approximate latency percentiles of successful scoring calls."""
    ok = log.where((F.col("path") == PREDICT_PATH) & (F.col("status") == 200) & F.col("latency_ms").isNotNull())
    agg = ok.groupBy(utc_hour("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("latency_ms", [float(q) for q in quantiles], accuracy).alias("_p"),
    )
    names = [f"p{int(round(q * 100))}_ms" for q in quantiles]
    return agg.select("hour_start", "calls", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def rejections_by_client(parsed: DataFrame) -> DataFrame:
    """Per client and UTC day of arrival: requests, rejected (invalid) requests and their share."""
    return (
        parsed.groupBy("client", utc_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("rejected"))
        .withColumn("rejected_share", F.col("rejected") / F.col("requests"))
    )


def model_version_traffic(log: DataFrame) -> DataFrame:
    """Per model version and UTC day: scoring calls, server errors (5xx) and mean latency."""
    calls = log.where((F.col("path") == PREDICT_PATH) & F.col("model_version").isNotNull())
    return calls.groupBy("model_version", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") >= 500).alias("errors"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def request_log_reconciliation(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """Match each request with its access-log lines; flag unlogged requests and unexpected statuses.

    The log is first reduced to one row per request_id (line count and the
    status of the latest line, ties to the larger log_id), then joined to the
    requests; both sides are keyed by request_id.
    """
    per_request = (
        log.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("log_lines"),
            F.max_by("status", F.struct("ts", "log_id")).alias("logged_status"),
        )
    )
    joined = parsed.select("request_id", "valid").join(per_request, "request_id", "left")
    lines = F.coalesce(F.col("log_lines"), F.lit(0)).cast("bigint")
    st = F.col("logged_status")
    mismatch = (
        (lines == 0)
        | (F.col("valid") & F.coalesce(st == 422, F.lit(False)))
        | (~F.col("valid") & F.coalesce(st == 200, F.lit(False)))
    )
    return joined.select("request_id", "valid", lines.alias("log_lines"), st.alias("logged_status"),
                         mismatch.alias("mismatch"))


def pod_error_rate(log: DataFrame) -> DataFrame:
    """Per serving replica and UTC hour: calls, server errors (5xx), timeouts (504) and the error share."""
    status = F.col("status")
    return (
        log.groupBy("pod", utc_hour("ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(status >= 500).alias("server_errors"),
            F.count_if(status == 504).alias("timeouts"),
        )
        .withColumn("error_share", F.col("server_errors") / F.col("calls"))
    )
