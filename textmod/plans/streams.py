"""Streaming jobs bound to a tables folder.

Each job streams a stored table, keeps its checkpoint and sink under
``state_dir`` or else the library's shared folder (one set per tables folder,
so rerunning a job resumes it), and returns what a reader of its output sees.

A run reads all new files as one micro-batch.  Files arrive in an order that
need not follow event time, so splitting a backlog would move the watermark
past rows that later files still hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import feed as feed_ops
from textmod.operators import model as clf
from textmod.operators import traffic
from textmod.plans.training import serving_model, source_id
from textmod.session import workspace_path
from textmod.sources.tables import (
    COMMENT_FEED,
    REQUEST_LOG,
    SCORE_REQUESTS,
    distinct_by_key,
    feed_comments,
    read_table,
    stream_table,
)
from textmod.streaming import escalation, jobs, outcomes


def _base(spark: SparkSession, tables_dir: str, name: str, state_dir: str | None) -> str:
    if state_dir:
        return f"{state_dir.rstrip('/')}/{name}"
    return workspace_path(spark, "streams", name, source_id(tables_dir))


def score_request_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream scoring requests: quarantine invalid bodies, score valid ones; returns the responses table."""
    base = _base(spark, tables_dir, "score_requests", state_dir)
    model = serving_model(spark, tables_dir)
    jobs.score_request_stream(
        stream_table(spark, tables_dir, SCORE_REQUESTS), model,
        f"{base}/responses", f"{base}/rejected", f"{base}/checkpoint",
    )
    return jobs.read_sink(spark, f"{base}/responses", jobs.RESPONSE_SCHEMA).select(*jobs.RESPONSE_COLUMNS)


def score_feed_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the comment feed and append one verdict per new comment; returns the verdict table."""
    base = _base(spark, tables_dir, "feed_verdicts", state_dir)
    model = serving_model(spark, tables_dir)
    jobs.score_feed_stream(stream_table(spark, tables_dir, COMMENT_FEED), model, f"{base}/sink", f"{base}/checkpoint")
    return jobs.read_sink(spark, f"{base}/sink", jobs.FEED_SCHEMA).select(*jobs.FEED_COLUMNS)


def traffic_metrics(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the access log into per-minute windows; returns closed windows plus those still open."""
    base = _base(spark, tables_dir, "traffic_metrics", state_dir)
    jobs.traffic_metrics_stream(stream_table(spark, tables_dir, REQUEST_LOG), f"{base}/sink", f"{base}/checkpoint")
    return jobs.closed_and_open(spark, f"{base}/sink", f"{base}/checkpoint", read_table(spark, tables_dir, REQUEST_LOG), "ts",
                                lambda rows: traffic.traffic_metrics(distinct_by_key(rows, "log_id")), "window_end")


def author_flags_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into per-author hourly comment and flag counts; returns closed and open hours."""
    base = _base(spark, tables_dir, "author_flags", state_dir)
    model = serving_model(spark, tables_dir)
    jobs.author_flags_stream(stream_table(spark, tables_dir, COMMENT_FEED), model, f"{base}/sink", f"{base}/checkpoint")

    def hourly(rows: DataFrame) -> DataFrame:
        scored = clf.score(model, feed_comments(rows), "content", keep=["comment_id", "author_id", "posted_at"])
        return feed_ops.author_hourly_flags(scored).withColumn(
            "hour_end", F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
        ).select("author_id", "hour_start", "hour_end", "comments", "flagged")

    rows = read_table(spark, tables_dir, COMMENT_FEED)
    out = jobs.closed_and_open(spark, f"{base}/sink", f"{base}/checkpoint", rows, "posted_at", hourly, "hour_end")
    return out.select("author_id", "hour_start", "comments", "flagged")


def author_escalation_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Block authors while they keep posting hateful comments; returns every block so far."""
    base = _base(spark, tables_dir, "author_escalation", state_dir)
    escalation.flagged_comments_stream(stream_table(spark, tables_dir, COMMENT_FEED), stream_table(spark, tables_dir, "feed_verdicts"),
                                       f"{base}/flagged", f"{base}/flagged_checkpoint")
    flagged = spark.readStream.schema(escalation.FLAGGED_SCHEMA).parquet(f"{base}/flagged")
    escalation.author_blocks_stream(flagged, f"{base}/blocks", f"{base}/blocks_checkpoint")
    return escalation.author_blocks(spark, f"{base}/blocks")


def request_outcome_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream requests and access log; returns per client and hour how many requests were answered, and how."""
    base = _base(spark, tables_dir, "request_outcomes", state_dir)
    outcomes.request_outcomes_stream(stream_table(spark, tables_dir, SCORE_REQUESTS), stream_table(spark, tables_dir, REQUEST_LOG),
                                     f"{base}/sink", f"{base}/checkpoint")
    return outcomes.outcomes_by_client(outcomes.with_waiting(read_table(spark, tables_dir, SCORE_REQUESTS), f"{base}/sink", f"{base}/checkpoint"))
