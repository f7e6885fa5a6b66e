"""Streaming moderation and monitoring.

Every job reads a file stream, keeps a checkpoint, and writes to a sink whose
commits are tied to the checkpoint, so a restart neither loses nor repeats
rows:

* ``score_request_stream``: validate request bodies, quarantine invalid ones
  and score the valid ones with a model loaded once.  Each micro-batch is
  written to its own ``batch_id`` partition of both tables and replaced if the
  batch is replayed.
* ``score_feed_stream``: drop redelivered comment_ids within a 3-day
  watermark on ingestion time, score each new comment once, append verdicts.
* ``traffic_metrics_stream``: per-minute call windows with a 1-day event-time
  watermark; a window is written once it closes.
* ``author_flags_stream``: per author and posting hour, comments and flagged
  comments, with a 3-day watermark on posting time.

Windowed streams write only closed windows.  ``closed_and_open`` combines what
the stream wrote with the windows still open at its watermark (computed in
batch over the rows at or after it), which is the result a reader sees now.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import model as clf
from textmod.operators import traffic
from textmod.session import path_exists
from textmod.sources import requests as req

RESPONSE_COLUMNS = ["request_id", "received_at", "text", "normal_probability", "hate_probability", "label"]
RESPONSE_SCHEMA = ("request_id bigint, received_at timestamp, text string, normal_probability double, "
                   "hate_probability double, label string")
REJECT_COLUMNS = ["request_id", "received_at", "client", "body", "reason"]
REJECT_SCHEMA = "request_id bigint, received_at timestamp, client string, body string, reason string"
FEED_COLUMNS = ["comment_id", "author_id", "posted_at", "ingested_at", "normal_probability", "hate_probability", "label"]
FEED_SCHEMA = ("comment_id bigint, author_id bigint, posted_at timestamp, ingested_at timestamp, "
               "normal_probability double, hate_probability double, label string")


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has committed to ``path`` (empty before its first commit)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def score_request_stream(requests: DataFrame, model: PipelineModel, responses_path: str, rejects_path: str,
                         checkpoint: str, dedupe_delay: str = "1 day", available_now: bool = True):
    """Validate and score a stream of raw requests; invalid ones go to their own table."""
    deduped = requests.withWatermark("received_at", dedupe_delay).dropDuplicatesWithinWatermark(["request_id"])
    parsed = req.parse_requests(deduped, keep=["request_id", "received_at", "client", "body"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid = req.valid_requests(batch).select("request_id", "received_at", "text")
            scored = clf.verdict(clf.score(model, valid, "text", keep=["request_id", "received_at"]))
            scored.select(*RESPONSE_COLUMNS).write.mode("overwrite").parquet(f"{responses_path}/batch_id={batch_id}")
            req.rejected_requests(batch).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
                f"{rejects_path}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def score_feed_stream(feed: DataFrame, model: PipelineModel, sink_path: str, checkpoint: str,
                      redelivery_window: str = "3 days", available_now: bool = True):
    """Score each new feed comment once; copies within the window of the first are dropped."""
    fresh = (
        feed.where(F.col("content").isNotNull())
        .withWatermark("ingested_at", redelivery_window)
        .dropDuplicatesWithinWatermark(["comment_id"])
    )
    scored = clf.verdict(
        clf.score(model, fresh, "content", keep=["comment_id", "author_id", "posted_at", "ingested_at"])
    ).select(*FEED_COLUMNS)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def traffic_metrics_stream(log: DataFrame, sink_path: str, checkpoint: str, lateness: str = "1 day",
                           window: str = "1 minute", available_now: bool = True):
    """Per-minute traffic windows; each window is written once the watermark passes its end."""
    deduped = log.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["log_id"])
    windows = traffic.traffic_metrics(deduped, window)
    writer = (
        windows.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def author_flags_stream(feed: DataFrame, model: PipelineModel, sink_path: str, checkpoint: str,
                        lateness: str = "3 days", available_now: bool = True):
    """Comments and flagged comments per author and posting hour, counting each comment_id once."""
    fresh = (
        feed.where(F.col("content").isNotNull())
        .withWatermark("posted_at", lateness)
        .dropDuplicatesWithinWatermark(["comment_id"])
    )
    scored = clf.score(model, fresh, "content", keep=["comment_id", "author_id", "posted_at"])
    hourly = scored.groupBy("author_id", F.window("posted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(clf.is_flagged()).alias("flagged")
    ).select("author_id", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "comments", "flagged")
    writer = (
        hourly.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def checkpoint_watermark_ms(spark: SparkSession, checkpoint: str) -> int | None:
    """Event-time watermark (epoch ms) of the last batch recorded in a checkpoint."""
    offsets = f"{checkpoint.rstrip('/')}/offsets"
    if not path_exists(spark, offsets):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(offsets)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [s.getPath().getName() for s in fs.listStatus(jpath)]
    ids = sorted(int(b) for b in batches if b.isdigit())
    if not ids:
        return None
    lines = spark.read.text(f"{offsets}/{ids[-1]}").collect()
    meta = json.loads(lines[1].value)
    return int(meta.get("batchWatermarkMs", 0))


def closed_and_open(spark: SparkSession, sink_path: str, checkpoint: str, batch_rows: DataFrame, ts_col: str,
                    aggregate, end_col: str, max_window: str = "1 day") -> DataFrame:
    """Windows the stream wrote (closed) plus, from a batch aggregate, those still open at its watermark.

    ``aggregate`` turns rows into windows (at most ``max_window`` long) with
    an end column ``end_col``; it runs only over rows whose window may end
    after the watermark.  Repeated rows are for ``aggregate`` to drop, so that
    the time filter comes first and reaches the scan.
    """
    wm = checkpoint_watermark_ms(spark, checkpoint) or 0
    wm_ts = F.timestamp_millis(F.lit(wm))
    recent = batch_rows.where(F.col(ts_col) >= wm_ts - F.expr(f"INTERVAL {max_window}"))
    open_windows = aggregate(recent).where(F.col(end_col) > wm_ts)
    if not path_exists(spark, sink_path):
        return open_windows
    # The sink holds rows of the same aggregate; its schema is given so that a
    # sink with no committed file yet reads as empty.
    closed = spark.read.schema(open_windows.schema).parquet(sink_path)
    return closed.unionByName(open_windows)
