"""Blocking authors who keep posting hateful comments, while comments and verdicts stream in.

Two queries follow each other, each with a checkpoint of its own.  The first
joins comments with the verdicts that flag them and appends every flagged comment to a
table.  The second reads that table and keeps, for every author, the series of
flagged comments that may still grow: their first three times, their last one
and their number.  Late comments extend a series or join two of them, in
whatever order they arrive.  A timer drops a series once nothing can change it.

With each change the second query writes all of an author's open blocks anew,
in a partition of the batch, which a replay replaces.  A reader takes an
author's latest open blocks, and all blocks that are final.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from textmod.session import path_exists
from textmod.streaming.jobs import _run

FLAGGED_SCHEMA = "comment_id bigint, author_id bigint, posted_at timestamp"
#: A series ends, and its block with it, after so many hours without a flagged comment.
QUIET_HOURS = 168
#: Flagged comments of a series from which on its author is blocked.
BLOCKED_FROM = 3
_BLOCK_SCHEMA = "author_id bigint, blocked_from bigint, blocked_until bigint, flagged bigint, final boolean"
_HOUR = 3_600_000_000  # microseconds

# A series: its first BLOCKED_FROM times, its last time, and its number of comments.
Series = tuple[list[int], int, int]


def merged_series(series: list[Series], times: list[int], quiet: int) -> list[Series]:
    """Add comments, given by their times, to an author's series; series less than ``quiet`` apart become one."""
    merged: list[Series] = []
    for first, last, n in sorted([*series, *(([t], t, 1) for t in times)]):
        if merged and first[0] - merged[-1][1] <= quiet:
            before = merged.pop()
            first, last, n = sorted(before[0] + first)[:BLOCKED_FROM], max(before[1], last), before[2] + n
        merged.append((first, last, n))
    return merged


def _author_blocks(quiet: int):
    """An author's open and newly final blocks; a row without a block says that none is open."""
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        series = [tuple(s) for s in json.loads(state.get[0])] if state.exists else []
        for frame in frames:
            series = merged_series(series, frame["micros"].tolist(), quiet)
        now = state.getCurrentWatermarkMs() * 1000
        open_ = [s for s in series if s[1] + quiet >= now]
        if open_:
            state.update((json.dumps(open_),))
            state.setTimeoutTimestamp(max(now, min(s[1] for s in open_) + quiet) // 1000 + 1)
        elif state.exists:
            state.remove()
        rows = [(key[0], s[0][-1], s[1] + quiet, s[2], s not in open_) for s in series if s[2] >= BLOCKED_FROM]
        yield pd.DataFrame([*rows, (key[0], None, None, None, False)], columns=["author_id", "blocked_from", "blocked_until", "flagged", "final"]).astype(
            {c: "Int64" for c in ("author_id", "blocked_from", "blocked_until", "flagged")})

    return update


def flagged_comments_stream(feed: DataFrame, verdicts: DataFrame, sink_path: str, checkpoint: str, threshold: float = 0.5,
                            lateness: str = "3 days", verdict_wait: str = "7 days", available_now: bool = True):
    """Append a comment each time that a verdict above ``threshold`` on it arrives.

    ``lateness`` bounds how long after its time a row may arrive, and
    ``verdict_wait`` how long after posting a comment may be scored.
    """
    comments = feed.select("comment_id", "author_id", "posted_at").withWatermark("posted_at", lateness)
    toxic = (verdicts.where(F.col("hate_probability") > threshold)
             .select(F.col("comment_id").alias("scored_id"), "scored_at").withWatermark("scored_at", lateness))
    in_time = F.expr(f"scored_at BETWEEN posted_at - INTERVAL 1 HOUR AND posted_at + INTERVAL {verdict_wait}")
    flagged = comments.join(toxic, (F.col("comment_id") == F.col("scored_id")) & in_time).select("comment_id", "author_id", "posted_at")
    return _run(flagged.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append"),
                available_now)


def author_blocks_stream(flagged: DataFrame, sink_path: str, checkpoint: str, lateness: str = "10 days",
                         quiet_hours: int = QUIET_HOURS, available_now: bool = True):
    """Keep every author's blocks up to date; a comment counts once, however often it was flagged.

    ``lateness`` covers the time from posting a comment to flagging it.
    """
    once = flagged.withWatermark("posted_at", lateness).dropDuplicatesWithinWatermark(["comment_id"])
    blocks = (once.select("author_id", "posted_at").withColumn("micros", F.unix_micros("posted_at"))
              .groupBy("author_id").applyInPandasWithState(
                  _author_blocks(quiet_hours * _HOUR), _BLOCK_SCHEMA, "series string", "append", GroupStateTimeout.EventTimeTimeout))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return _run(blocks.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("append"), available_now)


def author_blocks(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every block so far: author_id, blocked_from, blocked_until, flagged."""
    schema = f"{_BLOCK_SCHEMA}, batch_id bigint"
    rows = spark.read.schema(schema).parquet(sink_path) if path_exists(spark, sink_path) else spark.createDataFrame([], schema)
    latest = rows.groupBy("author_id").agg(F.max("batch_id").alias("latest"))
    now = rows.join(latest, "author_id").where("blocked_from IS NOT NULL AND (final OR batch_id = latest)")
    return now.select("author_id", *[F.timestamp_micros(c).alias(c) for c in ("blocked_from", "blocked_until")], "flagged")
