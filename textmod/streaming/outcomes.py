"""What became of scoring requests, while requests and the access log stream in.

Both streams are joined on the request.  A request leaves the join with each of
its log lines, or alone once no line can still arrive; then it is unanswered.
Requests that are still waiting are added when the outcomes are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions.timeparts import utc_hour
from textmod.streaming.jobs import _run, checkpoint_watermark_ms, read_sink

OUTCOME_SCHEMA = "request_id bigint, client string, received_at timestamp, log_id bigint, ts timestamp, status int"


def request_outcomes_stream(requests: DataFrame, log: DataFrame, sink_path: str, checkpoint: str, lateness: str = "1 day",
                            answer_wait: str = "1 day", available_now: bool = True):
    """Append every request with each log line that answers it within ``answer_wait``, or with none.

    Rows of both tables may arrive up to ``lateness`` after the latest row read.
    """
    asked = (requests.select("request_id", "client", "received_at").withWatermark("received_at", lateness)
             .dropDuplicatesWithinWatermark(["request_id"]))
    lines = (log.where(F.col("request_id").isNotNull()).select(F.col("request_id").alias("served_id"), "log_id", "ts", "status")
             .withWatermark("ts", lateness))
    in_time = F.expr(f"ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL {answer_wait}")
    joined = asked.join(lines, (F.col("request_id") == F.col("served_id")) & in_time, "left").select(
        "request_id", "client", "received_at", "log_id", "ts", "status")
    return _run(joined.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append"),
                available_now)


def with_waiting(requests: DataFrame, sink_path: str, checkpoint: str, longest_wait: str = "3 days") -> DataFrame:
    """The stream's outcomes plus the requests of ``requests`` that still wait for an answer.

    The stream lets none wait for ``longest_wait`` after its watermark, so older requests need no second look.
    """
    spark = requests.sparkSession
    settled = read_sink(spark, sink_path, OUTCOME_SCHEMA)
    since = F.timestamp_millis(F.lit(checkpoint_watermark_ms(spark, checkpoint) or 0)) - F.expr(f"INTERVAL {longest_wait}")
    waiting = (requests.where(F.col("received_at") >= since).select("request_id", "client", "received_at").dropDuplicates(["request_id"])
               .join(settled.where(F.col("received_at") >= since).select("request_id"), "request_id", "left_anti"))
    return settled.unionByName(waiting, allowMissingColumns=True)


def outcomes_by_client(outcomes: DataFrame) -> DataFrame:
    """Per client and UTC hour of arrival: requests answered, rejected, failed and unanswered, and the slowest answer.

    A request's answer is its latest log line.  ``outcomes`` may repeat a line.
    """
    answer = F.max_by(F.struct("status", "ts"), F.struct("ts", "log_id"))
    final = outcomes.groupBy("request_id", "client", "received_at").agg(answer.alias("answer"))
    status, took = F.col("answer.status"), (F.unix_micros("answer.ts") - F.unix_micros("received_at")) / 1_000_000
    return final.groupBy("client", utc_hour("received_at").alias("hour_start")).agg(
        F.count("*").alias("requests"), F.count_if(status < 400).alias("answered"), F.count_if((status >= 400) & (status < 500)).alias("rejected"),
        F.count_if(status >= 500).alias("failed"), F.count_if(status.isNull()).alias("unanswered"), F.max(took).alias("slowest_seconds"))
