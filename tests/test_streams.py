import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from textmod.operators import model as clf
from textmod.operators import traffic
from textmod.plans.scoring import feed_verdicts, request_responses
from textmod.sources import requests as req
from textmod.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


@pytest.fixture(scope="module")
def model(spark):
    # Made-up labelled comments.
    rows = [(i, ("awful stupid bad" if i % 3 == 0 else "lovely kind good") + f" w{i % 11}", int(i % 3 == 0))
            for i in range(300)]
    corpus = spark.createDataFrame(rows, "comment_id bigint, content string, label int")
    return clf.fit_classifier(corpus, "comment_id", "content", "label", clf.ForestParams(num_trees=5, max_depth=4))


def _write(path, columns):
    pq.write_table(pa.table(columns), path)


FEED_SCHEMA = "comment_id bigint, author_id bigint, posted_at timestamp, ingested_at timestamp, content string"


def _feed_file(path, rows):
    _write(path, {
        "comment_id": pa.array([r[0] for r in rows], pa.int64()),
        "author_id": pa.array([r[1] for r in rows], pa.int64()),
        "posted_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "ingested_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        "content": pa.array([r[4] for r in rows], pa.string()),
    })


def test_feed_stream_restart_scores_each_comment_once(spark, model, out_dir):
    src = f"{out_dir}/feed"
    os.makedirs(src)
    first = [(i, i % 4, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1), f"text {i}") for i in range(40)]
    first.append(first[3])  # exact repeat in the same file
    first.append((99, 1, T0, T0, None))  # no text: never scored
    _feed_file(f"{src}/part-1.parquet", first)
    stream = lambda: spark.readStream.schema(FEED_SCHEMA).parquet(src)
    sink, cp = f"{out_dir}/sink", f"{out_dir}/cp"
    jobs.score_feed_stream(stream(), model, sink, cp)
    second = [(i, i % 4, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1), f"text {i}") for i in range(40, 60)]
    second.append((5, 1, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(days=1), "text 5"))  # redelivered a day later
    second.append((70, 2, T0 - dt.timedelta(days=20), T0 + dt.timedelta(minutes=70), ""))  # posted long before
    _feed_file(f"{src}/part-2.parquet", second)
    jobs.score_feed_stream(stream(), model, sink, cp)
    jobs.score_feed_stream(stream(), model, sink, cp)
    got = spark.read.parquet(sink)
    assert got.count() == got.select("comment_id").distinct().count() == 61
    batch_in = spark.read.schema(FEED_SCHEMA).parquet(src).where("content IS NOT NULL").dropDuplicates(["comment_id"])
    batch = feed_verdicts(model, batch_in)
    cols = ["comment_id", "author_id", "posted_at", "normal_probability", "hate_probability", "label"]
    assert sorted(got.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_request_stream_quarantines_invalid_and_restarts_cleanly(spark, model, out_dir):
    src = f"{out_dir}/requests"
    os.makedirs(src)

    def file(path, rows):
        _write(path, {
            "request_id": pa.array([r[0] for r in rows], pa.int64()),
            "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "client": pa.array(["web"] * len(rows), pa.string()),
            "content_type": pa.array(["application/json"] * len(rows), pa.string()),
            "body": pa.array([r[2] for r in rows], pa.string()),
        })

    file(f"{src}/part-1.parquet", [(1, T0, '{"text": "lovely kind"}'), (2, T0, "{}"), (3, T0, '{"text": 5}'),
                                   (4, T0, '{"text": "awful\\nstupid"}'), (4, T0, '{"text": "awful\\nstupid"}')])
    schema = "request_id bigint, received_at timestamp, client string, content_type string, body string"
    stream = lambda: spark.readStream.schema(schema).parquet(src)
    paths = [f"{out_dir}/responses", f"{out_dir}/rejected", f"{out_dir}/cp"]
    jobs.score_request_stream(stream(), model, *paths)
    file(f"{src}/part-2.parquet", [(5, T0, "not json"), (6, T0, '{"text": ""}'), (1, T0, '{"text": "lovely kind"}')])
    jobs.score_request_stream(stream(), model, *paths)
    responses = spark.read.parquet(paths[0])
    rejected = spark.read.parquet(paths[1])
    assert sorted(r.request_id for r in responses.collect()) == [1, 4, 6]
    assert {r.request_id: r.reason for r in rejected.collect()} == {2: "missing_text", 3: "text_not_string", 5: "not_json"}
    assert {r.request_id: r.text for r in responses.collect()}[4] == "awful\nstupid"
    batch = request_responses(model, req.parse_requests(spark.read.schema(schema).parquet(src).dropDuplicates(["request_id"])))
    cols = ["request_id", "normal_probability", "hate_probability", "label"]
    assert sorted(responses.select(*cols).collect()) == sorted(batch.select(*cols).collect())


LOG_SCHEMA = ("log_id bigint, request_id bigint, ts timestamp, method string, path string, status int, "
              "latency_ms double, pod string, model_version string")


def _log_file(path, rows):
    n = len(rows)
    _write(path, {
        "log_id": pa.array([r[0] for r in rows], pa.int64()),
        "request_id": pa.array([None] * n, pa.int64()),
        "ts": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "method": pa.array(["POST"] * n, pa.string()),
        "path": pa.array(["/api/v1/predict"] * n, pa.string()),
        "status": pa.array([r[2] for r in rows], pa.int32()),
        "latency_ms": pa.array([r[3] for r in rows], pa.float64()),
        "pod": pa.array(["p0"] * n, pa.string()),
        "model_version": pa.array(["v1"] * n, pa.string()),
    })


def test_traffic_stream_equals_batch_and_ignores_too_late_rows(spark, out_dir):
    src = f"{out_dir}/log"
    os.makedirs(src)
    rows = [(i, T0 + dt.timedelta(minutes=37 * i, seconds=i % 50), 200 if i % 9 else 504,
             None if i % 9 == 0 else float(i * 13 % 6000)) for i in range(200)]
    rows.append(rows[10])  # repeated line
    rows.append((500, T0 + dt.timedelta(minutes=37 * 150 - 300), 200, 42.0))  # five hours late, still counted
    _log_file(f"{src}/part-1.parquet", rows)
    stream = lambda: spark.readStream.schema(LOG_SCHEMA).parquet(src)
    sink, cp = f"{out_dir}/sink", f"{out_dir}/cp"
    jobs.traffic_metrics_stream(stream(), sink, cp)
    batch_rows = spark.read.schema(LOG_SCHEMA).parquet(src).dropDuplicates(["log_id"])
    got = jobs.closed_and_open(spark, sink, cp, batch_rows, "ts", traffic.traffic_metrics, "window_end")
    expected = traffic.traffic_metrics(batch_rows)
    assert sorted(got.collect()) == sorted(expected.collect())
    closed_before = sorted(spark.read.parquet(sink).collect())
    # A row for the first window, far behind the watermark: that window stays as written.
    _log_file(f"{src}/part-2.parquet", [(900, T0 + dt.timedelta(seconds=5), 200, 1.0)])
    jobs.traffic_metrics_stream(stream(), sink, cp)
    first_window = [r for r in spark.read.parquet(sink).collect() if r.window_start.replace(tzinfo=None) == T0.replace(tzinfo=None)]
    assert len(first_window) == 1 and first_window[0].requests == 1
    assert set(closed_before) <= set(spark.read.parquet(sink).collect())


def test_stream_table_reads_a_folder_in_bounded_batches(spark, sf001, out_dir):
    from textmod.sources.tables import stream_table

    src = spark.read.parquet(f"{sf001}/request_log.parquet")
    src.repartition(5).write.parquet(f"{out_dir}/request_log.parquet")
    stream = stream_table(spark, out_dir, "request_log", max_files_per_trigger=2)
    query = stream.writeStream.format("memory").queryName("folder_stream_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_stream_rows").count() == src.count()
    assert len(query.recentProgress) >= 3


def test_traffic_stream_with_no_closed_window_yet(spark, out_dir):
    src = f"{out_dir}/log"
    os.makedirs(src)
    _log_file(f"{src}/part-1.parquet", [(i, T0 + dt.timedelta(minutes=i), 200, 10.0 * i) for i in range(30)])
    sink, cp = f"{out_dir}/sink", f"{out_dir}/cp"
    jobs.traffic_metrics_stream(spark.readStream.schema(LOG_SCHEMA).parquet(src), sink, cp)
    rows = spark.read.schema(LOG_SCHEMA).parquet(src)
    got = jobs.closed_and_open(spark, sink, cp, rows, "ts", traffic.traffic_metrics, "window_end")
    assert sorted(got.collect()) == sorted(traffic.traffic_metrics(rows).collect())
    assert got.count() == 30
