"""Streams that follow authors and requests, fed in several runs.  All rows are invented for the tests."""

import datetime as dt
import itertools
import random

from textmod.plans import streams
from textmod.plans.sql import oracle_query
from textmod.streaming import escalation

from .helpers import rows_of

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _deliver(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _sql(folder, name, tables):
    con = duck_for_tables(folder, tables)
    return rows_of(con.sql(oracle_query(name)).fetchall())


def duck_for_tables(folder, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet/*.parquet'")
    return con


def test_series_do_not_depend_on_arrival_order():
    rng = random.Random(1)
    times = [rng.randrange(200) for _ in range(40)]
    whole = escalation.merged_series([], times, 5)
    for _ in range(20):
        rng.shuffle(times)
        parts, series = iter(times), []
        while part := list(itertools.islice(parts, rng.randrange(1, 9))):
            series = escalation.merged_series(series, part, 5)
        assert series == whole
    assert sum(n for *_, n in whole) == 40 and all(b[0][0] - a[1] > 5 for a, b in itertools.pairwise(whole))


def test_author_blocks_after_restarts(spark, out_dir):
    """Two months of comments in four deliveries; some arrive or are scored days later, and some twice."""
    rng = random.Random(4)
    comments, verdicts = [], []
    for i in range(400):
        posted = T0 + dt.timedelta(hours=rng.uniform(0, 60 * 24))
        ingested = posted + dt.timedelta(hours=rng.choice([0.1, 0.1, 70]))
        comments.append((i, rng.randrange(25), posted, ingested, "text"))
        for k in range(rng.randrange(3)):
            scored = posted + dt.timedelta(hours=rng.choice([72, 160]))
            verdicts.append((10 * i + k, i, scored, "v1", rng.choice([None, 0.2, 0.5, 0.9])))
    verdicts.append((9999, 7777, T0, "v1", 0.9))  # on no known comment
    for day in range(0, 75, 20):
        low, high = T0 + dt.timedelta(days=day), T0 + dt.timedelta(days=day + 20)
        new = [c for c in comments if low <= c[3] < high]
        _deliver(spark, out_dir, "comment_feed", new + new[:5], "comment_id long, author_id long, posted_at timestamp, ingested_at timestamp, content string")
        new = [v for v in verdicts if low <= v[2] < high]
        _deliver(spark, out_dir, "feed_verdicts", new + new[:5], "verdict_id long, comment_id long, scored_at timestamp, model_version string, hate_probability double")
        got = rows_of(streams.author_escalation_stream(spark, out_dir, f"{out_dir}/state").collect())
        assert got == _sql(out_dir, "author_escalation_stream", ["comment_feed", "feed_verdicts"])
    assert len(got) > 5


def test_request_outcomes_after_restarts(spark, out_dir):
    """Ten days of requests in three deliveries, the log lagging behind by up to a day."""
    rng = random.Random(5)
    requests, lines = [], []
    for i in range(300):
        received = T0 + dt.timedelta(hours=rng.uniform(0, 240))
        requests.append((i, received, rng.choice(["web", "Web", "app"]), "application/json", "{}"))
        for k in range(rng.choice([0, 1, 1, 1, 2])):
            lines.append((10 * i + k, i, received + dt.timedelta(seconds=rng.choice([1, 1, 30])), "POST", "/", rng.choice([200, 200, 422, 503]), None, "p", "v"))
    lines += [(9000, None, T0, "GET", "/health", 200, 1.0, "p", None), (9001, 8888, T0, "POST", "/", 200, 1.0, "p", None)]
    for day in range(0, 12, 4):
        low, high = (T0 + dt.timedelta(days=d) for d in (day, day + 4))
        new = [r for r in requests if low <= r[1] < high]
        _deliver(spark, out_dir, "score_requests", new + new[:3], "request_id long, received_at timestamp, client string, content_type string, body string")
        late = dt.timedelta(hours=20)
        new = [x for x in lines if low <= x[2] + late * (x[0] % 3 == 0) < high]
        _deliver(spark, out_dir, "request_log", new + new[:3], "log_id long, request_id long, ts timestamp, method string, path string, status int, latency_ms double, pod string, model_version string")
        got = rows_of(streams.request_outcome_stream(spark, out_dir, f"{out_dir}/state").collect())
        assert got == _sql(out_dir, "request_outcome_stream", ["score_requests", "request_log"])
    assert sum(r[2] for r in got) == 300
