import json

from textmod.sources import requests as req
from textmod.sources.csv import read_csv, write_csv

BODIES = [
    ('{"text": "hi"}', True, "hi", None),
    ('{"text": ""}', True, "", None),
    ('{"text": "hi", "extra": 1}', True, "hi", None),
    (' { "text" : "a\\nb \\"q\\" \\u00e9" } ', True, 'a\nb "q" é', None),
    ("{}", False, None, "missing_text"),
    ('{"Text": "x"}', False, None, "missing_text"),
    ('{"text": null}', False, None, "text_not_string"),
    ('{"text": 5}', False, None, "text_not_string"),
    ('{"text": true}', False, None, "text_not_string"),
    ('{"text": [1]}', False, None, "text_not_string"),
    ('{"text": {"a": 1}}', False, None, "text_not_string"),
    ("not json", False, None, "not_json"),
    ("", False, None, "not_json"),
    ("   ", False, None, "not_json"),
    (None, False, None, "not_json"),
    ('{"text": "x"', False, None, "not_json"),
    ('{"text": "x"} trailing', False, None, "not_json"),
    ('["text"]', False, None, "not_object"),
    ('"text"', False, None, "not_object"),
    ("null", False, None, "not_object"),
]


def test_parse_requests_reasons(spark):
    df = spark.createDataFrame([(i, b) for i, (b, *_) in enumerate(BODIES)], "request_id bigint, body string")
    got = {r.request_id: (r.valid, r.text, r.reason) for r in req.parse_requests(df).collect()}
    for i, (_, valid, text, reason) in enumerate(BODIES):
        assert got[i] == (valid, text, reason), BODIES[i]


def test_format_responses_is_the_three_field_object(spark):
    df = spark.createDataFrame([(0.123, 0.877, "Toxic comment"), (1.0, 0.0, "Normal comment")],
                               "normal_probability double, hate_probability double, label string")
    out = [json.loads(r.response) for r in req.format_responses(df).collect()]
    assert list(out[0]) == ["normal_probability", "hate_probability", "label"]
    assert out == [{"normal_probability": 0.123, "hate_probability": 0.877, "label": "Toxic comment"},
                   {"normal_probability": 1.0, "hate_probability": 0.0, "label": "Normal comment"}]


def test_csv_round_trip_keeps_text_byte_for_byte(spark, out_dir):
    texts = ["plain", 'say "hi", ok', "line\nbreak", "crlf\r\nline", None, " ", "", "\ttab nbsp 😂 ", '""']
    df = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "comment_id bigint, Content string, Label int")
    path = f"{out_dir}/csv"
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, "comment_id bigint, Content string, Label int")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_without_schema_infers_types(spark, out_dir):
    df = spark.createDataFrame([(1, "a, b", 0), (2, "x\ny", 1)], "comment_id bigint, Content string, Label int")
    write_csv(df, f"{out_dir}/inferred")
    back = read_csv(spark, f"{out_dir}/inferred")
    assert dict(back.dtypes) == {"comment_id": "int", "Content": "string", "Label": "int"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a, b", 0), (2, "x\ny", 1)]


def test_reconciliation_flags_unlogged_and_unexpected_statuses(spark):
    import datetime as dt

    from textmod.operators.traffic import request_log_reconciliation

    t0 = dt.datetime(2026, 3, 2, 12, 0)
    parsed = spark.createDataFrame(
        [(1, True), (2, True), (3, False), (4, False), (5, True)], "request_id bigint, valid boolean"
    )
    log = spark.createDataFrame(
        [
            (10, 1, t0, 200),
            (11, 2, t0, 500),
            (12, 2, t0, 422),  # same time as log 11: the larger log_id wins
            (13, 3, t0, 200),
            (14, 4, t0, 422),
            (15, None, t0, 200),  # a probe call, never matched
        ],
        "log_id bigint, request_id bigint, ts timestamp, status int",
    )
    got = {r.request_id: (r.log_lines, r.logged_status, r.mismatch)
           for r in request_log_reconciliation(parsed, log).collect()}
    assert got == {1: (1, 200, False), 2: (2, 422, True), 3: (1, 200, True), 4: (1, 422, False), 5: (0, None, True)}


def test_traffic_windows_and_latency_bounds(spark):
    import datetime as dt

    from textmod.operators.traffic import traffic_metrics

    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [
        (t0 + dt.timedelta(seconds=1), 200, 100.0),
        (t0 + dt.timedelta(seconds=59), 200, 100.5),
        (t0 + dt.timedelta(seconds=30), 200, None),
        (t0 + dt.timedelta(seconds=60), 200, 5000.0),
        (t0 + dt.timedelta(seconds=61), 504, None),
    ]
    log = spark.createDataFrame(
        [(t, "POST", "/api/v1/predict", s, lat) for t, s, lat in rows],
        "ts timestamp, method string, path string, status int, latency_ms double",
    )
    got = {(r.window_start, r.status): r for r in traffic_metrics(log).collect()}
    first = got[(t0, 200)]
    assert (first.requests, first.latency_count, first.latency_sum_ms) == (3, 2, 200.5)
    assert (first.latency_le_100ms, first.latency_le_500ms, first.latency_le_5000ms) == (1, 2, 2)
    second = got[(t0 + dt.timedelta(minutes=1), 200)]
    assert (second.latency_le_1000ms, second.latency_le_5000ms) == (0, 1)
    timeout = got[(t0 + dt.timedelta(minutes=1), 504)]
    assert (timeout.requests, timeout.latency_count, timeout.latency_sum_ms, timeout.latency_le_5000ms) == (1, 0, 0.0, 0)
    assert first.window_end == t0 + dt.timedelta(minutes=1)
