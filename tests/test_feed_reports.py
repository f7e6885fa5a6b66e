import datetime as dt

from textmod.operators.feed import feed_ingest_lag
from textmod.operators.quality import repeated_feed_texts
from textmod.sources.tables import feed_comments

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
FEED = "comment_id bigint, author_id bigint, posted_at timestamp, ingested_at timestamp, content string"


def test_ingest_lag_counts_over_an_hour_as_late(spark):
    rows = [
        (1, 1, T0, T0 + dt.timedelta(hours=1), "a"),  # exactly one hour: not late
        (2, 1, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(hours=1, minutes=5, seconds=1), None),
        (2, 1, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(hours=1, minutes=5, seconds=1), None),  # a copy
        (3, 2, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=3), "b"),
    ]
    feed = spark.createDataFrame(rows, FEED).dropDuplicates(["comment_id"])
    got = {r.hour_start: (r.comments, r.late_comments, r.max_lag_seconds) for r in feed_ingest_lag(feed).collect()}
    assert got == {T0: (2, 1, 3601.0), T0 + dt.timedelta(hours=1): (1, 1, 3 * 86400.0 - 3600.0)}


def test_repeated_texts_need_five_comment_ids(spark):
    rows = [(i, i % 2, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i), "") for i in range(5)]
    rows += [(10 + i, 7, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i), "spam") for i in range(4)]
    rows += [(10, 7, T0, T0, "spam")]  # a redelivered copy does not make a fifth comment
    rows += [(20, 1, T0, T0, None)] * 6
    feed = feed_comments(spark.createDataFrame(rows, FEED))
    got = [tuple(r) for r in repeated_feed_texts(feed).collect()]
    assert got == [("", 5, 2, T0, T0 + dt.timedelta(minutes=4))]


def test_text_keyed_split_keeps_copies_together_and_leakage_finds_straddlers(spark):
    from pyspark.sql import functions as F

    from textmod.operators.quality import split_leakage, text_keyed_split

    variants = ["Shut up", "shut  up", " SHUT\tup\n", "shut\xa0up"]
    rows = [(i, variants[i % 4] + ("" if i < 400 else f" {i}"), i % 2) for i in range(800)]
    corpus = spark.createDataFrame(rows, "comment_id bigint, content string, label int")
    sides = text_keyed_split(corpus).join(corpus, "comment_id")
    copies = sides.where(F.col("comment_id") < 400).select("split").distinct().count()
    assert copies == 1
    leaked = {r.normalized_text: (r.train_rows, r.test_rows) for r in split_leakage(corpus).collect()}
    assert "shut up" in leaked and sum(leaked["shut up"]) == 400
    assert all(t == "shut up" for t in leaked)
