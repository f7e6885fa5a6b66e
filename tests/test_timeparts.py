import datetime as dt

from textmod.functions.timeparts import utc_date, utc_hour

UTC = dt.timezone.utc


def test_utc_parts_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    instants = [dt.datetime(2026, 3, 2, 23, 59, 59, tzinfo=UTC), dt.datetime(2026, 3, 3, 0, 30, tzinfo=UTC),
                dt.datetime(2026, 3, 29, 1, 15, tzinfo=UTC)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
        got = df.select(
            utc_hour("ts").cast("long").alias("h"), utc_date("ts").cast("string").alias("d")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for t, r in zip(instants, got):
        assert r.h == int(t.replace(minute=0, second=0).timestamp())
        assert r.d == t.date().isoformat()
