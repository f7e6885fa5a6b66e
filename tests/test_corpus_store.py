import os

from textmod.sources.corpus_store import merge_into, read_corpus

SCHEMA = "comment_id bigint, content string, label int"


def _files(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_merge_inserts_updates_and_repeats_as_a_no_op(spark, out_dir):
    path = f"{out_dir}/store"
    stored = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (3, None, 0), (4, "keep", None)], SCHEMA)
    merge_into(spark, path, stored, "comment_id")
    batch = spark.createDataFrame(
        [(2, "b changed", 0), (2, "b changed", 0), (3, None, 0), (5, "new", 1), (6, None, None), (1, "a", 0)], SCHEMA
    )
    assert merge_into(spark, path, batch, "comment_id") > 0
    expected = [(1, "a", 0), (2, "b changed", 0), (3, None, 0), (4, "keep", None), (5, "new", 1), (6, None, None)]
    got = read_corpus(spark, path, SCHEMA)
    assert sorted(got.collect(), key=lambda r: r.comment_id) == expected
    before = _files(path)
    assert merge_into(spark, path, batch, "comment_id") == 0
    assert _files(path) == before
    assert sorted(read_corpus(spark, path, SCHEMA).collect(), key=lambda r: r.comment_id) == expected


def test_store_of_no_rows_reads_as_empty(spark, out_dir):
    path = f"{out_dir}/empty_store"
    merge_into(spark, path, spark.createDataFrame([], SCHEMA), "comment_id")
    assert read_corpus(spark, path, SCHEMA).count() == 0
    merge_into(spark, path, spark.createDataFrame([(7, "x", 1)], SCHEMA), "comment_id")
    assert [tuple(r) for r in read_corpus(spark, path, SCHEMA).collect()] == [(7, "x", 1)]


def test_a_small_merge_rewrites_only_the_buckets_it_touches(spark, out_dir):
    path = f"{out_dir}/many_buckets"
    rows = spark.range(2000).selectExpr("id AS comment_id", "concat('text ', id) AS content", "0 AS label")
    merge_into(spark, path, rows, "comment_id", rows_per_bucket=50)
    before = set(_files(path))
    assert len(before) > 35
    merge_into(spark, path, spark.createDataFrame([(5, "changed", 1), (9000, "new", 1)], SCHEMA), "comment_id")
    after = set(_files(path))
    assert 1 <= len(before - after) <= 2 and len(after - before) <= 2
    got = {r.comment_id: (r.content, r.label) for r in read_corpus(spark, path, SCHEMA).collect()}
    assert len(got) == 2001 and got[5] == ("changed", 1) and got[9000] == ("new", 1) and got[6] == ("text 6", 0)
