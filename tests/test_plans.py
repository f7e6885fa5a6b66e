"""Physical-plan properties: column pruning and filters reach the Parquet scan, no one-task windows."""

import re

from textmod.plans import corpus, scoring, service


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", formatted) + [formatted]


def test_class_counts_reads_two_columns_and_pushes_the_null_filter(spark, sf001):
    *schemas, formatted = _read_schemas(corpus.class_counts(spark, sf001))
    assert schemas == ["struct<comment_id:bigint,label:int>"]
    assert "PushedFilters: [IsNotNull(label)]" in formatted


def test_ingest_lag_never_reads_comment_text(spark, sf001):
    *schemas, _ = _read_schemas(scoring.feed_ingest_lag(spark, sf001))
    assert schemas and all("content" not in s for s in schemas)


def test_reconciliation_reads_only_the_log_columns_it_needs(spark, sf001):
    *schemas, _ = _read_schemas(service.request_log_reconciliation(spark, sf001))
    log_scans = [s for s in schemas if "log_id" in s]
    assert log_scans == ["struct<log_id:bigint,request_id:bigint,ts:timestamp,status:int>"]


def test_class_positions_window_is_split_by_bucket(spark, sf001):
    plan = _plan(corpus.class_slice(spark, sf001))
    # The row-numbering window runs per (class, bucket); the other window sums
    # the per-bucket counts, a table of at most classes x buckets rows.
    numbering = re.findall(r"Window \[row_number\(\).*?\], \[([^\]]*)\]", plan)
    assert numbering and all("_bucket" in w and "label" in w for w in numbering)


def test_token_counts_shuffle_no_row_per_comment_and_token(spark, sf001):
    plan = _plan(corpus.token_counts_by_class(spark, sf001))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("token" in k for k in keys) and not any("token" in k and "comment_id" in k for k in keys)


def test_first_rows_per_class_are_found_without_numbering_the_corpus(spark, sf001):
    plan = _plan(corpus.union_slices(spark, sf001))
    assert "WindowGroupLimit" in plan and "percentile" not in plan
