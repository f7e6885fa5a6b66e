"""Every job over the stored tables runs on tables with no rows."""

import pytest

from textmod.plans import corpus, scoring, service

from .conftest import TABLES
from .test_oracles import JOBS

MORE = {
    "approx_vocabulary_size": corpus.approx_vocabulary_size,
    "approx_text_length_quantiles": scoring.approx_text_length_quantiles,
    "approx_latency_percentiles": service.approx_latency_percentiles,
}


@pytest.fixture(scope="module")
def empty_tables(spark, data_root):
    import tempfile

    folder = tempfile.mkdtemp(prefix="textmod-empty-")
    for t in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted({**JOBS, **MORE}))
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    out = {**JOBS, **MORE}[name](spark, empty_tables)
    n = out.count()
    if name == "idf_fit":
        assert n == 20000
    elif name == "approx_vocabulary_size":
        assert out.first().distinct_tokens == 0
    elif name != "approx_text_length_quantiles":
        assert n == 0
