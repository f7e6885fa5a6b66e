import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["labelled_comments", "comment_feed", "score_requests", "request_log", "training_runs",
          "feed_verdicts", "moderator_decisions"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("textmod-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="textmod-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def out_dir():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="textmod-test-out-")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con
