"""Session-level helpers: where jobs keep their own tables and checkpoints.

Jobs that persist state (models, run history, stream checkpoints, written
tables) keep it under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Folder picked per application when the setting is absent, so every call agrees.
_chosen_roots: dict[str, str] = {}


def workspace_root(spark: SparkSession) -> str:
    """Return the shared folder for this library's state.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``).  When neither is set on a local
    session a fresh private folder is created and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = _chosen_roots.get(sc.applicationId) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_DIR_CONF} must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="textmod-")
        _chosen_roots[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path under the library's shared folder."""
    return "/".join([workspace_root(spark), "textmod", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder, for one run's output."""
    return workspace_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))



def first_match(spark: SparkSession, pattern: str) -> str | None:
    """The first path that matches a glob pattern, on any Hadoop file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    return found[0].getPath().toString() if found else None


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the Parquet files under ``path`` (names, sizes, modification times).

    It changes whenever a file is added, replaced or removed, so results
    derived from a table can be reused exactly while the table is unchanged.
    The file metadata is gathered by Spark's tasks and reduced to one row; no
    column is read.
    """
    of_file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = spark.read.parquet(path).select(*of_file).distinct()
    digest = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum(digest)).first()))
