"""Exact top-k rows per group without ranking a whole group on one task.

A window partitioned by the group alone sends every row of a group to one
task.  Here rows are first ranked within (group, shard), shards being a hash
of ``shard_by``; only each shard's first k rows can be in the group's top k,
so the final ranking runs over at most ``shards x k`` candidates per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SHARDS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, shard_by: list[str],
                    rank_col: str = "rank", shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order within a group)."""
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in shard_by]), F.lit(shards))
    local = Window.partitionBy(*group_cols, shard).orderBy(*order)
    candidates = df.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k).drop("_local")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
