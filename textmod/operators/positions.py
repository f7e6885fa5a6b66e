"""Row positions within groups, computed without a one-task window.

``row_number().over(Window.partitionBy(label).orderBy(key))`` runs one task
per label, so a binary label puts the whole corpus through two tasks.  Here
the order key is cut into quantile buckets whose bounds are computed once (per
group, a small table; or one list on the Spark driver) and applied by binary search,
so every row's bucket is a pure function of its key.  Rows are numbered by a
window within each (group, bucket) and shifted by the row counts of the lower
buckets of the same group.  Those counts form a table of at most
groups x buckets rows.

Because the bucket of a row never depends on partitioning or sampling, the
count pass and the numbering pass agree, and a recomputed task after a lost
executor yields the same positions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from textmod.session import workspace_root

# Largest offset table (rows) that is broadcast to every task.
MAX_BROADCAST_OFFSETS = 200_000
# Largest per-group bounds table (groups) that is broadcast.
MAX_BROADCAST_GROUPS = 10_000
# Up to this many groups, the bounds are written into the plan as literals.
MAX_INLINE_GROUPS = 64
DEFAULT_BUCKETS = 64
# Buckets per group; the bucket search is a CASE tree of this size.
MAX_GROUP_BUCKETS = 256
QUANTILE_ACCURACY = 10_000


def hex_prefix_number(hex_col: Column | str, digits: int = 15) -> Column:
    """A bigint that never decreases as a lower-case hex string increases (its first ``digits`` digits)."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.conv(F.substring(c, 1, digits), 16, 10).cast("bigint")


def quantile_bounds(df: DataFrame, value: Column, buckets: int) -> list:
    """Approximate quantile cut points of ``value`` (at most ``buckets - 1`` distinct values)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(value.alias("_v")).agg(F.percentile_approx("_v", probs, QUANTILE_ACCURACY).alias("b")).first()
    return sorted(set(b for b in (row["b"] or []) if b is not None))


def with_buckets(df: DataFrame, value: Column, bounds: list, out_col: str = "_bucket") -> DataFrame:
    """Add the index of the quantile bucket holding ``value``.

    Spark ML's Bucketizer finds the bucket by binary search inside the JVM.
    Values are compared as doubles; that rounding never reverses the order of
    two values, so the bucket is still a non-decreasing function of the value,
    which is all the callers need.
    """
    splits = sorted({float(b) for b in bounds})
    if not splits:
        return df.withColumn(out_col, F.lit(0))
    edges = [float("-inf"), *splits, float("inf")]
    staged = df.withColumn("_bucket_value", value.cast("double"))
    out = Bucketizer(splits=edges, inputCol="_bucket_value", outputCol=out_col, handleInvalid="keep").transform(staged)
    # Nulls sort first, so they belong to the first bucket.
    bucket = F.when(F.col("_bucket_value").isNull(), F.lit(0)).otherwise(F.col(out_col).cast("int"))
    return out.withColumn(out_col, bucket).drop("_bucket_value")


def count_below(sorted_bounds: Column, value: Column, n: int, lo: int = 0, hi: int | None = None) -> Column:
    """How many of the ``n`` ascending array elements lie strictly below ``value``.

    A balanced tree of comparisons (a binary search written as nested CASE
    expressions), so each row makes about log2(n) comparisons in generated code.
    """
    hi = n if hi is None else hi
    if lo >= hi:
        return F.lit(0)
    mid = (lo + hi) // 2
    return F.when(
        sorted_bounds[mid] < value, F.lit(mid - lo + 1) + count_below(sorted_bounds, value, n, mid + 1, hi)
    ).otherwise(count_below(sorted_bounds, value, n, lo, mid))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], broadcast: bool) -> DataFrame:
    """Join on ``keys`` treating null keys as equal; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    side = F.broadcast(renamed) if broadcast else renamed
    return left.join(side, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _inline_bounds(rows, group_cols: list[str]) -> Column:
    """CASE expression giving each row the bounds array of its group (null keys match null)."""
    expr = None
    for r in rows:
        cond = None
        for g in group_cols:
            c = F.col(g).eqNullSafe(F.lit(r[g]))
            cond = c if cond is None else cond & c
        arr = F.array(*[F.lit(b) for b in r["_bounds"]])
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def number_within_groups(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | None = None,
    position_col: str = "position",
    bucket_value: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``position_col``: 0, 1, 2, ... within each group by ascending ``order_cols``.

    ``order_cols`` must be unique within a group (end them with a key), so the
    numbering is the same whatever the input partitioning.  ``bucket_value``
    is a numeric expression that never decreases along the order (by default
    the first order column, which must then be numeric); it only spreads the
    work, never changes the result.  With groups, each group gets quantile
    bounds of its own, so a group holding most rows, or keys crowded into a
    narrow range, is still cut into equal buckets.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    workspace_root(spark)
    if bucket_value is None:
        first = order_cols[0]
        if not isinstance(df.schema[first].dataType, NumericType):
            raise ValueError(f"order column {first!r} is not numeric; pass bucket_value")
        bucket_value = F.col(first)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if group_cols:
        n = buckets or min(max(DEFAULT_BUCKETS, partitions), MAX_GROUP_BUCKETS)
        probs = [i / n for i in range(1, n)]
        # One row per group holding its n - 1 bucket bounds.
        bounds = df.groupBy(*group_cols).agg(
            F.percentile_approx(bucket_value, probs, QUANTILE_ACCURACY).alias("_bounds")
        )
        few = bounds.limit(MAX_INLINE_GROUPS + 1).collect()
        if not few:
            # No rows at all: nothing to number.
            return df.withColumn(position_col, F.lit(None).cast("bigint"))
        if len(few) <= MAX_INLINE_GROUPS:
            # Few groups (classes, dataset names): each row picks its group's
            # bounds from a literal CASE, with no join.
            n_groups = len(few)
            staged = df.withColumn("_bounds", _inline_bounds(few, group_cols))
        else:
            bounds = bounds.checkpoint(eager=True)
            n_groups = bounds.count()
            staged = _null_safe_join(df, bounds, group_cols, n_groups <= MAX_BROADCAST_GROUPS)
        bucketed = staged.withColumn("_bucket", count_below(F.col("_bounds"), bucket_value, len(probs))).drop("_bounds")
    else:
        n_groups = 1
        n = buckets or max(DEFAULT_BUCKETS, partitions)
        bucketed = with_buckets(df, bucket_value, quantile_bounds(df, bucket_value, n))
    keys = [*group_cols, "_bucket"]

    # At most groups x buckets rows, built in the numbering job itself.
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    below = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_rows").over(below), F.lit(0)).alias("_offset"))
    small = n_groups * n <= MAX_BROADCAST_OFFSETS
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within))
    joined = _null_safe_join(numbered, offsets, keys, small)
    return joined.withColumn(
        position_col, (F.col("_offset") + F.col("_rn") - 1).cast("bigint")
    ).drop("_bucket", "_rn", "_offset")
