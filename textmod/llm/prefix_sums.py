"""Running totals in hash order, spread over as many tasks as the rows need.

A window partitioned by group alone would run a group that holds a third of
all rows in one task.  Rows are ordered by a uniform hash, so cutting the hash
range into equal cells cuts every group evenly: rows are summed within their
cell and shifted by the totals of the cells below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 20_000


def hash_order(*keys: Column) -> Column:
    """A uniform, reproducible, non-negative 63-bit sort key."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 1)


def add_total_before(df: DataFrame, group: str, order: list[str], value: Column, out_col: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group that come earlier.

    ``order`` starts with a column made by :func:`hash_order`; ``group`` holds
    no nulls.  ``df`` is read three times (row count, cell totals, rows), so
    pass a narrow stored table.
    """
    bits = max(0, (df.count() // ROWS_PER_CELL).bit_length())
    celled = df.withColumn("_value", value.cast("long")).withColumn("_cell", F.shiftright(F.col(order[0]), 63 - bits))
    below = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (celled.groupBy(group, "_cell").agg(F.sum("_value").alias("_total"))
               .select(group, "_cell", F.coalesce(F.sum("_total").over(below), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = celled.withColumn("_local", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (local.join(offsets, [group, "_cell"])
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_value", "_cell", "_local", "_offset"))
