"""Dataset preparation: class filters, per-class slices, shuffles and splits.

Training sets are cut per class by position (rows ordered by key within each
label), shuffled reproducibly by a salted MD5 of the key, and split into train
and test by an MD5 bucket of the key.  Every cut depends only on the data, never
on partitioning, so reruns and retries give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.functions.numeric import shuffle_key, split_side
from textmod.operators.positions import hex_prefix_number, number_within_groups
from textmod.session import workspace_root


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Keep only the named columns, every row kept (the text and label, for training)."""
    return df.select(*names)


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (all columns when omitted)."""
    return df.na.drop(how="any", subset=subset)


def filter_class(df: DataFrame, label: str, k: int) -> DataFrame:
    """Rows whose label equals ``k``; a null label never matches."""
    return df.where(F.col(label) == F.lit(k))


def class_positions(df: DataFrame, label: str, key: str, position_col: str = "position") -> DataFrame:
    """Number rows 0, 1, 2, ... within each label by ascending key."""
    return number_within_groups(df, [key], [label], position_col)


def class_slice(df: DataFrame, label: str, key: str, start: int, stop: int | None) -> DataFrame:
    """Rows at positions [start, stop) within each class; short classes give fewer rows."""
    ranked = class_positions(df, label, key)
    cond = F.col("position") >= start
    if stop is not None:
        cond = cond & (F.col("position") < stop)
    return ranked.where(cond)


def union_slices(*slices: DataFrame) -> DataFrame:
    """Append per-class slices, keeping every row (union all by column name)."""
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s)
    return out


def seeded_shuffle(df: DataFrame, key: str, seed: int = 42, position_col: str = "position",
                   group_cols: list[str] | None = None) -> DataFrame:
    """Permute rows reproducibly: number them from 0 by MD5('shuffle:<seed>:' + key), ties by key."""
    keyed = df.withColumn("_shuffle", shuffle_key(key, seed))
    return number_within_groups(
        keyed, ["_shuffle", key], group_cols, position_col, bucket_value=hex_prefix_number(F.col("_shuffle"))
    ).drop("_shuffle")


def dataset_membership(position: Column, a: int, b: int) -> Column:
    """Datasets holding a row at class position ``position``.

    test holds [0, a), train_1 [a, b) and train_2 [a, end), so train_1 is a
    subset of train_2 and test overlaps neither.
    """
    return (
        F.when(position < a, F.array(F.lit("test")))
        .when(position < b, F.array(F.lit("train_1"), F.lit("train_2")))
        .otherwise(F.array(F.lit("train_2")))
    )


def build_datasets(df: DataFrame, label: str, key: str, a: int, b: int, seed: int = 42) -> DataFrame:
    """Test, train_1 and train_2 in one pass: rank once per class, explode membership, shuffle each dataset."""
    ranked = class_positions(df, label, key, "_class_position")
    members = ranked.withColumn(
        "dataset", F.explode(dataset_membership(F.col("_class_position"), a, b))
    ).drop("_class_position")
    # The shuffle numbering reads its input several times; a reliable
    # checkpoint keeps the class ranking from being recomputed for each read.
    workspace_root(df.sparkSession)
    return seeded_shuffle(members.checkpoint(eager=True), key, seed, "position", ["dataset"])


def train_test_split(df: DataFrame, key: str, seed: int = 42, train_percent: int = 80,
                     side_col: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test' by the MD5 bucket of its key (about 80/20, not stratified)."""
    return df.withColumn(side_col, split_side(key, seed, train_percent))


def keyless_split(df: DataFrame, seed: int = 42, train_percent: int = 80, side_col: str = "split") -> DataFrame:
    """Tag rows 'train' or 'test' for input without a key: a seeded hash of the whole row.

    Unlike ``randomSplit`` the side depends only on the row's values, so it
    is the same whatever the partitioning, and repeated rows share a side.
    """
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    side = F.when(F.pmod(row_hash, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(side_col, side)


def number_copies(df: DataFrame, out: str = "copy") -> DataFrame:
    """Number equal rows from 0, so that rows without a key can be told apart.

    Copies are counted and then written out again.  So the numbers do not
    depend on the partitioning, and many copies of one row are a single row
    in the shuffle.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias(out))


def split_parts(df: DataFrame, key: str, seed: int = 42, train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """The train and test parts of a key-hash split."""
    side = split_side(key, seed, train_percent)
    return df.where(side == "train"), df.where(side == "test")


def class_counts(df: DataFrame, label: str, key: str) -> DataFrame:
    """Distinct keys per non-null label, largest class first, ties by label."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count_distinct(key).alias("n"))
        .orderBy(F.desc("n"), F.asc(label))
    )


def balanced_training_set(df: DataFrame, label: str, key: str, classes: tuple = (0, 1)) -> DataFrame:
    """Cut to equal class sizes: each class keeps its k smallest keys, k the smaller class size."""
    sizes = {r[label]: r["n"] for r in df.where(F.col(label).isin(*classes)).groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    k = min(sizes.get(c, 0) for c in classes)
    return class_slice(df.where(F.col(label).isin(*classes)), label, key, 0, k)
