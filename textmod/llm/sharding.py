"""Sharding by a hierarchical weighted hash tree.

Shards hang in racks, racks in regions.  A row descends from the root: at each
level every child draws ``-ln(u) / weight`` from a hash of the row's key and
the child's name, and the smallest draw wins.  A child is thus chosen in
proportion to its weight, and a draw depends on nothing but that child: when
weights change inside one subtree, only that subtree gains or loses rows, and
a subtree added beside the others takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.prefix_sums import add_total_before, hash_order
from textmod.llm.stages import documents, stored

SHARDS = 24


@dataclass(frozen=True)
class Tree:
    """Shard weights by region and rack; shards are numbered from 0 in this order."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @staticmethod
    def even(regions: int, racks: int, shards: int) -> Tree:
        return Tree((((1.0,) * shards,) * racks,) * regions)

    def with_region(self, racks: tuple[tuple[float, ...], ...]) -> Tree:
        """The tree with one more region, whose shards get the next numbers."""
        return Tree((*self.regions, racks))


PRODUCTION_TREE = Tree.even(regions=3, racks=2, shards=4)


def _weight(node) -> float:
    return float(node) if not isinstance(node, tuple) else sum(map(_weight, node))


def _winner(key: Column, path: str, weights: list[float]) -> Column:
    """Index of the child with the smallest weighted draw."""
    def draw(i: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{i}")), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / F.lit(weights[i])).alias("draw"), F.lit(i).alias("child"))

    open_ = [i for i, w in enumerate(weights) if w > 0]
    if len(open_) == 1:
        return F.lit(open_[0])
    return F.least(*map(draw, open_))["child"]


def _by_value(selector: Column, choices: list[Column]) -> Column:
    return reduce(lambda rest, i: F.when(selector == i, choices[i]).otherwise(rest),
                  range(len(choices) - 1), choices[-1])


def shard_of(df: DataFrame, key: Column, tree: Tree, out_col: str = "shard") -> DataFrame:
    """Add each row's shard number; no shuffle.  Rows with equal keys, null included, share a shard."""
    racks, shards, first = [], [], 0
    for r, region in enumerate(tree.regions):
        racks.append(_winner(key, f"{r}", [_weight(rack) for rack in region]) if _weight(region) else F.lit(0))
        leaves = []
        for k, rack in enumerate(region):
            leaves.append((_winner(key, f"{r}/{k}", list(rack)) if _weight(rack) else F.lit(0)) + F.lit(first))
            first += len(rack)
        shards.append(leaves)
    region = _winner(key, "", [_weight(x) for x in tree.regions])
    return (df.withColumn("_region", region)
            .withColumn("_rack", _by_value(F.col("_region"), racks))
            .withColumn(out_col, _by_value(F.col("_region"), [_by_value(F.col("_rack"), x) for x in shards]).cast("int"))
            .drop("_region", "_rack"))


def with_slots(df: DataFrame, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in hash order of the key (a narrow stored table)."""
    keyed = df.withColumn("_order", hash_order(F.col(key)))
    return add_total_before(keyed, shard, ["_order", key], F.lit(1), "slot").drop("_order")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards, and say where it goes once a 25th is added.

    ``size`` is the text's UTF-8 bytes plus 8 (a null text counts no bytes and
    has a null checksum).  The new shard opens a region of its own, so
    ``grown_shard`` is either the old shard or the new one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)
    rows = documents(spark, tables_dir).select(
        "doc_id", size.cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = shard_of(rows, F.col("doc_id"), PRODUCTION_TREE)
    placed = shard_of(placed, F.col("doc_id"), PRODUCTION_TREE.with_region(((1.0,),)), "grown_shard")
    return with_slots(stored(placed, "shards")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
