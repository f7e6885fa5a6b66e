"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree splits the vectors at each level by a random direction, at the
median of the node, so equal numbers of vectors reach every leaf.  A query
walks all trees through one priority queue: it holds the branches not taken,
ordered by how far the query lies from the split, and the nearest branch of
any tree is opened next.  The vectors of the leaves so found are ranked by
their exact cosine.

Trees are fitted on a bounded sample, and every vector is indexed.  Equal
vectors are indexed once, with their smallest ids.

How many leaves a query must open depends on the number of vectors and on how
they lie, so it is measured: some vectors of the sample are compared with all
others there, and as many leaves are opened as it takes to meet nearly all of
their neighbours.  Neighbours in a sample lie farther off than those in the
whole table, so the latter are found at least as often.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.llm.stages import stored
from textmod.sources.tables import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
TREES = 12
LEAF_VECTORS = 128
#: Least leaves opened per query, over all trees.
OPENED_LEAVES = 160
#: Share of the true neighbours that a search should find.
RECALL = 0.95
#: Vectors of the sample whose neighbours are looked up to measure that.
PROBES = 400
#: Most vectors that the trees are fitted on, about.
SAMPLE = 50_000
# Least leaves of one tree that are ranked by the same task at a time, most such groups of a large
# tree, and about the most vectors in them.
_LEAVES_PER_GROUP = 16
_GROUPS = 16
_GROUP_VECTORS = 32_000


@dataclass
class Forest:
    """Directions by tree and level; split points by tree and node, numbered as in a heap."""

    directions: np.ndarray
    splits: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @staticmethod
    def fit(sample: np.ndarray, rows: int) -> Forest:
        """Trees with leaves of about LEAF_VECTORS of ``rows`` vectors, but no deeper than the sample can split."""
        depth = max(0, int(np.log2(max(1, min(rows / LEAF_VECTORS, len(sample) / 4)))))
        rng = np.random.default_rng(5)
        directions = rng.normal(size=(TREES, depth, sample.shape[1])).astype(np.float32)
        splits = np.zeros((TREES, 1 << depth), dtype=np.float32)
        for tree in range(TREES):
            node = np.ones(len(sample), dtype=np.int64)
            for level in range(depth):
                along = sample @ directions[tree, level]
                order = np.lexsort((along, node))
                first, size = np.unique(node[order], return_index=True, return_counts=True)[1:]
                splits[tree, node[order][first]] = along[order][first + size // 2]
                node = 2 * node + (along >= splits[tree, node])
        return Forest(directions, splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        out = np.ones((len(vectors), TREES), dtype=np.int64)
        for tree in range(TREES):
            for level in range(self.depth):
                out[:, tree] = 2 * out[:, tree] + (vectors @ self.directions[tree, level] >= self.splits[tree, out[:, tree]])
        return out

    def leaves_until(self, query: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """How many leaves a search opens, at most, until it meets each of the vectors in ``leaves``."""
        along = self.directions @ query
        away = np.zeros((TREES, 1), dtype=np.float32)
        for level in range(self.depth):
            gap = along[:, level, None] - self.splits[:, 1 << level:2 << level]
            crossed = np.maximum(away, np.abs(gap))
            away = np.stack([np.where(gap >= 0, crossed, away), np.where(gap >= 0, away, crossed)], axis=2).reshape(TREES, -1)
        nearest = away[np.arange(TREES), leaves - (1 << self.depth)].min(axis=1)
        return np.searchsorted(np.sort(away.ravel()), nearest, "right")

    def leaves_to_open(self, sample: np.ndarray, rows: int) -> int:
        """Leaves that a search must open to find RECALL of the neighbours among ``rows`` vectors."""
        ranks = min(len(sample) - 1, max(1, round(NEIGHBOURS * len(sample) / max(1, rows))))
        if ranks < 1:
            return OPENED_LEAVES
        leaves, needed = self.leaves(sample), []
        for probe in np.random.default_rng(7).permutation(len(sample))[:PROBES]:
            scores = sample @ sample[probe]
            scores[probe] = -np.inf
            needed.append(self.leaves_until(sample[probe], leaves[np.argpartition(-scores, ranks - 1)[:ranks]]))
        return max(OPENED_LEAVES, int(np.quantile(np.concatenate(needed), RECALL, method="higher")))

    def search(self, query: np.ndarray, opened: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to look in, nearest first."""
        along = self.directions @ query
        queue, found = [(0.0, tree, 1, 0) for tree in range(TREES)], []
        while queue and len(found) < opened:
            away, tree, node, level = heapq.heappop(queue)
            while level < self.depth:
                gap = float(along[tree, level] - self.splits[tree, node])
                heapq.heappush(queue, (max(away, abs(gap)), tree, 2 * node + (gap < 0), level + 1))
                node, level = 2 * node + (gap >= 0), level + 1
            found.append((tree, node))
        return found


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _placed(forest, group_leaves: int, opened: int | None = None):
    """Rows by tree and group of leaves: a vector's own leaves, or those that a search from it opens."""
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                unit = _unit(part["embedding"]).astype(np.float32)
                where = [list(enumerate(x)) for x in forest.value.leaves(unit)] if opened is None else [forest.value.search(u, opened) for u in unit]
                groups: dict[tuple[int, int, int], list[int]] = {}
                for row, found in enumerate(where):
                    for tree, leaf in found:
                        groups.setdefault((row, tree, leaf // group_leaves), []).append(leaf)
                row, tree, group = np.array(list(groups), dtype=np.int64).reshape(-1, 3).T
                yield part[["class_id", "embedding"]].iloc[row].assign(tree=tree, leaf_group=group, leaves=list(groups.values()))

    return place


def _ranked(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The nearest classes to each query within a group of leaves, by exact cosine."""
    parts = [pd.DataFrame({"query_class": np.zeros(0, np.int64), "class_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    if len(queries) and len(rows):
        asked, vectors = _unit(queries["embedding"]), _unit(rows["embedding"])
        query_ids, ids = queries["class_id"].to_numpy(), rows["class_id"].to_numpy()
        at, leaf = np.repeat(np.arange(len(queries)), queries["leaves"].map(len)), np.concatenate(queries["leaves"].to_numpy())
        row_leaf = np.concatenate(rows["leaves"].to_numpy())
        for value in np.unique(row_leaf):
            own, inside = at[leaf == value], np.flatnonzero(row_leaf == value)
            for first in range(0, len(own), 256):
                some = own[first:first + 256]
                scores = asked[some] @ vectors[inside].T
                order = np.lexsort((np.broadcast_to(ids[inside], scores.shape), -scores))[:, :NEIGHBOURS + 1]
                parts.append(pd.DataFrame({"query_class": np.repeat(query_ids[some], order.shape[1]),
                                           "class_id": ids[inside][order.ravel()],
                                           "score": np.take_along_axis(scores, order, 1).ravel()}))
    found = pd.concat(parts[1:] or parts).sort_values(["query_class", "score", "class_id"], ascending=[True, False, True])
    return found.groupby("query_class").head(NEIGHBOURS + 1)


def nearest_neighbours(vectors: DataFrame, is_query: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other vectors of every query, by cosine.

    ``vectors`` has vec_id and embedding; ``is_query`` is a SQL condition.
    Vectors that are null, zero, of another length than most, without a vec_id,
    or hold null or non-finite components take no part.  Repeated rows count
    once, and of several vectors with one vec_id the nearest counts.  Ties go to
    the smaller vec_id.
    """
    finite = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
    valid = vectors.where(finite).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    length = valid.agg(F.mode(F.size("embedding"))).first()[0]
    empty = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], empty)
    valid = valid.where(F.size("embedding") == length)
    within = Window.partitionBy("embedding").orderBy("vec_id")
    members = stored(valid.withColumn("_n", F.dense_rank().over(within)).where(F.col("_n") <= NEIGHBOURS + 1)
                     .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("members"))
                     .withColumn("class_id", F.col("members")[0]), "vector-classes")
    queries = stored(valid.where(is_query).join(members.select("embedding", "class_id"), "embedding")
                     .select(F.col("vec_id").alias("query_id"), "class_id"), "vector-queries")
    total = members.count()
    sample = members.where(F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE / total)))
    fitted = sample.select("class_id", "embedding").orderBy("class_id").toPandas()
    unit = _unit(fitted["embedding"] if len(fitted) else pd.Series([np.ones(length)])).astype(np.float32)
    fit = Forest.fit(unit, total)
    forest, opened = vectors.sparkSession.sparkContext.broadcast(fit), fit.leaves_to_open(unit, total)
    group_leaves = max(_LEAVES_PER_GROUP, min((1 << fit.depth) // _GROUPS, (_GROUP_VECTORS << fit.depth) // max(1, total)))
    placed = "class_id long, embedding array<double>, tree long, leaf_group long, leaves array<long>"
    rows = members.select("class_id", "embedding")
    asked = rows.join(queries.select("class_id").distinct(), "class_id", "left_semi")
    group = ["tree", "leaf_group"]
    found = (asked.mapInPandas(_placed(forest, group_leaves, opened), placed).groupBy(*group)
             .cogroup(rows.mapInPandas(_placed(forest, group_leaves), placed).groupBy(*group))
             .applyInPandas(_ranked, "query_class long, class_id long, score double"))
    nearest = found.groupBy("query_class", "class_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_class").orderBy(F.desc("score"), "class_id")
    nearest = nearest.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= NEIGHBOURS + 1).drop("_n")
    listed = (nearest.join(members.select("class_id", "members"), "class_id")
              .select(F.col("query_class"), "score", F.explode("members").alias("vec_id")))
    answers = (queries.withColumnRenamed("class_id", "query_class").join(listed, "query_class").where("query_id <> vec_id")
               .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), f"vec_id % {QUERY_EVERY} = 0")
