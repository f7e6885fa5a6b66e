"""Random forests for very many sparse rows.

Spark ML's forest holds a number for each of the 20,000 buckets of every row, so
its time and memory go into buckets that a comment has no words in.  Here each
tree is grown by a task of its own, from the filled buckets alone.  The result is
Spark ML's own model.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chances of a bootstrap sample to hold a row at most 0, 1, 2, ... times.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]).tolist()
_NODES = ("treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
          "leftChild int, rightChild int, featureIndex int, threshold double")


def fit_sparse_forest(trees: RandomForestClassifier, vectors: DataFrame, key: str, shares: int, path: str) -> RandomForestClassificationModel:
    """Fit the forest that ``trees`` describes, each tree on a bootstrap sample of one of ``shares`` shares of the rows.

    Rows are dealt and drawn by hashes of their key, so the same rows give the
    same forest however they are partitioned.  Features must not be negative.
    The model is saved under ``path``, which must be new.
    """
    n_trees, seed = trees.getNumTrees(), trees.getSeed()
    # One row is enough for a forest of bare roots, which carries all settings of the model.
    roots = trees.fit(vectors.limit(1))
    vector = F.unwrap_udt(trees.getFeaturesCol())
    share = F.pmod(F.xxhash64(F.lit("share"), key), F.lit(shares)).cast("int")
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "tree", key), 11) / F.lit(2.0 ** 53)
    samples = vectors.select(
        key, F.col(trees.getLabelCol()).cast("int").alias("label"), vector["indices"].alias("buckets"), vector["values"].alias("values"),
        F.explode(F.sequence(share, F.lit(n_trees - 1), F.lit(shares))).alias("tree"),
    ).withColumn("copies", sum((drawn >= p).cast("int") for p in _AT_MOST)).where("copies > 0").drop(key)
    grow = _grower(roots.numFeatures, roots.numClasses, trees.getMaxDepth(), seed)
    nodes = samples.repartition(n_trees, "tree").groupBy("tree").applyInArrow(grow, _NODES)

    roots.save(path)
    inner = F.col("leftChild") >= 0
    split = F.struct("featureIndex", F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                     F.lit(-1).alias("numCategories"))
    names = ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild"]
    nodes.select("treeID", F.struct(*names, split.alias("split")).alias("nodeData")).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)


def _grower(n_buckets: int, n_classes: int, max_depth: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    def grow(sample: pa.Table) -> pa.Table:
        tree = sample["tree"][0].as_py()
        buckets, values = (sample[c].combine_chunks() for c in ("buckets", "values"))
        weights = np.zeros((len(sample), n_classes))
        weights[np.arange(len(sample)), sample["label"].to_numpy()] = sample["copies"].to_numpy()
        rows = np.repeat(np.arange(len(sample), dtype=np.int32), buckets.value_lengths().to_numpy())
        nodes = grow_tree(weights, rows, buckets.flatten().to_numpy(), values.flatten().to_numpy(), n_buckets, max_depth,
                          np.random.default_rng([seed, tree]))
        counts = nodes.pop("counts")
        total = counts.sum(axis=1)
        columns = {"treeID": np.full(len(total), tree), "id": np.arange(len(total)), "prediction": counts.argmax(axis=1).astype(float),
                   "impurity": 1 - np.square(counts / total[:, None]).sum(axis=1), "impurityStats": list(counts),
                   "rawCount": total.astype(np.int64), **nodes}
        types = {"double": pa.float64(), "int": pa.int32(), "bigint": pa.int64(), "array<double>": pa.list_(pa.float64())}
        return pa.table({name: pa.array(columns[name], types[kind]) for name, kind in (c.split() for c in _NODES.split(", "))})

    return grow


def grow_tree(weights: np.ndarray, rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, n_buckets: int, max_depth: int,
              rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow one classification tree, level by level, by the Gini impurity.

    ``weights`` has a row's weight in the column of its class; ``rows``,
    ``buckets`` and ``values`` list the filled buckets of all rows.  Every node
    tries about the square root of the number of buckets, drawn at random.
    Rows with a larger value than the threshold go right.
    """
    chance = np.uint32(math.ceil(math.sqrt(n_buckets)) / n_buckets * (2 ** 32 - 1))
    bucket_marks = rng.integers(2 ** 32, size=n_buckets, dtype=np.uint32)
    node, first, counts, levels = np.zeros(len(weights), dtype=np.int32), 0, weights.sum(axis=0, keepdims=True), []
    for depth in range(max_depth + 1):
        level = {"counts": counts, "gain": np.full(len(counts), -1.0), "threshold": np.zeros(len(counts)),
                 **{c: np.full(len(counts), -1, dtype=np.int32) for c in ("leftChild", "rightChild", "featureIndex")}}
        levels.append(level)
        if depth == max_depth:
            break
        # Only the filled buckets of rows that are still on their way matter from here on.
        going = node[rows] >= first
        rows, buckets, values = rows[going], buckets[going], values[going]
        at = node[rows] - first
        mark = (rng.integers(2 ** 32, size=len(counts), dtype=np.uint32)[at] ^ bucket_marks[buckets]) * np.uint32(0x85EBCA6B)
        mark = (mark ^ (mark >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        tried = np.flatnonzero(((mark ^ (mark >> np.uint32(16))) < chance) & (values > 0))
        best, bucket, threshold, gain, right = _best_splits(counts, at[tried], buckets[tried], values[tried], weights[rows[tried]])
        if not len(best):
            break
        next_first = first + len(counts)
        level["gain"][best], level["threshold"][best], level["featureIndex"][best] = gain, threshold, bucket
        level["leftChild"][best] = next_first + 2 * np.arange(len(best))
        level["rightChild"][best] = level["leftChild"][best] + 1
        to_right = rows[(buckets == level["featureIndex"][at]) & (values > level["threshold"][at])]
        moving = np.flatnonzero(node >= first)
        node[moving] = level["leftChild"][node[moving] - first]
        node[to_right] += 1
        counts = np.stack([counts[best] - right, right], axis=1).reshape(-1, counts.shape[1])
        first = next_first
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}


def _best_splits(counts: np.ndarray, at: np.ndarray, buckets: np.ndarray, values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes that gain by a split, and of each the best one: bucket, threshold, gain and the weights that go right."""
    order = np.lexsort((-values, buckets, at))
    at, buckets, values = at[order], buckets[order], values[order]
    above = np.cumsum(weights[order], axis=0)
    # A split lies below the last of equal values; below the smallest value of a bucket come the rows without it.
    last = np.append((at[1:] != at[:-1]) | (buckets[1:] != buckets[:-1]), True)[:len(at)]
    cuts = np.flatnonzero(last | np.append(values[1:] != values[:-1], True)[:len(at)])
    before = np.vstack([np.zeros((1, counts.shape[1])), above[last]])[np.cumsum(last)[cuts] - last[cuts]]
    right = above[cuts] - before
    left = counts[at[cuts]] - right
    both = left.sum(axis=1) > 0
    cuts, left, right = cuts[both], left[both], right[both]
    below = np.where(last[cuts], 0.0, np.append(values, 0.0)[cuts + 1])
    purity = lambda c: np.square(c).sum(axis=1) / c.sum(axis=1)
    whole = counts[at[cuts]]
    gain = (purity(left) + purity(right) - purity(whole)) / whole.sum(axis=1)
    ranked = np.lexsort((-gain, at[cuts]))
    ranked = ranked[gain[ranked] > 1e-12]
    best, place = np.unique(at[cuts][ranked], return_index=True)
    chosen = ranked[place]
    return best, buckets[cuts[chosen]], (values[cuts[chosen]] + below[chosen]) / 2, gain[chosen], right[chosen]
