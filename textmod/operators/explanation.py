"""Explaining a comment's hate probability by its words.

On its way through a tree of the forest, a comment passes splits that each test
one hash bucket.  The share of toxic training comments changes from node to
node, and each change is credited to the tested bucket.  Averaged over all trees,
the credits and the share at the roots add up to the probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.operators import model as clf
from textmod.operators.features import filtered_tokens, token_buckets

#: The row of a comment that holds what no word of it is credited with.
REST = -1
_COMMENTS = 128


def forest_nodes(model: PipelineModel, model_path: str) -> pd.DataFrame:
    """All nodes of a saved forest: tested bucket (-1 in a leaf), threshold, children, and the share of label 1.

    Their number is bounded by the forest's size and depth.
    """
    from pyspark.sql import SparkSession

    toxic = clf.label_positions(model)[1]
    stats = F.col("nodeData.impurityStats")
    share = F.lit(0.0) if toxic is None else stats[toxic] / F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)
    nodes = SparkSession.active().read.parquet(f"{model_path}/stages/*_{clf.forest(model).uid}/data").select(
        "treeID", "nodeData.id", "nodeData.split.featureIndex", F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        "nodeData.leftChild", "nodeData.rightChild", share.alias("share")).toPandas().sort_values(["treeID", "id"], ignore_index=True)
    # Ids count from 0 within a tree; children are named by their place in the whole table.
    first = nodes.groupby("treeID")["id"].transform(lambda ids: ids.index[0])
    for child in ("leftChild", "rightChild"):
        nodes[child] = np.where(nodes[child] >= 0, nodes[child] + first, -1)
    nodes.loc[nodes["leftChild"] < 0, "featureIndex"] = -1
    return nodes


def _credits(columns: dict[str, np.ndarray], features: np.ndarray) -> tuple[np.ndarray, float]:
    """Each comment's credit of every bucket, and the mean share at the roots."""
    roots = np.flatnonzero(columns["id"] == 0)
    credit = np.zeros_like(features)
    rows = np.arange(len(features))
    for root in roots:
        node = np.full(len(features), root)
        while len(inner := np.flatnonzero(columns["leftChild"][node] >= 0)):
            at, bucket = node[inner], columns["featureIndex"][node[inner]]
            left = features[rows[inner], bucket] <= columns["threshold"][at]
            node[inner] = np.where(left, columns["leftChild"][at], columns["rightChild"][at])
            credit[rows[inner], bucket] += columns["share"][node[inner]] - columns["share"][at]
    return credit / len(roots), float(columns["share"][roots].mean())


def explain(model: PipelineModel, model_path: str, comments: DataFrame, key: str, text: str) -> DataFrame:
    """(key, bucket, tokens, contribution) for every bucket that a comment has words in, and the REST."""
    nodes = forest_nodes(model, model_path)
    shared = comments.sparkSession.sparkContext.broadcast({c: nodes[c].to_numpy() for c in nodes.columns})
    size = clf.forest(model).numFeatures
    prepared = comments.select(key, F.col(text).alias(clf.TEXT_COL))
    for stage in model.stages[:-1]:
        if stage is not clf.label_indexer(model):
            prepared = stage.transform(prepared)
    vector = F.unwrap_udt("features")

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), _COMMENTS):
                part = frame.iloc[at:at + _COMMENTS]
                features = np.zeros((len(part), size))
                for row, (indices, values) in enumerate(zip(part["indices"], part["values"])):
                    features[row, indices] = values
                credit, base = _credits(shared.value, features)
                for row, (name, own) in enumerate(zip(part[key], part["indices"])):
                    credited = credit[row, own]
                    yield pd.DataFrame({key: name, "bucket": [*own, REST], "contribution": [*credited, base + credit[row].sum() - credited.sum()]})

    kind = comments.schema[key].dataType.simpleString()
    credits = prepared.select(key, vector["indices"].alias("indices"), vector["values"].alias("values")).mapInPandas(
        walk, f"{key} {kind}, bucket int, contribution double")
    words = token_buckets(filtered_tokens(comments.select(key, text), text, "_ft").select(key, F.explode("_ft").alias("token")), "token")
    words = words.groupBy(key, "bucket").agg(F.sort_array(F.collect_set("token")).alias("tokens"))
    return credits.join(words, [key, "bucket"], "left").select(
        key, "bucket", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"), "contribution")
