"""Near-duplicate vectors, through a graph of nearest neighbours that refines itself.

Every vector keeps a short list of the nearest vectors met so far.  Vectors that
lie on the same sides of random planes start out on each other's lists.  From
then on, neighbours of neighbours meet: all vectors that list a vector, or are on
its list, are compared with each other, unless they have met before.  Neighbours
at or above the threshold are links, and links form groups.

A list that holds nothing but links may lack some.  The lists of its group are
then enlarged to the whole group.  Such a group is dense, so few of its pairs
need to be compared: all vectors within half the threshold's angle of the
group's centre are linked with each other, and are counted at once.  Only those
farther out are compared with the rest, tile by tile, which gives counts, not
pairs.

At the end, links of a sample are counted against all vectors.  If too many are
missing, the search goes on from its lists, with other planes and longer lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.llm.components import connected_components
from textmod.llm.stages import stored
from textmod.sources.tables import read_table

#: Least cosine of near duplicates.
THRESHOLD = 0.93
#: Neighbours listed at first.
LISTED = 12
#: Share of the links of a sample that must be found, and vectors in that sample.
RECALL = 0.98
AUDITED = 512
# Orders in which vectors are laid out to find first neighbours, and the neighbours in a row that are then compared.
_ORDERS = 4
_ROW = 128
_PLANES = 62
# Most vectors around one that are compared at a time, links of a vector in one task, and vectors in a tile of a group.
_AROUND = 64
_HUB = 2048
_TILE = 4096


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _met(nodes: np.ndarray, units: np.ndarray, fresh: np.ndarray, reach: np.ndarray, listed: int) -> tuple[np.ndarray, ...]:
    """For groups of vectors (group x member), each member's nearest others that beat its ``reach``.

    A node of -1 fills a group up.  Pairs of which neither is fresh have met before.
    """
    scores = units @ units.transpose(0, 2, 1)
    real = nodes >= 0
    new = (fresh[:, :, None] | fresh[:, None, :]) & real[:, :, None] & real[:, None, :] & (nodes[:, :, None] != nodes[:, None, :])
    scores[~new | (scores <= reach[:, :, None])] = -2
    nearest = np.argpartition(-scores, min(listed, nodes.shape[1]) - 1, axis=2)[:, :, :listed]
    kept = np.take_along_axis(scores, nearest, 2)
    group, member, at = np.nonzero(kept > -2)
    return nodes[group, member], nodes[group, nearest[group, member, at]], kept[group, member, at]


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Bounds of the runs of rows that are equal in all columns."""
    changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def _padded(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows of each group, filled up to the size of the largest, and which of them are real."""
    at = starts[:, None] + np.arange((ends - starts).max())
    real = at < ends[:, None]
    return np.where(real, at, 0), real


def _first_neighbours(listed: int, row: int):
    """Compare vectors with those laid out next to them, and tie each to the first one in the row that it is linked with."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, units = batch["node"].to_numpy(), _units(batch["embedding"])
            edges = _edges(batch["layout"].to_numpy(), batch["label"].to_numpy())
            for a, b in zip(edges, edges[1:]):
                for low in range(a, b, row):
                    own, x = nodes[low:min(b, low + row)], units[low:min(b, low + row)]
                    ones = np.ones((1, len(own)), bool)
                    node, other, score = _met(own[None], x[None], ones, np.full(ones.shape, -1.5), listed)
                    linked = np.where(x @ x.T >= THRESHOLD, own, np.iinfo(np.int64).max).min(axis=1)
                    tied = np.flatnonzero(linked < own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([node, own[tied]])), pa.array(np.concatenate([other, linked[tied]])),
                         pa.array(np.concatenate([score, np.full(len(tied), 2.0)]))], ["node", "other", "score"])

    return compare


def _neighbours_of_neighbours(listed: int):
    """Compare the vectors around each vector; rows are sorted by it."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre, nodes, fresh, reach = (batch[c].to_numpy(zero_copy_only=False) for c in ("centre", "node", "fresh", "reach"))
            units = _units(batch["embedding"])
            edges = _edges(centre)
            starts = np.concatenate([np.arange(a, b, _AROUND) for a, b in zip(edges, edges[1:])])
            ends = np.append(starts[1:], len(nodes))
            for i in range(0, len(starts), 256):
                at, real = _padded(starts[i:i + 256], ends[i:i + 256])
                found = _met(np.where(real, nodes[at], -1), units[at], fresh[at], reach[at], listed)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "other", "score"])

    return compare


def _laid_out(points: DataFrame, seed: int) -> DataFrame:
    """Every vector once for each order, sorted by the sides of random planes that it lies on."""
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch["embedding"])
            for layout in range(_ORDERS):
                planes = np.random.default_rng([seed, layout]).normal(size=(units.shape[1], _PLANES))
                code = (units @ planes > 0) @ (1 << np.arange(_PLANES, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(code), layout, np.int32)), pa.array(code), *(batch[c] for c in ("label", "node", "embedding"))],
                    ["layout", "code", "label", "node", "embedding"])

    kind = points.schema["embedding"].dataType.simpleString()
    order = ["layout", "label", "code", "node"]
    rows = points.select("label", "node", "embedding").mapInArrow(sides, f"layout int, code long, label long, node long, embedding {kind}")
    return stored(rows, "vector-layouts").repartitionByRange(*order).sortWithinPartitions(*order)


def _shortened(lists: DataFrame, listed: int) -> DataFrame:
    order = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return (lists.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= listed).drop("_n"))


def _refined(points: DataFrame, lists: DataFrame, listed: int) -> DataFrame:
    """Let neighbours of neighbours meet until that yields next to no new links."""
    before, links = -1, lists.where(F.col("score") >= THRESHOLD).count()
    while links > 1.001 * before:
        reach = lists.groupBy("node").agg(F.when(F.count("*") >= listed, F.min("score")).otherwise(-1.5).alias("reach"))
        around = stored(
            lists.select(F.col("node").alias("centre"), F.col("other").alias("node"), "fresh")
            .unionAll(lists.select(F.col("other").alias("centre"), "node", "fresh"))
            .groupBy("centre", "node").agg(F.max("fresh").alias("fresh")), "vector-meetings")
        busy = around.groupBy("centre").agg(F.max("fresh").alias("any"), F.ceil(F.count("*") / _HUB).alias("parts")).where("any").drop("any")
        met = (around.join(busy, "centre").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
               .join(points.select("node", "embedding").join(reach, "node"), "node")
               .repartition("centre", "part").sortWithinPartitions("centre", "part", "node")
               .select("centre", "node", "fresh", "reach", "embedding")
               .mapInArrow(_neighbours_of_neighbours(listed), "node long, other long, score double"))
        lists = stored(_shortened(lists.withColumn("fresh", F.lit(False)).unionByName(met.withColumn("fresh", F.lit(True))), listed), "vector-neighbours")
        before, links = links, lists.where(F.col("score") >= THRESHOLD).count()
    return lists


def _whole_group_links(points: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, n_links) of all members of the given groups (root), each counted against its whole group."""
    half = float(np.cos(np.arccos(THRESHOLD) / 2)) + 1e-9
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    members = stored(points.join(groups, "node").withColumn("_size", size)
                     .withColumn("unit", F.transform("embedding", lambda x: x.cast("double") / F.col("_size"))).drop("_size", "embedding"), "crowded-vectors")
    mean = (members.select("root", F.posexplode("unit")).groupBy("root", "pos").agg(F.sum("col").alias("x"))
            .groupBy("root").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda p: p["x"]).alias("centre")))
    along = F.aggregate(F.zip_with("unit", "centre", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("centre", F.lit(0.0), lambda s, x: s + x * x))
    placed = stored(members.join(mean, "root").withColumn("inner", along > half * length).drop("centre"), "crowded-vectors")
    sizes = placed.groupBy("root").agg(F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("inside"),
                                       F.ceil(F.count_if(~F.col("inner")) / _TILE).alias("outer_tiles"), F.ceil(F.count("*") / _TILE).alias("tiles"))
    placed = placed.join(sizes, "root")
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    outer_tile = F.pmod(F.xxhash64("node"), F.greatest("outer_tiles", F.lit(1)))
    outer = placed.where("NOT inner").select("root", "node", "copies", "unit", outer_tile.alias("a"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("b"))
    outer = outer.toDF("root", "node", "copies", "unit", "a", "b")
    everyone = placed.where("outer_tiles > 0").select(
        "root", "node", "copies", "unit", "inner", F.explode(F.sequence(F.lit(0), F.col("outer_tiles") - 1)).alias("a"), tile.alias("b"))

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"node": np.zeros(0, np.int64), "n_links": np.zeros(0, np.int64)})
        linked = np.stack(left["unit"]) @ np.stack(right["unit"]).T >= THRESHOLD
        inner = right["inner"].to_numpy()
        return pd.DataFrame({"node": np.concatenate([left["node"], right["node"][inner]]),
                             "n_links": np.concatenate([linked @ right["copies"].to_numpy(), left["copies"].to_numpy() @ linked[:, inner]])})

    compared = (outer.groupBy("root", "a", "b").cogroup(everyone.groupBy("root", "a", "b")).applyInPandas(count, "node long, n_links long"))
    at_once = placed.where("inner").select("node", F.col("inside").alias("n_links"))
    # Each vector has been counted as a link of its own.
    return at_once.unionAll(compared).groupBy("node").agg((F.sum("n_links") - 1).alias("n_links"))


def _audit(points: DataFrame, found: DataFrame) -> float:
    """Share of the links of a sample that were found; half of the sample is linked."""
    order = F.xxhash64("node")
    some = [found.where(c).orderBy(order).limit(AUDITED // 2) for c in ("n_links >= copies", "n_links < copies")]
    sample = points.join(F.broadcast(some[0].unionAll(some[1]).select("node", "n_links")), "node").select("node", "label", "embedding", "n_links", "copies").toArrow()
    if not len(sample):
        return 1.0
    sample = sample.combine_chunks()
    asked, labels, nodes = _units(sample["embedding"].combine_chunks()), sample["label"].to_numpy(), sample["node"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(nodes), np.int64)
        for batch in batches:
            linked = (asked @ _units(batch["embedding"]).T >= THRESHOLD) & (labels[:, None] == batch["label"].to_numpy())
            total += linked @ batch["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(total)], ["node", "n"])

    true = {r.node: r.n - 1 for r in points.select("label", "embedding", "copies").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).collect()}
    hit = sum(min(n, true[node]) for node, n in zip(nodes.tolist(), sample["n_links"].to_pylist()))
    return hit / sum(true.values()) if any(true.values()) else 1.0


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors are linked if they have the same label and a cosine of THRESHOLD or
    more; ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest vec_id reachable.  Vectors without a label,
    and those that are null, zero, of another length than most, or hold null or
    non-finite components, link with nothing.  Repeated rows count once.  A
    row without a vec_id links with nothing and has no component_id.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.col("label").isNotNull(), F.xxhash64("label")).alias("label"), "embedding")
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)")
    length = usable.agg(F.mode(F.size("embedding"))).first()[0]
    classes = stored(usable.where(F.size("embedding") == F.lit(length)).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    points, lists, ties, attempt = classes.select("node", "label", "embedding", "copies"), None, None, 0
    while True:
        listed, row = LISTED << attempt, _ROW << attempt
        met = stored(_laid_out(points, attempt).mapInArrow(_first_neighbours(listed, row), "node long, other long, score double"), "vector-neighbours")
        new_ties = met.where("score = 2").select("node", "other")
        first = met.where("score < 2").withColumn("fresh", F.lit(True))
        ties = new_ties if ties is None else ties.unionAll(new_ties)
        lists = _refined(points, stored(_shortened(first if lists is None else lists.unionByName(first), listed), "vector-neighbours"), listed)
        links = lists.where(F.col("score") >= THRESHOLD).select("node", "other")
        roots = stored(connected_components(links.unionAll(ties).toDF("a", "b")), "vector-groups")
        groups = roots.unionAll(roots.select("root", "root").distinct()).toDF("node", "root")
        full = links.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") >= listed).join(groups, "node").select("root").distinct()
        crowded = stored(groups.join(full, "root", "left_semi"), "crowded-groups")
        pairs = links.unionAll(links.select("other", "node")).distinct()
        listed_links = (pairs.join(crowded, "node", "left_anti").join(points.select(F.col("node").alias("other"), "copies"), "other")
                        .groupBy("node").agg(F.sum("copies").alias("n_links")))
        listed_links = listed_links.join(points.select("node", "copies"), "node").select("node", (F.col("n_links") + F.col("copies") - 1).alias("n_links"))
        counts = listed_links.unionAll(_whole_group_links(points, crowded))
        found = stored(classes.join(counts, "node", "left").join(groups, "node", "left")
                       .select("node", "first", "copies", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")), "vector-links")
        if _audit(points, found) >= RECALL:
            break
        attempt += 1
    smallest = found.groupBy("root").agg(F.min("first").alias("component_id"))
    by_vector = classes.select("node", "label", "embedding").join(found.join(smallest, "root").select("node", "n_links", "component_id"), "node").drop("node")
    linked = rows.where("vec_id IS NOT NULL").join(by_vector, ["label", "embedding"], "left")
    return linked.unionByName(rows.where("vec_id IS NULL"), allowMissingColumns=True).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
