"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from textmod.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, node int, root int"


def all_pairs(rows):
    """(n_links, component_id, kept) of every vec_id, from all pairs with one label."""
    ids, x, labels = zip(*rows)
    x = np.array(x, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    root = np.array(ids)
    while True:
        lowest = np.where(linked, root, root.max()).min(axis=1)
        if (lowest == root).all():
            break
        root = lowest
    return {i: (int(n) - 1, int(r), bool(r == i)) for i, n, r in zip(ids, linked.sum(axis=1), root)}


def found(spark, rows):
    table = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], SCHEMA).repartition(4)
    return [(r.vec_id, (r.n_links, r.component_id, r.kept)) for r in vector_duplicates.near_duplicate_vectors(table).collect()]


@pytest.fixture(scope="module")
def rows():
    """Lone vectors, pairs, equal vectors, a chain, two dense groups side by side, and one group with a wide rim."""
    rng = np.random.default_rng(7)

    def near(centre, n, noise):
        return centre + noise * rng.normal(size=(n, 32)) / np.sqrt(32)

    base = rng.normal(size=(400, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = base[1] + 0.33 * base[2]
    turn = np.linspace(0, 2, 25)[:, None]
    x = np.vstack([base, near(base[:60], 60, 0.2), np.tile(base[5], (30, 1)), near(base[1], 60, 0.05), near(side / np.linalg.norm(side), 60, 0.05),
                   near(base[3], 80, 0.15), near(base[3], 60, 0.35), np.cos(turn) * base[8] + np.sin(turn) * base[9]])
    labels = np.where(np.arange(len(x)) < 400, np.arange(len(x)) % 2, 1)
    return [(int(i), v.tolist(), int(label)) for i, v, label in zip(rng.permutation(10_000), x, labels)]


def test_links_match_all_pairs(spark, rows):
    odd = [(20_000, None, 1), (20_001, [0.0] * 32, 1), (20_002, [float("nan")] * 32, 1), (20_003, [None] * 32, 1), (20_004, rows[0][1], None),
           (20_005, [1.0], 1), (20_006, [], 0)]
    got = found(spark, rows + odd + [(None, rows[0][1], 0)] + rows[:5])
    want = all_pairs(rows) | {i: (0, i, True) for i, *_ in odd} | {None: (0, None, False)}
    assert len(got) == len(rows) + len(odd) + 6
    assert {i: g for i, g in got if g != want[i]} == {}


def test_empty_tables_and_lone_vectors(spark):
    assert found(spark, []) == []
    assert found(spark, [(4, [1.0, 2.0], 3)]) == [(4, (0, 4, True))]
    assert found(spark, [(4, None, 3)]) == [(4, (0, 4, True))]
