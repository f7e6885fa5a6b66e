import numpy as np

from textmod.operators import model as clf
from textmod.operators.sparse_forest import _best_splits, grow_tree
from textmod.sources.models import load_model, save_model
from tests.test_model import SMALL, _separable


def _rows(n=400, n_buckets=9, seed=3):
    # Made-up rows: few filled buckets, with repeated values.
    rng = np.random.default_rng(seed)
    dense = rng.integers(0, 4, size=(n, n_buckets)) * (rng.random((n, n_buckets)) < 0.4) * 0.5
    label = ((dense[:, 2] > 0.5) ^ (rng.random(n) < 0.2)).astype(int)
    weights = np.zeros((n, 2))
    weights[np.arange(n), label] = rng.integers(1, 4, size=n)
    rows, buckets = np.nonzero(dense)
    return dense, weights, rows.astype(np.int32), buckets.astype(np.int32), dense[rows, buckets]


def test_best_split_is_that_of_all_splits():
    dense, weights, rows, buckets, values = _rows()
    purity = lambda w: np.square(w.sum(axis=0)).sum() / w.sum()
    node = np.arange(len(dense)) % 3
    counts = np.stack([weights[node == i].sum(axis=0) for i in range(3)])
    best, bucket, threshold, gain, right = _best_splits(counts, node[rows], buckets, values, weights[rows])
    assert best.tolist() == [0, 1, 2]
    for i in range(3):
        x, w = dense[node == i], weights[node == i]
        gains = [(purity(w[x[:, b] > t]) + purity(w[x[:, b] <= t]) - purity(w)) / w.sum() for b in range(x.shape[1]) for t in (0.25, 0.75, 1.25)]
        assert np.isclose(gain[i], max(gains))
        assert right[i].tolist() == w[x[:, bucket[i]] > threshold[i]].sum(axis=0).tolist()


def test_every_row_reaches_the_leaf_that_counts_it():
    dense, weights, rows, buckets, values = _rows()
    tree = grow_tree(weights, rows, buckets, values, dense.shape[1], 6, np.random.default_rng(1))
    reached = np.zeros_like(tree["counts"])
    for x, w in zip(dense, weights):
        at = 0
        while tree["leftChild"][at] >= 0:
            at = tree["leftChild" if x[tree["featureIndex"][at]] <= tree["threshold"][at] else "rightChild"][at]
        reached[at] += w
    leaves = tree["leftChild"] < 0
    assert leaves.sum() > 5 and (reached[leaves] == tree["counts"][leaves]).all() and not reached[~leaves].any()


def test_many_shares_are_fitted_from_filled_buckets_only(spark, out_dir, monkeypatch):
    corpus, wide, fit = _separable(spark, n=600), [], clf.RandomForestClassifier.fit

    def fit_and_record(self, rows):
        wide.append(rows.count())
        return fit(self, rows)

    monkeypatch.setattr(clf.RandomForestClassifier, "fit", fit_and_record)
    train = lambda rows: clf.fit_classifier(rows, "comment_id", "content", "label", SMALL, rows_per_share=150, max_shares=3)
    model, again = train(corpus), train(corpus.repartition(5))
    assert wide == [1, 1]
    trees = [t.toDebugString.split("\n", 1)[1] for t in clf.forest(model).trees]
    assert len(set(trees)) == SMALL.num_trees and trees == [t.toDebugString.split("\n", 1)[1] for t in clf.forest(again).trees]
    save_model(model, f"{out_dir}/sparse")
    scores = [clf.score(m, corpus, "content", keep=["comment_id", "label"]) for m in (model, load_model(f"{out_dir}/sparse", reuse=False))]
    assert sorted(scores[0].collect()) == sorted(scores[1].collect())
    assert scores[0].where("label = predicted_label").count() > 0.8 * corpus.count()
