import random

import pytest
from pyspark.sql import functions as F

from textmod.operators import model as clf
from textmod.sources.models import ModelLoadError, load_model, save_model

SMALL = clf.ForestParams(num_trees=20, max_depth=5)


def _separable(spark, n=300, toxic_share=0.6, seed=1):
    # Made-up comments: toxic ones use one vocabulary, normal ones another.
    # Each forest node sees about sqrt(20,000) buckets, so the vocabularies are wide.
    rng = random.Random(seed)
    bad = ["hateful", "awful", "idiotic", "stupid"] + [f"bad{i}" for i in range(400)]
    good = ["lovely", "kind", "helpful", "great"] + [f"good{i}" for i in range(400)]
    rows = []
    for i in range(n):
        y = int(rng.random() < toxic_share)
        words = rng.choices(bad if y else good, k=40) + rng.choices(["day", "post", "team"], k=2)
        rows.append((i, " ".join(words), y))
    return spark.createDataFrame(rows, "comment_id bigint, content string, label int")


@pytest.fixture(scope="module")
def fitted(spark):
    corpus = _separable(spark)
    return clf.fit_classifier(corpus, "comment_id", "content", "label", SMALL), corpus


def test_toxic_majority_keeps_label_meaning(spark, fitted):
    model, _ = fitted
    # Label 1 is the majority, so it gets index 0 in the label stage.
    assert clf.label_positions(model) == [1, 0]
    probe = spark.createDataFrame([(1, " ".join(f"bad{i}" for i in range(0, 400, 5))),
                                   (2, " ".join(f"good{i}" for i in range(0, 400, 5)))], "comment_id bigint, t string")
    got = {r.comment_id: r for r in clf.score(model, probe, "t", keep=["comment_id"], votes=True).collect()}
    assert got[1].hate_probability > got[2].hate_probability
    assert got[1].predicted_label == 1 and got[2].predicted_label == 0
    for r in got.values():
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert r.votes_0 + r.votes_1 == pytest.approx(SMALL.num_trees, abs=1e-6)
        assert r.probability == [r.normal_probability, r.hate_probability]


def test_fit_is_reproducible(spark, fitted):
    model, corpus = fitted
    again = clf.fit_classifier(corpus.repartition(5), "comment_id", "content", "label", SMALL)
    a = clf.score(model, corpus, "content", keep=["comment_id"]).select("comment_id", "hate_probability")
    b = clf.score(again, corpus, "content", keep=["comment_id"]).select("comment_id", "hate_probability")
    assert sorted(a.collect()) == sorted(b.collect())


def test_save_load_scores_identically(spark, fitted, out_dir):
    model, corpus = fitted
    path = f"{out_dir}/model"
    save_model(model, path)
    with pytest.raises(Exception):
        save_model(model, path)
    save_model(model, path, overwrite=True)
    reloaded = load_model(path, reuse=False)
    a = clf.score(model, corpus, "content", keep=["comment_id"]).select("comment_id", "hate_probability")
    b = clf.score(reloaded, corpus, "content", keep=["comment_id"]).select("comment_id", "hate_probability")
    assert sorted(a.collect()) == sorted(b.collect())
    with pytest.raises(ModelLoadError):
        load_model(f"{out_dir}/missing")


def test_verdict_rounds_before_threshold(spark):
    df = spark.createDataFrame([(1, 0.5004), (2, 0.5005), (3, 0.50051), (4, 0.5), (5, 0.1235)], "id int, p double")
    got = {r.id: r for r in clf.verdict(df, "p", None).collect()}
    assert got[1].label == "Normal comment" and got[1].argmax_label == 1 and got[1].hate_probability == 0.5
    assert got[2].label == "Normal comment" and got[2].hate_probability == 0.5
    assert got[3].label == "Toxic comment" and got[3].hate_probability == 0.501
    assert got[4].argmax_label == 0
    assert got[5].hate_probability == 0.124 and got[5].normal_probability == 0.877


def test_feature_importances_name_buckets_with_tokens(spark, fitted):
    model, corpus = fitted
    out = clf.feature_importances(model, corpus, "content", top=5).collect()
    assert [r.rank for r in out] == sorted(r.rank for r in out)
    tokens = {t for r in out for t in (r.example_tokens or [])}
    assert any(t.startswith(("bad", "good", "hateful", "awful", "idiotic", "stupid", "lovely", "kind", "helpful", "great"))
               for t in tokens)


def test_walking_the_saved_trees_gives_the_same_probabilities(spark, fitted, out_dir):
    import glob

    model, corpus = fitted
    path = f"{out_dir}/walk"
    save_model(model, path)
    forest_dir = glob.glob(f"{path}/stages/*RandomForest*")[0]
    nodes = spark.read.parquet(f"{forest_dir}/data").collect()
    trees = {}
    for r in nodes:
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData

    def leaf_distribution(tree, features):
        node = tree[0]
        while node.leftChild >= 0:
            threshold = node.split.leftCategoriesOrThreshold[0]
            node = tree[node.leftChild] if features[node.split.featureIndex] <= threshold else tree[node.rightChild]
        total = sum(node.impurityStats)
        return [s / total for s in node.impurityStats]

    sample = corpus.limit(25)
    featurized = model.transform(sample.select("comment_id", F.col("content").alias("Content")))
    for r in featurized.select("features", "probability").collect():
        votes = [0.0, 0.0]
        for tree in trees.values():
            for i, v in enumerate(leaf_distribution(tree, r.features.toArray())):
                votes[i] += v
        assert [v / sum(votes) for v in votes] == pytest.approx(r.probability.toArray().tolist(), abs=1e-9)


def test_fitting_nothing_fails_clearly(spark):
    empty = spark.createDataFrame([], "comment_id bigint, content string, label int")
    with pytest.raises(ValueError, match="no training rows"):
        clf.fit_classifier(empty, "comment_id", "content", "label", SMALL)


def _partition_sizes(monkeypatch, rows):
    """Rows in each partition that the forest would be fitted on."""
    sizes = []

    class Recorder:
        def fit(self, prepared):
            sizes.extend(r["count"] for r in prepared.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(clf, "classifier_pipeline", lambda *_: Recorder())
    clf.fit_classifier(rows, "comment_id", "content", "label")
    return sizes


def test_training_partitions_do_not_grow_with_the_corpus(spark, monkeypatch):
    rows = spark.range(60_000).selectExpr("id AS comment_id", "concat('word', id) AS content", "CAST(id % 2 AS int) AS label")
    sizes = _partition_sizes(monkeypatch, rows)
    assert sum(sizes) == 60_000 and max(sizes) < 1.2 * clf.ROWS_PER_PARTITION
    assert len(_partition_sizes(monkeypatch, rows.limit(5_000))) == clf.TRAIN_PARTITIONS


def test_a_forest_fitted_in_shares_learns_from_every_row(spark, fitted, out_dir, monkeypatch):
    _, corpus = fitted
    shares, fit = [], clf.RandomForestClassifier.fit

    def fit_and_record(self, rows):
        shares.append([r.comment_id for r in rows.select("comment_id").collect()])
        return fit(self, rows)

    monkeypatch.setattr(clf.RandomForestClassifier, "fit", fit_and_record)
    model = clf.fit_classifier(corpus, "comment_id", "content", "label", SMALL, rows_per_share=110)
    assert len(shares) == 3 and sorted(i for ids in shares for i in ids) == list(range(corpus.count()))
    trees = clf.forest(model).trees
    assert len(trees) == SMALL.num_trees == len({t.toDebugString.split("\n", 1)[1] for t in trees})
    save_model(model, f"{out_dir}/shares")
    first, again = (clf.score(m, corpus, "content", keep=["comment_id", "label"]) for m in (model, load_model(f"{out_dir}/shares", reuse=False)))
    assert sorted(first.collect()) == sorted(again.collect())
    assert first.where("label = predicted_label").count() > 0.8 * corpus.count()
