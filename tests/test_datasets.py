import random

from pyspark.sql import functions as F

from textmod.operators import datasets
from textmod.operators.positions import number_within_groups


def _corpus(spark, n=3000, seed=7, skew=True):
    rng = random.Random(seed)
    ids = rng.sample(range(10**12, 10**12 + 10**7), n)
    # One label holds most rows, as one hot key would.
    rows = [(i, f"text {i}", 1 if (skew and rng.random() < 0.8) else rng.randint(0, 2)) for i in ids]
    return spark.createDataFrame(rows, "comment_id bigint, content string, label int"), rows


def test_positions_equal_a_sort_and_ignore_partitioning(spark):
    df, rows = _corpus(spark)
    expected = {}
    for lab in {r[2] for r in rows}:
        for p, r in enumerate(sorted(x for x in rows if x[2] == lab)):
            expected[r[0]] = p
    for parts in (1, 5, 13):
        got = number_within_groups(df.repartition(parts), ["comment_id"], ["label"], buckets=7)
        assert {r.comment_id: r.position for r in got.collect()} == expected


def test_global_positions_with_a_string_order(spark):
    df, rows = _corpus(spark, n=500)
    shuffled = datasets.seeded_shuffle(df, "comment_id", 42)
    import hashlib

    order = sorted(rows, key=lambda r: (hashlib.md5(f"shuffle:42:{r[0]}".encode()).hexdigest(), r[0]))
    assert {r.comment_id: r.position for r in shuffled.collect()} == {r[0]: i for i, r in enumerate(order)}


def test_class_slice_short_class_gives_no_rows(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 1)], "comment_id bigint, content string, label int")
    got = datasets.class_slice(df, "label", "comment_id", 1, 5).collect()
    assert sorted((r.label, r.position, r.comment_id) for r in got) == [(0, 1, 2)]
    assert datasets.class_slice(df, "label", "comment_id", 10, 20).count() == 0


def test_build_datasets_nests_train_sets_and_keeps_test_apart(spark):
    df, rows = _corpus(spark, n=800, skew=False)
    built = datasets.build_datasets(df.where("label IN (0, 1)"), "label", "comment_id", 50, 120)
    sets = {}
    for r in built.collect():
        sets.setdefault(r.dataset, set()).add(r.comment_id)
    assert sets["train_1"] <= sets["train_2"]
    assert not (sets["test"] & sets["train_2"])
    for lab in (0, 1):
        ids = sorted(r[0] for r in rows if r[2] == lab)
        assert set(ids[:50]) <= sets["test"] and set(ids[50:120]) <= sets["train_1"]
    for name in sets:
        positions = sorted(r.position for r in built.where(F.col("dataset") == name).collect())
        assert positions == list(range(len(sets[name])))


def test_split_depends_only_on_key(spark):
    df, _ = _corpus(spark, n=2000)
    a = {r.comment_id: r.split for r in datasets.train_test_split(df.repartition(3), "comment_id").collect()}
    b = {r.comment_id: r.split for r in datasets.train_test_split(df.repartition(11), "comment_id").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_balanced_set_has_equal_classes(spark):
    df, rows = _corpus(spark, n=600)
    bal = datasets.balanced_training_set(df, "label", "comment_id").collect()
    k = min(sum(1 for r in rows if r[2] == 0), sum(1 for r in rows if r[2] == 1))
    for lab in (0, 1):
        got = sorted(r.comment_id for r in bal if r.label == lab)
        assert got == sorted(r[0] for r in rows if r[2] == lab)[:k]
    one_class = spark.createDataFrame([(1, "x", 1)], "comment_id bigint, content string, label int")
    assert datasets.balanced_training_set(one_class, "label", "comment_id").count() == 0


def test_positions_with_null_group_and_crowded_keys(spark):
    rng = random.Random(5)
    rows = [(i, "wide") for i in rng.sample(range(10**9), 800)]
    rows += [(10**6 + i, "narrow") for i in range(1500)]  # keys crowded into a narrow range
    rows += [(i * 7, None) for i in range(60)]
    df = spark.createDataFrame(rows, "k bigint, g string")
    got = {(r.g, r.k): r.position for r in number_within_groups(df.repartition(4), ["k"], ["g"], buckets=9).collect()}
    expected = {}
    for g in ("wide", "narrow", None):
        for p, k in enumerate(sorted(k for k, gg in rows if gg == g)):
            expected[(g, k)] = p
    assert got == expected


def test_count_below_is_a_binary_search(spark):
    import bisect

    from textmod.operators.positions import count_below

    bounds = [1, 3, 3, 7, 10, 10, 15]
    df = spark.createDataFrame([(v,) for v in range(-1, 18)], "v int").withColumn("b", F.array(*[F.lit(x) for x in bounds]))
    got = {r.v: r.n for r in df.select("v", count_below(F.col("b"), F.col("v"), len(bounds)).alias("n")).collect()}
    assert got == {v: bisect.bisect_left(bounds, v) for v in range(-1, 18)}


def test_positions_with_many_groups_use_the_joined_bounds(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(10**12), None if i % 97 == 0 else f"g{i % 150}") for i in range(4000)]
    rows = list({k: (k, g) for k, g in rows}.values())
    df = spark.createDataFrame(rows, "k bigint, g string")
    got = {(r.g, r.k): r.position for r in number_within_groups(df, ["k"], ["g"], buckets=5).collect()}
    expected = {}
    for g in {g for _, g in rows}:
        for p, k in enumerate(sorted(k for k, gg in rows if gg == g)):
            expected[(g, k)] = p
    assert got == expected


def test_keyless_split_ignores_partitioning_and_keeps_copies_together(spark):
    rows = [(f"text {i % 700}", i % 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "content string, label int")
    a = datasets.keyless_split(df.repartition(3)).groupBy("content", "label").agg(F.collect_set("split").alias("s"))
    assert a.where(F.size("s") > 1).count() == 0
    b = {tuple(r[:2]): r.split for r in datasets.keyless_split(df.repartition(9)).collect()}
    assert {tuple(r[:2]): r.s[0] for r in a.collect()} == b
    share = sum(v == "train" for v in b.values()) / len(b)
    assert 0.7 < share < 0.9


def test_global_positions_put_null_order_values_first(spark):
    rows = [(None, i) for i in range(5)] + [(float(v), 100 + v) for v in range(300)]
    df = spark.createDataFrame(rows, "v double, k bigint")
    got = {r.k: r.position for r in number_within_groups(df.repartition(3), ["v", "k"], buckets=6).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0.0, r[1]))
    assert got == {r[1]: i for i, r in enumerate(order)}
