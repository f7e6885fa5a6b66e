"""Corpus operators on small tables with nulls, empty texts, repeats and one long text, against brute force."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textmod.llm import (
    decontamination,
    languages,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    repeated_lines,
    repeated_passages,
    sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, n int"


def sentence(rng, n):
    """Invented words."""
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    passage, long = sentence(rng, 60), sentence(rng, 30_000)
    words = sentence(rng, 100).split()
    edited = [*words[:50], "other", *words[51:]]
    texts = [None, "", " \t\n", "one two", "one two", " ".join(words), " ".join(edited), " ".join(words),
             f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}", f"{sentence(rng, 9)}\n{passage} end", long, "12 34!"]
    return [(i, t, "xx", None if i % 3 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_growing_the_tree_moves_rows_only_into_the_new_shard(spark):
    tree = sharding.PRODUCTION_TREE
    placed = sharding.shard_of(spark.range(20_000), F.col("id"), tree)
    placed = sharding.shard_of(placed, F.col("id"), tree.with_region(((2.0,),)), "grown").cache()
    assert placed.where("grown <> shard AND grown <> 24").count() == 0
    assert 0.05 < placed.where("grown = 24").count() / 20_000 < 0.11  # 2 of 26
    slots = sharding.with_slots(placed.select(F.col("id").alias("doc_id"), "shard")).groupBy("shard").agg(
        F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("n")).collect()
    assert len(slots) == 24 and all((r.low, r.high) == (0, r.n - 1) for r in slots)


def test_passages_match_brute_force(docs, rows, empty):
    seen, want = {}, {}
    for i, text, *_ in rows:
        words = (text or "").split()
        gone = set()
        for a in range(len(words) - 49):
            if seen.setdefault(tuple(words[a:a + 50]), i) < i:
                gone |= set(range(a, a + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == want and want[9][1] == 60
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {i: set() for i, *_ in rows}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root = {k: min(root[a], root[b]) if v in (root[a], root[b]) else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets} and root[6] == 5
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_a_large_group_of_near_copies_loses_no_link(spark):
    rng = random.Random(8)
    base, texts = sentence(rng, 90).split(), []
    for i in range(150):
        words = list(base)
        for _ in range(i % 9):
            words[rng.randrange(90)] = rng.choice("xyz")
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[a:a + 5]) for a in range(86)} for t in texts]
    root = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(root)) and 1 < len(set(root)) < 150


def test_leaks_are_found_with_edits_and_clean_documents_are_not(spark, empty):
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (14, 30, 59)]
    edited = items[2].split()
    edited[20:21] = []
    edited[40] = "changed"
    texts = [f"{sentence(rng, 30)} {items[0].upper()}! {sentence(rng, 5)}", " ".join(edited), sentence(rng, 500), None, items[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.edits) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got == {(0, 0, 30, 0), (1, 2, 0, 2), (4, 1, 0, 0)}
    assert decontamination.benchmark_leaks(empty, bench).count() == 0


def test_leaks_are_found_with_edits_spread_over_the_whole_item(spark):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in range(15, 61)]
    texts = []
    for text in items:
        words = text.split()
        edits = len(words) // 5
        for i in reversed(range(edits)):
            at = (2 * i + 1) * len(words) // (2 * edits)
            words[at:at + 1] = [["changed"], [], [words[at], "added"]][rng.randrange(3)]
        texts.append(f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}")
    docs, bench = (spark.createDataFrame(list(enumerate(t)), f"{name} long, text string") for t, name in ((texts, "doc_id"), (items, "item_id")))
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got == {(i, i) for i in range(len(items))}


def test_short_items_follow_the_same_rule(spark, out_dir):
    """A fifth of the words may differ: one of seven, none of four or of one."""
    texts = ["Ask: which river is the longest of all? Yes.", "which river is the widest of all", "a plain yes", "no item",
             "which lake is the widest of all", "name a big river", "name the big river now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, "Which river is the longest of all?"), (1, "yes"), (2, "name the big river")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.edits) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got == {(0, 0, 1, 7, 0), (0, 1, 8, 1, 0), (1, 0, 0, 7, 1), (2, 1, 2, 1, 0), (6, 2, 0, 4, 0)}
    bench.write.parquet(f"{out_dir}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, out_dir).collect()} == {2, 3, 4, 5, 6}


def test_walks_reach_their_target_recall():
    """Quotations with as many edits as allowed, anywhere in the item; unedited ones are all found."""
    rng = random.Random(11)
    for shortest, longest in ((5, 9), (10, 14), (15, 20), (21, 80)):
        items = [sentence(rng, rng.randint(shortest, longest)) for _ in range(300)]
        index, found, whole = decontamination.ItemIndex.build(list(range(300)), items), 0, 0
        for n, item in enumerate(items):
            words = item.split()
            for at in sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True):
                words[at:at + 1] = [["changed"], [], [words[at], "added"]][rng.randrange(3)]
            for text, exact in ((item, True), (" ".join(words), False)):
                hashed = decontamination.hash_words([f"{sentence(rng, 9)} {text} {sentence(rng, 9)}".encode()])
                hit = any(abs(at - 9) <= len(words) // 4 for i, at in index.candidates(hashed) if i == n)
                whole, found = whole + (exact and hit), found + (not exact and hit)
        assert whole == 300 and found >= 300 * decontamination.TARGET_RECALL


def test_packing_round_trip(docs, rows, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE), "rb") as f:
        ranks = f.read()
    parts = {}
    for r in packing.pack_documents(docs, context=256).collect():
        ids, positions = np.frombuffer(r.input_ids, np.uint16), np.frombuffer(r.position_ids, np.uint32)
        assert len(ids) == len(positions) == 256
        for doc, at, a, b in zip(r.doc_ids, r.doc_offsets, r.segment_ends, r.segment_ends[1:]):
            assert list(positions[a:b]) == list(range(b - a))
            parts.setdefault(doc, {})[at] = list(ids[a:b])
    got = {d: packing.decode(ranks, [t for at in sorted(p) for t in p[at]]) for d, p in parts.items()}
    assert got == {i: t for i, t, *_ in rows if t is not None}
    assert packing.pack_documents(empty).count() == 0


def test_best_fit_leaves_the_least_room():
    assert sorted(map(sorted, packing.best_fit([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(size=(300, 8)), np.ones((40, 8))])
    table = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    got = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(table, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 340, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        assert [got[q][k] for k in range(1, 6)] == list(np.lexsort((np.arange(340), -scores))[:5])


def test_a_search_opens_more_leaves_of_a_larger_forest(spark, monkeypatch):
    """Small leaves give a small table as many of them as a large one has."""
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 8)
    x = np.random.default_rng(3).normal(size=(20_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, "vec_id % 100 = 0").collect()}
    true = {(q, int(v)) for q in range(0, 20_000, 100) for v in np.argsort(-(x @ x[q]))[1:6]}
    assert len(got) == 1000 and len(got & true) >= 900


def test_languages_on_held_out_texts(spark, empty):
    """Two invented languages that use other letters."""
    rng = random.Random(5)
    texts = [(i, "".join(rng.choice("aeiou lmn" if i % 2 else "öäü krtz") for _ in range(200)), "ab"[i % 2]) for i in range(80)]
    profiles = languages.fit_profiles(spark.createDataFrame(texts[:40], "doc_id long, text string, lang string"))
    tested = spark.createDataFrame([*texts[40:], (90, None, "a"), (91, "12 34", "b")], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.with_language(tested, profiles).collect()}
    assert all(got[i][0] == lang for i, _, lang in texts[40:])
    assert got[90] == got[91] == ("und", 0.0)
    assert languages.fit_profiles(empty).names == ()


def test_mix_meets_its_targets(docs, rows, empty):
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns
    got = {r.source: r.n for r in taken.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    targets = {r.source: r.target for r in mixing.mixing_cuts(docs).collect()}
    assert got == {s: round(t) for s, t in targets.items() if round(t)}
    assert sum(got.values()) == pytest.approx(1.5 * sum(len((t or "").split()) for _, t, *_ in rows), abs=2)
    assert mixing.mixed_documents(empty).count() == 0


def test_licence_places(spark, empty):
    texts = ["All rights reserved. ALL RIGHTS  reserved", "under CC-BY and the General Public License", "rights reserved all", None, "",
             "Released under the MIT License."]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(p.label, p.start) for p in r.places] for r in got] == [
        [("reserved", 0), ("reserved", 3)], [("cc-by", 1), ("gpl", 5)], [], [], [], [("mit", 3)]]
    assert licenses.scan(empty).count() == 0


def test_lines_within_one_word_of_an_earlier_one_go(spark, empty):
    line = "page one of the long report on river water levels"
    texts = [f"{line}\nshort line\n\n", line.replace("one", "two"), f"{line} today\nshort lines\n", "short line", None, "a b\n" + line[::-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.line_no) for r in repeated_lines.repeated_lines(docs).collect()}
    assert got == {(1, 0), (2, 0), (2, 1), (3, 0)}
    assert {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs).collect()}[2] == ""
    assert repeated_lines.repeated_lines(empty).count() == 0


def test_repeated_rows_and_missing_ids(spark, docs):
    """Every row gets one result, and repeated rows equal ones."""
    rows = docs.unionAll(docs.where("doc_id > 5")).unionAll(docs.withColumn("doc_id", F.lit(None).cast("long")))
    once = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    got = repeated_passages.repeated_passages(rows).collect()
    assert len(got) == rows.count() and all(r == once[r.doc_id] for r in got if r.doc_id is not None)
    classes = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    got = near_duplicates.near_duplicate_classes(rows).collect()
    assert len(got) == rows.count() and all(r == classes[r.doc_id] for r in got if r.doc_id is not None)
    slots = sharding.with_slots(sharding.shard_of(rows.select("doc_id"), F.col("doc_id"), sharding.PRODUCTION_TREE))
    for r in slots.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect():
        assert r.slots == list(range(len(r.slots)))


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(6)
    table = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 4)))]
    repeated = [*table, *table[:20], *table[:20], (None, [1.0, 2.0, 3.0, 4.0])]
    once, twice = (sorted(neighbours.nearest_neighbours(spark.createDataFrame(t, "vec_id long, embedding array<double>"), "vec_id % 10 = 0").collect())
                   for t in (table, repeated))
    assert once == twice and len(once) == 30
