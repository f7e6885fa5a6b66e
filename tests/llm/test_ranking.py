"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from textmod.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, count in counted:
            m = 75 + 25 * count.total() * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                        for t in terms(text) if count[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:20], 1)]
    return sorted(rows)


def tables(rng):
    """Texts of common and rare words, copies, one very long text, and odd ones."""
    words = ["".join(rng.choices("abcdéß", k=rng.randrange(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=n))
    texts = [text(rng.randrange(1, 120)) for _ in range(700)]
    texts += [texts[3]] * 60 + [None, "", " \n", "...", text(30_000), texts[5].upper(), texts[6].replace(" ", "-\x00")]
    ids = rng.sample(range(10_000), len(texts))
    items = [(i, text(rng.randrange(1, 60))) for i in range(25)] + [(30, texts[3]), (31, None), (32, "?!"), (33, "Absent"), (34, "É a A a")]
    return list(zip(ids, texts)), items


def ranked(spark, docs, items, **options):
    docs = spark.createDataFrame([(*row, 1, "clash") for row in docs], "doc_id long, text string, n_terms int, score string").repartition(3)
    return sorted(map(tuple, ranking.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), **options).collect()))


def test_rankings_match_brute_force(spark):
    docs, items = tables(random.Random(2))
    assert ranked(spark, docs, items) == expected(docs, items)


def test_several_slabs_and_shards_change_nothing(spark, monkeypatch):
    docs, items = tables(random.Random(4))
    monkeypatch.setattr(ranking, "SLAB_WORDS", 300)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        assert ranked(spark, docs, items, shard_entries=1000) == expected(docs, items)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_missing_ids_and_empty_tables(spark):
    docs = [(None, "river water"), (1, "river"), (2, "stone"), (2, "stone")]
    got = ranked(spark, docs, [(0, "river"), (1, "stone"), (None, "stone"), (3, "river"), (3, "stone")])
    assert [row[:3] for row in got] == [(0, 1, 1), (1, 1, 2), (1, 2, 2), (3, 1, 1), (3, 2, 2), (3, 3, 2)]
    assert ranked(spark, [], [(0, "river")]) == [] and ranked(spark, docs, []) == []
