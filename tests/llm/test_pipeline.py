"""The whole pipeline on documents with missing and repeated ids and with columns named like its own."""

import random

import corpus_pipeline
from textmod.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, weight int, score string, target double, _take int"


def test_every_stage_keeps_what_it_should(spark, out_dir):
    rng = random.Random(4)

    def text(n):
        return " ".join("".join(rng.choices("aeilmnorst", k=5)) for _ in range(n))

    item, lone, copied = text(20), text(40), text(50)
    texts = [(i, text(60)) for i in range(40)]
    texts += [(100, copied), (101, copied + " end"), (102, f"{text(30)} {item} {text(30)}"), (103, None), (104, ""), (105, "12 34"),
              (None, lone), (None, lone), (None, copied), (None, f"{text(9)} {item}"), (7, dict(texts)[7])]
    rows = [(i, t, "en" if i is None or i % 2 else "xx", f"s{(i or 0) % 3}", 0, f"size {i}", 5, "high", 0.5, 9) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{out_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, out_dir), "test-stage")
        assert docs.columns == spark.createDataFrame([], SCHEMA).columns
        kept.append(sorted(((r.doc_id, r.text) for r in docs.collect()), key=str))
        assert {(r.size, r.weight, r.score, r.target, r._take) for r in docs.collect()} <= {(r[5], 5, "high", 0.5, 9) for r in rows}
    clean = [(i, t) for i, t in texts if t and t != "12 34"]
    assert kept[0] == sorted(clean, key=str)
    unique = {i: t for i, t in clean if i is not None and i != 101}
    assert kept[1] == sorted([*unique.items(), (None, lone), (None, texts[-2][1])], key=str)
    assert kept[2] == sorted([*((i, t) for i, t in unique.items() if i != 102), (None, lone)], key=str)
    words = sum(len(t.split()) for _, t in kept[2])
    assert abs(docs.agg({"n_chars": "count"}).first()[0] - 1.5 * len(kept[2])) < 4
    assert abs(sum(len(t.split()) for _, t in kept[3]) - 1.5 * words) <= 2
    assert mixing.mixing_cuts(docs).count() == 3

    packed = corpus_pipeline.run(spark, out_dir).collect()
    assert {d for r in packed for d in r.doc_ids} == {i for i, _ in kept[3]}
