import random

from pyspark.sql import functions as F

from textmod.operators.topk import top_k_per_group


def test_two_stage_top_k_equals_a_full_sort(spark):
    rng = random.Random(11)
    # One group holds most rows, as a hot key would; ties on the first order column are common.
    rows = [(("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}"), f"t{i}", rng.randint(0, 30), rng.randint(0, 5))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, token string, documents int, occurrences int")
    order = [F.desc("documents"), F.desc("occurrences"), F.asc("token")]
    got = {(r.g, r["rank"]): r.token for r in top_k_per_group(df, ["g"], order, 25, ["token"], shards=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], -r[3], r[1]))[:25]
        for i, r in enumerate(ranked):
            expected[(g, i + 1)] = r[1]
    assert got == expected
