import math

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from textmod.functions.text import normalized_text, tokens
from textmod.operators import features
from textmod.plans.sql import stop_words

TOKEN_CASES = [
    ("Hi, YOU!", ["hi,", "you!"]),
    ("A  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a b", ["a b"]),
    ("x\r\ny\x0bz\x0cw", ["x", "", "y", "z", "w"]),
    ("ΟΔΟΣ İstanbul", ["οδος", "i̇stanbul"]),
]


def test_tokenizer_stage_and_expression_agree(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id int, t string")
    stage = Tokenizer(inputCol="t", outputCol="w").transform(df).withColumn("e", tokens("t"))
    got = {r.id: (r.w, r.e) for r in stage.collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i][0] == expected
        assert got[i][1] == expected


def test_tokenize_skips_null_text(spark):
    df = spark.createDataFrame([(1, None), (2, "a b")], "id int, t string")
    out = features.tokenize(df, "t").collect()
    assert [(r.id, r.tokens) for r in out] == [(2, ["a", "b"])]


def test_stop_words_keep_order_repeats_and_punctuation(spark):
    df = spark.createDataFrame([(["", "The", "the,", "x", "NOT", "x"],)], "w array<string>")
    out = features.remove_stop_words(df, "w").first().filtered_tokens
    assert out == ["", "the,", "x", "x"]


def test_stop_word_file_is_sparks_list(spark):
    assert stop_words() == StopWordsRemover.loadDefaultStopWords("english")
    assert len(stop_words()) == 181 and {"no", "not", "you"} <= set(stop_words())


def test_token_buckets(spark):
    expected = {"": 13372, "a": 6467, "good": 6168, "comment!": 17376, "idiot": 15096, "éeux": 3766}
    df = spark.createDataFrame([(t,) for t in expected], "token string")
    got = {r.token: r.bucket for r in features.token_buckets(df, "token").collect()}
    assert got == expected


def test_term_frequencies_add_up_collisions(spark):
    # "a" and "the" are stop words; the empty token is not.
    df = spark.createDataFrame([(1, "good Good idiot a"), (2, "the"), (3, "")], "k int, t string")
    got = {(r.k, r.bucket): r.tf for r in features.term_frequencies(df, "k", "t").collect()}
    assert got == {(1, 6168): 2.0, (1, 15096): 1.0, (3, 13372): 1.0}


def test_idf_and_tfidf_on_token_arrays(spark):
    # Token arrays [a, b], [a], [a, c, c] (a, b, c stand for words that are not stop words):
    # idf(a) = 0, idf(b) = idf(c) = ln 2.
    df = spark.createDataFrame([(1, "ant bee"), (2, "ant"), (3, "ant cat cat")], "k int, t string")
    tf = features.term_frequencies(df, "k", "t")
    idf = features.idf_table(tf, 3)
    buckets = {r.name: r.bucket for r in features.token_buckets(
        spark.createDataFrame([("ant", "a"), ("bee", "b"), ("cat", "c")], "token string, name string"), "token").collect()}
    idf_of = {r.bucket: (r.doc_freq, r.idf) for r in idf.collect()}
    assert idf_of[buckets["a"]] == (3, 0.0)
    assert idf_of[buckets["b"]][1] == pytest.approx(math.log(2))
    assert idf_of[buckets["c"]][0] == 1
    assert idf.count() == 20000
    weights = {(r.k, r.bucket): r.weight for r in features.tfidf(tf, idf).collect()}
    assert weights[(3, buckets["c"])] == pytest.approx(2 * math.log(2))
    assert weights[(1, buckets["a"])] == 0.0


def test_idf_table_equals_fitted_idf_stage(spark, sf001):
    from pyspark.ml.feature import IDF

    corpus = spark.read.parquet(f"{sf001}/labelled_comments.parquet").where("content IS NOT NULL").dropDuplicates(["comment_id"])
    tf_rows = features.term_frequencies(corpus, "comment_id", "content")
    mine = {r.bucket: (r.doc_freq, r.idf) for r in features.idf_table(tf_rows, corpus.count()).collect()}
    ft = features.filtered_tokens(corpus, "content", "f")
    fitted = IDF(inputCol="v", outputCol="w").fit(features.hashing_tf("f", "v").transform(ft))
    stage = {r.bucket: (r.doc_freq, r.idf) for r in features.idf_model_table(spark, fitted).collect()}
    assert mine.keys() == stage.keys()
    for b, (d, v) in stage.items():
        assert mine[b][0] == d and mine[b][1] == pytest.approx(v, abs=1e-12)


def test_normalized_text(spark):
    df = spark.createDataFrame([("  Hello \tWORLD \r\n",), (" ",)], "t string")
    assert [r.n for r in df.select(normalized_text("t").alias("n")).collect()] == ["hello world", ""]


def test_bucket_collisions_lists_sorted_distinct_tokens(spark):
    rows = spark.createDataFrame([("b a",), ("a",)], "t string")
    assert features.bucket_collisions(rows, "t").count() == 0
    df = features.token_buckets(spark.range(3000).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("token")), "token")
    expected = {}
    for r in df.collect():
        expected.setdefault(r.bucket, set()).add(r.token)
    text = spark.createDataFrame([(" ".join(f"w{i}" for i in range(3000)),)], "t string")
    got = {r.bucket: r.tokens for r in features.bucket_collisions(text, "t").collect()}
    assert got == {b: sorted(ts) for b, ts in expected.items() if len(ts) >= 2}


def test_label_index_ties_by_text_and_frequency(spark):
    for labels, order in [([0, 0, 1], [0, 1]), ([1, 0], [0, 1]), ([1, 1, 0], [1, 0])]:
        df = spark.createDataFrame([(v,) for v in labels], "label int")
        got = sorted(features.index_labels(df, "label").collect(), key=lambda r: r.label_index)
        assert [r.label for r in got] == order


def test_random_texts_tokenize_and_normalize_like_plain_python(spark):
    import random
    import re

    rng = random.Random(17)
    alphabet = ["a", "B", "é", "İ", "Σ", "ς", ",", "!", " ", " ", "\t", "\n", "\r", "\x0b", "\x0c", "\xa0", "😂"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    out = Tokenizer(inputCol="t", outputCol="w").transform(df).select(
        "id", "w", tokens("t").alias("e"), normalized_text("t").alias("n")
    )
    for r in out.collect():
        assert r.w == r.e, repr(texts[r.id])
        expected = re.sub("[ \t\n\x0b\x0c\r\xa0]+", " ", texts[r.id].lower()).strip(" ")
        assert r.n == expected, repr(texts[r.id])


def test_blank_text_excludes_vertical_tab(spark):
    from textmod.functions.text import is_blank

    df = spark.createDataFrame([("",), (" \t\r\n\f\xa0",), ("\x0b",), ("a",), (None,)], "t string")
    assert [r.b for r in df.select(is_blank("t").alias("b")).collect()] == [True, True, False, False, False]
