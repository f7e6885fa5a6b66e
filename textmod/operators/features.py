"""Text features of the classifier, exposed as tables.

The classifier's stages are Spark ML's Tokenizer, StopWordsRemover, HashingTF
and IDF.  The functions here run those same stages, so every table matches what
the model sees, and then turn sparse vectors into (key, bucket, value) rows with
``unwrap_udt`` so that they can be joined, aggregated and compared.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions.text import STOP_WORDS_LOCALE, tokens as token_expr
from textmod.operators.topk import top_k_per_group

NUM_FEATURES = 20_000


def tokenizer(text: str, out: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=text, outputCol=out)


def stop_words_remover(inp: str = "words", out: str = "filtered_words") -> StopWordsRemover:
    return StopWordsRemover(inputCol=inp, outputCol=out, caseSensitive=False, locale=STOP_WORDS_LOCALE)


def hashing_tf(inp: str = "filtered_words", out: str = "raw_features", num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=inp, outputCol=out, numFeatures=num_features)


def tokenize(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Lower-cased whitespace tokens of non-null texts, as the classifier's tokenizer makes them."""
    return tokenizer(text, out).transform(df.where(F.col(text).isNotNull()))


def remove_stop_words(df: DataFrame, tokens: str, out: str = "filtered_tokens") -> DataFrame:
    """Drop the English stop words, ignoring case, keeping order and repeats."""
    return stop_words_remover(tokens, out).transform(df)


def filtered_tokens(df: DataFrame, text: str, out: str = "filtered_tokens") -> DataFrame:
    """Tokens with stop words removed, for rows with non-null text."""
    tok = tokenize(df, text, "_words")
    return remove_stop_words(tok, "_words", out).drop("_words")


def sparse_entries(df: DataFrame, vector: str, index_col: str = "bucket", value_col: str = "value") -> DataFrame:
    """Explode a sparse (or dense) vector column into one row per stored entry."""
    u = F.unwrap_udt(F.col(vector))
    entries = F.arrays_zip(u["indices"].alias("i"), u["values"].alias("v"))
    dense = F.arrays_zip(
        F.sequence(F.lit(0), F.size(u["values"]) - 1).alias("i"), u["values"].alias("v")
    )
    keep = [c for c in df.columns if c != vector]
    return (
        df.select(*keep, F.explode(F.when(u["type"] == 0, entries).otherwise(dense)).alias("_e"))
        .select(*keep, F.col("_e.i").alias(index_col), F.col("_e.v").alias(value_col))
    )


def term_frequencies(df: DataFrame, key: str, text: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per key and hash bucket holding at least one filtered token: key, bucket, tf."""
    ft = filtered_tokens(df.select(key, text), text, "_ft")
    tf = hashing_tf("_ft", "_tf", num_features).transform(ft)
    return sparse_entries(tf.select(key, "_tf"), "_tf", "bucket", "tf")


def token_buckets(tokens_df: DataFrame, token: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the hash bucket of each token, as the classifier's HashingTF assigns it."""
    one = tokens_df.withColumn("_one", F.array(F.col(token)))
    hashed = hashing_tf("_one", "_v", num_features).transform(one)
    return hashed.withColumn("bucket", F.unwrap_udt(F.col("_v"))["indices"][0]).drop("_one", "_v")


def idf_table(train_tf: DataFrame, n_docs: int, num_features: int = NUM_FEATURES) -> DataFrame:
    """Document frequency and IDF per bucket: idf = ln((N + 1) / (doc_freq + 1)).

    ``train_tf`` holds one (key, bucket, tf) row per training document and
    bucket; ``n_docs`` (N) counts every training document, including those
    without tokens.  Every bucket 0 .. num_features-1 gets a row.
    """
    spark = train_tf.sparkSession
    df_counts = train_tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    freq = F.coalesce(F.col("doc_freq"), F.lit(0)).cast("bigint")
    return buckets.join(df_counts, "bucket", "left").select(
        "bucket",
        freq.alias("doc_freq"),
        F.log(F.lit(float(n_docs) + 1.0) / (freq + 1.0)).alias("idf"),
    )


def idf_model_table(spark, idf_model, num_features: int = NUM_FEATURES) -> DataFrame:
    """The (bucket, doc_freq, idf) table of a fitted IDF stage; its size is the feature count."""
    doc_freq = list(idf_model.docFreq)
    idf = idf_model.idf.toArray().tolist()
    rows = [(i, int(doc_freq[i]), float(idf[i])) for i in range(len(idf))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def tfidf(tf_rows: DataFrame, idf: DataFrame) -> DataFrame:
    """Weight (key, bucket, tf) rows by a fitted IDF table; zero weights are kept.

    The IDF table has one row per bucket, a size fixed by the feature count,
    so it is broadcast.
    """
    return tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket").withColumn(
        "weight", F.col("tf") * F.col("idf")
    ).drop("idf")


def bucket_collisions(df: DataFrame, text: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hash buckets shared by at least two distinct filtered tokens, with the tokens sorted by code point."""
    toks = filtered_tokens(df.select(text), text, "_ft").select(F.explode("_ft").alias("token")).distinct()
    hashed = token_buckets(toks, "token", num_features)
    return (
        hashed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.sort_array(F.collect_list("token")).alias("tokens"))
        .where(F.col("n_tokens") >= 2)
    )


def token_counts_by_class(df: DataFrame, text: str, label: str, top: int = 100) -> DataFrame:
    """Most common non-empty filtered tokens per label: documents, occurrences and rank.

    Every row of ``df`` is one document.  Its tokens are sorted within the row,
    so that the first of each run of equal tokens counts the document, and one
    partially aggregated shuffle by (label, token) yields both counts.  The
    result is ranked in two stages (per token shard, then per label over the
    shard winners).
    """
    ft = filtered_tokens(df.select(text, label), text, "_ft")
    ordered = ft.select(label, F.array_sort("_ft").alias("_sorted"))
    pairs = F.arrays_zip(F.col("_sorted").alias("token"), F.concat(F.array(F.lit(None)), "_sorted").alias("previous"))
    exploded = ordered.select(label, F.explode(pairs).alias("_t")).where(F.col("_t.token") != "")
    first = (~F.col("token").eqNullSafe(F.col("_t.previous"))).cast("long")
    counts = exploded.select(label, "_t", "_t.token").groupBy(label, "token").agg(
        F.sum(first).alias("documents"), F.count(F.lit(1)).alias("occurrences")
    )
    order = [F.desc("documents"), F.desc("occurrences"), F.asc("token")]
    ranked = top_k_per_group(counts, [label], order, top, shard_by=["token"])
    return ranked.select(label, "rank", "token", "documents", "occurrences")


def corpus_profile(df: DataFrame, text: str, label: str) -> DataFrame:
    """Per label (null included): rows, null and blank texts, token counts and empty-token rows."""
    from textmod.functions.text import is_blank

    toks = F.when(F.col(text).isNotNull(), token_expr(text))
    with_tokens = df.select(label, text, toks.alias("_t"))
    return with_tokens.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(text).isNull()).alias("null_content"),
        F.count_if(is_blank(text)).alias("blank_content"),
        F.avg(F.when(F.col("_t").isNotNull(), F.size("_t"))).alias("avg_tokens"),
        F.max(F.when(F.col("_t").isNotNull(), F.size("_t"))).cast("bigint").alias("max_tokens"),
        F.count_if(F.coalesce(F.array_contains("_t", ""), F.lit(False))).alias("empty_token_rows"),
    )


def index_labels(df: DataFrame, label: str) -> DataFrame:
    """Label indices by descending frequency, ties by the label's text, as StringIndexer assigns them.

    Only the per-label counts (one row per class) are ranked.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(F.col(label).cast("string")))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def approx_vocabulary_size(df: DataFrame, text: str, rsd: float = 0.01) -> DataFrame:
    """Estimated count of distinct filtered tokens (HyperLogLog++, relative error ``rsd``)."""
    ft = filtered_tokens(df.select(text), text, "_ft")
    return ft.select(F.explode("_ft").alias("t")).agg(
        F.approx_count_distinct("t", rsd).cast("double").alias("distinct_tokens")
    )
