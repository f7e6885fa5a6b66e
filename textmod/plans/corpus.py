"""Jobs over the labelled corpus: cleaning, dataset cuts, text features and profiles.

Each job reads ``labelled_comments`` from a tables folder.  "The corpus" is
that table with one row per comment_id and rows with a null text or label
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import datasets, features, quality
from textmod.operators.datasets import split_parts
from textmod.operators.topk import top_k_per_group
from textmod.sources.csv import read_csv, write_csv
from textmod.sources.tables import (
    LABELLED_COMMENTS,
    corpus_from_tables,
    distinct_by_key,
    read_table,
)
from textmod.session import fresh_path

KEY, TEXT, LABEL = "comment_id", "content", "label"
CSV_SCHEMA = "comment_id bigint, Content string, Label int"


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABELLED_COMMENTS)


def _comments_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment_id with non-null text (labels may be null)."""
    return distinct_by_key(_labelled(spark, tables_dir).where(F.col(TEXT).isNotNull()), KEY)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and label only, every row kept, as training reads them."""
    return datasets.select_columns(_labelled(spark, tables_dir), TEXT, LABEL)


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows whose text and label are both present."""
    return datasets.drop_nulls(_labelled(spark, tables_dir).select(KEY, TEXT, LABEL), [TEXT, LABEL])


def filter_class(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Labelled rows of class ``k``."""
    return datasets.filter_class(_labelled(spark, tables_dir).select(KEY, TEXT, LABEL), LABEL, k)


def class_slice(spark: SparkSession, tables_dir: str, start: int = 500, stop: int = 2000) -> DataFrame:
    """Corpus rows at positions [start, stop) within each class, by comment_id."""
    sliced = datasets.class_slice(corpus_from_tables(spark, tables_dir), LABEL, KEY, start, stop)
    return sliced.select(LABEL, "position", KEY, TEXT)


def union_slices(spark: SparkSession, tables_dir: str, size: int = 500) -> DataFrame:
    """The first ``size`` corpus rows of label 0 followed by those of label 1."""
    corpus = corpus_from_tables(spark, tables_dir)
    head = top_k_per_group(corpus, [LABEL], [F.asc(KEY)], size, shard_by=[KEY]).select(KEY, TEXT, LABEL)
    return datasets.union_slices(head.where(F.col(LABEL) == 0), head.where(F.col(LABEL) == 1))


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The corpus in a reproducible permutation, numbered from 0."""
    shuffled = datasets.seeded_shuffle(corpus_from_tables(spark, tables_dir).select(KEY, TEXT, LABEL), KEY, seed)
    return shuffled.select("position", KEY, TEXT, LABEL)


def build_datasets(spark: SparkSession, tables_dir: str, a: int = 500, b: int = 2000, seed: int = 42) -> DataFrame:
    """Membership of the test, train_1 and train_2 datasets, each shuffled and numbered."""
    corpus = corpus_from_tables(spark, tables_dir).select(KEY, LABEL)
    built = datasets.build_datasets(corpus, LABEL, KEY, a, b, seed)
    return built.select("dataset", "position", KEY, LABEL)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train or test side of every corpus comment (key-hash split, about 80/20)."""
    return datasets.train_test_split(corpus_from_tables(spark, tables_dir).select(KEY, LABEL), KEY, seed)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments per label, largest class first."""
    return datasets.class_counts(_labelled(spark, tables_dir), LABEL, KEY)


def balanced_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus cut to equal class sizes by smallest comment_id."""
    bal = datasets.balanced_training_set(corpus_from_tables(spark, tables_dir).select(KEY, TEXT, LABEL), LABEL, KEY)
    return bal.select(KEY, TEXT, LABEL)


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label indices as the classifier's label stage assigns them."""
    return features.index_labels(corpus_from_tables(spark, tables_dir), LABEL).select(LABEL, "n", "label_index")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's tokens of every comment with text."""
    return features.tokenize(_comments_with_text(spark, tables_dir), TEXT, "tokens").select(KEY, "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without English stop words, for every comment with text."""
    return features.filtered_tokens(_comments_with_text(spark, tables_dir), TEXT).select(KEY, "filtered_tokens")


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequencies per comment and hash bucket."""
    return features.term_frequencies(_comments_with_text(spark, tables_dir), KEY, TEXT)


def _train_tf(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    train, _ = split_parts(corpus_from_tables(spark, tables_dir), KEY)
    return features.term_frequencies(train, KEY, TEXT), train.count()


def idf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF per bucket, fitted on the training split."""
    tf, n = _train_tf(spark, tables_dir)
    return features.idf_table(tf, n)


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF entries of every corpus comment, with IDF fitted on the training split."""
    tf_train, n = _train_tf(spark, tables_dir)
    idf = features.idf_table(tf_train, n)
    tf_all = features.term_frequencies(corpus_from_tables(spark, tables_dir), KEY, TEXT)
    return features.tfidf(tf_all, idf).select(KEY, "bucket", "tf", "weight")


def bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets shared by several distinct tokens of any labelled text."""
    return features.bucket_collisions(_labelled(spark, tables_dir).where(F.col(TEXT).isNotNull()), TEXT)


def token_counts_by_class(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most common non-stop-word tokens per label."""
    return features.token_counts_by_class(corpus_from_tables(spark, tables_dir), TEXT, LABEL, top)


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label profile of the labelled table (one row per comment_id)."""
    return features.corpus_profile(distinct_by_key(_labelled(spark, tables_dir), KEY), TEXT, LABEL)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct filtered tokens over all labelled texts."""
    return features.approx_vocabulary_size(_labelled(spark, tables_dir).where(F.col(TEXT).isNotNull()), TEXT)


def dedupe_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment_id of the labelled table."""
    return quality.dedupe_corpus(_labelled(spark, tables_dir).select(KEY, TEXT, LABEL), KEY)


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts labelled both ways in the corpus."""
    return quality.label_conflicts(corpus_from_tables(spark, tables_dir), TEXT, LABEL)


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized texts on both sides of the key-hash split."""
    return quality.split_leakage(corpus_from_tables(spark, tables_dir), KEY, TEXT)


def text_keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split keyed on normalized text, so copies never straddle train and test."""
    return quality.text_keyed_split(corpus_from_tables(spark, tables_dir), KEY, TEXT)


def duplicate_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized texts shared by several comments, with their label mix."""
    return quality.duplicate_text_groups(_comments_with_text(spark, tables_dir), TEXT, LABEL)


def csv_sink(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the labelled table as headed CSV and return the folder read back."""
    out = out_path or fresh_path(spark, "csv", "labelled_comments")
    rows = _labelled(spark, tables_dir).select(KEY, F.col(TEXT).alias("Content"), F.col(LABEL).alias("Label"))
    write_csv(rows, out)
    return read_csv(spark, out, CSV_SCHEMA)


def prepare_datasets(spark: SparkSession, tables_dir: str, a: int = 50_000, b: int = 200_000, seed: int = 42,
                     out_path: str | None = None) -> DataFrame:
    """Cut the corpus into test, train_1 and train_2, shuffle each, and write each as a headed CSV folder.

    Returns the written datasets read back from their CSV folders, with the
    dataset name and position.
    """
    from textmod.plans.datasets_job import prepare_and_write

    return prepare_and_write(spark, corpus_from_tables(spark, tables_dir), a, b, seed,
                             out_path or fresh_path(spark, "datasets"))
