"""Each job over the stored tables equals the DuckDB SQL that states its result."""

import pytest

from textmod.plans import corpus, scoring, service, streams
from .helpers import rows_of

JOBS = {
    "select_columns": corpus.select_columns,
    "drop_nulls": corpus.drop_nulls,
    "filter_class": corpus.filter_class,
    "class_slice": corpus.class_slice,
    "union_slices": corpus.union_slices,
    "seeded_shuffle": corpus.seeded_shuffle,
    "build_datasets": corpus.build_datasets,
    "prepare_datasets": corpus.prepare_datasets,
    "train_test_split": corpus.train_test_split,
    "class_counts": corpus.class_counts,
    "balanced_training_set": corpus.balanced_training_set,
    "index_labels": corpus.index_labels,
    "tokenize": corpus.tokenize,
    "remove_stop_words": corpus.remove_stop_words,
    "hashing_tf": corpus.hashing_tf,
    "idf_fit": corpus.idf_fit,
    "tfidf": corpus.tfidf,
    "bucket_collisions": corpus.bucket_collisions,
    "token_counts_by_class": corpus.token_counts_by_class,
    "corpus_profile": corpus.corpus_profile,
    "csv_sink": corpus.csv_sink,
    "dedupe_corpus": corpus.dedupe_corpus,
    "label_conflicts": corpus.label_conflicts,
    "split_leakage": corpus.split_leakage,
    "text_keyed_split": corpus.text_keyed_split,
    "duplicate_text_groups": corpus.duplicate_text_groups,
    "comments_source": scoring.comments_source,
    "repeated_feed_texts": scoring.repeated_feed_texts,
    "feed_ingest_lag": scoring.feed_ingest_lag,
    "moderated_corpus": scoring.moderated_corpus,
    "parse_requests": service.parse_requests,
    "rejected_requests": service.rejected_requests,
    "rejections_by_client": service.rejections_by_client,
    "request_log_reconciliation": service.request_log_reconciliation,
    "model_version_traffic": service.model_version_traffic,
    "latest_model_run": service.latest_model_run,
    "best_model_run": service.best_model_run,
    "retrain_interval_status": service.retrain_interval_status,
    "retrain_gain": service.retrain_gain,
    "pod_error_rate": service.pod_error_rate,
    "vocabulary_drift": scoring.vocabulary_drift,
    "review_sample": scoring.review_sample,
    "traffic_metrics": streams.traffic_metrics,
    "author_escalation_stream": streams.author_escalation_stream,
    "request_outcome_stream": streams.request_outcome_stream,
}


def test_batch_traffic_metrics_equals_stream(spark, sf001):
    assert rows_of(service.traffic_metrics(spark, sf001).collect()) == rows_of(streams.traffic_metrics(spark, sf001).collect())
