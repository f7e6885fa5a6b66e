"""Batch scoring jobs: the comment feed and stored scoring requests.

Scorers load the serving model once (see ``training.serving_model``) and
score one row per comment or request.  Feed scores are stored once per model
and feed snapshot and every feed report reads them.  Results are written to
tables under the library's shared folder and read back, so that what a job
returns is what it stored.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.timeparts import utc_date
from textmod.operators import feed as feed_ops
from textmod.operators import model as clf
from textmod.operators import explanation, moderation, quality, vocabulary
from textmod.plans.training import serving_model, serving_model_path, source_id
from textmod.session import files_fingerprint, first_match, fresh_path, workspace_path
from textmod.sources import requests as req
from textmod.sources.models import load_model
from textmod.sources.tables import (
    COMMENT_FEED,
    LABELLED_COMMENTS,
    SCORE_REQUESTS,
    corpus_from_tables,
    distinct_by_key,
    feed_comments,
    read_table,
    table_path,
)

VERDICT_SCHEMA = (
    "comment_id bigint, author_id bigint, posted_at timestamp, "
    "normal_probability double, hate_probability double, label string"
)
VERDICT_COLUMNS = ["comment_id", "author_id", "posted_at", "normal_probability", "hate_probability", "label"]


def score_feed(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Unrounded probabilities for feed comments (one row per comment_id with text)."""
    return clf.score(model, comments, "content", keep=["comment_id", "author_id", "posted_at"])


def feed_verdicts(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Rounded probabilities and the service's verdict per feed comment."""
    return clf.verdict(score_feed(model, comments)).select(*VERDICT_COLUMNS)


def write_verdicts(verdicts: DataFrame, path: str) -> None:
    """Write verdicts partitioned by UTC day of posting; a rerun replaces the whole table.

    Rows are gathered by day first, large days split, so that a day has few files.
    """
    (
        verdicts.withColumn("day", utc_date("posted_at"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_comments(read_table(spark, tables_dir, COMMENT_FEED))


def score_comment_feed(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every feed comment with the serving model into a day-partitioned verdict table."""
    path = out_path or workspace_path(spark, "feed_verdicts", source_id(tables_dir))
    write_verdicts(clf.verdict(scored_feed(spark, tables_dir)).select(*VERDICT_COLUMNS), path)
    return spark.read.schema(VERDICT_SCHEMA).parquet(path).select(*VERDICT_COLUMNS)


SCORED_FEED_SCHEMA = (
    "comment_id bigint, author_id bigint, posted_at timestamp, normal_probability double, hate_probability double"
)


def scored_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded probabilities of every feed comment by the serving model, scored once per snapshot.

    The scores are stored under a name made of the model's path and a
    fingerprint of the feed's files, so every report over the same feed and
    model reads them instead of running the forest again; a new model or a
    changed feed gets a new table.  Every run that finds no complete table
    writes one of its own, so a run that broke off does no harm.
    """
    model_path = serving_model_path(spark, tables_dir)
    snapshot = files_fingerprint(spark, table_path(tables_dir, COMMENT_FEED))
    digest = hashlib.sha1(f"{model_path}\n{snapshot}".encode("utf-8")).hexdigest()[:20]
    path = workspace_path(spark, "feed_scores", source_id(tables_dir), digest)
    if complete := first_match(spark, f"{path}/*/_SUCCESS"):
        return spark.read.schema(SCORED_FEED_SCHEMA).parquet(complete.rpartition("/")[0])
    scores = score_feed(load_model(model_path), _feed(spark, tables_dir)).select(
        "comment_id", "author_id", "posted_at", "normal_probability", "hate_probability"
    )
    own = f"{path}/{uuid.uuid4().hex}"
    scores.write.parquet(own)
    return spark.read.schema(SCORED_FEED_SCHEMA).parquet(own)


def author_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and flagged comments per author."""
    return feed_ops.author_toxicity(scored_feed(spark, tables_dir))


def authors_to_block(spark: SparkSession, tables_dir: str, min_flagged: int = 10, min_share: float = 0.5) -> DataFrame:
    """Accounts whose comments are mostly flagged, with at least ``min_flagged`` flags."""
    return feed_ops.authors_to_block(scored_feed(spark, tables_dir), min_flagged, min_share)


def hourly_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged share of feed comments per posting hour."""
    return feed_ops.hourly_flag_rate(scored_feed(spark, tables_dir))


def comments_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed comments as classifier input: comment_id and the text as Content."""
    return _feed(spark, tables_dir).select("comment_id", F.col("content").alias("Content"))


def repeated_feed_texts(spark: SparkSession, tables_dir: str, min_comments: int = 5) -> DataFrame:
    """Texts pasted under many comment_ids in the feed."""
    return quality.repeated_feed_texts(_feed(spark, tables_dir), min_comments)


def feed_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion lag per posting hour, over every distinct feed comment."""
    return feed_ops.feed_ingest_lag(distinct_by_key(read_table(spark, tables_dir, COMMENT_FEED), "comment_id"))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile feed text length."""
    return feed_ops.approx_text_length_quantiles(_feed(spark, tables_dir))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, tables_dir, SCORE_REQUESTS), "request_id")


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.parse_requests(_requests(spark, tables_dir))


def request_responses(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Score valid requests and add the service response fields."""
    valid = req.valid_requests(parsed).select("request_id", "received_at", "text")
    scored = clf.score(model, valid, "text", keep=["request_id", "received_at"])
    return req.format_responses(clf.verdict(scored))


def score_requests_batch(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every stored valid request and write its JSON response to a new table (one per run)."""
    model = serving_model(spark, tables_dir)
    path = out_path or fresh_path(spark, "request_responses", source_id(tables_dir))
    responses = request_responses(model, parsed_requests(spark, tables_dir)).select("request_id", "response")
    responses.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def feed_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distribution of the serving model's hate probabilities over the feed."""
    return feed_ops.score_drift(scored_feed(spark, tables_dir))


def flag_precision_by_moderator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of flagged feed comments that moderators confirm, per day and model version."""
    return moderation.flag_precision(read_table(spark, tables_dir, "feed_verdicts"),
                                     read_table(spark, tables_dir, "moderator_decisions"))


def verdict_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed comments that the serving model judges differently from the verdict that is live."""
    return moderation.verdict_changes(scored_feed(spark, tables_dir), read_table(spark, tables_dir, "feed_verdicts"))


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed comments for human review, weighted so that they can stand for the whole feed."""
    return moderation.review_sample(distinct_by_key(read_table(spark, tables_dir, COMMENT_FEED), "comment_id"),
                                    read_table(spark, tables_dir, "feed_verdicts"))


def calibrated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hate probabilities as the rates at which moderators confirm such comments."""
    return moderation.calibrated_scores(distinct_by_key(read_table(spark, tables_dir, "feed_verdicts"), "verdict_id"),
                                        read_table(spark, tables_dir, "moderator_decisions"))


def vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each word of the feed has moved from the training corpus."""
    corpus, feed = (distinct_by_key(read_table(spark, tables_dir, t), "comment_id") for t in (LABELLED_COMMENTS, COMMENT_FEED))
    path = fresh_path(spark, "token_counts", source_id(tables_dir))
    vocabulary.token_counts(corpus, feed, "content").write.parquet(path)
    return vocabulary.vocabulary_drift(spark.read.parquet(path))


def score_missed_comments(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Score the feed comments that the live scorer missed or failed on; a rerun replaces their table."""
    path = out_path or workspace_path(spark, "missed_verdicts", source_id(tables_dir))
    missed = moderation.missed_comments(_feed(spark, tables_dir), read_table(spark, tables_dir, "feed_verdicts"))
    keep = ["comment_id", "author_id", "posted_at", "failed_attempts"]
    scored = clf.verdict(clf.score(load_model(serving_model_path(spark, tables_dir)), missed, "content", keep=keep))
    scored.select(*keep, "normal_probability", "hate_probability", "label").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def verdict_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each word of every flagged feed comment moved the serving model's hate probability."""
    path = serving_model_path(spark, tables_dir)
    flagged = scored_feed(spark, tables_dir).where(clf.is_flagged()).select("comment_id")
    return explanation.explain(load_model(path), path, _feed(spark, tables_dir).join(flagged, "comment_id", "left_semi"), "comment_id", "content")


def moderated_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training corpus with moderators' rulings on feed comments as labels.

    It is written as the labelled comments of a new tables folder (``out_dir``),
    which the training jobs can read.
    """
    path = table_path(out_dir or fresh_path(spark, "moderated", source_id(tables_dir)), LABELLED_COMMENTS)
    grown = moderation.corpus_with_rulings(corpus_from_tables(spark, tables_dir), _feed(spark, tables_dir),
                                           read_table(spark, tables_dir, "moderator_decisions"))
    grown.write.parquet(path)
    return spark.read.parquet(path)
