"""Jobs of the linear classifier: training on every comment, and checking the labels themselves."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.numeric import md5_bucket
from textmod.functions.text import normalized_text
from textmod.operators.datasets import split_parts
from textmod.operators.features import NUM_FEATURES
from textmod.operators.linear import fit_linear, hashed_words, score_linear
from textmod.operators.metrics import evaluation_report
from textmod.operators.runs import FINISHED
from textmod.plans.training import EXPERIMENT, KEY, LABEL, TEXT, new_run_id, serving_store, slot_of, source_id
from textmod.session import fresh_path
from textmod.sources.models import save_model
from textmod.sources.runlog import append_runs
from textmod.sources.tables import corpus_from_tables

FOLDS = 5
#: Linear models are filed apart, so no scorer takes one for the serving forest.
LINEAR_EXPERIMENT = f"{EXPERIMENT}-linear"


def train_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear classifier on the whole training split, save it, and judge the hold-out."""
    started = dt.datetime.now(dt.timezone.utc)
    train, test = split_parts(corpus_from_tables(spark, tables_dir).select(KEY, TEXT, LABEL), KEY)
    model, run_id, (history, models_root) = fit_linear(train, TEXT, LABEL), new_run_id(), serving_store(spark, tables_dir)
    path = f"{models_root}/{LINEAR_EXPERIMENT}/run-{run_id}"
    save_model(model, path)
    out = fresh_path(spark, "linear_scores")
    score_linear(model, test, TEXT).select(
        KEY, LABEL, "log_odds", "hate_probability", (F.col("hate_probability") > 0.5).cast("int").alias("predicted_label")).write.parquet(out)
    scored = spark.read.parquet(out)
    report = evaluation_report(scored, LABEL, "predicted_label", "hate_probability").first().asDict()
    append_runs(spark, history, spark.createDataFrame([{
        "run_id": run_id, "experiment": LINEAR_EXPERIMENT, "interval_start": slot_of(started), "started_at": started,
        "finished_at": dt.datetime.now(dt.timezone.utc), "status": FINISHED, "num_features": NUM_FEATURES,
        **{k: v for k, v in report.items() if v is not None}, "train_rows": train.count(), "test_rows": scored.count(), "model_path": path}]))
    return scored


def mislabelled_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every label by a model fitted without that comment and without copies of its text.

    The folds are stored first, with the hashed words of every comment, as every
    fit and every judgement reads them.
    """
    path = fresh_path(spark, "label_folds", source_id(tables_dir))
    folds = (hashed_words(corpus_from_tables(spark, tables_dir).select(KEY, TEXT, LABEL), TEXT, "words")
             .select(KEY, LABEL, "words", md5_bucket(normalized_text(TEXT), 42, FOLDS).cast("int").alias("fold")))
    folds.write.partitionBy("fold").parquet(path)
    corpus = spark.read.schema(folds.schema).parquet(path)
    judged = [score_linear(fit_linear(corpus.where(F.col("fold") != fold), "words", LABEL, hashed=True),
                           corpus.where(F.col("fold") == fold), "words", hashed=True)
              for fold in range(FOLDS) if corpus.where(F.col("fold") != fold).limit(1).count()]
    if not judged:
        return spark.createDataFrame([], "comment_id bigint, label int, fold int, hate_probability double, suspect boolean")
    own = F.when(F.col(LABEL) == 1, F.col("hate_probability")).otherwise(1 - F.col("hate_probability"))
    return reduce(DataFrame.unionAll, judged).select(KEY, LABEL, "fold", "hate_probability", (own < 0.5).alias("suspect"))
