"""Deciding whether a retrained model may serve, and how sure its metrics are."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import comparison
from textmod.operators import model as clf
from textmod.operators.datasets import split_parts
from textmod.operators.runs import FINISHED
from textmod.plans import training
from textmod.plans.scoring import moderated_corpus
from textmod.plans.training import EXPERIMENT, KEY, LABEL, TEXT
from textmod.session import fresh_path
from textmod.sources.models import load_model, save_model
from textmod.sources.runlog import append_runs

#: Status of a run whose model was judged and is not to serve.
REJECTED = "REJECTED"
#: Chance below which a candidate that does worse counts as really worse.
SIGNIFICANCE = 0.05


def _predictions(model: PipelineModel, test: DataFrame, name: str) -> DataFrame:
    return clf.score(model, test, TEXT, keep=[KEY, LABEL]).select(
        KEY, LABEL, (F.col("hate_probability") > 0.5).cast("int").alias(name), F.col("hate_probability").alias(f"{name}_score"))


def promote_if_no_worse(spark: SparkSession, tables_dir: str, corpus: DataFrame, params: clf.ForestParams = clf.ForestParams()) -> DataFrame:
    """Fit a candidate on ``corpus`` and let it serve unless it does significantly worse on the hold-out.

    Both models judge the same comments, so only those count that just one of
    them gets right.  The run joins the history that scorers read; a rejected
    one is marked as such, and they pass it over.
    """
    started, serving_path = dt.datetime.now(dt.timezone.utc), training.serving_model_path(spark, tables_dir)
    train, test = split_parts(corpus.select(KEY, TEXT, LABEL), KEY)
    candidate = clf.fit_classifier(train, KEY, TEXT, LABEL, params)
    history, models_root = training.serving_store(spark, tables_dir)
    run_id = training.new_run_id()
    path = f"{models_root}/{EXPERIMENT}/run-{run_id}"
    save_model(candidate, path)
    judged = fresh_path(spark, "promotion", training.source_id(tables_dir))
    (_predictions(load_model(serving_path), test, "serving").drop(LABEL)
     .join(_predictions(candidate, test, "candidate"), KEY).write.parquet(judged))
    both = spark.read.parquet(judged)
    outcomes = comparison.paired_outcomes(both, LABEL, "serving", "candidate").first()
    p_value = comparison.sign_test(outcomes["only_first"], outcomes["only_second"])
    promoted = not (outcomes["only_first"] > outcomes["only_second"] and p_value < SIGNIFICANCE)
    train_rows, test_rows = train.count(), sum(outcomes)
    report = comparison.evaluation_report(both, LABEL, "candidate", "candidate_score").first().asDict()
    finished = dt.datetime.now(dt.timezone.utc)
    append_runs(spark, history, spark.createDataFrame([{
        "run_id": run_id, "experiment": EXPERIMENT, "interval_start": training.slot_of(started), "started_at": started, "finished_at": finished,
        "status": FINISHED if promoted else REJECTED, **params.as_dict(), **{k: v for k, v in report.items() if v is not None},
        "train_rows": train_rows, "test_rows": test_rows, "model_path": path}]))
    return spark.createDataFrame(
        [(serving_path, path, train_rows, test_rows, *outcomes, p_value, promoted)],
        "serving_path string, candidate_path string, train_rows bigint, test_rows bigint, both_right bigint, only_serving_right bigint, "
        "only_candidate_right bigint, both_wrong bigint, p_value double, promoted boolean")


def promotion_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on the corpus grown by moderators' rulings; the new model serves unless it is worse."""
    return promote_if_no_worse(spark, tables_dir, moderated_corpus(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str, per_class: int = 50_000) -> DataFrame:
    """The serving model's metrics on the reserved test set, each with its 95% interval."""
    model = load_model(training.serving_model_path(spark, tables_dir))
    scored = training.judged_rows(model, training.reserved_test_set(spark, tables_dir, per_class), TEXT, LABEL)
    path = fresh_path(spark, "metric_intervals", training.source_id(tables_dir))
    scored.write.parquet(path)
    return comparison.metric_intervals(spark.read.parquet(path), LABEL, "predicted_label", "hate_probability")
