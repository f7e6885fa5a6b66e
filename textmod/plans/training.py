"""Training jobs: fit, evaluate, save and publish the toxicity classifier.

``retrain`` is the scheduled job.  It runs at most once per 6-hour UTC slot and
experiment: a slot that already has a FINISHED run is skipped.  It fits every
stage on the key-hash training split only, evaluates on the hold-out, saves
the model under a new versioned path, reloads it to score a sample comment,
and appends the run to the history only after the model is saved, so the
latest run always names a complete model.

Scorers find their model through the run history (``serving_model``): the
latest FINISHED run of the experiment.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import metrics
from textmod.operators import model as clf
from textmod.functions.numeric import md5_bucket, split_side
from textmod.operators.datasets import class_slice, drop_nulls, keyless_split, number_copies, split_parts
from textmod.operators.runs import FINISHED, SLOT_HOURS, latest_model_run
from textmod.operators.topk import top_k_per_group
from textmod.session import workspace_path
from textmod.sources.csv import read_csv
from textmod.sources.models import load_model, save_model
from textmod.sources.runlog import RUN_SCHEMA, append_runs, read_runs
from textmod.sources.tables import TRAINING_RUNS, corpus_from_tables, read_table

log = logging.getLogger(__name__)

EXPERIMENT = "comment-toxicity"
KEY, TEXT, LABEL = "comment_id", "content", "label"

RESULT_SCHEMA = (
    "experiment string, interval_start timestamp, num_features int, num_trees int, max_depth int, "
    "train_rows bigint, test_rows bigint, model_path string, f1_score double, precision double, "
    "recall double, auc double"
)


def slot_of(as_of: dt.datetime, slot_hours: int = SLOT_HOURS) -> dt.datetime:
    """Start of the UTC schedule slot holding ``as_of``."""
    as_of = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.replace(hour=as_of.hour - as_of.hour % slot_hours, minute=0, second=0, microsecond=0)


def new_run_id() -> int:
    return uuid.uuid4().int >> 65


def slot_has_finished_run(runs: DataFrame, experiment: str, slot: dt.datetime) -> bool:
    hit = runs.where(
        (F.col("experiment") == experiment)
        & (F.col("status") == FINISHED)
        & (F.col("interval_start") == F.lit(slot))
    )
    return bool(hit.limit(1).count())


def evaluate(model: PipelineModel, test: DataFrame, key: str = KEY, text: str = TEXT, label: str = LABEL,
             places: int | None = 3):
    """Hold-out metrics of a fitted model (label 1 positive) as a Row.

    The report reads the scored rows in several passes (score quantiles,
    counts, running totals), so the scored hold-out is persisted for the
    report and released afterwards; a lost block is recomputed identically.
    """
    scored = (
        clf.score(model, test, text, keep=[key, label])
        .select(label, "predicted_label", "hate_probability")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return metrics.evaluation_report(scored, label, "predicted_label", "hate_probability", places).first()
    finally:
        scored.unpersist()


def retrain(
    spark: SparkSession,
    corpus: DataFrame,
    history_path: str,
    models_root: str,
    as_of: dt.datetime,
    experiment: str = EXPERIMENT,
    params: clf.ForestParams = clf.ForestParams(),
    known_runs: DataFrame | None = None,
    key: str = KEY,
    text: str = TEXT,
    label: str = LABEL,
    train_cut: tuple[int, int] | None = None,
) -> DataFrame:
    """Run one scheduled retraining; returns the run's row, or no row when the slot is already done.

    ``train_cut=(a, b)`` fits on positions [a, b) of each class of the
    training split (by key), a balanced set of bounded size; the forest bins
    every feature of every training row, so very large corpora train on such
    a cut.  By default the whole training split is used.
    """
    slot = slot_of(as_of)
    history = read_runs(spark, history_path)
    for runs in [history] + ([known_runs] if known_runs is not None else []):
        if slot_has_finished_run(runs, experiment, slot):
            log.info("slot %s of %s already has a finished run; skipping", slot, experiment)
            return spark.createDataFrame([], RESULT_SCHEMA)

    started = dt.datetime.now(dt.timezone.utc)
    train, test = split_parts(corpus.select(key, text, label), key)
    if train_cut is not None:
        train = class_slice(train, label, key, *train_cut).select(key, text, label)
    model = clf.fit_classifier(train, key, text, label, params)
    report = evaluate(model, test, key, text, label)
    if train_cut is None:
        sides = corpus.groupBy(split_side(key).alias("side")).agg(F.count(F.lit(1)).alias("n")).collect()
        counts = {r["side"]: r["n"] for r in sides}
        train_rows, test_rows = counts.get("train", 0), counts.get("test", 0)
    else:
        train_rows, test_rows = train.count(), test.count()

    run_id = new_run_id()
    model_path = f"{models_root.rstrip('/')}/{experiment}/run-{run_id}"
    save_model(model, model_path)
    reloaded = load_model(model_path, reuse=False)
    sample = score_text(spark, reloaded, clf.SAMPLE_COMMENT).first()
    log.info("sample comment scored by the saved model: %s", sample.asDict())

    row = {
        "run_id": run_id,
        "experiment": experiment,
        "interval_start": slot,
        "started_at": started,
        "finished_at": dt.datetime.now(dt.timezone.utc),
        "status": FINISHED,
        **params.as_dict(),
        "f1_score": report["f1_score"],
        "precision": report["precision"],
        "recall": report["recall"],
        "auc": report["auc"],
        "train_rows": train_rows,
        "test_rows": test_rows,
        "model_path": model_path,
    }
    names = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
    result = spark.createDataFrame([tuple(row[n] for n in names)], RESULT_SCHEMA)
    append_runs(spark, history_path, spark.createDataFrame([row]))
    return result


def score_text(spark: SparkSession, model: PipelineModel, text: str) -> DataFrame:
    """Score one literal comment: comment, predicted_label and probability (label 0, label 1)."""
    one = spark.createDataFrame([(text,)], "comment string")
    return clf.score(model, one, "comment").select("comment", "predicted_label", "probability")


def source_id(tables_dir: str) -> str:
    """A short stable name for a tables folder, used to keep its models and outputs apart."""
    name = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]


def serving_store(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    base = workspace_path(spark, "serving", source_id(tables_dir))
    return f"{base}/runs", f"{base}/models"


def serving_model_path(spark: SparkSession, tables_dir: str, experiment: str = EXPERIMENT) -> str:
    """Model path of the latest finished run; trains one first when the history has none."""
    history_path, models_root = serving_store(spark, tables_dir)
    latest = latest_model_run(read_runs(spark, history_path)).where(F.col("experiment") == experiment).first()
    if latest is None:
        retrain(spark, corpus_from_tables(spark, tables_dir), history_path, models_root,
                dt.datetime.now(dt.timezone.utc), experiment)
        latest = latest_model_run(read_runs(spark, history_path)).where(F.col("experiment") == experiment).first()
    return latest["model_path"]


def serving_model(spark: SparkSession, tables_dir: str, experiment: str = EXPERIMENT) -> PipelineModel:
    """The model a scorer loads (once per process and path)."""
    return load_model(serving_model_path(spark, tables_dir, experiment))


# Jobs over a tables folder.

def retrain_model(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, corpus_dir: str | None = None) -> DataFrame:
    """Scheduled retraining over the stored corpus, skipping slots already done in training_runs.

    Without ``as_of`` the job takes the slot after the last scheduled slot
    recorded in training_runs.  The run joins the history that scorers read, so
    they use the new model from then on.  ``corpus_dir`` names another tables
    folder to take the labelled comments from, such as one of moderated comments.
    """
    known = read_table(spark, tables_dir, TRAINING_RUNS)
    if as_of is None:
        last = known.agg(F.max("interval_start").alias("m")).first()["m"]
        as_of = (last or dt.datetime.now(dt.timezone.utc)) + dt.timedelta(hours=SLOT_HOURS)
    history_path, models_root = serving_store(spark, tables_dir)
    return retrain(spark, corpus_from_tables(spark, corpus_dir or tables_dir), history_path, models_root, as_of, known_runs=known)


def reserved_test_set(spark: SparkSession, tables_dir: str, per_class: int) -> DataFrame:
    """The first ``per_class`` comments of each label, less those that a model may have been fitted on."""
    corpus = corpus_from_tables(spark, tables_dir).select(KEY, TEXT, LABEL)
    reserved = top_k_per_group(corpus, [LABEL], [F.col(KEY)], per_class, [KEY]).drop("rank")
    return reserved.where(split_side(KEY) == "test")


def evaluate_saved_model(spark: SparkSession, tables_dir: str, per_class: int = 50_000) -> DataFrame:
    """Metrics of the serving model on the reserved test set: the first ``per_class`` comments of each label.

    Comments on the training side of the key-hash split are left out, because
    the model may have been fitted on them.
    """
    path = serving_model_path(spark, tables_dir)
    test = reserved_test_set(spark, tables_dir, per_class)
    return spark.createDataFrame(
        [(path, *_judged(load_model(path), test, TEXT, LABEL))],
        "model_path string, rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "f1_score double, precision double, recall double, auc double")


def judged_rows(model: PipelineModel, test: DataFrame, text: str, label: str) -> DataFrame:
    """Label, hate probability and prediction of every row; 1 above one half."""
    return clf.score(model, test, text, keep=[label]).select(
        label, "hate_probability", (F.col("hate_probability") > 0.5).cast("int").alias("predicted_label"))


def _judged(model: PipelineModel, test: DataFrame, text: str, label: str) -> tuple:
    """Rows, tp, fp, fn, tn, f1_score, precision, recall and auc of a model, toxic above one half."""
    scored = judged_rows(model, test, text, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = metrics.evaluation_report(scored, label, "predicted_label", "hate_probability", 3).first()
        real, said = F.col(label) == 1, F.col("predicted_label") == 1
        counts = scored.agg(F.count("*"), F.count_if(real & said), F.count_if(~real & said),
                            F.count_if(real & ~said), F.count_if(~real & ~said)).first()
    finally:
        scored.unpersist()
    return (*counts, *(report[m] for m in ("f1_score", "precision", "recall", "auc")))


def train_from_csv(spark: SparkSession, csv_path: str, store: str | None = None,
                   params: clf.ForestParams = clf.ForestParams()) -> DataFrame:
    """Train on headed CSV with the columns Content and Label and no key; one row of hold-out results.

    Rows with a null are dropped.  The split depends on a row's values alone,
    so equal rows share a side; within it each copy has a key of its own, which
    spreads copies over the tasks of the fit.  The model and the run's record are saved
    under ``store``, apart from the history that scorers read.
    """
    store = store or workspace_path(spark, "csv_training")
    rows = number_copies(keyless_split(drop_nulls(read_csv(spark, csv_path, "Content string, Label int"))))
    # A null adds nothing to a hash: the first copy's key depends on the row's values only.
    rows = rows.withColumn("row_hash", F.xxhash64("Content", "Label", F.nullif("copy", F.lit(0)))).persist(StorageLevel.MEMORY_AND_DISK)
    started, run_id = dt.datetime.now(dt.timezone.utc), new_run_id()
    path = f"{store.rstrip('/')}/models/run-{run_id}"
    try:
        train = rows.where("split = 'train'")
        train_rows = train.count()
        model = clf.fit_classifier(train, "row_hash", "Content", "Label", params)
        test_rows, *results = _judged(model, rows.where("split = 'test'"), "Content", "Label")
    finally:
        rows.unpersist()
    save_model(model, path)
    result = spark.createDataFrame(
        [(train_rows + test_rows, train_rows, test_rows, *results, path)],
        "rows bigint, train_rows bigint, test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "f1_score double, precision double, recall double, auc double, model_path string")
    record = {"run_id": run_id, "experiment": "csv-training", "started_at": started,
              "finished_at": dt.datetime.now(dt.timezone.utc), "status": FINISHED, **params.as_dict()}
    append_runs(spark, f"{store.rstrip('/')}/runs", result.withColumns({k: F.lit(v) for k, v in record.items()}))
    return result


TUNING_GRID = tuple(clf.ForestParams(num_trees=trees, max_depth=depth) for trees in (50, 100) for depth in (10, 15))


def tune_forest(spark: SparkSession, tables_dir: str, grid: tuple[clf.ForestParams, ...] = TUNING_GRID) -> DataFrame:
    """Compare forest settings on a validation part of the training split and mark the best one.

    Each setting is fitted on four fifths of the training split and judged on
    the rest, so the hold-out stays unseen.  The best has the highest auc, then
    the highest f1_score, then fewer trees, then smaller depth.  Every setting
    is logged as a run in a history of its own, which scorers do not read.
    """
    corpus = corpus_from_tables(spark, tables_dir).select(KEY, TEXT, LABEL)
    bucket = md5_bucket(KEY, 42)
    train, validation = corpus.where(bucket < 64), corpus.where((bucket >= 64) & (bucket < 80))
    train_rows, validation_rows = train.count(), validation.count()
    found, runs = [], []
    for params in grid:
        started = dt.datetime.now(dt.timezone.utc)
        report = evaluate(clf.fit_classifier(train, KEY, TEXT, LABEL, params), validation).asDict()
        found.append((params.num_trees, params.max_depth, train_rows, validation_rows,
                      *(report[m] for m in ("f1_score", "precision", "recall", "auc"))))
        runs.append({"run_id": new_run_id(), "experiment": f"{EXPERIMENT}-tuning", "started_at": started,
                     "finished_at": dt.datetime.now(dt.timezone.utc), "status": FINISHED, **params.as_dict(), **report,
                     "train_rows": train_rows, "test_rows": validation_rows})
    append_runs(spark, workspace_path(spark, "tuning", source_id(tables_dir), "runs"), spark.createDataFrame(
        [tuple(r.get(f) for f in RUN_SCHEMA.names) for r in runs], RUN_SCHEMA))
    best = min(found, key=lambda r: (r[7] is None, -(r[7] or 0), -r[4], r[0], r[1]))
    return spark.createDataFrame(
        [(*r, r is best) for r in found],
        "num_trees int, max_depth int, train_rows bigint, validation_rows bigint, "
        "f1_score double, precision double, recall double, auc double, chosen boolean")


def _fit_on_train(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    corpus = corpus_from_tables(spark, tables_dir).select(KEY, TEXT, LABEL)
    train, test = split_parts(corpus, KEY)
    return clf.fit_classifier(train, KEY, TEXT, LABEL), corpus, test


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training split and predict the hold-out: votes, hate probability and class."""
    model, _, test = _fit_on_train(spark, tables_dir)
    scored = clf.score(model, test, TEXT, keep=[KEY, LABEL], votes=True)
    return scored.select(KEY, LABEL, "votes_0", "votes_1", "hate_probability", "predicted_label")


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training split and score every corpus comment."""
    model, corpus, _ = _fit_on_train(spark, tables_dir)
    scored = clf.score(model, corpus, TEXT, keep=[KEY])
    return scored.select(KEY, F.col(TEXT).alias("comment"), "probability", "predicted_label")


def model_save(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit, save, reload, and score the hold-out with both models, side by side."""
    model, _, test = _fit_on_train(spark, tables_dir)
    path = path or workspace_path(spark, "models", f"run-{new_run_id()}")
    save_model(model, path)
    reloaded = load_model(path, reuse=False)
    before = clf.score(model, test, TEXT, keep=[KEY]).select(KEY, F.col("hate_probability").alias("hate_before"))
    after = clf.score(reloaded, test, TEXT, keep=[KEY]).select(KEY, F.col("hate_probability").alias("hate_after"))
    return before.join(after, KEY)


def score_sample_comment(spark: SparkSession, tables_dir: str, text: str = clf.SAMPLE_COMMENT) -> DataFrame:
    """Fit, save and reload the classifier, then score the sample comment with the reloaded model."""
    model, _, _ = _fit_on_train(spark, tables_dir)
    path = workspace_path(spark, "models", f"run-{new_run_id()}")
    save_model(model, path)
    return score_text(spark, load_model(path, reuse=False), text)


def feature_importances(spark: SparkSession, tables_dir: str, top: int | None = None) -> DataFrame:
    """Buckets ranked by importance in the serving model, with example corpus tokens."""
    model = serving_model(spark, tables_dir)
    return clf.feature_importances(model, corpus_from_tables(spark, tables_dir), TEXT, top)


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the serving model once and report what was loaded: run, path and label order."""
    path = serving_model_path(spark, tables_dir)
    model = load_model(path)
    labels = list(clf.label_indexer(model).labelsArray[0])
    return spark.createDataFrame(
        [(path, [s.__class__.__name__ for s in model.stages], labels)],
        "model_path string, stages array<string>, labels array<string>",
    )
