"""Questions about the training-run history: which model to serve, and the schedule's health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINISHED = "FINISHED"
RUNNING = "RUNNING"
SLOT_HOURS = 6


def _pick(runs: DataFrame, order: list[str], cols: list[str]) -> DataFrame:
    """Per experiment, the run that is largest by ``order`` (a combinable max_by aggregate)."""
    picked = runs.groupBy("experiment").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_run")
    )
    return picked.select("experiment", *[F.col(f"_run.{c}").alias(c) for c in cols])


def latest_model_run(runs: DataFrame) -> DataFrame:
    """Per experiment, the FINISHED run with the latest finished_at (ties to the larger run_id)."""
    cols = ["run_id", "interval_start", "finished_at", "model_path", "f1_score", "precision", "recall", "auc"]
    return _pick(runs.where(F.col("status") == FINISHED), ["finished_at", "run_id"], cols)


def best_model_run(runs: DataFrame) -> DataFrame:
    """Per experiment, the FINISHED run with the best AUC (then F1, later finish, larger run_id)."""
    cols = ["run_id", "interval_start", "model_path", "auc", "f1_score"]
    ok = runs.where((F.col("status") == FINISHED) & F.col("auc").isNotNull())
    return _pick(ok, ["auc", "f1_score", "finished_at", "run_id"], cols)


def retrain_interval_status(runs: DataFrame, slot_hours: int = SLOT_HOURS) -> DataFrame:
    """Per experiment and schedule slot (earliest to latest, every ``slot_hours``): runs and state."""
    per_slot = runs.groupBy("experiment", "interval_start").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == FINISHED).alias("finished_runs"),
        F.count_if(F.col("status") == RUNNING).alias("_running"),
    )
    slots = runs.groupBy("experiment").agg(
        F.min("interval_start").alias("_first"), F.max("interval_start").alias("_last")
    ).select(
        "experiment",
        F.explode(F.sequence("_first", "_last", F.expr(f"INTERVAL {slot_hours} HOURS"))).alias("interval_start"),
    )
    joined = slots.join(per_slot, ["experiment", "interval_start"], "left")
    runs_c = F.coalesce(F.col("runs"), F.lit(0)).cast("bigint")
    fin = F.coalesce(F.col("finished_runs"), F.lit(0)).cast("bigint")
    state = (
        F.when(fin > 0, F.lit("done"))
        .when(F.coalesce(F.col("_running"), F.lit(0)) > 0, F.lit("running"))
        .when(runs_c > 0, F.lit("failed"))
        .otherwise(F.lit("missing"))
    )
    return joined.select("experiment", "interval_start", runs_c.alias("runs"), fin.alias("finished_runs"),
                         state.alias("state"))


def retrain_gain(runs: DataFrame) -> DataFrame:
    """Per experiment, how each hold-out metric changed from the previous finished run.

    Runs are ordered by finished_at (a run without one first), then run_id.
    The history holds about one run per schedule slot, so each experiment's
    window stays small.
    """
    from pyspark.sql import Window

    done = runs.where(F.col("status") == FINISHED)
    w = Window.partitionBy("experiment").orderBy(F.asc_nulls_first("finished_at"), F.asc("run_id"))
    prev = {m: F.lag(m).over(w) for m in ("run_id", "f1_score", "precision", "recall", "auc")}
    return done.select(
        "experiment",
        "run_id",
        prev["run_id"].alias("previous_run_id"),
        "finished_at",
        (F.col("f1_score") - prev["f1_score"]).alias("f1_delta"),
        (F.col("precision") - prev["precision"]).alias("precision_delta"),
        (F.col("recall") - prev["recall"]).alias("recall_delta"),
        (F.col("auc") - prev["auc"]).alias("auc_delta"),
    ).where(F.col("previous_run_id").isNotNull())
