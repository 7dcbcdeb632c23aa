"""Reports on past promotion runs, built from the step event log.

Events can be redelivered. If a step has several events, the highest ``event_id`` takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from stagelift.events import ERROR, INFO, Step
from stagelift.functions.times import micros_between
from stagelift.operators.counts import MATCHED, verdict
from stagelift.operators.quantiles import exact_quantiles
from stagelift.operators.sequences import Sequences, previous_row
from stagelift.operators.skew import lookup_join
from stagelift.operators.versions import is_older
from stagelift.sources.scratch import materialize

_COUNTING_STEPS = {
    "staged": Step.COUNT_STAGING,
    "target_before": Step.COUNT_TARGET,
    "target_after": Step.RECOUNT_TARGET,
}


def reconcile_runs(events_df: DataFrame) -> DataFrame:
    """Return each run's three row counts and whether the target grew by the staged count."""
    return _with_verdict(events_df.groupBy("run_id").agg(*_logged_count_exprs()))


def audit_run_sequence(events_df: DataFrame) -> DataFrame:
    """Compare each run with the previous run on the same target.

    ``outside_rows`` is the change in the target's row count between the two runs.
    ``appended_again`` flags a run that appended after the previous run appended without draining
    staging, which probably created duplicates.
    """
    runs_df = _summarize_runs(events_df)
    ordered = Sequences.of(
        runs_df, ["target_name"], ["started_at", "run_id"], keys_like=events_df
    )
    previous_run = previous_row("run_id", "target_after", "appended", "drained")
    lagged = ordered.with_columns(last=previous_run)
    previous_undrained = coalesce(
        col("last.appended") & ~col("last.drained"), lit(False)
    )
    return lagged.frame().select(
        "target_name",
        "run_id",
        col("last.run_id").alias("previous_run_id"),
        "drained",
        (col("target_before") - col("last.target_after")).alias("outside_rows"),
        (col("appended") & previous_undrained).alias("appended_again"),
    )


def health_by_target(events_df: DataFrame) -> DataFrame:
    """Summarize run outcomes and the latest error for each target.

    ``runs_since_drained`` counts the runs that started after the last run that drained staging.
    A rising count means leads are accumulating in staging or being appended repeatedly.
    """
    runs_df = _summarize_runs(events_df)
    drained_df = runs_df.where("drained")
    last_drained_df = drained_df.groupBy("target_name").agg(
        F.max("started_at").alias("drained_at")
    )
    is_after_last_drain = is_older(col("drained_at"), col("started_at"))
    return (
        lookup_join(runs_df, last_drained_df, ["target_name"], keys_like=events_df)
        .groupBy("target_name")
        .agg(
            count("*").alias("runs"),
            count_if("drained").alias("drained_runs"),
            count("failure").alias("failed_runs"),
            F.max("started_at").alias("last_run_at"),
            F.max("drained_at").alias("last_drained_run_at"),
            count_if(is_after_last_drain).alias("runs_since_drained"),
            F.max("failure")["error_text"].alias("last_error"),
        )
    )


def step_durations(events_df: DataFrame) -> DataFrame:
    """Return the run count, failure count and exact duration quantiles for each step.

    Duration is measured from the end of the previous step, and is null unless both steps succeeded.
    """
    level = col("level")
    steps_df = events_df.groupBy("run_id", "step").agg(
        max_by(level == ERROR, "event_id").alias("failed"),
        max_by(when(level == INFO, col("logged_at")), "event_id").alias("ended_at"),
    )
    ordered = Sequences.of(steps_df, ["run_id"], ["step"], keys_like=events_df)
    lagged_df = ordered.with_columns(before=previous_row("step", "ended_at")).frame()
    started_at = when(col("before.step") + 1 == col("step"), col("before.ended_at"))
    duration = micros_between(started_at, "ended_at").alias("duration")
    durations_df = materialize(
        lagged_df.select("step", "failed", duration), "step-durations"
    )
    counts_df = durations_df.groupBy("step").agg(
        count("*").alias("runs"),
        count_if("failed").alias("failures"),
        count("duration").alias("timed_runs"),
    )
    percentiles = {"median_us": 50, "p95_us": 95, "max_us": 100}
    return counts_df.join(
        exact_quantiles(durations_df, "step", "duration", percentiles), "step", "left"
    )


def _summarize_runs(events_df: DataFrame) -> DataFrame:
    """Aggregate events to one row per target and run.

    A run is ``drained`` if it completed its final step and its row counts reconciled.
    """
    failure = when(col("level") == ERROR, struct("logged_at", "event_id", "error_text"))
    runs_df = events_df.groupBy("target_name", "run_id").agg(
        F.min("logged_at").alias("started_at"),
        bool_or(_succeeded(Step.APPEND)).alias("appended"),
        bool_or(_succeeded(Step.SETTLE_STAGING)).alias("settled"),
        F.max(failure).alias("failure"),
        *_logged_count_exprs(),
    )
    return _with_verdict(runs_df).withColumn(
        "drained", col("settled") & (col("verdict") == MATCHED)
    )


def _succeeded(step: Step) -> Column:
    return (col("step") == int(step)) & (col("level") == INFO)


def _logged_count_exprs() -> list[Column]:
    return [
        max_by("row_count", when(_succeeded(step), col("event_id"))).alias(name)
        for name, step in _COUNTING_STEPS.items()
    ]


def _with_verdict(runs_df: DataFrame) -> DataFrame:
    rows_added = col("target_after") - col("target_before")
    return runs_df.withColumns(
        {"added": rows_added, "verdict": verdict(col("staged"), rows_added)}
    )
