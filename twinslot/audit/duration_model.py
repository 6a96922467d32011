"""Predict table load durations to flag loads that will exceed the task time limit.

Duration is modeled as a startup time plus a time per row. The time per row is the least-squares
slope, which is dominated by large loads, the ones closest to the limit. The startup time is the
median residual: stalled batches are unpredictable outliers, and a mean would let them bias every
prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.audit.runs import LOAD_JOBS, filter_tasks_by_job
from twinslot.functions.expressions import or_zero
from twinslot.functions.times import seconds_between

TASK_LIMIT_SECONDS = 1_800

_MODEL_SCHEMA = "startup_seconds double, seconds_per_row double"


def get_successful_loads(tasks_df: DataFrame) -> DataFrame:
    """Return successful load tasks with a known row count, adding ``actual_seconds``."""
    seconds = seconds_between(F.col("started_at"), F.col("finished_at"))
    return (
        filter_tasks_by_job(tasks_df, *LOAD_JOBS)
        .where(F.col("status") == "success")
        .dropna(subset=["finished_at", "rows_fetched"])
        .withColumn("actual_seconds", seconds.cast("double"))
    )


def train(loads_df: DataFrame, model_path: str) -> None:
    """Fit the model on :func:`get_successful_loads` in two aggregations and save it to a new path."""
    seconds = F.col("actual_seconds")
    row_count = F.col("rows_fetched")
    (seconds_per_row,) = loads_df.agg(or_zero(F.regr_slope(seconds, row_count))).first()
    model_df = loads_df.agg(
        or_zero(F.percentile_approx(seconds - seconds_per_row * row_count, 0.5)).alias(
            "startup_seconds"
        ),
        F.lit(seconds_per_row).alias("seconds_per_row"),
        F.count("*").alias("loads_seen"),
    )
    model_df.write.parquet(model_path)


def predict(
    loads_df: DataFrame, model_path: str, limit_seconds: float = TASK_LIMIT_SECONDS
) -> DataFrame:
    """Apply the saved model to ``rows_fetched``, adding ``predicted_seconds`` and ``over_limit``."""
    startup_seconds, seconds_per_row = (
        loads_df.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path).first()
    )
    predicted = F.greatest(
        startup_seconds + seconds_per_row * F.col("rows_fetched"), F.lit(0.0)
    )
    return loads_df.withColumns(
        {"predicted_seconds": predicted, "over_limit": predicted > limit_seconds}
    )
