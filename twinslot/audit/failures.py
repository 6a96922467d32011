"""Classify task failures by cause and identify retryable errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.text import trimmed
from twinslot.model import SITE

# Error message keywords and HTTP status codes that indicate a transient failure.
TRANSIENT_ERROR_KEYWORDS = ("timeout", "timed out", "link lost", "connection")
TRANSIENT_HTTP_STATUSES = (429, 500, 502, 503, 504)


def count_failures_by_cause(tasks_df: DataFrame) -> DataFrame:
    """Count the tasks that neither succeeded nor were skipped, per site, job and ``cause``.

    The cause is the lowercased first line of the error, truncated at `` on `` to drop the table or
    host name. Without an error message, it falls back to ``killed``, ``blocked`` or ``unknown``.
    """
    status, cause = F.col("status"), F.col("cause")
    parsed_cause = trimmed(F.split(trimmed(F.lower("error_text")), "\n| on ", 2)[0])
    fallback_cause = F.when(status.isNull(), "killed").when(
        status == "blocked", "blocked"
    )
    retryable_patterns = (
        *TRANSIENT_ERROR_KEYWORDS,
        *(f"http {code}" for code in TRANSIENT_HTTP_STATUSES),
    )
    return (
        tasks_df.where(status.isNull() | ~status.isin("success", "skipped"))
        .withColumn(
            "cause",
            F.coalesce(
                F.nullif(parsed_cause, F.lit("")), fallback_cause, F.lit("unknown")
            ),
        )
        .groupBy(SITE, "job", cause)
        .agg(
            cause.rlike("|".join(retryable_patterns)).alias("retryable"),
            F.count("*").alias("failed_tasks"),
            F.count_distinct("run_id").alias("runs_affected"),
            F.count_distinct(F.lower("table_name")).alias("tables_affected"),
            F.max("started_at").alias("last_started_at"),
        )
    )
