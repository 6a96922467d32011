"""Streaming change detection for site status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from twinslot.jobs.monitor import write_changes
from twinslot.store import Store
from twinslot.streaming.sink import build_store_writer


def monitor_stream(polls: DataFrame, store: Store) -> DataStreamWriter:
    """Build a stream writer that appends each site's status changes to ``log.status_changes``.

    A site's polls must arrive in order across micro-batches. Its latest report is stored in a table
    committed with the log, rather than in Spark's state store, which would cause skew by sending
    all polls of a high-volume site through one task.
    """
    return build_store_writer(polls, store, "status-monitor", write_changes)
