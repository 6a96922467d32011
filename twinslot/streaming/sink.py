"""Streaming sink that publishes each micro-batch as one store version."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from twinslot.session import scratch_scope
from twinslot.store import Store, StoredTable, Version
from twinslot.store.publication import publish

BatchWriter = Callable[[Store, Version, DataFrame], Mapping[str, StoredTable]]


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir`` using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def build_store_writer(
    stream_df: DataFrame, store: Store, stream_name: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Build a stream writer that commits the tables ``write_batch`` returns for each micro-batch.

    The caller sets a trigger and starts the query. The checkpoint is kept in the store under
    ``stream_name``, so restarting with the same name resumes the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        commit_batch(
            store, f"{stream_name} {query_id}", batch_id, batch_df, write_batch
        )

    checkpoint_dir = f"{store.root}/streams/{stream_name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def commit_batch(
    store: Store,
    stream_id: str,
    batch_id: int,
    batch_df: DataFrame,
    write_batch: BatchWriter,
) -> Version:
    """Apply a micro-batch exactly once by committing its ID with its rows and skipping replays."""
    base_version = store.current()
    progress_key = f"stream {stream_id}"
    if (
        last_batch_id := base_version.state.get(progress_key)
    ) is not None and batch_id <= last_batch_id:
        return base_version
    with scratch_scope(store.spark):
        return publish(
            store,
            base_version,
            progress_key,
            write_batch(store, base_version, batch_df),
            {progress_key: batch_id},
        )
