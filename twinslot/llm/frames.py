"""Shared Spark helpers for document selection, Arrow UDFs and broadcast joins."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import twinslot
from twinslot.llm import shared_files
from twinslot.llm.arrays import lengths_to_offsets, run_offsets
from twinslot.session import new_scratch_dir, new_work_dir
from twinslot.store.files import HadoopFileSystem

CHUNK_BYTES = 2**20
ARROW_BATCH_BYTES = 4 * 2**20
MAX_BROADCAST_BYTES = 16 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def select_documents(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select ``doc_id``, valid UTF-8 ``text`` and ``extra_cols`` from rows with a non-null id."""
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), valid_text().alias("text"), *extra_cols
    )


def valid_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def apply_text_predicate(
    spark: SparkSession, predicate: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Return a boolean column that applies ``predicate`` to :func:`valid_text` in bounded chunks.

    Only the text is sent to the Python worker and the row stays in its task, so filtering on this
    column takes one scan and no shuffle, regardless of how many rows are dropped.
    """
    _configure_workers(spark)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch([texts], ["text"])], CHUNK_BYTES)
        masks = [predicate(chunk["text"]) for chunk in chunks]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    return F.arrow_udf(evaluate_batch, "boolean")(valid_text())


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but apply ``func`` to each chunk from :func:`iter_text_chunks`."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to ``chunk_bytes`` of ``text``, plus at most one more row.

    This bounds the size of the arrays a task builds per chunk. Individual texts are never split.
    """
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // chunk_bytes)):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map each Arrow batch with ``func``, which returns ``schema``'s columns as arrays or lists."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Map each partition with ``func``, which yields ``schema``'s columns per output batch."""
    build_batch = make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to ``schema``'s columns with ``func``. The caller must bound group sizes."""
    build_batch = make_batch_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for two cogrouped DataFrames. Either side may be empty."""
    build_batch = make_batch_builder(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(
        right_df.toDF(*right_df.columns).groupBy(*keys)
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(build_batch(func(left, right))), schema
    )


def make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that casts columns to a ``schema`` batch, empty if given no columns."""
    _configure_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_column(column, data_type: pa.DataType) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def build_batch(columns: Sequence) -> pa.RecordBatch:
        pairs = zip(
            list(columns) or [[]] * len(arrow_schema), arrow_schema.types, strict=True
        )
        return pa.record_batch(
            [cast_column(*pair) for pair in pairs], schema=arrow_schema
        )

    return build_batch


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small, to avoid shuffling the other side of a join.

    The data is written once, uncompressed, to measure its size. Above ``MAX_BROADCAST_BYTES``
    no hint is added and the join shuffles both sides.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, "facts")
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )
    stored = spark.read.schema(df.schema).parquet(path)
    return (
        F.broadcast(stored)
        if HadoopFileSystem(spark).size(path) <= MAX_BROADCAST_BYTES
        else stored
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is null or appears in ``rejected``."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id"))
    valid_docs = docs.where(docs["doc_id"].isNotNull())
    return valid_docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once, so that their Python workers can import it."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    package = Path(twinslot.__file__).parent
    # If the package is not a directory, it was submitted as an archive that Spark already shipped.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        path = new_work_dir(spark, "library") + ".zip"
        with shared_files.create(path) as file:
            file.write(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _configure_workers(spark: SparkSession) -> None:
    """Ship the library and set a small Arrow batch size unless one is already configured.

    Spark's large default batches only waste memory here, in both the JVM and the Python workers.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, ARROW_BATCH_BYTES)
