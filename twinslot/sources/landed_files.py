"""Read the primary source's responses, landed as table rows or as individual files."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.model import SITE
from twinslot.sources.inputs import SCHEMAS

_ID = "([0-9]{1,18})"
_LANDED_PATH = rf"/{_ID}/([^/]+)/{_ID}/{_ID}-([0-9]{{1,9}})\.(json|csv)(?:\.gz)?\z"

logger = logging.getLogger(__name__)


def read_page_table(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from a Parquet table with one response per row."""
    return spark.read.schema(SCHEMAS["api_pages"]).parquet(path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder``, including empty ones, with metadata parsed from ``path``.

    Files are named ``<site>/<TABLE>/<extract>/<offset>-<page size>.json``, or ``0-0.csv`` for a
    full export, with an optional ``.gz`` suffix. For any other name, such as a partial download,
    the metadata columns are null. Names starting with ``.`` or ``_`` are ignored.
    """
    paths = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    ).inputFiles()
    site_id, table_name, extract_id, page_offset, page_size, body_format = (
        F.nullif(F.regexp_extract("path", _LANDED_PATH, group), F.lit(""))
        for group in range(1, 7)
    )
    return spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    ).select(
        "path",
        extract_id.cast("bigint").alias("extract_id"),
        page_offset.cast("bigint").alias("page_offset"),
        site_id.cast("bigint").alias(SITE),
        table_name.alias("table_name"),
        body_format.alias("body_format"),
        page_size.cast("int").alias("page_size"),
    )


def find_misnamed_files(files: DataFrame) -> DataFrame:
    """Return the paths from :func:`list_files` that do not match the naming convention."""
    return files.where(F.col("body_format").isNull()).select("path")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON pages found by :func:`list_files`, with the columns of :func:`read_page_table`.

    A file that is empty or cannot be decompressed gets a null body, making the page unreadable.
    Misnamed files are logged. Exports have no size limit and are handled by ``read_export_files``.
    """
    files = list_files(spark, folder)
    count, example = (
        find_misnamed_files(files).agg(F.count("path"), F.min("path")).first()
    )
    if count:
        logger.warning(
            "%d files are not named like pages and were skipped: %s ...", count, example
        )

    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.json{,.gz}"}
    join_key = F.regexp_extract("_metadata.file_path", _LANDED_PATH, 0).alias("name")
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    fetch_times = spark.read.load(folder, format="binaryFile", **options).select(
        join_key,
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
    )
    bodies = spark.read.option("ignoreCorruptFiles", True).text(
        folder, wholetext=True, **options
    )
    return (
        files.where(F.col("body_format") == "json")
        .withColumn("name", F.regexp_extract("path", _LANDED_PATH, 0))
        .join(fetch_times, "name", "left")
        .join(bodies.select(join_key, F.col("value").alias("body")), "name", "left")
        .drop("name", "path")
    )


PAGE_READERS = {"table": read_page_table, "files": read_page_files}


def read_pages(spark: SparkSession, layout: str, path: str) -> DataFrame:
    """Read landed pages with the reader registered for ``layout``."""
    if layout not in PAGE_READERS:
        raise ValueError(
            f"unknown page layout {layout!r}; expected one of {list(PAGE_READERS)}"
        )
    return PAGE_READERS[layout](spark, path)
