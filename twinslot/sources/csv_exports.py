"""Strict RFC 4180 parsing of the main source's full-table CSV exports.

Spark's CSV reader silently repairs malformed quoting, which shifts values into the wrong columns.
This parser rejects the entire file if it contains a stray or unclosed quote.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.functions.conversion import try_cast_field
from twinslot.functions.expressions import any_of, with_pushdown_barrier
from twinslot.functions.text import matches
from twinslot.model import SITE, TableSpec
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.session import materialize
from twinslot.sources.landed_files import list_files, find_misnamed_files

# A quote that is still open after this many bytes is treated as unclosed.
MAX_RECORD_BYTES = 2**28

# All quantifiers are possessive, so matching takes linear time and no stack on files of any size.
_QUOTED_FIELD = '"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",\n]*+)'
_WELL_FORMED_FILE = rf"{_FIELD}(?:(?:,|\r?\n){_FIELD})*+"
_NON_EMPTY_RECORD = rf'(?:{_QUOTED_FIELD}|[^"\r\n]++|\r(?!\n))++'
_FIELD_AFTER_COMMA = f",({_FIELD})"

_FILE_KEY = (SITE, "extract_id", "page_offset")
_RECORDS_PER_BATCH = 4096


def parse_exports(pages: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse CSV exports into one row per record after the header, plus one per rejected file.

    Fields are read in the declared order, and empty ones are null. ``fault`` is ``unreadable``
    for a rejected file, ``field_count`` or ``bad_value`` for a rejected record, and otherwise null.
    """
    records = F.when(
        matches(F.col("body"), _WELL_FORMED_FILE),
        F.regexp_extract_all("body", F.lit(_NON_EMPTY_RECORD), 0),
    ).otherwise(F.array(F.lit(None)))
    indexed_records = F.posexplode(records).alias("record_no", "_record")
    return _parse_records(
        pages.where(_is_csv_export(spec)).select(*_FILE_KEY, indexed_records), spec
    )


def parse_export_files(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Like :func:`parse_exports`, but for landed files of any size, uncompressed or gzipped.

    A task streams each file record by record. A file whose name matches neither the export nor the
    page naming pattern produces one row with the fault ``misnamed`` and its ``path``.
    """

    def iter_records(path: str) -> Iterator[str | None]:
        """Yield records split on unquoted line breaks, then None if the remainder is corrupt."""
        filesystem, file_path = fs.FileSystem.from_uri(
            path.replace("s3a://", "s3://", 1)
        )
        buffer, quote_count = bytearray(), 0
        with io.BufferedReader(
            filesystem.open_input_stream(file_path, compression="detect")
        ) as file:
            try:
                while line := file.readline(MAX_RECORD_BYTES - len(buffer)):
                    buffer += line
                    quote_count += line.count(b'"')
                    if quote_count % 2 == 0 and len(buffer) < MAX_RECORD_BYTES:
                        line_ending = b"\r\n" if buffer.endswith(b"\r\n") else b"\n"
                        if record := buffer.removesuffix(line_ending):
                            yield record.decode(errors="replace")
                        buffer.clear()
            except OSError:
                buffer += b"?"
        if buffer:
            yield None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                indexed_records = enumerate(iter_records(path))
                while chunk := list(islice(indexed_records, _RECORDS_PER_BATCH)):
                    record_numbers, raw_records = zip(*chunk)
                    output = batch.drop_columns("path").take([row_index] * len(chunk))
                    output = output.append_column(
                        "record_no", pa.array(record_numbers, pa.int64())
                    )
                    yield output.append_column(
                        "_record", pa.array(raw_records, pa.string())
                    )

    files = list_files(spark, folder)
    exports = files.where(_is_csv_export(spec)).select(*_FILE_KEY, "path")
    schema = "site_id long, extract_id long, page_offset long, record_no long, _record string"
    num_partitions = spark.sparkContext.defaultParallelism
    records = materialize(
        exports.repartition(num_partitions, "path").mapInArrow(read_files, schema)
    )
    is_malformed = ~matches(F.col("_record"), _WELL_FORMED_FILE).eqNullSafe(True)
    rejected_files = records.where(is_malformed).select(*_FILE_KEY).distinct()
    records_to_parse = union_all(
        [
            join_group_attributes(records, rejected_files, _FILE_KEY, "left_anti"),
            rejected_files,
        ],
        fill_missing=True,
    )
    misnamed_files = find_misnamed_files(files).withColumn("fault", F.lit("misnamed"))
    return union_all(
        [_parse_records(records_to_parse, spec), misnamed_files], fill_missing=True
    )


def _is_csv_export(spec: TableSpec) -> Column:
    return (F.col("body_format") == "csv") & (F.col("table_name") == spec.source_name)


def _parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    is_unreadable = F.col("_record").isNull()
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "_record"), F.lit(_FIELD_AFTER_COMMA), 1
    )
    untyped_records = (
        records.where(is_unreadable | (F.col("record_no") > 0))
        # A single shuffle deduplicates redelivered files and repartitions large files' records.
        .distinct()
        .withColumn("_fields", with_pushdown_barrier(fields))
        .withColumns(
            {
                name: _unquote(F.get("_fields", index))
                for index, name in enumerate(spec.columns)
            }
        )
    )

    typed_values = {
        field.name: try_cast_field(F.col(field.name), field) for field in spec.fields
    }
    has_cast_error = any_of(
        F.col(field.name).isNotNull() & typed_values[field.name].isNull()
        for field in spec.fields
        if not field.takes_any_text
    )
    fault = (
        F.when(is_unreadable, "unreadable")
        .when(F.size("_fields") != len(spec.fields), "field_count")
        .when(has_cast_error, "bad_value")
    )
    return untyped_records.select(
        SITE,
        "extract_id",
        F.when(~is_unreadable, F.col("record_no")).alias("record_no"),
        *(value.alias(name) for name, value in typed_values.items()),
        fault.alias("fault"),
    )


def read_exports(pages: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid records of ``spec``'s exports, deduplicating redelivered files."""
    return _select_valid_records(parse_exports(pages, spec), spec)


def read_export_files(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Like :func:`read_exports`, but for landed files."""
    return _select_valid_records(parse_export_files(spark, folder, spec), spec)


def _select_valid_records(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return parsed.where(F.col("fault").isNull()).select(
        SITE, "extract_id", *spec.columns
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
