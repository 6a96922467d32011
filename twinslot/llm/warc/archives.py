"""Write pages to WARC files with payload deduplication, and read them back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.times import iso_text, to_utc_ntz
from twinslot.llm import shared_files
from twinslot.llm.frames import broadcast_if_small, map_partitions
from twinslot.llm.warc import records

ARCHIVE_BYTES = 128 * 2**20

_BATCH_BYTES = 8 * 2**20
_CAPTURES_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, archive string, offset long, "
    "length long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to the empty ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records that refer to it. Null
    html becomes an empty payload, a missing URL becomes ``urn:page:<id>``, and a null timestamp
    becomes the Unix epoch. Rows with a null id are dropped, and duplicate rows produce duplicate
    records. Timestamps without a time zone are interpreted as UTC.

    Returns each file's ``archive``, ``n_records`` and ``n_bytes``, also saved under ``listing`` in
    the folder. Any unlisted file is an orphan from a retried task.
    """
    shared_files.require_empty_folder(folder)
    epoch = to_utc_ntz(datetime(1970, 1, 1))
    if pages.select(captured_at).dtypes[0][1] != "timestamp_ntz":
        micros = F.unix_micros(captured_at.cast("timestamp"))
        captured_at = F.timestamp_add("microsecond", micros, epoch)
    captures = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.concat(iso_text(F.coalesce(captured_at, epoch)), F.lit("Z")).alias("date"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = duplicates.agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    captures = captures.join(
        broadcast_if_small(duplicates.drop("n")), "content", "left"
    ).drop("content")
    captures = captures.withColumn(
        "original", F.nullif(F.col("original"), F.col("page_id"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = (
            batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
        )
        encoded = (
            records.encode(**page) for chunk in chunks for page in chunk.to_pylist()
        )
        for first_record in encoded:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            n_records = 1
            with shared_files.create(path) as file:
                n_bytes = file.write(first_record)
                while n_bytes < archive_bytes and (record := next(encoded, None)):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
            yield [[path], [n_records], [n_bytes]]

    listing = map_partitions(
        captures, write_partition, "archive string, n_records long, n_bytes long"
    )
    listing.write.parquet(f"{folder}/listing")
    return pages.sparkSession.read.schema(listing.schema).parquet(f"{folder}/listing")


def read_archives(listing: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the files in ``listing.archive``, returning one row per response or revisit record.

    Each task streams its files record by record. A response's length and SHA-1 are computed from
    its payload, and a corrupt record fails the job. ``archive``, ``offset`` and ``length`` locate
    the record. ``payload`` is null for revisits, and for all rows unless ``with_payloads`` is set.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, batch_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            with shared_files.open_file(path) as file:
                for offset, length, content in records.iter_gzip_members(file):
                    if record := records.decode(content):
                        record = (
                            record if with_payloads else record._replace(payload=None)
                        )
                        rows.append((*record, path, offset, length))
                    if (batch_bytes := batch_bytes + len(content)) > _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, batch_bytes = [], 0
        yield list(zip(*rows))

    paths = listing.select("archive").dropna()
    captures = map_partitions(
        paths.repartitionByRange(paths.count() or 1, "archive"),
        read_partition,
        _CAPTURES_SCHEMA,
    )
    return captures.withColumn("captured_at", F.try_to_timestamp("captured_at"))
