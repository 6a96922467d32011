"""Maintenance jobs for the storage layout of tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.model import PROVENANCE, select_tables
from twinslot.operators.joins import union_all
from twinslot.operators.provenance import ensure_provenance, owned_by
from twinslot.store import Store, StoredTable, Version
from twinslot.store.publication import publish

# Each task sorts a whole bucket, and rows are many times larger in memory than in Parquet. Size
# buckets by memory footprint: string and binary bytes, plus per-field slot, padding and sort overhead.
BUCKET_MEMORY_BYTES = 64 * 2**20
_FIELD_BYTES = 16


def add_provenance(
    store: Store, names: Sequence[str], source: str, load_time: datetime
) -> Version:
    """Backfill the provenance columns on legacy tables. Tables that have both are not rewritten."""
    base = store.current()
    backfilled = {
        name: ensure_provenance(store.read(name, base), source, load_time)
        for name in names
        if not PROVENANCE.keys() <= base.table(name).columns.keys()
    }
    if not backfilled:
        return base
    return publish(store, base, "add provenance", store.write_all(base, backfilled))


def split_by_source(store: Store, name: str, source: str) -> Version:
    """Write the rows from ``source`` to ``owned.<name>`` and all others to ``rest.<name>``.

    Both are written in one pass. Rows with no recorded source go to ``rest.<name>``.
    """
    base = store.current()
    subset = F.when(owned_by(source), "owned").otherwise("rest")
    df = store.read(name, base).withColumn("subset", subset)
    partitioned = store.write(
        f"split.{name}", df, base.table(name).key, partition_by=["subset"]
    )
    subsets = {
        f"{subset}.{name}": partitioned.where("subset", subset)
        for subset in ("owned", "rest")
    }
    return store.commit(base, f"split {source}", subsets)


def estimate_bucket_count(target_df: DataFrame, *deliveries: DataFrame) -> int:
    """Estimate a bucket count that uses every core and keeps buckets small after merging ``deliveries``."""

    def estimate_row_sizes(df: DataFrame) -> DataFrame:
        variable_width_columns = [
            name for name, dtype in df.dtypes if dtype in ("string", "binary")
        ]
        fixed_bytes = F.lit(_FIELD_BYTES * len(df.columns)).cast("long")
        row_bytes = sum(
            (or_zero(F.octet_length(f"`{name}`")) for name in variable_width_columns),
            fixed_bytes,
        )
        return df.select(row_bytes.alias("size"))

    spark = target_df.sparkSession
    (total_bytes,) = (
        union_all(map(estimate_row_sizes, (target_df, *deliveries)))
        .agg(or_zero(F.sum("size")))
        .first()
    )
    bucket_count = max(
        -(-total_bytes // BUCKET_MEMORY_BYTES), spark.sparkContext.defaultParallelism
    )
    return min(
        bucket_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def bucket_by_key(store: Store, name: str, buckets: int) -> Version:
    """Bucket a table by its key to avoid shuffling it in later merges and patch reads.

    All jobs preserve the bucketing. Use :func:`estimate_bucket_count` to choose ``buckets``.
    """
    base = store.current()
    table = base.table(name)
    if not table.key or buckets < 1:
        raise ValueError("bucketing needs a table with a key and at least one bucket")
    layout = StoredTable(table.columns, table.key, buckets=buckets)
    bucketed = store.rewrite(name, layout, layout.colocated(store.read(table)))
    return publish(store, base, "bucket", {name: bucketed}, undoable=())


def compact(store: Store, names: Sequence[str] | None = None) -> Version:
    """Compact tables that have patches or multiple parts to reduce read cost."""
    base = store.current()
    names = base.tables if names is None else select_tables(names, base.tables)
    fragmented = {
        name: store.read(table)
        for name, table in base.tables.items()
        if name in names and (table.patches or table.parts[1:])
    }
    if not fragmented:
        return base
    return publish(
        store, base, "compact", store.write_all(base, fragmented), undoable=()
    )


def find_unreferenced_folders(store: Store, keep_versions: int) -> list[str]:
    """List data folders not referenced by the last ``keep_versions`` versions. Deletes nothing.

    Versions share folders, so an old folder may still be in use. The result also includes the
    output of jobs that are still running or waiting to be resumed.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    latest_number = store.current().number
    # Match folders by their unique basenames, since the store may be opened under another path.
    referenced = {
        basename(part.path)
        for number in range(latest_number, max(latest_number - keep_versions, 0), -1)
        for table in store.version(number).tables.values()
        for part in (*table.parts, *table.patches)
    }
    return [
        folder for folder in store.data_folders() if basename(folder) not in referenced
    ]
