"""A versioned store of Parquet tables with atomic multi-table commits.

Data is written to new directories under ``<root>/data`` and never overwritten. A version is a small
manifest under ``<root>/versions`` that lists each table's directories; writing it is the only step
that makes changes visible to readers. Unchanged tables are shared between versions, and the output
of a job that stops before committing is never referenced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.operators.joins import union_all
from twinslot.operators.lookup import anti_join_keys
from twinslot.session import map_concurrently
from twinslot.store.files import HadoopFileSystem

MAX_LOG_PARTS = 16
MAX_PATCHES = 8

# Tombstone column, set on patch rows that delete their key.
DELETED = "_deleted"


class CommitConflict(Exception):
    """A concurrent job committed a conflicting change. Retry against the latest version."""


@dataclass(frozen=True)
class Part:
    """A Parquet directory, optionally filtered by the string column values in ``where``.

    ``size`` is the directory's size in bytes at write time, or 0 if it was written externally.
    """

    path: str
    where: Mapping[str, str] = field(default_factory=dict)
    bucketed: bool = False
    size: int = 0


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: base ``parts``, plus ``patches`` merged by key on read, oldest first.

    If ``buckets`` is nonzero, the table is bucketed by its key into that many buckets.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    parts: tuple[Part, ...] = ()
    patches: tuple[Part, ...] = ()
    buckets: int = 0

    def colocated(self, rows: DataFrame) -> DataFrame:
        """Co-partition ``rows`` with this table so that a join on the key doesn't shuffle it."""
        return rows.repartition(self.buckets, *self.key) if self.buckets else rows

    def emptied(self) -> StoredTable:
        return replace(self, parts=(), patches=())

    def without(self, *names: str) -> StoredTable:
        """Return a copy without the given columns, backed by the same files."""
        return self.select(*(name for name in self.columns if name not in names))

    def select(self, *names: str) -> StoredTable:
        """Return a copy with only the given columns, backed by the same files."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def widened(self, columns: Mapping[str, str]) -> StoredTable:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})

    def where(self, column: str, value: str) -> StoredTable:
        """Return a copy that filters the same files on ``column == value`` and drops ``column``."""
        parts = tuple(
            replace(part, where={**part.where, column: value}) for part in self.parts
        )
        return replace(self.without(column), parts=parts)

    def extended(self, rows: StoredTable) -> StoredTable:
        """Return a copy with ``rows`` appended. Their keys must not already exist in the table."""
        return replace(self, parts=self.parts + rows.parts)


@dataclass(frozen=True)
class Version:
    """A snapshot of all tables after a job. ``state`` holds small JSON values committed with them.

    If the job changed reader-visible data, ``published`` lists the tables that a rollback restores.
    """

    number: int = 0
    job: str = ""
    committed_at: str = ""
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    state: Mapping[str, Any] = field(default_factory=dict)
    published: tuple[str, ...] = ()

    def table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise LookupError(f"version {self.number} has no table {name}")
        return self.tables[name]


class Store:
    """A versioned table store at ``root``. The file system must rename directories atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(root)
        self._newest_seen = 0

    def current(self) -> Version:
        """Return the latest committed version, or the empty version 0 for a new store."""
        number, stride = self._newest_seen, 1
        while stride:
            if self.files.exists(self._version_folder(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._newest_seen = number
        return self.version(number)

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        manifest = self.files.read_record(self._version_folder(number))
        if manifest is None:
            raise LookupError(f"{self.root} has no version {number}")
        tables = _deserialize_tables(manifest["tables"])
        published = tuple(manifest.get("published", ()))
        job, committed_at, state = (
            manifest[name] for name in ("job", "committed_at", "state")
        )
        return Version(number, job, committed_at, tables, state, published)

    def read(
        self, table: str | StoredTable, version: Version | None = None
    ) -> DataFrame:
        """Read a :class:`StoredTable`, or a table by name from ``version`` (default: current)."""
        if isinstance(table, str):
            table = (version or self.current()).table(table)
        base_df = self._scan(table, table.parts)
        if not table.patches:
            return base_df
        upserts_df = (
            self._newest_patch_rows(table).where(F.col(DELETED).isNull()).drop(DELETED)
        )
        patches_df = self._scan(table, table.patches)
        return anti_join_keys(base_df, patches_df, table.key).unionByName(upserts_df)

    def new_folder(self, name: str) -> str:
        """Generate a unique output path."""
        return f"{self.root}/data/{name}-{uuid.uuid4().hex}"

    def data_folders(self) -> list[str]:
        data_dir = f"{self.root}/data"
        names = self.files.names(data_dir) if self.files.exists(data_dir) else []
        return [f"{data_dir}/{name}" for name in names]

    def write(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Stage ``rows`` in a new directory. They are not visible to readers until committed."""
        path = self.new_folder(name)
        rows.write.partitionBy(*partition_by).parquet(path)
        return StoredTable(
            dict(rows.dtypes), tuple(key), (Part(path, size=self.files.size(path)),)
        )

    def rewrite(self, name: str, table: StoredTable, rows: DataFrame) -> StoredTable:
        """Write ``rows`` as the new contents of ``table``, preserving its key and bucketing.

        Each task writes one file per bucket it holds, so ``rows`` should be co-partitioned first.
        """
        if not table.buckets:
            return self.write(name, rows, table.key)
        path = self.new_folder(name)
        with self._catalog_entry() as temp_table:
            writer = rows.write.bucketBy(table.buckets, *table.key).sortBy(*table.key)
            writer.saveAsTable(temp_table, format="parquet", path=path)
        part = Part(path, bucketed=True, size=self.files.size(path))
        return StoredTable(dict(rows.dtypes), table.key, (part,), buckets=table.buckets)

    def write_all(
        self, base_version: Version, dataframes: Mapping[str, DataFrame]
    ) -> dict[str, StoredTable]:
        """Write tables concurrently, preserving the key and bucketing of those in ``base_version``."""

        def write_table(name: str) -> StoredTable:
            table = base_version.tables.get(name, StoredTable({}))
            return self.rewrite(name, table, table.colocated(dataframes[name]))

        return map_concurrently(self.spark, write_table, dataframes)

    def patched(self, name: str, table: StoredTable, rows: StoredTable) -> StoredTable:
        """Return ``table`` with ``rows`` upserted as a patch.

        Each patch adds read overhead, so beyond ``MAX_PATCHES`` they are compacted into one. The
        table's base parts are never rewritten here.
        """
        table = replace(table, patches=table.patches + rows.parts)
        if len(table.patches) <= MAX_PATCHES:
            return table
        return replace(
            table, patches=self.write(name, self._newest_patch_rows(table)).parts
        )

    def appended(
        self, base_version: Version, name: str, rows: StoredTable
    ) -> StoredTable:
        """Return the log table ``name`` with ``rows`` appended, creating it if needed.

        Every append adds directories to scan. Beyond ``MAX_LOG_PARTS``, the newest parts are
        compacted, along with each preceding part that is no larger than their combined size.
        """
        log_table = (
            base_version.tables[name].extended(rows)
            if name in base_version.tables
            else rows
        )
        if len(log_table.parts) <= MAX_LOG_PARTS:
            return log_table
        sizes = [self.files.size(part.path) for part in log_table.parts]
        split_index = len(sizes) // 2
        while split_index and sizes[split_index - 1] <= sum(sizes[split_index:]):
            split_index -= 1
        compacted_table = self.write(
            name, self._scan(log_table, log_table.parts[split_index:]).hint("rebalance")
        )
        return replace(
            log_table, parts=log_table.parts[:split_index] + compacted_table.parts
        )

    def commit(
        self,
        base_version: Version,
        job: str,
        tables: Mapping[str, StoredTable | None],
        state: Mapping[str, Any] | None = None,
        relies_on: Sequence[str] = (),
        published: Sequence[str] = (),
    ) -> Version:
        """Atomically commit ``tables`` and ``state``, which were derived from ``base_version``.

        Jobs on different tables may run concurrently. If an entry in ``tables``, ``state`` or
        ``relies_on`` has changed since ``base_version``, nothing is committed and
        :class:`CommitConflict` is raised. A table mapped to None is dropped from the new version.
        """
        state, tables_to_check = state or {}, [*tables, *relies_on]
        while True:
            latest = self.current()
            conflicts = [
                *(
                    name
                    for name in tables_to_check
                    if latest.tables.get(name) != base_version.tables.get(name)
                ),
                *(
                    name
                    for name in state
                    if latest.state.get(name) != base_version.state.get(name)
                ),
            ]
            if conflicts:
                raise CommitConflict(
                    f"changed while the job ran: {', '.join(conflicts)}"
                )
            next_tables = {
                name: table
                for name, table in {**latest.tables, **tables}.items()
                if table
            }
            if version := self._append(
                latest, job, next_tables, {**latest.state, **state}, published
            ):
                return version

    def revert(self, number: int | None = None) -> Version:
        """Restore an earlier version (default: the previous one). Later versions stay readable."""
        latest = self.current()
        number = latest.number - 1 if number is None else number
        if number < 1:
            raise LookupError("there is no previous version to return to")
        target = self.version(number)
        names = sorted({*latest.tables, *target.tables})
        changed_tables = [
            name for name in names if latest.tables.get(name) != target.tables.get(name)
        ]
        version = self._append(
            latest, f"revert to {number}", target.tables, target.state, changed_tables
        )
        if version is None:
            raise CommitConflict(
                f"version {latest.number} is no longer the current one"
            )
        return version

    def once(
        self, step: str, build_tables: Callable[[], Mapping[str, StoredTable]]
    ) -> dict[str, StoredTable]:
        """Return the tables checkpointed for ``step``, running ``build_tables`` if it is not done.

        A job made of such steps can resume from any process without repeating completed steps.
        """
        if not self.is_done(step):
            tables = {name: asdict(table) for name, table in build_tables().items()}
            self.files.claim(self._step_folder(step), {"tables": tables})
        return _deserialize_tables(
            self.files.read_record(self._step_folder(step))["tables"]
        )

    def is_done(self, step: str) -> bool:
        return self.files.exists(self._step_folder(step))

    def _append(
        self,
        latest: Version,
        job: str,
        tables: Mapping,
        state: Mapping,
        published: Sequence[str],
    ) -> Version | None:
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        version = Version(
            latest.number + 1, job, now, dict(tables), dict(state), tuple(published)
        )
        is_committed = self.files.claim(
            self._version_folder(version.number), asdict(version)
        )
        return version if is_committed else None

    def _version_folder(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}"

    def _step_folder(self, step: str) -> str:
        return f"{self.root}/steps/{step}"

    def _newest_patch_rows(self, table: StoredTable) -> DataFrame:
        """Return the latest patch row for each key, including tombstones."""
        table = table.widened({DELETED: "boolean"})
        if len(table.patches) == 1:
            return self._scan(table, table.patches)
        patches_df = union_all(
            self._scan(table, [patch]).withColumn("_patch", F.lit(patch_index))
            for patch_index, patch in enumerate(table.patches)
        )
        value_columns = table.without(*table.key).columns
        latest_values = (F.max_by(name, "_patch").alias(name) for name in value_columns)
        return patches_df.groupBy(*table.key).agg(*latest_values)

    def _scan(self, table: StoredTable, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            null_columns = (
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in table.columns.items()
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return union_all(self._scan_part(table, part) for part in parts)

    def _scan_part(self, table: StoredTable, part: Part) -> DataFrame:
        column_types = {**table.columns, **dict.fromkeys(part.where, "string")}
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        if part.bucketed:
            key_sql = ", ".join(f"`{name}`" for name in table.key)
            with self._catalog_entry() as temp_table:
                self.spark.sql(
                    f"CREATE TABLE {temp_table} ({schema}) USING parquet CLUSTERED BY ({key_sql}) "
                    f"SORTED BY ({key_sql}) INTO {table.buckets} BUCKETS LOCATION {{path}}",
                    path=part.path,
                )
                df = self.spark.table(temp_table).select("*")
        else:
            df = self.spark.read.schema(schema).parquet(part.path)
        for name, value in part.where.items():
            df = df.where(F.col(name) == value)
        return df.drop(*(name for name in df.columns if name not in table.columns))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark only supports bucketing through its catalog. The table is external, so dropping it
        does not delete the files.
        """
        temp_table = f"twinslot_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _deserialize_tables(records: Mapping[str, dict]) -> dict[str, StoredTable]:
    return {
        name: StoredTable(
            record["columns"],
            tuple(record["key"]),
            tuple(Part(**part) for part in record["parts"]),
            tuple(Part(**part) for part in record["patches"]),
            record["buckets"],
        )
        for name, record in records.items()
    }
