"""Single entry point for publishing job output: validate, commit, and refresh the views."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from twinslot.functions.text import SAFE_NAME
from twinslot.model import SLOTS, LoadRefused
from twinslot.session import map_concurrently
from twinslot.store.catalog_views import replace_views
from twinslot.store.custom_views import ViewRefreshResult
from twinslot.store.public_views import (
    SERVED_SLOTS,
    VIEW_SWITCH_LOCK,
    register_public_views,
    list_slot_tables,
)
from twinslot.store.versions import Store, StoredTable, Version

# Version state key that holds the catalog view configuration.
VIEWS_STATE_KEY = "views"

logger = logging.getLogger(__name__)


def publish(
    store: Store,
    base_version: Version,
    job: str,
    tables: Mapping[str, StoredTable | None],
    state: Mapping[str, Any] | None = None,
    *,
    relies_on: Sequence[str] = (),
    undoable: Sequence[str] | None = None,
) -> Version:
    """Validate the slot tables' files, call :meth:`Store.commit`, and refresh the views.

    ``undoable`` lists the tables that a rollback restores. It defaults to all of ``tables`` except
    reports, or to none if the job changes no slot tables.
    """
    slot_tables = [name for name in tables if name.partition(".")[0] in SLOTS]
    if undoable is None:
        undoable = [
            name for name in tables if slot_tables and not name.startswith("report.")
        ]
    map_concurrently(
        store.spark,
        lambda name: _validate_table_files(
            store, name, tables[name], base_version.tables.get(name, StoredTable({}))
        ),
        [name for name in slot_tables if tables[name]],
    )
    version = store.commit(base_version, job, tables, state, relies_on, undoable)
    if SERVED_SLOTS in tables:
        refresh_current_views(store)
    elif slot_tables:
        refresh_current_views(
            store, changed={name.partition(".")[2] for name in slot_tables}
        )
    return version


def enable_catalog_views(
    store: Store,
    database: str = "public",
    template_dir: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> list[ViewRefreshResult]:
    """Enable catalog views for every table and for the templates in ``template_dir``.

    The configuration is persisted in the store, so every later publish or rollback refreshes these
    views, whichever process runs it. Other applications can query them through a shared metastore.
    """
    if not re.fullmatch(SAFE_NAME, database):
        raise ValueError(f"{database!r} cannot name a database")
    if template_dir and not store.files.exists(template_dir):
        raise FileNotFoundError(f"no folder of view templates at {template_dir}")
    template_dir = template_dir and store.files.absolute(template_dir)
    view_config = {
        "database": database,
        "templates": template_dir,
        "parameters": dict(parameters or {}),
    }
    store.commit(store.current(), "offer views", {}, {VIEWS_STATE_KEY: view_config})
    return refresh_current_views(store)


def refresh_current_views(
    store: Store, changed: Collection[str] | None = None
) -> list[ViewRefreshResult]:
    """Refresh the views to the current version. Failing templates are reported and skipped.

    If ``changed`` is given, the temp view refresh is limited to those tables.
    """
    with VIEW_SWITCH_LOCK:
        version = store.current()
        view_config = version.state.get(VIEWS_STATE_KEY)
        previous_tables = list_slot_tables(
            store.version(max(version.number - 1, 0)), *SLOTS
        )
        for table_name in set(previous_tables) - set(list_slot_tables(version, *SLOTS)):
            store.spark.catalog.dropTempView(f"public_{table_name}")
            if view_config:
                store.spark.sql(
                    f"DROP VIEW IF EXISTS {view_config['database']}.`{table_name}`"
                )
        register_public_views(store, version, changed)
        results = replace_views(store, version, **view_config) if view_config else []
    for failure in (result for result in results if result.error):
        logger.warning(
            "could not build the view of %s: %s", failure.file_name, failure.error
        )
    if results:
        store.files.claim(
            _get_report_dir(store, version), {"views": [*map(asdict, results)]}
        )
    return results


def read_view_report(
    store: Store, version: Version | None = None
) -> list[ViewRefreshResult]:
    """Return the result for each template from a version's first view refresh."""
    record = store.files.read_record(_get_report_dir(store, version or store.current()))
    return [ViewRefreshResult(**result) for result in record["views"]] if record else []


def _get_report_dir(store: Store, version: Version) -> str:
    return f"{store.root}/view_reports/{version.number:08d}"


def _validate_table_files(
    store: Store, name: str, table: StoredTable, base_table: StoredTable
) -> None:
    """Check that parts not in ``base_table`` are intact and have the expected key and types."""
    published_paths = {part.path for part in (*base_table.parts, *base_table.patches)}
    for part in (
        part
        for part in (*table.parts, *table.patches)
        if part.path not in published_paths
    ):
        try:
            size_matches = part.size in (0, actual_size := store.files.size(part.path))
            actual_types = (
                dict(store.spark.read.parquet(part.path).dtypes)
                if actual_size
                else table.columns
            )
        except (PySparkException, Py4JJavaError) as error:
            raise LoadRefused(f"{name} cannot be read from {part.path}") from error
        if not size_matches:
            raise LoadRefused(
                f"the files of {name} in {part.path} changed after they were written"
            )
        has_type_mismatch = any(
            actual_types.get(column, dtype) != dtype
            for column, dtype in table.columns.items()
        )
        if has_type_mismatch or set(table.key) - set(actual_types):
            raise LoadRefused(f"the files of {name} in {part.path} have other columns")
