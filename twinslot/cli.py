"""Run one job on a store: ``python -m twinslot --store DIR --inputs DIR <job>``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from twinslot.jobs import (
    configure,
    configured_import,
    database_import,
    discovery,
    maintenance,
    monitor,
    page_import,
    publishing,
    restore,
    side_import,
    slot_sync,
    table_setup,
)
from twinslot.ledger import PAGED_TABLES, TABLES
from twinslot.model import CORE, SIDE, SLOTS, LoadRefused, TableSpec
from twinslot.plans.configuration import CONFIG_TABLE, PENDING
from twinslot.plans.gate import LoadMarks
from twinslot.session import build_session, scratch_scope
from twinslot.sources.database import JdbcDatabase, Source
from twinslot.sources.database_snapshot import Snapshot
from twinslot.sources.inputs import Inputs
from twinslot.sources.json_pages import filter_json_pages
from twinslot.sources.landed_files import list_files, find_misnamed_files, read_pages
from twinslot.store import CommitConflict, Store, Version
from twinslot.store.custom_views import refresh_views
from twinslot.store.publication import enable_catalog_views, refresh_current_views

_SETTINGS = ("enabled", "primary_key", "delta", "side_query", "setup_status")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commands:
    """One method per job. Its docstring is its help text."""

    store: Store
    base: Version
    options: argparse.Namespace

    @property
    def inputs(self) -> Inputs:
        if not self.options.inputs:
            raise ValueError("this job needs --inputs")
        return Inputs(self.store.spark, self.store.files.absolute(self.options.inputs))

    @property
    def config(self) -> DataFrame:
        """The store's configuration, or the one among the inputs until a job has written it."""
        if CONFIG_TABLE in self.base.tables:
            return self.store.read(CONFIG_TABLE, self.base)
        return self.inputs.table("table_config")

    @property
    def polls(self) -> DataFrame:
        return self.inputs.table("status_polls")

    def init(self) -> Version:
        """Start a store from the stored tables among the inputs, without copying them."""
        if self.base.number:
            raise ValueError(f"{self.store.root} is a store already")
        return self.store.commit(self.base, "init", self.inputs.stored_tables())

    def nightly(self) -> Version:
        """Import the landed pages of every site that has a fresh report."""
        options = self.options
        return page_import.create_nightly_run(
            **self._import_arguments("nightly"),
            polls=self.polls,
            config=self.config,
            marks=LoadMarks(options.last_start, options.last_finish),
            force=options.force,
            purge=options.purge,
        ).finish()

    def correct(self) -> Version:
        """Reload hand-picked tables of the main source in full."""
        return page_import.create_correction_run(
            **self._import_arguments("correction"),
            selection=self.options.tables,
            polls=self.polls,
            config=self.config,
        ).finish()

    def purge(self) -> Version:
        """Replace tables by their latest full extract."""
        arguments = self._import_arguments("purge")
        return page_import.create_purge_run(
            **arguments, selection=self.options.tables
        ).finish()

    def load(self) -> Version:
        """Create and load every enabled table in the structure that it has at each site."""
        return configured_import.run_configured_import(
            self.store,
            self.config,
            self.inputs.table("table_defs"),
            self._pages,
            self.options.at,
        )

    def databases(self) -> Version:
        """Run the second source's queries at all sites and import their results."""
        return database_import.import_from_databases(
            self.store,
            self.config,
            self._source,
            self.options.at,
            selection=self._selection,
        )

    def side(self) -> Version:
        """Import the second source's deliveries, sparing the main source's rows."""
        deliveries = {"bseg": self.inputs.feed(SIDE)}
        return side_import.run_side_import(
            self.store,
            deliveries,
            self.config,
            self.options.at,
            selection=self._selection,
        )

    def restore(self) -> Version:
        """Undo the staged work of the main source wherever its last import failed."""
        sites = restore.get_failed_sites(self.inputs.table("task_results"))
        return restore.restore_source(self.store, self.options.tables, sites, CORE)

    def setup(self) -> Version:
        """Check the structure of the enabled tables, and create the absent ones."""
        return table_setup.run_setup(
            self.store,
            self.config,
            self.inputs.table("table_defs"),
            self.inputs.table("column_catalog"),
            self.options.at,
            [self.options.slot] if self.options.slot else SLOTS,
            self.base,
        )

    def discover(self) -> Version:
        """Register the named tables, or all new ones, where the source offers them."""
        return discovery.run_discovery(
            self.store,
            self.polls,
            self.config,
            self.options.at,
            self._selection,
            self.base,
        )

    def add(self) -> Version:
        """Add tables to the configuration, whether or not the source offers them yet."""
        options = self.options
        config = configure.add_tables(
            self.config, options.tables, options.at, options.sites
        )
        return configure.save_config(self.store, self.base, config)

    def configure(self) -> Version:
        """Change the settings of tables, at the sites that have them."""
        options = self.options
        given = {name: getattr(options, name) for name in _SETTINGS}
        settings = {name: value for name, value in given.items() if value is not None}
        config = configure.update_tables(
            self.config, options.tables, settings, options.at, options.sites
        )
        return configure.save_config(self.store, self.base, config)

    def remove(self) -> Version:
        """Take tables out of the configuration. Their stored rows stay."""
        config = configure.remove_tables(
            self.config, self.options.tables, self.options.sites
        )
        return configure.save_config(self.store, self.base, config)

    def monitor(self) -> Version:
        """Log the status reports that have changed since the last run."""
        return monitor.run_monitor(self.store, self.polls)

    def publish(self) -> Version:
        """Switch readers to a slot."""
        return publishing.publish_slot(self.store, self.options.slot)

    def rollback(self) -> Version:
        """Undo the last publication, whichever job made it."""
        return publishing.roll_back(self.store)

    def revert(self) -> Version:
        """Show an earlier version of the whole store again."""
        version = self.store.revert(self.options.version)
        refresh_current_views(self.store)
        return version

    def sync(self) -> Version:
        """Copy the published tables over their staging copies."""
        return slot_sync.sync_slots(self.store, self.options.at, self._selection)

    def compact(self) -> Version:
        """Rewrite tables that consist of several parts or patches."""
        return maintenance.compact(self.store, self._selection)

    def bucket(self) -> Version:
        """Bucket a large table by its key, so that merges no longer shuffle it."""
        return maintenance.bucket_by_key(
            self.store, self.options.table, self.options.buckets
        )

    def views(self) -> None:
        """Keep the public views, and those of a folder of templates, in the catalogue."""
        options = self.options
        today = {"today": f"{self.options.at:%Y%m%d}"}
        if options.slot:
            views = refresh_views(
                self.store, options.folder or ".", options.slot, None, today
            )
        else:
            views = enable_catalog_views(
                self.store, options.database, options.folder, today
            )
        for view in views:
            print(view.file_name, f"ko: {view.error}" if view.error else "ok")

    def misnamed(self) -> None:
        """List the landed files that no job reads because of their names."""
        files = list_files(self.store.spark, self.options.folder)
        for (path,) in find_misnamed_files(files).toLocalIterator():
            print(path)

    def history(self) -> None:
        """List the versions, newest first."""
        for number in range(self.base.number, 0, -1):
            version = self.store.version(number)
            print(version.number, version.committed_at, version.job)

    def unused(self) -> None:
        """List the data folders that the last few versions no longer read."""
        for folder in maintenance.find_unreferenced_folders(
            self.store, self.options.keep_versions
        ):
            print(folder)

    def show(self) -> None:
        """Print the first rows of a table or report, or list them all."""
        if self.options.table:
            self.store.read(self.options.table).show(self.options.rows, truncate=40)
        else:
            print(*sorted(self.base.tables), sep="\n")

    @property
    def _selection(self) -> list[str] | None:
        return self.options.tables or None

    @property
    def _pages(self) -> DataFrame:
        if self.options.page_files:
            return read_pages(self.store.spark, "files", self.options.page_files)
        return read_pages(self.store.spark, "table", self.inputs.path("api_pages"))

    @property
    def _source(self) -> Source:
        if not (address := self.options.source):
            return Snapshot(
                self.inputs.table("side_columns"), self.inputs.table("side_rows")
            )
        if address.startswith("jdbc:"):
            return JdbcDatabase(address)
        return pkgutil.resolve_name(address)

    def _specs(self, pages: DataFrame) -> list[TableSpec]:
        """The declared tables, and any other with landed pages that setup created with a key."""
        specs = list(PAGED_TABLES)
        created = table_setup.get_created_specs(
            self.store, self.base, filter_json_pages(pages)
        )
        for name in sorted(created.keys() - {spec.name for spec in specs}):
            if (spec := TABLES.get(name, created[name])) and spec.key:
                specs.append(spec)
            else:
                reason = (
                    "it has no key"
                    if spec
                    else "sites differ in its structure; use 'load'"
                )
                logger.warning("%s is refused: %s", name, reason)
        return specs

    def _import_arguments(self, kind: str) -> dict:
        options, pages = self.options, self._pages
        return {
            "store": self.store,
            "run_id": options.run_id or f"{kind}-{options.at:%Y%m%dT%H%M%S}",
            "pages": pages,
            "specs": self._specs(pages),
            "load_time": options.at,
        }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twinslot", description="Run one job on a store."
    )
    parser.add_argument("--store", required=True, help="the folder of the store")
    parser.add_argument("--inputs", help="the folder of Parquet inputs")
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time of the run, in UTC unless it has an offset (default: now)",
    )
    jobs = parser.add_subparsers(title="jobs", required=True, metavar="job")

    def job(command: Callable, tables: str | None = None) -> argparse.ArgumentParser:
        subparser = jobs.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        if tables:
            subparser.add_argument("tables", nargs=tables)
        return subparser

    job(Commands.init)
    nightly = job(Commands.nightly)
    nightly.add_argument(
        "--last-start", help="the last report's start, for sites without a mark"
    )
    nightly.add_argument(
        "--last-finish", help="its finish, as YYYY-MM-DDTHH:MM:SS in UTC"
    )
    nightly.add_argument("--force", action="store_true", help="load stale reports too")
    nightly.add_argument(
        "--purge", nargs="+", default=(), help="tables to replace in full"
    )
    importers = (nightly, job(Commands.correct, "+"), job(Commands.purge, "+"))
    for importer in importers:
        importer.add_argument("--run-id", help="repeat an id to resume that run")
    for importer in (*importers, job(Commands.load)):
        importer.add_argument(
            "--page-files", help="read landed files instead of api_pages"
        )
    job(Commands.side, "*")
    job(Commands.databases, "*").add_argument(
        "--source",
        help="a JDBC URL with {site}, or MODULE:NAME of a Database (default: side_rows)",
    )
    job(Commands.restore, "+")
    job(Commands.setup).add_argument("--slot", choices=SLOTS, help="default: both")
    job(Commands.discover, "*")
    editor = job(Commands.configure, "+")
    editor.add_argument("--enabled", action=argparse.BooleanOptionalAction)
    editor.add_argument("--primary-key", help="column names, separated by commas")
    editor.add_argument(
        "--delta", help="the declared delta column, or empty for full loads"
    )
    editor.add_argument("--side-query", help="the query for the second source")
    editor.add_argument(
        "--accept-structure",
        dest="setup_status",
        action="store_const",
        const=PENDING,
        help="let the next setup accept a blocked table as it is now",
    )
    for changer in (editor, job(Commands.add, "+"), job(Commands.remove, "+")):
        changer.add_argument("--sites", type=int, nargs="+", help="default: all")
    job(Commands.monitor)
    job(Commands.publish).add_argument("slot", choices=SLOTS)
    job(Commands.rollback)
    job(Commands.revert).add_argument(
        "version", type=int, nargs="?", help="default: the previous"
    )
    job(Commands.sync, "*")
    job(Commands.compact, "*")
    bucket = job(Commands.bucket)
    bucket.add_argument("table")
    bucket.add_argument("buckets", type=int)
    views = job(Commands.views)
    views.add_argument("folder", nargs="?")
    views.add_argument("--database", default="public")
    views.add_argument(
        "--slot", choices=SLOTS, help="only try the templates on this slot"
    )
    job(Commands.misnamed).add_argument("folder")
    job(Commands.history)
    job(Commands.unused).add_argument("keep_versions", type=int)
    show = job(Commands.show)
    show.add_argument("table", nargs="?")
    show.add_argument("--rows", type=int, default=20)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = build_parser().parse_args(arguments)
    store = Store(spark or build_session(), options.store)
    base = store.current()
    try:
        with scratch_scope(store.spark):
            version = options.command(Commands(store, base, options))
    except (
        LoadRefused,
        CommitConflict,
        LookupError,
        ValueError,
        FileNotFoundError,
    ) as refusal:
        raise SystemExit(f"twinslot: {refusal}") from refusal
    if version:
        changed = [
            name
            for name in version.tables
            if version.table(name) != base.tables.get(name)
        ]
        print(
            f"version {version.number}: {', '.join(sorted(changed)) or 'no table changed'}"
        )
