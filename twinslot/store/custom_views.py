"""User-defined views, stored as SQL templates and rebuilt against the published version.

A template contains ``CREATE VIEW <name> AS <query>``, optionally after a ``DROP VIEW``. The query
references tables as ``{target_schema}.<table>`` and may use named parameters such as ``:today``.
If the directory has a ``SHA256SUMS`` file, templates with a checksum mismatch are not run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from posixpath import basename

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from twinslot.model import SLOTS, qualified_name
from twinslot.store.public_views import register_public_views, read_public_rows
from twinslot.store.versions import Store, Version

CHECKSUM_FILE = "SHA256SUMS"

_CHECKSUM_LINE = re.compile(r"^(\S+) [ *]?(.+?)\s*$", re.M)
_TABLE_REFERENCE = re.compile(r"\{target_schema\}\.(\w+)")
_CREATE_VIEW_HEADER = re.compile(
    r"(?:^|;)[ \t]*CREATE\s+(?:OR\s+REPLACE\s+)?VIEW\s+(?:\w+\.)?(\w+)\s+AS\b",
    re.I | re.M,
)
# Matches a table placeholder after its braces have been escaped for ``spark.sql``.
_ESCAPED_TABLE_REFERENCE = re.compile(r"\{\{target_schema\}\}\.(\w+)")


@dataclass(frozen=True)
class ViewTemplate:
    name: str
    query: str

    @classmethod
    def from_text(cls, text: str) -> ViewTemplate:
        header = _CREATE_VIEW_HEADER.search(text)
        if header is None:
            raise ValueError("the template has no CREATE VIEW <name> AS <query>")
        return cls(header[1].lower(), text[header.end() :].strip().rstrip(";"))

    def rows(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        parameters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Return the view as a DataFrame, resolving table names with ``read_table``."""
        escaped = self.query.replace("{", "{{").replace("}", "}}")
        table_names = {
            name.lower() for name in _ESCAPED_TABLE_REFERENCE.findall(escaped)
        }
        query = _ESCAPED_TABLE_REFERENCE.sub(
            lambda match: f"{{table_{match[1].lower()}}}", escaped
        )
        tables = {f"table_{name}": read_table(name) for name in table_names}
        # Wrap the SQL in a subquery so that a template cannot run a command.
        return spark.sql(
            f"SELECT * FROM ({query}\n)", args=dict(parameters or {}), **tables
        )

    def over_views(self, prefix: str) -> str:
        """Render the query, replacing each table placeholder with the view ``<prefix><table>``."""
        return f"SELECT * FROM ({_TABLE_REFERENCE.sub(lambda match: prefix + match[1], self.query)}\n)"


@dataclass(frozen=True)
class ViewRefreshResult:
    """The result of refreshing one template: the view name on success, or the error."""

    file_name: str
    view_name: str | None = None
    error: str | None = None


def refresh_views(
    store: Store,
    template_dir: str,
    slot: str | None = None,
    version: Version | None = None,
    parameters: Mapping[str, object] | None = None,
) -> list[ViewRefreshResult]:
    """Create a temp view per ``*.sql`` in ``template_dir``, in name order, continuing on errors.

    If ``slot`` or ``version`` is given, the views are pinned to that snapshot. Otherwise they read
    the session's public views and so reflect every publish and rollback.
    """
    if slot not in (*SLOTS, None):
        raise ValueError(f"unknown slot {slot!r}; expected one of {SLOTS}")
    pinned, version = slot or version, version or store.current()

    def read_table(table: str) -> DataFrame:
        if slot is None:
            return read_public_rows(store, table, version)
        return store.read(qualified_name(slot, table), version)

    def create_pinned_view(template: ViewTemplate) -> None:
        template.rows(store.spark, read_table, parameters).createOrReplaceTempView(
            template.name
        )

    def create_live_view(template: ViewTemplate) -> None:
        ddl_prefix = f"CREATE OR REPLACE TEMPORARY VIEW {template.name} AS "
        store.spark.sql(
            ddl_prefix + template.over_views("public_"), dict(parameters or {})
        )

    if not pinned:
        register_public_views(store, version)
    return for_each_template(
        store, template_dir, create_pinned_view if pinned else create_live_view
    )


def for_each_template(
    store: Store, template_dir: str, create_view: Callable[[ViewTemplate], None]
) -> list[ViewRefreshResult]:
    """Call ``create_view`` on each valid template and return one result per SQL file."""
    if not store.files.exists(template_dir):
        raise FileNotFoundError(f"no folder of view templates at {template_dir}")
    file_names = store.files.names(template_dir)
    checksum_text = (
        store.files.read_text(f"{template_dir}/{CHECKSUM_FILE}")
        if CHECKSUM_FILE in file_names
        else ""
    )
    checksums = {
        basename(path): checksum.lower()
        for checksum, path in _CHECKSUM_LINE.findall(checksum_text)
    }

    def refresh_view(file_name: str) -> ViewRefreshResult:
        try:
            text = store.files.read_text(f"{template_dir}/{file_name}")
            digest = hashlib.sha256(text.encode()).hexdigest()
            if checksums.get(file_name, digest) != digest:
                raise ValueError(
                    f"the template differs from its checksum in {CHECKSUM_FILE}"
                )
            create_view(template := ViewTemplate.from_text(text))
        except (PySparkException, LookupError, ValueError) as error:
            return ViewRefreshResult(file_name, error=str(error))
        return ViewRefreshResult(file_name, template.name)

    return [refresh_view(name) for name in file_names if name.endswith(".sql")]
