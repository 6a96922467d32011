"""Shared constants and types for sites, slots, provenance and table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

SITE = "site_id"

SLOT = "slot"
BLUE = "blue"
GREEN = "green"
SLOTS = (BLUE, GREEN)

SOURCE = "_source"
IMPORTED_AT = "_imported_at"
PROVENANCE = {SOURCE: "string", IMPORTED_AT: "timestamp_ntz"}

CORE = "core"
SIDE = "side"

# Delivery metadata columns, which are not part of the source table. A row is newer than another
# if it sorts later by DELIVERY_ORDER, and a replay of it if it has the same row id.
ROW_ID = "row_id"
ORIGIN = "origin"
EXTRACT_SCOPE = (SITE, "extract_id")
DELIVERY_ORDER = ("extracted_at", ROW_ID)
DELIVERY_COLUMNS = (*EXTRACT_SCOPE, ORIGIN, *DELIVERY_ORDER)


class LoadRefused(Exception):
    """Raised when a load fails validation. Nothing is published."""


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``max_length`` is the maximum string length in characters. ``pattern`` restricts which strings
    can be cast to ``type``, for source formats that are narrower than the type.
    """

    name: str
    type: str = "string"
    max_length: int | None = None
    pattern: str | None = None

    @property
    def takes_any_text(self) -> bool:
        return self.type == "string" and self.pattern is None


@dataclass(frozen=True)
class TableSpec:
    """Schema of a site's source table. Incremental loads may filter on one of ``delta_columns``."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    delta_columns: tuple[str, ...] = ()

    @property
    def source_name(self) -> str:
        """The table name used by the source system, its status reports and the configuration."""
        return self.name.upper()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def site_columns(self) -> dict[str, str]:
        """The Spark type of each stored column, excluding provenance columns."""
        return {SITE: "bigint", **{field.name: field.type for field in self.fields}}

    @property
    def site_key(self) -> tuple[str, ...]:
        """The primary key of the stored table, which holds the rows of all sites."""
        return (SITE, *self.key)


def qualified_name(slot: str, table: str) -> str:
    """Return the slot-qualified table name, such as ``blue.bseg``."""
    if slot not in SLOTS:
        raise ValueError(f"unknown slot {slot!r}; expected one of {SLOTS}")
    return f"{slot}.{table.lower()}"


def select_tables(selection: Iterable[str], known_tables: Iterable[str]) -> list[str]:
    """Resolve user-supplied table names, ignoring case and surrounding whitespace.

    Raise ``ValueError`` if the selection is empty or contains unknown tables.
    """
    requested = {name.strip().lower() for name in selection} - {""}
    if not requested:
        raise ValueError("select at least one table")
    selected = [name for name in known_tables if name.lower() in requested]
    if unknown := requested - {name.lower() for name in selected}:
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    return selected
