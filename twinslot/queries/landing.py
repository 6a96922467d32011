"""Queries that read, validate and write the core source's pages and exports.

These queries read pages from ``api_pages``. The same readers accept a folder of landed files via
:mod:`twinslot.sources.landed_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinslot.ledger import (
    COST_CENTRES,
    DOCUMENT_HEADERS,
    DOCUMENT_LINES,
    PAGED_TABLES,
    PROJECT_ELEMENTS,
)
from twinslot.model import PROVENANCE
from twinslot.session import map_concurrently, materialize, new_work_dir
from twinslot.sources.csv_exports import parse_exports, read_exports
from twinslot.sources.extracts import judge_extracts, find_orphaned_rows
from twinslot.sources.inputs import Inputs
from twinslot.sources.json_pages import parse_pages, read_records, unreadable_pages
from twinslot.sources.landed_files import read_pages
from twinslot.sources.page_chains import check_pagination
from twinslot.sources.page_export import paginate, explode_pages, write_json_lines


def read_json_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cost centre records from all landed pages, each with its validation error, if any.

    Unreadable pages are reported by :func:`unreadable_page_list`.
    """
    return read_records(_pages(spark, folder), COST_CENTRES)


def read_typed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed document headers as their declared types, with any validation errors."""
    return read_records(_pages(spark, folder), DOCUMENT_HEADERS)


def unreadable_page_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed pages that are unreadable and must be fetched again."""
    return unreadable_pages(_pages(spark, folder))


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how far each extract's pagination can be followed from the first page."""
    return check_pagination(_pages(spark, folder)).drop("unreadable_pages")


def validate_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each document header and cost centre extract."""
    pages = _pages(spark, folder)
    parsed_pages = map_concurrently(
        spark, lambda spec: materialize(parse_pages(pages, spec)), PAGED_TABLES
    )
    return judge_extracts(parsed_pages)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published cost centres that no longer exist in the source."""
    inputs = Inputs(spark, folder)
    orphaned_rows = find_orphaned_rows(
        inputs.slot("csks"), inputs.table("api_pages"), COST_CENTRES
    )
    return orphaned_rows.select(
        *COST_CENTRES.site_key, "ktext", *PROVENANCE, "extract_id"
    )


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read project elements from the source's CSV exports; see also :func:`csv_export_faults`."""
    return read_exports(_pages(spark, folder), PROJECT_ELEMENTS)


def csv_export_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected CSV export files and records with their rejection reasons."""
    parsed_exports = parse_exports(_pages(spark, folder), PROJECT_ELEMENTS)
    return parsed_exports.where("fault IS NOT NULL").drop(*PROJECT_ELEMENTS.columns)


def export_ordered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Export each site's published lines as JSON pages and read back each line's position."""
    pages = paginate(Inputs(spark, folder).slot("bseg"), DOCUMENT_LINES.key)
    exported_pages = write_json_lines(pages, new_work_dir(spark, "pages"))
    return explode_pages(exported_pages).select(
        *DOCUMENT_LINES.site_key, "page_offset", "row_index", "dmbtr", "sgtxt"
    )


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_pages(spark, "table", Inputs(spark, folder).path("api_pages"))
