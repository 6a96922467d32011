"""Specs for the finance tables loaded by the bundled jobs and queries.

Columns keep the source system's field names:

* documents are identified by document number ``belnr``, company code ``bukrs`` and fiscal year
  ``gjahr``; ``buzei`` is the line item number;
* headers have a document type ``blart``, posting date ``budat``, entry date ``cpudt``, change date
  ``aedat``, currency ``waers`` and exchange rate ``kursf``;
* line items have an amount ``dmbtr``, debit/credit indicator ``shkzg``, account ``hkont``, cost
  centre ``kostl``, profit centre ``prctr`` and project element ``posid``;
* cost and profit centres belong to controlling area ``kokrs`` and are valid from ``datab`` to
  ``datbi``.

All dates except the posting date are strings in ``YYYYMMDD`` format.
"""

from __future__ import annotations

from twinslot.functions.conversion import ISO_DATE
from twinslot.model import Field, TableSpec

DOCUMENT_HEADERS = TableSpec(
    "bkpf",
    (
        Field("bukrs", max_length=4),
        Field("belnr", max_length=10),
        Field("gjahr", "int", pattern="[0-9]{1,9}"),
        Field("blart", max_length=2),
        Field("budat", "timestamp_ntz", pattern=ISO_DATE),
        Field("cpudt", max_length=8),
        Field("aedat", max_length=8),
        Field("waers", max_length=5),
        Field("kursf", "decimal(9,5)"),
        Field("bktxt"),
    ),
    key=("bukrs", "belnr", "gjahr"),
    delta_columns=("cpudt", "aedat", "budat"),
)

DOCUMENT_LINES = TableSpec(
    "bseg",
    (
        Field("bukrs"),
        Field("belnr"),
        Field("gjahr", "int"),
        Field("buzei", "int"),
        Field("hkont"),
        Field("kostl"),
        Field("prctr"),
        Field("posid"),
        Field("shkzg"),
        Field("dmbtr", "decimal(15,2)"),
        Field("sgtxt"),
    ),
    key=("bukrs", "belnr", "gjahr", "buzei"),
)

COST_CENTRES = TableSpec(
    "csks",
    (
        Field("kokrs", max_length=4),
        Field("kostl", max_length=10),
        Field("datbi", max_length=8),
        Field("datab", max_length=8),
        Field("bukrs", max_length=4),
        Field("prctr", max_length=10),
        Field("ktext"),
    ),
    key=("kokrs", "kostl", "datbi"),
)

PROFIT_CENTRES = TableSpec(
    "cepc",
    (Field("prctr"), Field("datbi"), Field("kokrs"), Field("datab"), Field("ktext")),
    key=("prctr", "datbi", "kokrs"),
)

PROJECT_ELEMENTS = TableSpec(
    "prps",
    (
        Field("posid"),
        Field("bukrs"),
        Field("parent_posid"),
        Field("prctr"),
        Field("erdat"),
        Field("post1"),
    ),
    key=("posid",),
)

TABLES = {
    spec.name: spec
    for spec in (
        DOCUMENT_HEADERS,
        DOCUMENT_LINES,
        COST_CENTRES,
        PROFIT_CENTRES,
        PROJECT_ELEMENTS,
    )
}

# Tables that the primary source delivers as paginated JSON.
PAGED_TABLES = (DOCUMENT_HEADERS, COST_CENTRES)
