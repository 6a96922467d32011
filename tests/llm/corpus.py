"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "bounds",
        "component_id",
        "count",
        "kept",
        "leader",
        "n",
        "n_tokens",
        "n_words",
        "original",
    ),
    *(
        "owner",
        "row",
        "score",
        "spans",
        "stratum",
        "text_hash",
        "toxic",
        "votes",
        "words",
        "a.b",
    ),
)


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed: int, count: int = 100) -> str:
    """Generate ``count`` random words, grouped into ten-word sentences."""
    words = random_words(seed, count)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def split(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").translate(_LOWER_ASCII if lower else {})
    return re.findall(r"[^\x20\x09-\x0D]+", text)


# Null, empty, blank and very long texts, duplicate texts, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (-1, None),
    (1001, ""),
    (1002, " \t\n\x0b\x0c\r"),
    (1003, "One"),
    (1004, "one"),
    (1005, "\xc9t\xe9\xa0\N{GRINNING FACE} \x00 \x1c x"),
    (1006, random_text(1006, 60_000)),
    (1007, "x" * 30_000),
    (2**40, random_text(7)),
    (2**40, random_text(7)),
    (None, random_text(8)),
]


def drop_null_ids(records: Iterable[tuple]) -> list[tuple]:
    return [record for record in records if record[0] is not None]


def create_docs_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create documents from ``(doc_id, text[, lang[, source]])``, adding colliding columns."""
    docs = create_df(
        spark, "doc_id bigint, text string, lang string, source string", records
    )
    extra_cols = {name: F.lit("extra") for name in CLASHING_NAMES}
    return docs.coalesce(2).withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_cols}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
