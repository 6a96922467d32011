"""Deterministic fixed-size training samples, independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, sample_size: int, n_rows: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest ``doc_id`` hashes.

    A plain top-k would send ``sample_size`` rows from every partition to one task, so rows are
    prefiltered with a hash threshold that retains enough of them. ``n_rows`` is only a hint for
    the initial threshold. Ties between rows with the same id are broken by their column values.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = 2 * sample_size / max(n_rows, 1)
    while fraction < 1:
        candidates = df.where(id_hash < int(fraction * 2**64) - 2**63)
        if candidates.count() >= sample_size:
            df = candidates
            break
        fraction *= 4
    return df.orderBy(id_hash, *df.columns).limit(sample_size)
