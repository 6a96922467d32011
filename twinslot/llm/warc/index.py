"""Merge the captures of all archives into one history, sorted by URL key and timestamp.

Each task sorts its captures and splits them at shared range boundaries. One task per range then
merges the sorted runs with a loser tree. Boundaries are full sort keys, so a heavily captured URL
spans several ranges; per-range offsets are added afterwards to make its numbering contiguous.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets, to_lists
from twinslot.llm.frames import map_batches, map_groups
from twinslot.llm.warc import loser_tree
from twinslot.session import materialize

CAPTURES_PER_RANGE = 2**14
# Limits the data collected to the driver: one boundary and one summary per range.
MAX_RANGES = 2**17

_SAMPLES_PER_RANGE = 32
_SORT_KEY = ["url_key", "micros", "page_order", "archive", "offset"]
_DETAIL_COLUMNS = [
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "length",
]
_HOST_AND_PORT_PATTERN = r"(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+?)\.?(:\d+)?"
_WEB_URL_PATTERN = rf"^https?://{_HOST_AND_PORT_PATTERN}(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL, such as ``org,example)/a?x=1&y=2``.

    It is in lower case, without scheme, user, ``www.``, default port, closing slash and fragment,
    and with sorted parameters. Anything but a web address is only put in lower case.
    """
    url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(url, _WEB_URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    host_and_path = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
    )
    return F.when(host == "", url).otherwise(
        F.concat_ws("?", host_and_path, F.nullif(sorted_query, F.lit("")))
    )


def capture_history(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return the ``read_archives`` rows with ``url_key``, ``capture_rank`` and ``capture_no``.

    ``capture_rank`` is the 0-based global position and ``capture_no`` the 1-based position within
    a URL key. Timestamp ties are broken by page id, then by archive and offset. A null timestamp
    defaults to the Unix epoch.
    """
    keyed_df = captures.withColumns(
        {
            "url_key": url_key(F.col("url")),
            "micros": F.coalesce(F.unix_micros("captured_at"), F.lit(0)),
            "page_order": F.coalesce("page_id", F.lit(0)),
        }
    )
    keyed_df = materialize(keyed_df.select(*_SORT_KEY, *_DETAIL_COLUMNS))
    runs_df = _build_sorted_runs(
        keyed_df, _sample_range_boundaries(keyed_df, captures_per_range)
    )
    schema = f"{keyed_df.schema.toDDL()}, range int, rank long, number long"
    merged_df = materialize(map_groups(runs_df, ["range"], _merge_range, schema))

    prior_captures = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_count")
    ).otherwise(0)
    return merged_df.join(
        F.broadcast(_compute_range_offsets(merged_df)), "range"
    ).select(
        (F.col("first_rank") + F.col("rank")).alias("capture_rank"),
        "url_key",
        F.timestamp_micros("micros").alias("captured_at"),
        (prior_captures + F.col("number")).alias("capture_no"),
        *_DETAIL_COLUMNS,
        "archive",
        "offset",
    )


def _sample_range_boundaries(df: DataFrame, captures_per_range: int) -> list[tuple]:
    n_rows = df.count()
    n_ranges = min(-(-n_rows // captures_per_range), MAX_RANGES)
    if n_ranges < 2:
        return []
    step = min(_SAMPLES_PER_RANGE, n_rows // n_ranges)
    sample_df = (
        df.select(*_SORT_KEY)
        .sample(step * n_ranges / n_rows, seed=0)
        .orderBy(*_SORT_KEY)
    )
    return [tuple(row) for row in islice(sample_df.toLocalIterator(), step, None, step)]


def _sort_keys(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*(batch[name].to_pylist() for name in _SORT_KEY)))


def _build_sorted_runs(df: DataFrame, boundaries: list[tuple]) -> DataFrame:
    """Split the captures into sorted runs, returning one row per ``run`` with its ``range``."""
    boundaries_bc = df.sparkSession.sparkContext.broadcast(boundaries)

    def split_batch(batch: pa.RecordBatch) -> list:
        range_ids = np.array(
            [bisect_right(boundaries_bc.value, key) for key in _sort_keys(batch)]
        )
        offsets = run_offsets(range_ids)
        return [range_ids[offsets[:-1]], to_lists(batch.to_struct_array(), offsets)]

    schema = f"range int, run array<{df.schema.simpleString()}>"
    return map_batches(df.sortWithinPartitions(*_SORT_KEY), split_batch, schema)


def _merge_range(runs: pa.Table) -> list:
    run_lists = runs["run"].combine_chunks()
    batch = pa.RecordBatch.from_struct_array(run_lists.flatten())
    keys = _sort_keys(batch)
    offsets = lengths_to_offsets(run_lists.value_lengths().to_numpy())
    iterators = [
        zip(keys[start:end], range(start, end)) for start, end in pairwise(offsets)
    ]
    batch = batch.take([row_index for _, row_index in loser_tree.merge(iterators)])
    captures_per_url = np.diff(
        run_offsets(batch["url_key"].to_numpy(zero_copy_only=False))
    )
    range_ids = pa.repeat(runs["range"][0], len(batch))
    return [
        *batch.columns,
        range_ids,
        np.arange(len(batch)),
        concat_ranges(1, captures_per_url),
    ]


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's starting rank, the preceding URL key and that key's running count."""
    last_capture = F.max_by(F.struct("url_key", "number"), "rank")
    summaries = sorted(
        merged_df.groupBy("range").agg(F.count("*"), last_capture).collect()
    )
    range_offsets = []
    first_rank = 0
    prev_key = None
    prev_count = 0
    for range_id, n_rows, (last_key, last_count) in summaries:
        range_offsets.append((range_id, first_rank, prev_key, prev_count))
        prev_count = last_count + (prev_count if last_key == prev_key else 0)
        first_rank = first_rank + n_rows
        prev_key = last_key
    schema = "range int, first_rank long, open_key string, open_count long"
    return merged_df.sparkSession.createDataFrame(range_offsets, schema)
