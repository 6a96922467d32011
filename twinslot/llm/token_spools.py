"""Keeps a corpus's tokens in shared files while a narrow table of their places is worked on.

Each task encodes its documents into one *spool*, a file with a Zstandard frame per chunk of texts.
The table has a row per *run*: neighbouring documents with consecutive ids, which no other can come
between. Sorting and numbering the runs moves no token, however many there are.

Every attempt of a task names its spool anew, and only those that the written table names are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from twinslot.llm import shared_files
from twinslot.llm.arrays import run_offsets
from twinslot.llm.bpe import CHUNK_BYTES, Vocabulary
from twinslot.llm.bpe.speculation import encode_texts
from twinslot.llm.frames import select_documents, map_partitions, iter_text_chunks
from twinslot.session import materialize

# A run's file, the byte at which its frame starts, and its first token within that frame.
LOCATION_COLUMNS = ("spool", "frame", "first")

_RUNS_SCHEMA = (
    "doc_id long, n_tokens long, first long, spool string, frame long, frame_bytes long"
)
_COMPRESSION_LEVEL = 6


@dataclass(frozen=True)
class SpoolStore:
    """A shared ``folder`` of spools, whose tokens have the NumPy type ``dtype``."""

    folder: str
    dtype: str

    def write(self, docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
        """Spool each document's tokens and ``end_id``, and return the table of runs.

        It has each run's first ``doc_id``, its ``n_tokens``, its ``PLACE`` and ``frame_bytes``.
        """
        shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            name = uuid.uuid4().hex
            compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
            with shared_files.create(f"{self.folder}/{name}") as file:
                for chunk in iter_text_chunks(batches, CHUNK_BYTES):
                    ids, offsets = encode_texts(shared.value, chunk["text"])
                    frame = compress(
                        np.insert(ids.astype(self.dtype), offsets[1:], end_id)
                    )
                    doc_ids, numbers = chunk["doc_id"].to_numpy(), np.arange(
                        len(offsets)
                    )
                    cuts = run_offsets(doc_ids - numbers[:-1])
                    firsts, bounds = doc_ids[cuts[:-1]], (offsets + numbers)[cuts]
                    found_at = [
                        [fact] * len(firsts) for fact in (name, file.tell(), len(frame))
                    ]
                    file.write(frame)
                    yield [firsts, np.diff(bounds), bounds[:-1], *found_at]

        return materialize(map_partitions(select_documents(docs), task, _RUNS_SCHEMA))

    def read(self, runs: Iterable[dict]) -> Iterator[tuple[dict, np.ndarray]]:
        """Each run with its tokens. Runs in the order of ``PLACE`` read each frame once."""
        for name, in_spool in groupby(runs, itemgetter("spool")):
            with shared_files.open_file(f"{self.folder}/{name}") as file:
                for (at, size), in_frame in groupby(
                    in_spool, itemgetter("frame", "frame_bytes")
                ):
                    tokens = np.frombuffer(
                        zstandard.decompress(file.read_at(size, at)), self.dtype
                    )
                    for run in in_frame:
                        yield run, tokens[run["first"] : run["first"] + run["n_tokens"]]
