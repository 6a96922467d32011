"""Write a corpus as shards of token ids in training order.

Documents are concatenated in ``doc_id`` order, each followed by an end token, and the stream is
split into fixed-length sequences. A keyed permutation assigns each sequence a global *slot*, and
each range of slots becomes one shard file with a fixed stride. A trainer reads the shards
sequentially and can resume at any slot with one seek. Token data is shuffled only once, regardless
of the table's size or row order.

The output folder contains ``shard-NNNNNN.bin`` (little-endian ids), ``index`` (Parquet, one row
per slot) and ``manifest.json``, which is written last to mark the output as complete.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinslot.llm import shared_files
from twinslot.llm.arrays import to_lists
from twinslot.llm.bpe import Vocabulary
from twinslot.llm.feistel import FeistelPermutation
from twinslot.llm.frames import map_partitions
from twinslot.llm.token_spools import LOCATION_COLUMNS, SpoolStore
from twinslot.session import materialize, new_scratch_dir, scratch_scope

BATCH_PIECES = 1024
READ_SEQUENCES = 256


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata needed to locate any slot and reproduce the permutation."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def read(cls, folder: str) -> ShardLayout:
        with shared_files.open_file(f"{folder}/manifest.json") as file:
            return cls(**json.loads(file.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's position in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    end_token: str = "<|endoftext|>",
) -> DataFrame:
    """Write the shards to ``folder``, which must be empty, and return their index.

    The index has ``slot``, ``sequence`` (position in the stream), ``shard``, ``byte_offset``,
    ``n_tokens`` and ``crc32``. Only the stream's last sequence can be short; it is padded with
    end tokens. A null or empty text produces one end token, and duplicate rows are all written.
    With unique ids, the output bytes depend only on the documents and the parameters. An empty
    table produces a manifest and no shards.
    """
    shared_files.require_empty_folder(folder)
    dtype = "<u2" if len(vocabulary.tokens) <= 2**16 else "<u4"
    end_id = vocabulary.specials[end_token.encode()]
    with scratch_scope(docs.sparkSession):
        spools = SpoolStore(new_scratch_dir(docs.sparkSession, "spools"), dtype)
        runs, n_tokens = _with_start_offsets(spools.write(docs, vocabulary, end_id))
        layout = ShardLayout(
            n_tokens, sequence_length, shard_sequences, dtype, end_id, key
        )

        shard = F.expr(f"slot div {shard_sequences}").cast("int")
        pieces_by_shard = _split_runs_by_sequence(runs, spools, layout).repartitionById(
            max(layout.n_shards, 1), shard
        )
        index = _write_ranges(
            pieces_by_shard.sortWithinPartitions("slot", "start"), folder, layout
        )
        index.write.parquet(f"{folder}/index")
    with shared_files.create(f"{folder}/manifest.json") as file:
        file.write(json.dumps(asdict(layout), indent=1).encode())
    return docs.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def iterate_sequences(
    folder: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield training batches in slot order, each as its first slot and a matrix of sequences."""
    layout = ShardLayout.read(folder)
    slot = first_slot
    end_slot = (
        layout.n_sequences if end_slot is None else min(end_slot, layout.n_sequences)
    )
    while slot < end_slot:
        shard, index_in_shard = divmod(slot, layout.shard_sequences)
        shard_end = min(end_slot, (shard + 1) * layout.shard_sequences)
        with shared_files.open_file(_shard_path(folder, shard)) as file:
            file.seek(index_in_shard * layout.stride)
            while count := min(READ_SEQUENCES, shard_end - slot):
                ids = np.frombuffer(file.read(count * layout.stride), layout.dtype)
                yield slot, ids.reshape(count, layout.sequence_length)
                slot += count


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read ``slot`` and ``token_ids`` from ``first_slot`` onwards, using one task per shard."""
    layout = ShardLayout.read(folder)
    shard_size = layout.shard_sequences

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            start_slot = max(first_slot, shard * shard_size)
            end_slot = (shard + 1) * shard_size
            for slot, ids in iterate_sequences(folder, start_slot, end_slot):
                offsets = np.arange(len(ids) + 1) * layout.sequence_length
                yield [slot + np.arange(len(ids)), to_lists(ids.ravel(), offsets)]

    shards = spark.range(0, layout.n_shards, numPartitions=max(layout.n_shards, 1))
    return map_partitions(shards, read_partition, "slot long, token_ids array<int>")


def _with_start_offsets(runs: DataFrame) -> tuple[DataFrame, int]:
    """Return the runs with ``start`` offsets from a two-level prefix sum, and the stream length."""
    partitioned_runs = runs.repartitionByRange("doc_id", *LOCATION_COLUMNS)
    blocks = materialize(partitioned_runs.withColumn("block", F.spark_partition_id()))
    sizes = dict(blocks.groupBy("block").sum("n_tokens").collect())
    block_offsets = [
        0,
        *accumulate(sizes.get(block, 0) for block in range(max(sizes, default=0) + 1)),
    ]
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("block").orderBy("doc_id", *LOCATION_COLUMNS)
    )
    start = (
        F.lit(np.array(block_offsets))[F.col("block")]
        + running_total
        - F.col("n_tokens")
    )
    return blocks.select(*runs.columns, start.alias("start")), block_offsets[-1]


def _split_runs_by_sequence(
    runs: DataFrame, spools: SpoolStore, layout: ShardLayout
) -> DataFrame:
    """Split runs at sequence boundaries, compress each piece and assign it to its slot."""
    sequence_length = layout.sequence_length

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        compress = zstandard.ZstdCompressor().compress
        for run, tokens in spools.read(
            row for batch in batches for row in batch.to_pylist()
        ):
            run_start = run["start"]
            boundaries = range(
                sequence_length - run_start % sequence_length,
                len(tokens),
                sequence_length,
            )
            for start, end in pairwise([0, *boundaries, len(tokens)]):
                yield run_start + start, compress(tokens[start:end])

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pieces = iter_pieces(batches)
        while piece_batch := list(islice(pieces, BATCH_PIECES)):
            starts, tokens = zip(*piece_batch)
            yield [
                layout.permutation.forward(np.array(starts) // sequence_length),
                starts,
                tokens,
            ]

    n_tasks = max(layout.n_shards, runs.sparkSession.sparkContext.defaultParallelism)
    runs_by_location = runs.repartitionByRange(
        n_tasks, *LOCATION_COLUMNS
    ).sortWithinPartitions(*LOCATION_COLUMNS)
    return map_partitions(
        runs_by_location, split_partition, "slot long, start long, tokens binary"
    )


def _write_ranges(pieces: DataFrame, folder: str, layout: ShardLayout) -> DataFrame:
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(
            rows, lambda row: row["slot"] // layout.shard_sequences
        ):
            index_entries = []
            with shared_files.create(_shard_path(folder, shard)) as file:
                for slot, (*parts,) in groupby(shard_rows, itemgetter("slot")):
                    tokens = b"".join(
                        zstandard.decompress(part["tokens"]) for part in parts
                    )
                    n_tokens = len(tokens) // padding.itemsize
                    tokens += padding[n_tokens:].tobytes()
                    location = (
                        parts[0]["start"] // layout.sequence_length,
                        shard,
                        file.tell(),
                    )
                    index_entries.append(
                        (slot, *location, n_tokens, zlib.crc32(tokens))
                    )
                    file.write(tokens)
            yield list(zip(*index_entries))

    schema = "slot long, sequence long, shard int, byte_offset long, n_tokens int, crc32 long"
    return map_partitions(pieces, write_partition, schema)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"
