"""Sequence packing of token ids by best-fit decreasing (Ding et al., 2024), written as binary shards.

Only documents longer than a sequence are split, and no tokens are dropped. Each task tokenizes its documents into
bounded buffers, then packs and writes each buffer as one shard, so packing needs no shuffle. A shard has two files:

* ``<shard>.input_ids.npy``: a memory-mappable matrix of ids, one row per sequence, padded with the end-of-text token.
* ``<shard>.segments.npz``: ``position_ids``, a matrix that restarts at 0 with each segment and is 0 on padding, and
  ``cu_seqlens``, each row's cumulative segment lengths from 0, delimited by consecutive ``row_bounds`` offsets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from io import BytesIO
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terracelake.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    rows_to_batches,
    slice_by_key,
)
from terracelake.llm.storage import create_file, open_file
from terracelake.llm.tokens import Tokenizer
from terracelake.operators.partitioning import repartition_small_input
from terracelake.sources import files

SEQUENCE_LENGTH = 2_048
BUFFER_TOKENS = 8 << 20

_INDEX_SCHEMA = """shard string, row_no int, n_tokens int, cu_seqlens array<int>,
    doc_ids array<bigint>, doc_offsets array<bigint>"""


class _Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


class _SequenceCapacityTree:
    """Sequences indexed by remaining capacity, with a range-maximum segment tree for best-fit lookups."""

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[list[int]]] = defaultdict(list)

    def put(self, sequence: list[int], capacity: int) -> None:
        self._by_room[capacity].append(sequence)
        self._update(capacity)

    def take_tightest(self, size: int) -> tuple[list[int], int] | None:
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        capacity = node - self._leaves
        sequence = self._by_room[capacity].pop()
        self._update(capacity)
        return sequence, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Pack items of size 1 to ``length`` into sequences of indices into ``sizes``. Ties keep their input order."""
    sequences = []
    capacity_tree = _SequenceCapacityTree(length)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence, capacity = capacity_tree.take_tightest(sizes[i]) or ([], length)
        if not sequence:
            sequences.append(sequence)
        sequence.append(i)
        if capacity > sizes[i]:
            capacity_tree.put(sequence, capacity - sizes[i])
    return sequences


def write_packed(
    documents: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    length: int = SEQUENCE_LENGTH,
    pool_tokens: int = BUFFER_TOKENS,
) -> DataFrame:
    """Write shards to ``output_dir/shards`` and their index to ``output_dir/index``, which must not exist yet.

    Return the index, with one row per sequence: ``shard``, ``row_no``, ``n_tokens`` excluding padding,
    ``cu_seqlens``, and each segment's document (``doc_ids``) and token offset within it (``doc_offsets``). Only
    shards listed in the index are valid. A null or empty text becomes a single end-of-text token. Duplicate rows
    and null ids are preserved, empty input gives an empty index, and other columns are ignored.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    shards_uri = files.get_qualified_uri(spark, f"{output_dir}/shards")
    schema = arrow_schema(_INDEX_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_segments(batches, tokenizer, length, pool_tokens):
            packed = best_fit_decreasing(
                [len(segment.ids) for segment in buffer], length
            )
            sequences = [[buffer[i] for i in indices] for indices in packed]
            yield from rows_to_batches(
                _write_shard(
                    f"{shards_uri}/{uuid4().hex}", sequences, tokenizer, length
                ),
                schema,
            )

    texts = repartition_small_input(
        documents.select(col("doc_id").cast("bigint"), "text")
    )
    texts.mapInArrow(pack_partition, _INDEX_SCHEMA).write.parquet(f"{output_dir}/index")
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, packed_dir: str) -> DataFrame:
    """Read the index that ``write_packed`` wrote under ``packed_dir``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{packed_dir}/index")


def with_input_ids(index: DataFrame) -> DataFrame:
    """Add an ``input_ids`` column to the index, read from the shards and including padding."""

    def read_input_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in slice_by_key(
                batch["shard"].to_numpy(zero_copy_only=False)
            ):
                rows = batch[shard_slice]
                with open_file(f"{rows['shard'][0]}.input_ids.npy") as file:
                    matrix = np.load(file)
                chunk_size = SLICE_BYTES // matrix[0].nbytes + 1
                for chunk in (
                    rows[start : start + chunk_size]
                    for start in range(0, len(rows), chunk_size)
                ):
                    ids = matrix[chunk["row_no"].to_numpy()].astype(np.int32)
                    offsets = np.arange(len(ids) + 1) * ids.shape[1]
                    yield chunk.append_column(
                        "input_ids", pa.ListArray.from_arrays(offsets, ids.ravel())
                    )

    index = index.drop("input_ids")
    return index.mapInArrow(
        read_input_ids, f"{index.schema.toDDL()}, input_ids array<int>"
    )


def _buffer_segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    length: int,
    pool_tokens: int,
) -> Iterator[list[_Segment]]:
    buffer, buffered_tokens = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = tokenizer.encode(text.as_py())
            for offset in range(0, len(ids), length):
                buffer.append(_Segment(doc_id, offset, ids[offset : offset + length]))
                buffered_tokens += len(buffer[-1].ids)
                if buffered_tokens >= pool_tokens:
                    yield buffer
                    buffer, buffered_tokens = [], 0
    if buffer:
        yield buffer


def _write_shard(
    shard_uri: str, sequences: list[list[_Segment]], tokenizer: Tokenizer, length: int
) -> list[tuple]:
    """Write a shard's two files and return its index rows."""
    input_ids = np.full(
        (len(sequences), length), tokenizer.end_of_text, tokenizer.dtype
    )
    positions = np.arange(length, dtype=np.min_scalar_type(length))
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    cu_seqlens = [
        [0, *accumulate(len(segment.ids) for segment in segments)]
        for segments in sequences
    ]
    index_rows = []
    for row_no, (segments, bounds) in enumerate(zip(sequences, cu_seqlens)):
        doc_ids, doc_offsets, ids = map(list, zip(*segments))
        input_ids[row_no, : bounds[-1]] = np.concatenate(ids)
        position_ids[row_no, : bounds[-1]] = np.concatenate(
            [positions[: len(segment)] for segment in ids]
        )
        index_rows.append((shard_uri, row_no, bounds[-1], bounds, doc_ids, doc_offsets))
    npz_buffer = BytesIO()
    np.savez_compressed(
        npz_buffer,
        position_ids=position_ids,
        cu_seqlens=np.concatenate(cu_seqlens).astype(np.int32),
        row_bounds=np.cumsum([0, *map(len, cu_seqlens)]),
    )
    with create_file(f"{shard_uri}.input_ids.npy") as file:
        np.save(file, input_ids)
    with create_file(f"{shard_uri}.segments.npz") as file:
        file.write(npz_buffer.getvalue())
    return index_rows
