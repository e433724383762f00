"""Grouped processing of compressed blocks, for operators that shuffle one record per word or n-gram.

As individual Spark rows, these records would use several times the disk space of the corpus.
Instead, each task encodes its records for a group into a single compressed row. Spark shuffles
those rows, and the next step reads each group as NumPy columns, in full or in bounded batches.

A *step* is a generator function that takes a group ID and one ``GroupReader`` per input.
"""

import io
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count, groupby, starmap
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from yieldlab.llm.arrays import (
    from_bytes_and_offsets,
    lengths_to_offsets,
    mix64,
    to_bytes_and_offsets,
    iter_runs,
    slices_by_weight,
    stable_argsort,
)
from yieldlab.llm.stores import materialize
from yieldlab.llm.words import encode_utf8

# Supported column types. A layout is a tuple of these types.
INT = np.int64
HASH = np.uint64
FLOAT = np.float64
FLAG = np.bool_
TEXT = bytes
Columns = Sequence[np.ndarray | pa.Array]
Step = Callable[..., Iterable[Columns]]

# A chunk holds fewer than 2**ROW_BITS documents, and a task produces fewer than 2**20 chunks.
ROW_BITS = 17
_CHUNK_BITS = 20
_BLOCK_SCHEMA = pa.schema(
    {"group": pa.int64(), "size": pa.int64(), "block": pa.binary()}
)


@dataclass(frozen=True)
class SizingSettings:
    """Chunk, group and fan-out limits. These bound task memory and never affect results."""

    chunk_bytes: int = 4 * 2**20
    group_bytes: int = 16 * 2**20
    # Above this many groups, shuffle in multiple stages to keep blocks large.
    fan_out: int = 512

    def groups_for(self, total_bytes: float) -> int:
        """Return the number of groups needed for ``total_bytes`` of records."""
        return int(total_bytes // self.group_bytes) + 1


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of encoded record blocks for approximately ``groups`` groups.

    If ``is_whole`` is true, each row is self-contained, so a step with no other input needs no shuffle.
    """

    rows: DataFrame
    layout: tuple[type, ...]
    groups: int
    sizing: SizingSettings
    is_whole: bool = False

    def stored(self, directory: str | None = None) -> "Blocks":
        """Materialize the blocks to a scratch table to avoid recomputation."""
        return replace(self, rows=materialize(self.rows, directory))

    def size(self) -> int:
        """Return the total uncompressed size of the records in bytes."""
        return self.rows.agg(F.sum("size")).first()[0] or 0

    def __or__(self, other: "Blocks") -> "Blocks":
        return replace(self, rows=self.rows.union(other.rows), is_whole=False)


@dataclass(frozen=True)
class GroupReader:
    """Single-pass reader for one group of one input. A step must consume its readers in order."""

    blocks: Iterator[bytes]
    layout: tuple[type, ...]
    batch_bytes: int

    def all(self) -> Columns:
        """Read all records into memory. Use only for groups whose size is known to be bounded."""
        return concatenate(
            empty_columns(self.layout),
            *(decode_block(b, self.layout) for b in self.blocks),
        )

    def batches(self) -> Iterator[Columns]:
        """Yield the records in batches of bounded size."""
        return _coalesce_parts(
            (decode_block(block, self.layout) for block in self.blocks),
            self.batch_bytes,
        )


def chunk_documents(docs_df: DataFrame, sizing: SizingSettings) -> Blocks:
    """Materialize chunks of whole documents as (ID, null-ID flag, UTF-8 text) columns.

    Null IDs are replaced with the maximum int64 value so they sort last. Null texts become empty.
    """
    layout = INT, FLAG, TEXT
    doc_id = col("doc_id").cast("long")
    df = docs_df.select(
        coalesce(doc_id, lit(2**63 - 1)), doc_id.isNull(), encode_utf8(col("text"))
    )

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids = count(TaskContext.get().partitionId() << _CHUNK_BITS)
        for batch in batches:
            ids, is_null_id, texts = batch.columns
            columns = ids.to_numpy(), is_null_id.to_numpy(zero_copy_only=False), texts
            for row_slice in slices_by_weight(
                np.diff(to_bytes_and_offsets(texts)[1]), sizing.chunk_bytes
            ):
                yield _to_record_batch(
                    {next(chunk_ids): [column[row_slice] for column in columns]}, layout
                )

    chunks_df = materialize(
        df.toDF("id", "lacks_id", "text").mapInArrow(
            to_chunks, from_arrow_schema(_BLOCK_SCHEMA)
        )
    )
    return Blocks(chunks_df, layout, max(chunks_df.count(), 1), sizing, is_whole=True)


def map_groups(step: Step, *inputs: Blocks, layout: tuple[type, ...]) -> Blocks:
    """Run a step whose output stays in the same group. Output columns may differ in length."""
    encode = partial(
        starmap, lambda group_id, columns: _to_record_batch({group_id: columns}, layout)
    )
    return replace(
        inputs[0],
        rows=_run_step(step, inputs, encode, _BLOCK_SCHEMA),
        layout=layout,
        is_whole=True,
    )


def shuffle_groups(
    step: Step, *inputs: Blocks, layout: tuple[type, ...], groups: int
) -> Blocks:
    """Run a step that yields ``(target_group_ids, *columns)`` and partition its output by target."""
    sizing, strides = inputs[0].sizing, [1]
    while strides[0] * sizing.fan_out < groups:
        strides.insert(0, strides[0] * sizing.fan_out)
    for stride in strides:
        stage_layout = layout if stride == 1 else (INT, *layout)
        encode = partial(
            _partition_records, stage_layout, groups, stride, sizing.chunk_bytes
        )
        blocks_df = _run_step(step, inputs, encode, _BLOCK_SCHEMA)
        step = lambda _, reader: reader.batches()
        inputs = [Blocks(blocks_df, stage_layout, groups, sizing)]
    return inputs[0]


def map_to_dataframe(
    step: Step, *inputs: Blocks, schema: dict[str, pa.DataType]
) -> DataFrame:
    """Run a step and return its output columns as a regular DataFrame with the given schema."""
    arrow_schema = pa.schema(schema)
    encode = partial(
        starmap, lambda _, columns: pa.record_batch(list(columns), arrow_schema)
    )
    return _run_step(step, inputs, encode, arrow_schema)


def empty_columns(layout: Sequence[type]) -> Columns:
    """Create an empty column for each type in ``layout``."""
    return [
        pa.array([], pa.large_binary()) if dtype is TEXT else np.empty(0, dtype)
        for dtype in layout
    ]


def concatenate(*parts: Columns) -> Columns:
    """Concatenate the records of all parts, column by column."""
    return [
        (
            pa.concat_arrays(arrays)
            if isinstance(arrays[0], pa.Array)
            else np.concatenate(arrays)
        )
        for arrays in zip(*parts)
    ]


def select(columns: Columns, indexer: np.ndarray) -> Columns:
    """Select records by integer indices or a boolean mask."""
    indices = np.flatnonzero(indexer) if indexer.dtype == bool else indexer
    return [column.take(indices) for column in columns]


def encode_block(columns: Columns, layout: Sequence[type]) -> bytes:
    """Serialize columns, compressing each byte plane separately so that small values compress well."""
    codec, sink = pa.Codec("zstd", 1), io.BytesIO()

    def write_buffer(data: np.ndarray) -> None:
        compressed = codec.compress(np.ascontiguousarray(data))
        sink.write(struct.pack("<II", len(data), len(compressed)))
        sink.write(compressed)

    def write_numbers(numbers: np.ndarray) -> None:
        byte_width = max(
            (int(numbers.view(np.uint64).max(initial=0)).bit_length() + 7) // 8, 1
        )
        sink.write(bytes([byte_width]))
        for plane in numbers.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            write_buffer(plane)

    for column, dtype in zip(columns, layout, strict=True):
        if dtype is TEXT:
            data, offsets = to_bytes_and_offsets(column)
            write_numbers(offsets[1:] - offsets[:-1])
            write_buffer(data)
        else:
            write_numbers(np.ascontiguousarray(column, INT if dtype is FLAG else dtype))
    return sink.getvalue()


def decode_block(block: bytes, layout: Sequence[type]) -> Columns:
    """Deserialize a block written by ``encode_block`` into columns."""
    codec = pa.Codec("zstd")
    source = io.BytesIO(block)

    def read_buffer() -> np.ndarray:
        raw_size, compressed_size = struct.unpack("<II", source.read(8))
        return np.frombuffer(
            codec.decompress(source.read(compressed_size), raw_size, True), np.uint8
        )

    def read_column(dtype: type) -> np.ndarray | pa.Array:
        planes = [read_buffer() for _ in range(source.read(1)[0])]
        numbers = np.zeros(len(planes[0]), INT)
        for index, plane in enumerate(planes):
            numbers.view(np.uint8)[index::8] = plane
        if dtype is TEXT:
            return from_bytes_and_offsets(read_buffer(), lengths_to_offsets(numbers))
        return numbers != 0 if dtype is FLAG else numbers.view(dtype)

    return [read_column(dtype) for dtype in layout]


def _total_bytes(columns: Columns) -> int:
    return sum(column.nbytes for column in columns if len(column))


def _to_record_batch(
    columns_by_group: dict[int, Columns], layout: Sequence[type]
) -> pa.RecordBatch:
    sizes = [_total_bytes(columns) for columns in columns_by_group.values()]
    blocks = [encode_block(columns, layout) for columns in columns_by_group.values()]
    return pa.record_batch([list(columns_by_group), sizes, blocks], _BLOCK_SCHEMA)


def _coalesce_parts(parts: Iterable[Columns], least_bytes: int) -> Iterator[Columns]:
    """Coalesce consecutive parts into batches of at least ``least_bytes``. The last may be smaller."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        if (size := size + _total_bytes(part)) >= least_bytes:
            batch = part if len(buffer) == 1 else concatenate(*buffer)
            buffer = []
            size = 0
            yield batch
    if buffer:
        batch, buffer = concatenate(*buffer), []
        yield batch


def _partition_records(
    layout: Sequence[type],
    groups: int,
    stride: int,
    least_bytes: int,
    sent: Iterable[tuple[int, Columns]],
) -> Iterator[pa.RecordBatch]:
    """Partition records into blocks by target group, or by intermediate group if ``stride`` > 1.

    Each intermediate group serves a bucket of ``stride`` targets. Source groups in a task share
    blocks to avoid a tiny block for every (source, target) pair. Records are routed before they
    are coalesced, so routing is deterministic across task retries.
    """

    def route_records(source_group: int, records: Columns) -> Columns:
        if stride > 1:
            buckets = mix64(records[0]) % groups // stride
            records = (
                buckets * stride + mix64(np.array([source_group])) % stride,
                *records,
            )
        return [
            (
                column.cast(pa.large_binary())
                if dtype is TEXT
                else np.asarray(column, dtype)
            )
            for column, dtype in zip(records, (INT, *layout), strict=True)
        ]

    def encode_by_target(records: Columns) -> pa.RecordBatch:
        targets, *columns = select(records, stable_argsort(pd.factorize(records[0])[0]))
        columns_by_group = {
            target: [column[run] for column in columns]
            for target, run in iter_runs(targets)
        }
        return _to_record_batch(columns_by_group, layout)

    return map(
        encode_by_target, _coalesce_parts(starmap(route_records, sent), least_bytes)
    )


class _GroupCursor:
    """Streaming cursor over a group's rows, which are sorted by input index. Buffers only one row."""

    def __init__(self, rows: Iterator[tuple[int, int, bytes]]):
        self._rows, self._next = rows, next(rows, None)

    def blocks(self, input_index: int) -> Iterator[bytes]:
        while self._next is not None and self._next[1] <= input_index:
            (_, side, block), self._next = self._next, next(self._rows, None)
            if side == input_index:
                yield block


def _run_step(
    step: Step, inputs: Sequence[Blocks], encode: Callable, schema: pa.Schema
) -> DataFrame:
    layouts = [blocks.layout for blocks in inputs]
    batch_bytes = 2 * inputs[0].sizing.group_bytes
    input_dfs = (
        b.rows.select("group", lit(i).alias("side"), "block")
        for i, b in enumerate(inputs)
    )
    blocks_df = reduce(DataFrame.union, input_dfs)
    if len(inputs) > 1 or not inputs[0].is_whole:
        blocks_df = blocks_df.repartition("group").sortWithinPartitions("group", "side")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Columns]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for group_id, group_rows in groupby(rows, itemgetter(0)):
            cursor = _GroupCursor(group_rows)
            readers = (
                GroupReader(cursor.blocks(i), layout, batch_bytes)
                for i, layout in enumerate(layouts)
            )
            for columns in step(group_id, *readers):
                yield group_id, columns

    return blocks_df.mapInArrow(
        lambda batches: encode(process_partition(batches)), from_arrow_schema(schema)
    )
