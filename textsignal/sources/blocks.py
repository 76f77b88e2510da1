"""Assemble lines into records locally, within the task that reads each file block.

Parsing a block of a large file requires the file's header status and whether the block starts
inside a quoted field. A first pass therefore summarises how each block changes that state. Only
records that span block boundaries are shuffled.

Each input line has two flags indicating whether it ends inside quotes: ``opens`` assumes it starts
outside quotes, and ``stays_open`` assumes it starts inside them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from textsignal.sources.landing import parse_path_tags

# Header validation results. The last two reject the whole file.
HEADER = "header"
EMPTY_FILE = "empty_file"
BAD_HEADER = "bad_header"
FILE_STATUSES = (HEADER, EMPTY_FILE, BAD_HEADER)
# An unclosed quote turns the rest of the file into one record. Only its first line is reported.
UNCLOSED_QUOTE = "unclosed_quote"

_BlockKey = tuple[str, int, int]
_BLOCK_SUMMARY_SCHEMA = (
    "path string, block bigint, block_size bigint, "
    "verdict string, opens boolean, stays_open boolean, closes boolean"
)
_ROWS_PER_BATCH = 4096


class _BlockContext(NamedTuple):
    """File-level state needed to parse a block. The defaults describe a single-block file."""

    verdict_before: str = EMPTY_FILE
    has_lines_elsewhere: bool = False
    # If this block starts mid-record, the offset of the block where that record began.
    opened_in: int | None = None
    # Whether a later block closes a record left open by this block; None for the last block.
    goes_on: bool | None = None


def assemble_records(lines: DataFrame, header: str, tags: Sequence[str]) -> DataFrame:
    """Return file statuses and valid files' records: ``path, tags..., fault, record, n_lines``."""
    contexts = _collect_block_contexts(lines, header)
    broadcast_contexts = lines.sparkSession.sparkContext.broadcast(contexts)
    file_cols = ["path", *tags]

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for key, chunks in _blocks(batches):
            *_, is_split = key
            context = broadcast_contexts.value[key[:3]] if is_split else _BlockContext()
            reader = _BlockReader(key, context, header, tags)
            for records in reader.read(chunks):
                buffer.append(records)
                if (row_count := row_count + len(records)) >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    schema = ", ".join(f"{name} string" for name in [*file_cols, "fault", "record"])
    schema += ", n_lines bigint, block bigint, opened_in bigint"
    is_fragment = col("opened_in").isNotNull()
    local_records = (
        lines.mapInArrow(assemble_partition, schema)
        .filter(~is_fragment)
        .drop("block", "opened_in")
    )
    if all(context.opened_in is None for context in contexts.values()):
        return local_records

    fragments = (
        lines.filter("is_split")
        .mapInArrow(assemble_partition, schema)
        .filter(is_fragment)
    )
    sorted_fragments = sort_array(collect_list(struct("block", "record")))["record"]
    cross_block_records = fragments.groupBy(*file_cols, "fault", "opened_in").agg(
        array_join(sorted_fragments, "\n").alias("record"),
        F.sum("n_lines").alias("n_lines"),
    )
    return local_records.unionByName(cross_block_records.drop("opened_in"))


def _collect_block_contexts(
    lines: DataFrame, header: str
) -> dict[_BlockKey, _BlockContext]:
    """Collect the context of each split-file block. There are at most two per scan task."""

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunks in _blocks(batches):
            status = EMPTY_FILE
            opens = False
            stays_open = True
            closes = False
            for chunk in chunks:
                if status == EMPTY_FILE:
                    status, _ = _check_header(chunk, header)
                states_if_open = _compute_quote_states(chunk, stays_open)
                opens = bool(_compute_quote_states(chunk, opens)[-1])
                stays_open = bool(states_if_open[-1])
                closes = closes or not states_if_open.all()
            values = (*key[:3], status, opens, stays_open, closes)
            yield pa.record_batch(
                [[value] for value in values], _BLOCK_SUMMARY_SCHEMA.split()[::2]
            )

    summaries = sorted(
        lines.filter("is_split")
        .mapInArrow(summarise_blocks, _BLOCK_SUMMARY_SCHEMA)
        .collect()
    )
    blocks_by_file = groupby(summaries, itemgetter(0))
    return dict(
        pair
        for _, blocks in blocks_by_file
        for pair in _resolve_file_contexts(list(blocks))
    )


def _resolve_file_contexts(
    blocks: list[Row],
) -> Iterator[tuple[_BlockKey, _BlockContext]]:
    """Derive each block's context from one file's ordered block summaries."""
    last_closing_offset = max(
        (block.block for block in blocks if block.closes), default=-1
    )
    has_lines = any(block.verdict != EMPTY_FILE for block in blocks)
    status, opened_in = EMPTY_FILE, None
    for block in blocks:
        closes_later = (
            block.block < last_closing_offset if block is not blocks[-1] else None
        )
        yield tuple(block[:3]), _BlockContext(
            status, has_lines or block.block > 0, opened_in, closes_later
        )
        status = block.verdict if status == EMPTY_FILE else status
        if opened_in is None or block.closes:
            ends_open = block.opens if opened_in is None else block.stays_open
            opened_in = block.block if ends_open and status == HEADER else None


class _BlockReader:
    """Assembles a block's lines into complete records and fragments of cross-block records."""

    def __init__(
        self, key: tuple, context: _BlockContext, header: str, tags: Sequence[str]
    ):
        path, self._block, *_ = key
        self._file = {"path": path} | {
            tag: parse_path_tags(path).get(tag) for tag in tags
        }
        self._context, self._header = context, header
        self._opened_in = context.opened_in
        self._open_lines: list[pa.Array] = []

    def read(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield output batches from consecutive chunks of the block's lines."""
        status = self._context.verdict_before
        for chunk in chunks:
            if status == EMPTY_FILE:
                status, header_idx = _check_header(chunk, self._header)
                yield self._rows(
                    chunk["line"][header_idx : header_idx + 1], fault=status
                )
                chunk = chunk[header_idx + 1 :]
            if status == HEADER and len(chunk):
                yield from self._finished_records(chunk)
        if status == EMPTY_FILE and not self._context.has_lines_elsewhere:
            yield self._rows(pa.array([""]), 0, EMPTY_FILE)
        if self._open_lines:
            yield self._unfinished_record()

    def _finished_records(self, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts_open = self._opened_in is not None or bool(self._open_lines)
        record_ends = np.flatnonzero(~_compute_quote_states(chunk, starts_open)) + 1
        remaining = chunk["line"]
        if len(record_ends):
            lines = pa.concat_arrays([*self._open_lines, remaining])
            offsets = np.append(0, record_ends + len(lines) - len(chunk))
            records = _join_lines(lines, offsets)
            line_counts = np.diff(offsets)
            n_fragments = int(self._opened_in is not None)
            if n_fragments:
                yield self._rows(
                    records[:1], line_counts[:1], opened_in=self._opened_in
                )
            yield self._rows(records[n_fragments:], line_counts[n_fragments:])
            self._opened_in, self._open_lines, remaining = (
                None,
                [],
                remaining[record_ends[-1] :],
            )
        if len(remaining):
            self._open_lines.append(remaining)

    def _unfinished_record(self) -> pa.RecordBatch:
        lines = pa.concat_arrays(self._open_lines)
        starts_in_block = self._opened_in is None
        is_local = starts_in_block and self._context.goes_on is None
        opened_in = (
            None if is_local else self._block if starts_in_block else self._opened_in
        )
        if self._context.goes_on:
            fragment = _join_lines(lines, np.array([0, len(lines)]))
            return self._rows(fragment, len(lines), None, opened_in)
        first_line = lines[:1] if starts_in_block else pa.nulls(1, pa.string())
        return self._rows(first_line, len(lines), UNCLOSED_QUOTE, opened_in)

    def _rows(
        self,
        records: pa.Array,
        n_lines: np.ndarray | int = 1,
        fault: str | None = None,
        opened_in: int | None = None,
    ) -> pa.RecordBatch:
        def repeat_scalars(values: dict, dtype: pa.DataType) -> dict[str, pa.Array]:
            return {
                name: pa.repeat(pa.scalar(v, dtype), len(records))
                for name, v in values.items()
            }

        return pa.record_batch(
            repeat_scalars(self._file | {"fault": fault}, pa.string())
            | {
                "record": records.cast(pa.string()),
                "n_lines": np.full(len(records), n_lines),
            }
            | repeat_scalars({"block": self._block, "opened_in": opened_in}, pa.int64())
        )


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Split a partition's lines into chunks, grouped by ``(path, block, block_size, is_split)``."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = batch.select(["path", "block", "block_size", "is_split"])
            key_changed = pc.or_(
                *(pc.not_equal(keys[idx][1:], keys[idx][:-1]) for idx in (0, 1))
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
            ):
                yield tuple(column[start].as_py() for column in keys.columns), batch[
                    start:end
                ]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _check_header(chunk: pa.RecordBatch, header: str) -> tuple[str, int]:
    """Validate the first non-empty line against ``header`` and return its status and index."""
    header_idx = pc.index(pc.not_equal(chunk["line"], ""), True).as_py()
    if header_idx < 0:
        return EMPTY_FILE, len(chunk)
    return (
        HEADER if pc.equal(chunk["line"][header_idx], header).as_py() else BAD_HEADER
    ), header_idx


def _compute_quote_states(chunk: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Return whether a quoted field is open after each line.

    Each line sets, toggles or preserves the state. The result is the most recently set state,
    inverted if an odd number of toggles followed it.
    """
    opens, stays_open = (
        np.append(starts_open, chunk[name]) for name in ("opens", "stays_open")
    )
    last_set_idx = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays_open))
    toggle_counts = np.cumsum(opens & ~stays_open)
    return (
        opens[last_set_idx] ^ ((toggle_counts - toggle_counts[last_set_idx]) % 2 == 1)
    )[1:]


def _join_lines(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    record_lines = pa.ListArray.from_arrays(offsets.astype(np.int32), lines)
    return pc.binary_join(record_lines, pa.scalar("\n", lines.type))
