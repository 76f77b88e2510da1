"""Exact substring deduplication with sharded run-length indexes.

A *window* is a substring of ``min_length`` bytes. Each window has an *anchor*, a substring selected
only by the window's content, so identical windows have identical anchors regardless of position.
Consecutive windows with the same anchor form a *piece*.

1. Shuffle the anchor hashes. A piece with a unique anchor cannot contain a duplicate.
2. Shard the remaining pieces by anchor, which co-locates all copies of a window.
3. In each shard, build a ``RunLengthIndex`` of each anchor's earliest document and query it with
   later documents' pieces. A matching statistic of at least ``min_length`` marks a duplicate.
4. Re-split unmatched windows using longer anchors and repeat step 3.

Hashes are only used to route pieces. Every duplicate is confirmed by a byte match in an index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from textsignal.core.storage import materialize
from textsignal.llm import arrays, parcels
from textsignal.llm.parcels import PARCEL_SCHEMA
from textsignal.llm.run_index import RunLengthIndex

MIN_LENGTH = 50

# An anchor with more pieces than this threshold is hot: its windows are deduplicated before the
# shuffle and then routed individually. The choice of hot anchors only affects load balancing, and
# any anchor outside the top million accounts for less than a millionth of all pieces.
HOT_ANCHOR_THRESHOLD = 8192
MAX_HOT_ANCHORS = 1 << 20

_SEED_BYTES = 7
_SPLIT_BATCH_WINDOWS = 1 << 16
_INDEX_BATCH_PIECES = 12_000

_LOCATION_FIELDS = [("doc", "<i8"), ("start", "<i4"), ("windows", "<i4")]
_LOCATION_DTYPE = np.dtype(_LOCATION_FIELDS)
_ANCHOR_DTYPE = np.dtype([*_LOCATION_FIELDS, ("count", "<i4"), ("key", "<u8")])
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (the UTF-8 length of ``text``), the
    maximal removed ``spans`` (byte offsets, end exclusive) and the ``kept`` bytes, which may start
    or end mid-character. Substrings are matched against the original input and never cross
    document boundaries.

    Null text is treated as empty. Rows with a null ``doc_id`` are excluded from matching and keep
    their text. Rows that share a ``doc_id`` are treated as copies of one document: they do not
    match each other, and the same spans are removed from each. Other columns are ignored, and an
    empty input produces an empty result.
    """
    if min_length <= _SEED_BYTES:
        raise ValueError(f"min_length must be over {_SEED_BYTES}")
    splitter = _MinimizerSplitter(min_length)
    docs = docs.select("doc_id", "text")
    docs_with_id = docs.filter(col("doc_id").isNotNull())

    shared_locations, hot_anchors, num_pieces = _find_shared_anchors(
        docs_with_id, splitter, hot_anchor_threshold
    )
    # Both joins are outer joins of the same rows, so the texts are shuffled only once.
    candidates = docs_with_id.join(
        _merge_spans_per_document(shared_locations, min_length), "doc_id", "left"
    )
    duplicates = _match_in_shards(candidates, splitter, hot_anchors, num_pieces)
    docs_with_spans = docs_with_id.join(
        _merge_spans_per_document(duplicates, min_length), "doc_id", "left"
    )
    docs_without_id = docs.filter(col("doc_id").isNull())
    return docs_with_spans.unionByName(
        docs_without_id, allowMissingColumns=True
    ).mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {_SPANS_SCHEMA}, kept binary",
    )


def _find_shared_anchors(
    docs: DataFrame, splitter: _MinimizerSplitter, hot_anchor_threshold: int
) -> tuple[DataFrame, _HotAnchors, int]:
    """Return the packed locations with non-unique anchors, the hot anchors and the location count."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_anchors = 1.5 * total_bytes / splitter.strides[0]
    num_buckets = parcels.choose_bucket_count(
        docs.sparkSession, estimated_anchors * _ANCHOR_DTYPE.itemsize
    )

    def pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = chain.from_iterable(
            map(splitter.anchors, arrays.iter_text_blocks(batches))
        )
        return (
            parcels.pack_by_key(batch, num_buckets)
            for batch in parcels.rebatch_records(anchors)
        )

    def find_shared_in_bucket(records: np.ndarray) -> pa.RecordBatch:
        shared_records, keys, counts = parcels.find_duplicate_keys(records)
        is_hot = counts > hot_anchor_threshold
        locations = pa.table(_pack_by_document(shared_records, num_buckets))
        hot_counts = pa.table(
            {"anchor": keys[is_hot].view(np.int64), "pieces": counts[is_hot]}
        )
        return pa.concat_tables([locations, hot_counts], promote_options="default")

    packed_anchors = _pack_sorted_docs(docs, pack_anchors)
    schema = f"{PARCEL_SCHEMA}, anchor bigint, pieces bigint"
    bucket_results = materialize(
        parcels.map_buckets(
            packed_anchors, _ANCHOR_DTYPE, find_shared_in_bucket, schema
        )
    )
    hot_counts = bucket_results.filter(col("anchor").isNotNull()).select(
        "anchor", "pieces"
    )
    top_anchors = hot_counts.orderBy(desc("pieces"), "anchor").limit(MAX_HOT_ANCHORS)
    hot_anchors = _HotAnchors(
        top_anchors.toArrow()["anchor"].to_numpy().view(np.uint64), num_buckets
    )
    shared_locations = bucket_results.filter(col("bucket").isNotNull()).drop(
        "anchor", "pieces"
    )
    return (
        shared_locations,
        hot_anchors,
        shared_locations.agg(F.sum("size")).first()[0] or 0,
    )


def _match_in_shards(
    candidates: DataFrame,
    splitter: _MinimizerSplitter,
    hot_anchors: _HotAnchors,
    num_pieces: int,
) -> DataFrame:
    """Return packed locations of windows in candidate spans that also occur in an earlier document."""
    spark = candidates.sparkSession
    num_shards = parcels.choose_bucket_count(
        spark, num_pieces * splitter.piece.itemsize
    )
    hot_keys_broadcast = spark.sparkContext.broadcast(hot_anchors.keys)
    num_anchor_buckets = hot_anchors.buckets

    def pack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = arrays.iter_text_blocks(batches, 4 * arrays.BLOCK_BYTES)
        for pieces in parcels.rebatch_records(
            chain.from_iterable(map(splitter.pieces, blocks))
        ):
            is_hot = np.isin(
                parcels.to_bucket_prefixed_keys(pieces["key"], num_anchor_buckets),
                hot_keys_broadcast.value,
            )
            for batch in parcels.rebatch_records(
                chain(
                    [pieces[~is_hot]],
                    _pre_deduplicate_hot_pieces(pieces[is_hot], splitter),
                )
            ):
                batch["key"] = parcels.to_bucket_prefixed_keys(batch["key"], num_shards)
                yield parcels.pack(batch, batch["key"] >> 32)

    def match_shard(shard: np.ndarray) -> pa.RecordBatch:
        duplicate_locations = [_places(shard)[shard["repeated"]]]
        duplicate_locations += (
            duplicates
            for duplicates, _ in _match_windows(shard[~shard["repeated"]], splitter)
        )
        return _pack_by_document(np.concatenate(duplicate_locations), num_shards)

    return parcels.map_buckets(
        _pack_sorted_docs(candidates, pack_pieces),
        splitter.piece,
        match_shard,
        PARCEL_SCHEMA,
    )


def _pack_sorted_docs(docs: DataFrame, pack_fn: Callable) -> DataFrame:
    """Sort documents within partitions before packing, so that task retries are deterministic."""
    return docs.sortWithinPartitions("doc_id").mapInArrow(pack_fn, PARCEL_SCHEMA)


def _match_windows(
    pieces: np.ndarray, splitter: _MinimizerSplitter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the locations of windows seen in an earlier document, and the non-duplicate pieces."""
    order = np.argsort(np.ascontiguousarray(pieces["key"]))
    bounds = np.append(arrays.find_run_starts(pieces["key"][order]), len(order))
    for anchor_slice in arrays.slices(np.diff(bounds), _INDEX_BATCH_PIECES):
        pending = pieces.take(
            order[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        )
        strides = chain(splitter.strides[1:], repeat(1))
        while len(pending):
            duplicates, originals, unmatched = _match_against_earliest(
                pending, splitter
            )
            yield duplicates, originals
            pending = splitter.cut_again(*unmatched, next(strides))
            pending = pending.take(np.argsort(pending["key"]))


def _match_against_earliest(pieces: np.ndarray, splitter: _MinimizerSplitter) -> tuple:
    """Index the earliest document for each key and match later documents' pieces against it.

    ``pieces`` must be sorted by key. Returns the matched locations, the earliest pieces, and the
    later pieces with a mask of their unmatched windows. Each window has exactly one key, so any
    match comes from an earlier document.
    """
    group_starts = arrays.find_run_starts(pieces["key"])
    group_sizes = np.diff(group_starts, append=len(pieces))
    is_later = pieces["doc"] > np.repeat(
        np.minimum.reduceat(pieces["doc"], group_starts), group_sizes
    )
    has_multiple_docs = np.repeat(
        np.logical_or.reduceat(is_later, group_starts), group_sizes
    )
    indexed_pieces = pieces[has_multiple_docs & ~is_later]
    later_pieces = pieces[is_later]

    index = RunLengthIndex(indexed_pieces["text"], splitter.byte_sizes(indexed_pieces))
    is_match = (
        index.matching_statistics(
            later_pieces["text"], splitter.byte_sizes(later_pieces)
        )
        >= splitter.length
    )
    duplicates, _ = _select_locations_by_mask(later_pieces, is_match)
    return (
        duplicates,
        pieces[~is_later],
        (later_pieces, splitter.window_mask(later_pieces) & ~is_match),
    )


def _pre_deduplicate_hot_pieces(
    pieces: np.ndarray, splitter: _MinimizerSplitter
) -> Iterator[np.ndarray]:
    """Flag local duplicates before the shuffle and split other hot pieces into single windows."""
    for duplicates, originals in _match_windows(pieces, splitter):
        flagged = np.zeros(len(duplicates), splitter.piece)
        flagged[list(_LOCATION_DTYPE.names)] = duplicates
        flagged["repeated"], flagged["key"] = True, duplicates["doc"]
        yield flagged
        yield splitter.cut_again(originals, splitter.window_mask(originals), 1)


def _merge_spans_per_document(
    packed_locations: DataFrame, window_length: int
) -> DataFrame:
    """Merge overlapping or adjacent windows into maximal byte spans, returning ``doc_id, spans``."""

    def merge_spans(records: np.ndarray) -> pa.RecordBatch:
        doc_ids, doc_idx = np.unique(records["doc"], return_inverse=True)
        # Store the document index in the upper bits so spans from different documents never merge.
        starts = doc_idx << 32 | records["start"]
        starts, ends = np.sort(starts), np.sort(
            starts + records["windows"] + window_length - 1
        )
        is_span_start = np.append(True, starts[1:] > ends[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        spans = _build_span_lists(
            starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, starts >> 32, len(doc_ids)
        )
        return pa.record_batch({"doc_id": doc_ids, "spans": spans})

    return parcels.map_buckets(
        packed_locations,
        _LOCATION_DTYPE,
        merge_spans,
        f"doc_id bigint, spans {_SPANS_SCHEMA}",
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, 8 * arrays.BLOCK_BYTES):
        data, offsets = arrays.utf8_bytes(block["text"])
        row_idx, starts, ends = _clip_spans(block, offsets)
        keep_mask = np.ones(len(data), bool)
        keep_mask[arrays.concat_ranges(offsets[row_idx] + starts, ends - starts)] = (
            False
        )
        removed_counts = np.bincount(row_idx, ends - starts, len(block)).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].cast(pa.int64()),
                "n_bytes": np.diff(offsets),
                "spans": _build_span_lists(starts, ends, row_idx, len(block)),
                "kept": arrays.binary_array(
                    data[keep_mask], offsets - arrays.sizes_to_offsets(removed_counts)
                ),
            }
        )


class _HotAnchors(NamedTuple):
    """Hot anchor keys, as returned by ``parcels.to_bucket_prefixed_keys`` for ``buckets``."""

    keys: np.ndarray
    buckets: int


class _MinimizerSplitter:
    """Splits runs of windows into pieces.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): a window's anchor starts at the
    offset of its minimum-hash seed, modulo the *stride*. A piece has at most ``stride`` windows,
    and its anchor is ``stride - 1`` bytes shorter than a window.
    """

    def __init__(self, window_length: int):
        self.length = window_length
        self._seeds = window_length - _SEED_BYTES + 1
        self.strides = (self._seeds // 2, max(self._seeds // 4, 1))
        self._width = window_length + self.strides[0] - 1
        text_field = ("text", "u1", (self._width,))
        self.piece = np.dtype(
            [*_LOCATION_FIELDS, ("repeated", "?"), ("key", "<u8"), text_field]
        )

    def byte_sizes(self, locations: np.ndarray) -> np.ndarray:
        """Return the number of bytes covered by each location's windows."""
        return locations["windows"] + self.length - 1

    def window_mask(self, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions in each piece where one of its windows starts."""
        return np.arange(self._width) < pieces["windows"][:, None]

    def anchors(self, block: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Split whole documents into anchor records (pieces without their text bytes)."""
        data, offsets = arrays.utf8_bytes(block["text"])
        locations = _make_locations(
            block["doc_id"].to_numpy(), 0, np.diff(offsets) - self.length + 1
        )
        return self._cut(data, offsets[:-1], locations, self.strides[0], _ANCHOR_DTYPE)

    def pieces(self, block: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Split the text within each document's ``spans`` into pieces."""
        data, offsets = arrays.utf8_bytes(block["text"])
        row_idx, starts, ends = _clip_spans(block, offsets)
        window_counts = ends - starts - self.length + 1
        locations = _make_locations(
            block["doc_id"].to_numpy()[row_idx], starts, window_counts
        )
        return self._cut(
            data, offsets[row_idx] + starts, locations, self.strides[0], self.piece
        )

    def cut_again(
        self, pieces: np.ndarray, mask: np.ndarray, stride: int
    ) -> np.ndarray:
        """Re-split the windows selected by ``mask`` into pieces with the given stride."""
        locations, offsets = _select_locations_by_mask(pieces, mask)
        batches = self._cut(
            pieces["text"].ravel(), offsets, locations, stride, self.piece
        )
        return np.concatenate([pieces[:0], *batches])

    def _cut(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        locations: np.ndarray,
        stride: int,
        dtype: np.dtype,
    ) -> Iterator[np.ndarray]:
        """Split the locations starting at ``offsets`` in ``data`` into pieces, in bounded batches."""
        source_idx, chunk_offsets, window_counts = _split_runs(
            locations["windows"].clip(0), _SPLIT_BATCH_WINDOWS
        )
        doc_ids = locations["doc"][source_idx]
        starts = locations["start"][source_idx] + chunk_offsets
        offsets = offsets[source_idx] + chunk_offsets
        sizes = window_counts + self.length - 1
        for batch_slice in arrays.slices(sizes, _SPLIT_BATCH_WINDOWS):
            text = data[arrays.concat_ranges(offsets[batch_slice], sizes[batch_slice])]
            text_starts = arrays.sizes_to_offsets(sizes[batch_slice])[:-1]
            location_idx, run_starts, run_lengths, keys = self._runs(
                text, text_starts, window_counts[batch_slice], stride
            )
            run_idx, chunk_offsets, run_lengths = _split_runs(run_lengths, stride)
            location_idx = location_idx[run_idx]
            run_starts = run_starts[run_idx] + chunk_offsets
            pieces = np.zeros(len(run_idx), dtype)
            pieces["doc"], pieces["start"] = (
                doc_ids[batch_slice][location_idx],
                (starts[batch_slice] - text_starts)[location_idx] + run_starts,
            )
            pieces["windows"], pieces["key"] = run_lengths, keys[run_idx]
            if "text" in dtype.names:
                piece_bytes = sliding_window_view(
                    np.pad(text, (0, self._width)), self._width
                )[run_starts]
                pieces["text"] = piece_bytes * (
                    np.arange(self._width) < self.byte_sizes(pieces)[:, None]
                )
            yield pieces

    def _runs(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
        stride: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the location index, start, length and key of each run of same-anchor windows."""
        anchor_positions = self._anchor_positions(text, stride)
        ends = starts + window_counts
        is_boundary = np.concatenate(
            [[True], anchor_positions[1:] != anchor_positions[:-1], [True]]
        )
        is_boundary[starts] = is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        location_idx = np.searchsorted(starts, bounds[:-1], "right") - 1
        in_range = bounds[:-1] < ends[location_idx]
        location_idx = location_idx[in_range]
        run_starts = bounds[:-1][in_range]
        run_lengths = np.diff(bounds)[in_range]
        anchor_sizes = np.full(len(run_starts), self.length - stride + 1)
        keys = arrays.hash_spans(
            text, anchor_positions[run_starts].astype(np.int64), anchor_sizes
        )
        group_starts = arrays.find_run_starts(location_idx, keys)
        return (
            location_idx[group_starts],
            run_starts[group_starts],
            np.add.reduceat(run_lengths, group_starts),
            keys[group_starts],
        )

    def _anchor_positions(self, text: np.ndarray, stride: int) -> np.ndarray:
        """Return the anchor's start offset for the window at each position of ``text``."""
        positions = np.arange(len(text), dtype=np.uint32)
        min_hashes = arrays.sliding_uint64(text)[:-1] * (
            arrays.ODD << 8 * (8 - _SEED_BYTES)
        )
        min_hashes.view("<u4")[::2] = positions
        seeds_covered = 1
        while seeds_covered < self._seeds:
            step = min(seeds_covered, self._seeds - seeds_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            seeds_covered += step
        num_windows = len(text) - self.length + 1
        seed_positions = min_hashes[:num_windows].astype(np.uint32)
        return (
            seed_positions
            - (seed_positions - positions[:num_windows]) // stride * stride
        )


def _split_runs(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_size``; return run indices, in-run offsets and sizes."""
    chunk_counts = -(-sizes // max_size)
    run_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_offsets = arrays.concat_ranges(0, chunk_counts) * max_size
    return run_idx, chunk_offsets, np.minimum(sizes[run_idx] - chunk_offsets, max_size)


def _make_locations(
    doc_ids: np.ndarray, starts: np.ndarray | int, window_counts: np.ndarray
) -> np.ndarray:
    locations = np.empty(len(doc_ids), _LOCATION_DTYPE)
    locations["doc"], locations["start"], locations["windows"] = (
        doc_ids,
        starts,
        window_counts,
    )
    return locations


def _places(records: np.ndarray) -> np.ndarray:
    return _make_locations(records["doc"], records["start"], records["windows"])


def _select_locations_by_mask(
    pieces: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window runs selected by ``mask`` and their offsets in the flattened piece bytes."""
    offsets, window_counts = arrays.find_true_runs(mask.ravel())
    row_idx, piece_offsets = np.divmod(offsets, mask.shape[1])
    return (
        _make_locations(
            pieces["doc"][row_idx],
            pieces["start"][row_idx] + piece_offsets,
            window_counts,
        ),
        offsets,
    )


def _pack_by_document(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    locations = _places(records).take(np.lexsort((records["start"], records["doc"])))
    return parcels.pack(
        locations, parcels.assign_buckets(locations["doc"], num_buckets)
    )


def _clip_spans(block: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Clip a block's ``spans`` to the text bounds and return their row indices, starts and ends."""
    row_idx = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["spans"]).fill_null(0)
    )
    starts, ends = (field.to_numpy() for field in block["spans"].flatten().flatten())
    ends = np.minimum(ends, np.diff(offsets)[row_idx])
    is_nonempty = starts < ends
    return row_idx[is_nonempty], starts[is_nonempty], ends[is_nonempty]


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, row_idx: np.ndarray, num_rows: int
) -> pa.Array:
    fields = [starts.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(fields, ["start", "end"])
    return arrays.list_array(spans, np.bincount(row_idx, minlength=num_rows))
