"""Tiled sketch join for sets that can only match on common words, without a row per pair or word.

A common word's bucket holds a fixed fraction of all sets, so it prunes almost nothing. These sets
are compared in tiles (blocks of the test-by-train matrix) instead. Each set is shuffled as one bit
sketch of its common words, and the Hamming distance between two sketches is at most the number of
those words in which the sets differ. Each task computes the distances for its whole tile and emits
only the pairs within their ``allowance`` of differing words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, pmod, sequence, when

from textsignal.functions.splits import TEST, TRAIN, is_test, is_train

# Approximate maximum and minimum sets per tile side. The minimum applies only if there are enough.
TILE_SETS = 1 << 18
MIN_TILE_SETS = 1 << 10

# Sketch bits per word in which a similar pair may differ. These three affect only performance.
_BITS_PER_DIFFERENCE = 3.2
_MIN_STORED_BITS = 512
_MIN_PREFILTER_BITS = 128
# A task holds the pairs of one batch per split at a time and filters them in CPU-cache-sized chunks.
_SETS_PER_BATCH = {TEST: 512, TRAIN: 4096}
_PAIR_BATCH_SIZE = 1 << 16


def build_sketches(
    hashes: np.ndarray, row_ids: np.ndarray, sizes: np.ndarray, min_similarity: float
) -> pa.Array:
    """Build one sketch per set by flipping a bit for each hash. Larger sets get wider sketches."""
    max_differences = sizes * min((1 - min_similarity) / min_similarity, 3)
    widths = _next_power_of_two(
        np.maximum(_BITS_PER_DIFFERENCE * max_differences, _MIN_STORED_BITS)
    )
    bit_offsets = np.append(0, np.cumsum(widths))
    bit_positions = bit_offsets[row_ids] + (hashes >> 32) % widths[row_ids]
    packed = np.zeros(bit_offsets[-1] // 64, np.int64)
    np.bitwise_xor.at(packed, bit_positions // 64, 1 << bit_positions % 64)
    return pa.ListArray.from_arrays((bit_offsets // 64).astype(np.int32), packed)


def join_by_sketch_distance(
    sets: DataFrame, metadata_columns: Sequence[str], min_similarity: float
) -> DataFrame:
    """Join test and training rows whose ``sketch`` distance is within their combined ``allowance``.

    The ``metadata_columns``, which must include ``set_id`` and ``size``, are prefixed with their
    split. Pairs whose sizes rule out reaching ``min_similarity`` may be omitted.
    """
    counts = sets.agg(count_if(is_test()), count_if(is_train())).first()
    target_tasks = 2 * sets.sparkSession.sparkContext.defaultParallelism
    tile_size = min(
        max(math.sqrt(math.prod(counts) / target_tasks), MIN_TILE_SETS), TILE_SETS
    )
    grid_rows, grid_cols = (max(math.ceil(count / tile_size), 1) for count in counts)
    tile_row, tile_col = (
        pmod("set_id.low", num_slices).cast("int")
        for num_slices in (grid_rows, grid_cols)
    )
    test_tiles = sequence(tile_row * grid_cols, tile_row * grid_cols + grid_cols - 1)
    train_tiles = sequence(tile_col, lit(grid_rows * grid_cols - 1), lit(grid_cols))
    tile = explode(when(is_test(), test_tiles).otherwise(train_tiles)).alias("tile")
    tiled_sets = sets.select("split", *metadata_columns, "sketch", "allowance", tile)
    output_columns = [
        col(name).alias(f"{split}_{name}")
        for split in (TEST, TRAIN)
        for name in metadata_columns
    ]
    schema = sets.select(output_columns).schema

    def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        tile_table = pa.Table.from_batches(buffered_batches)
        for test_batch, train_batch in product(
            _runs(tile_table, TEST), _runs(tile_table, TRAIN)
        ):
            if min_similarity * test_batch.sizes[0] > train_batch.sizes[-1]:
                continue
            if min_similarity * train_batch.sizes[0] > test_batch.sizes[-1]:
                continue
            test_idx, train_idx = _find_close_pairs(test_batch, train_batch)
            if len(test_idx):
                pair_columns = test_batch.take(
                    metadata_columns, test_idx
                ) + train_batch.take(metadata_columns, train_idx)
                yield from pa.table(pair_columns, schema.names).to_batches(
                    _PAIR_BATCH_SIZE
                )

    return tiled_sets.repartitionById(grid_rows * grid_cols, "tile").mapInArrow(
        join_tile, schema
    )


class _SketchBatch:
    """A batch of sets from one split, sorted by size, with equal-width sketches."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        self._words = pc.list_flatten(rows["sketch"]).to_numpy().view(np.uint64)
        self.sizes = rows["size"].to_numpy()
        self.allowances = rows["allowance"].to_numpy().astype(np.int32)
        self.width = 64 * len(self._words) // len(rows)

    def take(self, names: Sequence[str], indices: np.ndarray) -> list[pa.ChunkedArray]:
        return self._rows.select(names).take(indices).columns

    def folded(self, width: int) -> np.ndarray:
        """Return the sketches XOR-folded to ``width`` bits, one sketch per column."""
        segments = self._words.reshape(len(self.sizes), -1, width // 64)
        return np.ascontiguousarray(np.bitwise_xor.reduce(segments, axis=1).T)


def _runs(tile_table: pa.Table, split: str) -> Iterator[_SketchBatch]:
    rows = tile_table.filter(pc.equal(tile_table["split"], split)).sort_by("size")
    batch_size = _SETS_PER_BATCH[split]
    widths = pc.list_value_length(rows["sketch"]).to_numpy()
    for _, offset, count in zip(
        *np.unique(widths, return_index=True, return_counts=True)
    ):
        width_group = rows.slice(offset, count)
        yield from (
            _SketchBatch(width_group.slice(start, batch_size))
            for start in range(0, count, batch_size)
        )


def _find_close_pairs(
    test_batch: _SketchBatch, train_batch: _SketchBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Prefilter all pairs with narrow sketches, then recheck matches at the largest common width."""
    max_width = min(test_batch.width, train_batch.width)
    target_width = _BITS_PER_DIFFERENCE * (
        test_batch.allowances.mean() + train_batch.allowances.mean()
    )
    prefilter_width = min(
        _next_power_of_two(max(target_width, _MIN_PREFILTER_BITS)), max_width
    )
    test_sketches = test_batch.folded(prefilter_width)
    train_sketches = train_batch.folded(prefilter_width)
    is_close = np.empty((len(test_batch.sizes), len(train_batch.sizes)), bool)
    chunk_size = _PAIR_BATCH_SIZE // len(train_batch.sizes)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(is_close), chunk_size)
    ):
        distance_budget = test_batch.allowances[chunk, None] + train_batch.allowances
        for test_bits, train_bits in zip(test_sketches[:, chunk, None], train_sketches):
            distance_budget -= np.bitwise_count(test_bits ^ train_bits)
        is_close[chunk] = distance_budget >= 0

    test_idx, train_idx = np.divmod(np.flatnonzero(is_close), len(train_batch.sizes))
    distance_budget = (
        test_batch.allowances[test_idx] + train_batch.allowances[train_idx]
    )
    for test_bits, train_bits in zip(
        test_batch.folded(max_width), train_batch.folded(max_width)
    ):
        distance_budget -= np.bitwise_count(test_bits[test_idx] ^ train_bits[train_idx])
    return test_idx[distance_budget >= 0], train_idx[distance_budget >= 0]


def _next_power_of_two(value: np.ndarray | float) -> np.ndarray:
    return 1 << np.ceil(np.log2(value)).astype(np.int64)
