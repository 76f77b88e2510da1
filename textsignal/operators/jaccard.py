"""Exact Jaccard similarity between each group's test days and training days.

Nearly all sets of frequent words overlap, so an index cannot prune comparisons. To avoid producing
a row per pair, intersection sizes are computed as the product of two day-by-word matrices. The
product is partitioned into tiles by date block on both sides, and large tiles are further sharded
by word. Each task multiplies one shard of one tile, and each tile emits only the best matches for
each test day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    pmod,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from textsignal.core.joins import join_group_summary
from textsignal.core.ordering import top_k_per_group
from textsignal.functions.splits import is_test

# Maximum days on each side of a tile, and the target number of set elements per task.
BLOCK_DAYS = 1024
SHARD_MEMBERS = 1_000_000
# Without grouping keys, parallelism comes only from tiling, so use smaller tiles.
UNGROUPED_BLOCK_DAYS = 128

_MATRIX_WORDS = 4096
_TILE_KEYS = ("test_block", "train_block")
_OVERLAP_SCHEMA = (
    "test_days array<int>, test_sizes array<bigint>, "
    "train_days array<int>, train_sizes array<bigint>, shared binary"
)
_MATCH_SCHEMA = "test_day date, train_day date, shared_words bigint, union_words bigint, jaccard double"

# Selects cells from a tile's similarity matrix, returning their row and column indices.
_MatchSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def find_most_similar(
    sets: DataFrame, by: Sequence[str] = (), min_counts: Sequence[int] = ()
) -> DataFrame:
    """Return each test day's most similar training days within its group, including ties.

    ``sets`` is scanned twice. Its ``by..., day, split, piece, words`` rows are disjoint subsets of
    each day's word set, and a given word must map to the same ``piece`` on every day. The output
    columns are ``by..., test_day, train_day, shared_words, union_words, jaccard``.

    If ``min_counts`` lists vocabulary thresholds, each input row also needs a ``reached`` column
    with the highest threshold its words meet. Matches are then computed for each ``min_count``,
    using only the words that meet it.
    """

    def select_row_maxima(jaccard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(jaccard == jaccard.max(axis=1, keepdims=True, initial=0))

    candidates = _compare_sets(sets, by, select_row_maxima, min_counts)
    group_cols = _get_group_columns(by, min_counts)
    rank = F.rank().over(
        Window.partitionBy(*group_cols, "test_day").orderBy(desc("jaccard"))
    )
    return candidates.withColumn("rank", rank).filter("rank = 1").drop("rank")


def find_top_k_similar(sets: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Like ``find_most_similar``, but return the top ``k`` matches, breaking ties by earliest day."""

    def select_top_k(jaccard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = np.argsort(-jaccard, axis=1, kind="stable")[:, :k]
        return np.indices(columns.shape)[0].ravel(), columns.ravel()

    candidates = _compare_sets(sets, by, select_top_k)
    order_by = [desc("jaccard"), "train_day"]
    return top_k_per_group(candidates, [*by, "test_day"], order_by, k).drop("place")


def compute_similarity_matrix(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like ``find_most_similar``, but return a row for every (test day, training day) pair."""

    def select_all_cells(jaccard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.indices(jaccard.shape)
        return rows.ravel(), columns.ravel()

    return _compare_sets(sets, by, select_all_cells)


def _compare_sets(
    sets: DataFrame,
    by: Sequence[str],
    select_matches: _MatchSelector,
    min_counts: Sequence[int] = (),
) -> DataFrame:
    span = BLOCK_DAYS if by else min(BLOCK_DAYS, UNGROUPED_BLOCK_DAYS)
    tiled = _assign_tiles(sets, by, span, ["reached"] if min_counts else [])
    tile_cols = [*by, *_TILE_KEYS]
    group_cols = _get_group_columns(by, min_counts)

    def compute_shard_overlaps(shard: pa.Table) -> pa.Table:
        key = {name: shard[name].slice(0, 1) for name in tile_cols}
        rows = (
            _compute_overlaps_by_threshold(shard, min_counts)
            if min_counts
            else [_compute_overlaps(shard)]
        )
        return pa.concat_tables(pa.table(key | row) for row in rows)

    def compute_tile_matches(
        key: tuple[pa.Scalar, ...], shards: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *group_values, test_block, train_block = key
        matches = _matches(
            shards,
            span * test_block.as_py(),
            span * train_block.as_py(),
            select_matches,
        )
        num_matches = len(matches["jaccard"])
        yield pa.record_batch(
            {
                name: pa.repeat(value, num_matches)
                for name, value in zip(group_cols, group_values)
            }
            | matches
        )

    def build_schema(
        df: DataFrame, key_cols: Sequence[str], value_ddl: str
    ) -> StructType:
        return StructType(
            [*(df.schema[name] for name in key_cols), *StructType.fromDDL(value_ddl)]
        )

    overlap_ddl = f"min_count int, {_OVERLAP_SCHEMA}" if min_counts else _OVERLAP_SCHEMA
    overlaps = tiled.groupBy(*tile_cols, "shard").applyInArrow(
        compute_shard_overlaps, build_schema(tiled, tile_cols, overlap_ddl)
    )
    return overlaps.groupBy(*group_cols, *_TILE_KEYS).applyInArrow(
        compute_tile_matches, build_schema(overlaps, group_cols, _MATCH_SCHEMA)
    )


def _get_group_columns(by: Sequence[str], min_counts: Sequence[int]) -> list[str]:
    return ["min_count", *by] if min_counts else list(by)


def _assign_tiles(
    sets: DataFrame, by: Sequence[str], span: int, carried: Sequence[str]
) -> DataFrame:
    """Assign rows to tiles, replicating each row once per date block of the opposite split."""
    epoch_day = unix_date("day")
    blocked_sets = sets.select(
        *by,
        is_test().alias("is_test"),
        floor(epoch_day / span).cast("int").alias("block"),
        pmod(epoch_day, span).alias("offset"),
        "piece",
        "words",
        *carried,
    )
    is_test_row = col("is_test")
    block = col("block")
    block_sizes = blocked_sets.groupBy(*by, "is_test", "block").agg(
        F.sum(array_size("words")).alias("n")
    )
    layout = block_sizes.groupBy(*by).agg(
        collect_list(when(is_test_row, block)).alias("test_blocks"),
        collect_list(when(~is_test_row, block)).alias("train_blocks"),
        ceil(2 * F.max("n") / SHARD_MEMBERS).alias("shards"),
    )
    opposite_blocks = when(is_test_row, col("train_blocks")).otherwise(
        col("test_blocks")
    )
    replicated = join_group_summary(blocked_sets, layout, by).withColumn(
        "other", explode(opposite_blocks)
    )
    return replicated.select(
        *by,
        when(is_test_row, block).otherwise(col("other")).alias("test_block"),
        when(is_test_row, col("other")).otherwise(block).alias("train_block"),
        pmod("piece", "shards").alias("shard"),
        "is_test",
        "offset",
        "words",
        *carried,
    )


def _compute_overlaps_by_threshold(
    shard: pa.Table, min_counts: Sequence[int]
) -> Iterator[dict[str, pa.Array]]:
    """Yield ``_compute_overlaps`` for each ``min_count`` that leaves words in at least one split.

    Raising the threshold only removes words, so one shuffle of the sets covers all thresholds.
    """
    for min_count in sorted(min_counts):
        shard = shard.filter(pc.greater_equal(shard["reached"], min_count))
        if len(shard):
            yield {"min_count": pa.array([min_count], pa.int32())} | _compute_overlaps(
                shard
            )


def _compute_overlaps(shard: pa.Table) -> dict[str, pa.Array]:
    """Return one row with a shard's day offsets, set sizes and test/train intersection sizes."""
    # Order the matrix rows so that training days come before test days.
    day_keys = shard["offset"].to_numpy() + BLOCK_DAYS * shard["is_test"].to_numpy()
    days, day_indices = np.unique(day_keys, return_inverse=True)
    num_train = np.searchsorted(days, BLOCK_DAYS)
    word_lists = shard["words"].combine_chunks()
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    sort_order = np.argsort(word_ids)
    word_ids = word_ids[sort_order]
    row_indices = day_indices[word_lists.value_parent_indices().to_numpy()[sort_order]]
    set_sizes = np.bincount(row_indices, minlength=len(days))

    intersection_sizes = np.zeros((len(days) - num_train, num_train), np.int32)
    for first_word_id in range(0, word_ids[-1] + 1, _MATRIX_WORDS):
        start, stop = np.searchsorted(
            word_ids, [first_word_id, first_word_id + _MATRIX_WORDS]
        )
        matrix = np.zeros(
            (len(days), word_ids[stop - 1] - first_word_id + 1), np.float32
        )
        matrix[row_indices[start:stop], word_ids[start:stop] - first_word_id] = 1
        intersection_sizes += (matrix[num_train:] @ matrix[:num_train].T).astype(
            np.int32
        )
    return {
        "test_days": pa.array([(days[num_train:] - BLOCK_DAYS).astype(np.int32)]),
        "test_sizes": pa.array([set_sizes[num_train:]]),
        "train_days": pa.array([days[:num_train].astype(np.int32)]),
        "train_sizes": pa.array([set_sizes[:num_train]]),
        "shared": pa.array([intersection_sizes.tobytes()]),
    }


def _matches(
    shards: Iterator[pa.RecordBatch],
    test_start: int,
    train_start: int,
    select_matches: _MatchSelector,
) -> dict[str, pa.Array]:
    """Sum the counts across a tile's shards and return the selected similarity matrix cells."""
    test_sizes, train_sizes = np.zeros((2, BLOCK_DAYS), np.int64)
    intersection_sizes = np.zeros((BLOCK_DAYS, BLOCK_DAYS), np.int64)
    for shard in (row for batch in shards for row in batch.to_pylist()):
        test_offsets = shard["test_days"]
        train_offsets = shard["train_days"]
        test_sizes[test_offsets] += np.array(shard["test_sizes"], np.int64)
        train_sizes[train_offsets] += np.array(shard["train_sizes"], np.int64)
        counts = np.frombuffer(shard["shared"], np.int32)
        intersection_sizes[np.ix_(test_offsets, train_offsets)] += counts.reshape(
            len(test_offsets), len(train_offsets)
        )

    test_offsets = np.flatnonzero(test_sizes)
    train_offsets = np.flatnonzero(train_sizes)
    intersection_sizes = intersection_sizes[np.ix_(test_offsets, train_offsets)]
    union_sizes = (
        test_sizes[test_offsets, None]
        + train_sizes[None, train_offsets]
        - intersection_sizes
    )
    jaccard = intersection_sizes / union_sizes
    rows, columns = cells = select_matches(jaccard)
    return {
        "test_day": _offsets_to_dates(test_start, test_offsets[rows]),
        "train_day": _offsets_to_dates(train_start, train_offsets[columns]),
        "shared_words": pa.array(intersection_sizes[cells]),
        "union_words": pa.array(union_sizes[cells]),
        "jaccard": pa.array(jaccard[cells]),
    }


def _offsets_to_dates(start: int, offsets: np.ndarray) -> pa.Array:
    return pa.array((start + offsets).astype(np.int32), pa.date32())
