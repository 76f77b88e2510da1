"""A multi-index Hamming join on signatures (Norouzi, Punjani and Fleet, 2012).

Signatures are split into chunks. If two differ in fewer than ``chunks * (chunk_errors + 1)``
symbols, then by the pigeonhole principle one of their chunks differs in at most ``chunk_errors``.
Each chunk gets a join key for every way of masking that many symbols, so the two share a key.

Pairs are never enumerated, since their number is quadratic in the size of a near-duplicate group.
The join instead yields size-bounded *tiles*, with every close pair on opposite sides of some tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    concat,
    desc,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from textsignal.core.joins import lookup_join, salted_join
from textsignal.core.storage import materialize
from textsignal.functions.values import sum_if
from textsignal.llm import arrays, parcels

# Approximate maximum total weight of one side of a tile. Bounds the memory used per comparison.
MAX_TILE_SIDE_WEIGHT = 1 << 18

_KEY_RECORD_DTYPE = np.dtype([("id", "<i8"), ("key", "<u8"), ("count", "<i4")])
_SIGNATURE_BATCH_SIZE = 512
_MAX_CHUNK_SYMBOLS = 8
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class MultiIndex:
    """The chunk layout of a signature. Each symbol has ``bits`` bits and is stored in one byte."""

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1
    bits: int = 8

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        size: int = 240,
        chunk_errors: int = 1,
        max_miss_rate: float = 1e-5,
    ) -> MultiIndex:
        """Return the index with the longest chunks meeting ``max_miss_rate`` at ``similarity``."""
        for chunk_symbols in range(_MAX_CHUNK_SYMBOLS, chunk_errors, -1):
            index = cls(size // chunk_symbols, chunk_symbols, chunk_errors)
            if index.miss_rate(similarity) <= max_miss_rate:
                return index
        raise ValueError(f"{size} symbols are too few for a similarity of {similarity}")

    @property
    def size(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which a shared key is guaranteed."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return an upper bound on P(MinHash distance > ``max_distance``) at ``similarity``."""
        return sum(
            math.comb(self.size, n)
            * (1 - similarity) ** n
            * similarity ** (self.size - n)
            for n in range(self.max_distance + 1, self.size + 1)
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert binary signatures to a matrix with one row of symbols per signature."""
        return arrays.utf8_bytes(signatures)[0].reshape(-1, self.size)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of join keys per signature, with one key for each chunk and error mask."""
        padded = np.zeros((len(signatures), self.chunks, _MAX_CHUNK_SYMBOLS), np.uint8)
        padded[:, :, : self.chunk_symbols] = signatures.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        error_patterns = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = ~np.array(
            [sum(0xFF << 8 * pos for pos in pattern) for pattern in error_patterns],
            np.uint64,
        )
        masked = (padded.view("<u8") & masks).reshape(len(signatures), -1)
        return arrays.mix64(
            masked + arrays.mix64(np.arange(masked.shape[1], dtype=np.uint64))
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the ``left`` and ``right`` row pairs within ``max_distance``."""
        distances = [(row != right).sum(axis=1, dtype=np.uint16) for row in left]
        return np.reshape(distances, (len(left), len(right))) <= self.max_distance


def find_neighbourhoods(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Group ``id, signature`` rows by shared join key and return ``pivot, id, keys``.

    A key's pivot is the smallest id with that key. For every other id, ``keys`` counts its keys
    with that pivot. For any two ids within ``index.max_distance``, either one is a pivot of the
    other or they share a pivot.
    """
    keys_per_signature = index.chunks * math.comb(
        index.chunk_symbols, index.chunk_errors
    )
    total_bytes = signatures.count() * keys_per_signature * _KEY_RECORD_DTYPE.itemsize
    num_buckets = parcels.choose_bucket_count(signatures.sparkSession, total_bytes)

    def build_key_records(block: pa.RecordBatch) -> np.ndarray:
        records = np.zeros(len(block) * keys_per_signature, _KEY_RECORD_DTYPE)
        records["id"] = np.repeat(block["id"].to_numpy(), keys_per_signature)
        records["key"] = index.keys(index.matrix(block["signature"])).ravel()
        return records

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = _SIGNATURE_BATCH_SIZE
        blocks = (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        )
        return (
            parcels.pack_by_key(records, num_buckets)
            for records in parcels.rebatch_records(map(build_key_records, blocks))
        )

    def select_shared_keys(records: np.ndarray) -> pa.RecordBatch:
        duplicates, _, _ = parcels.find_duplicate_keys(records)
        return pa.record_batch(
            {"id": duplicates["id"], "key": duplicates["key"].astype(np.int64)}
        )

    packed = signatures.select("id", "signature").mapInArrow(
        pack_partition, parcels.PARCEL_SCHEMA
    )
    shared_keys = materialize(
        parcels.map_buckets(
            packed, _KEY_RECORD_DTYPE, select_shared_keys, "id bigint, key bigint"
        )
    )
    # Each document has hundreds of keys, so the key-to-pivot table is too large to broadcast.
    pivots = materialize(shared_keys.groupBy("key").agg(F.min("id").alias("pivot")))
    members = salted_join(shared_keys, pivots, ["key"]).filter(
        F.col("id") != F.col("pivot")
    )
    return materialize(members.groupBy("pivot", "id").agg(F.count("*").alias("keys")))


def merge_neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge ``find_neighbourhoods`` output into ``pivot, id`` so any two close ids share a pivot.

    Each document in a near-duplicate group has dozens of pivots. A pivot and its members are
    therefore reassigned to its own smallest pivot, ignoring single-key matches, which may be
    coincidental.
    """
    min_pivots = members.filter(F.col("keys") > 1).groupBy("id").agg(F.min("pivot"))
    pivot_mapping = min_pivots.toDF("pivot", "heir")
    self_pairs = members.select("pivot").distinct().withColumn("id", F.col("pivot"))
    joined = lookup_join(
        members.drop("keys").union(self_pairs), pivot_mapping, ["pivot"], "left"
    )
    return joined.select(coalesce("heir", "pivot").alias("pivot"), "id").distinct()


def build_candidate_tiles(
    members: DataFrame, index: MultiIndex, side_weight: int = MAX_TILE_SIDE_WEIGHT
) -> DataFrame:
    """Build tiles that pair each pivot's ``on_left`` members with close ``on_right`` members.

    ``members`` also has ``id, component, weight, signature``. Rows in the same component need no
    comparison. Returns only the rows with a candidate match in their tile, tagged with ``tile``
    and ``is_left``.
    """
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    weights = [sum_if(F.col(side), "weight") for side in ("on_left", "on_right")]
    grid_shape = [ceil(weight / side_weight) for weight in weights]
    grids = members.groupBy("pivot").agg(*grid_shape).toDF("pivot", "rows", "columns")

    def assign_tiles(side: str, tile_ids: Column) -> Column:
        is_left = lit(side == "on_left").alias("is_left")
        assignments = transform(
            tile_ids, lambda tile: struct(tile.alias("tile"), is_left)
        )
        return when(F.col(side), assignments).otherwise(array())

    row, col = (pmod(xxhash64("id"), count) for count in (num_rows, num_cols))
    left_tiles = assign_tiles(
        "on_left", sequence(row * num_cols, (row + 1) * num_cols - 1)
    )
    right_tiles = assign_tiles(
        "on_right", sequence(col, num_rows * num_cols - 1, num_cols)
    )
    tiles = lookup_join(
        members, grids.filter(num_rows * num_cols > 0), ["pivot"]
    ).select(
        "pivot", inline(concat(left_tiles, right_tiles)), "id", "component", "signature"
    )

    def drop_unmatched_rows(
        left: pa.RecordBatch, right: pa.RecordBatch
    ) -> pa.RecordBatch:
        mask = candidate_pair_mask(left, right, index)
        return pa.concat_batches(
            [left.filter(mask.any(axis=1)), right.filter(mask.any(axis=0))]
        )

    return map_tiles(tiles, drop_unmatched_rows, tiles.schema.toNullable().toDDL())


def candidate_pair_mask(
    left: pa.RecordBatch, right: pa.RecordBatch, index: MultiIndex
) -> np.ndarray:
    """Return a mask of a tile's row pairs with close signatures and different components."""
    components_differ = (
        left["component"].to_numpy()[:, None] != right["component"].to_numpy()
    )
    return components_differ & index.are_close(
        *(index.matrix(side["signature"]) for side in (left, right))
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the left and right rows of each tile.

    Most tiles are tiny, so they are read from sorted partitions, not sent to Python one by one.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for _, slices in groupby(_iter_tile_slices(batches), lambda item: item[0]):
            rows = pa.concat_batches([tile_slice for _, tile_slice in slices])
            num_left = rows["is_left"].true_count
            results.append(func(rows[:num_left], rows[num_left:]))
            if len(results) == _TILES_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    partitioned = tiles.repartition("pivot", "tile")
    sorted_tiles = partitioned.sortWithinPartitions("pivot", "tile", desc("is_left"))
    return sorted_tiles.mapInArrow(process_partition, schema)


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        pivots = batch["pivot"].to_numpy()
        tile_ids = batch["tile"].to_numpy()
        for start, end in pairwise(
            [*arrays.find_run_starts(pivots, tile_ids).tolist(), len(batch)]
        ):
            yield (pivots[start], tile_ids[start]), batch[start:end]
