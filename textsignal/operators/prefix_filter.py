"""Prefix filtering for set similarity joins: bucket sets by their rare words.

When all sets are sorted from rare to common words, the first words shared by two similar sets must
be followed by enough words in both to reach the threshold. Only each set's prefix of rarest words
is therefore needed (Xiao et al., 2008). Single words still produce many false positives. If words
are partitioned into classes, then k of the first ``classes * (k - 1) + 1`` shared words belong to
the same class, so buckets can be keyed by k-word combinations within a class (Wang et al., 2016).

Only rare words generate buckets, which keeps both buckets and candidate pairs linear in the input
size. If a similar pair shares too few rare words to land in the same bucket, both sets consist
mostly of common words. Every such set gets a sketch, which ``sketch_tiles`` uses to find those pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, explode, pmod

from textsignal.functions.splits import is_test, is_train
from textsignal.operators import word_sets
from textsignal.operators.sketch_tiles import build_sketches

WORD_CLASSES = 12
# Larger sets would generate too many combinations, so they fall back to single words.
MAX_COMBINED_SIZE = 400
# A word is rare if its bucket would generate at most this many candidate pairs per set in it.
PAIRS_PER_SET = 32

# Approximate factor by which each additional word in a bucket key reduces false positives.
_GAIN_PER_WORD = 30
# Fixed size of the word-frequency hash table, which is broadcast to every task.
_FREQUENCY_SLOTS = 1 << 18
_SET_BATCH_SIZE = 256


def build_prefix_buckets(
    pieces: DataFrame, min_similarity: float, words: int = 1
) -> DataFrame:
    """Replace each piece's ``hashes`` with prefix ``buckets`` for the given ``min_similarity``.

    Each bucket has a ``key`` and ``remaining``, an upper bound on the set's overlap with another set
    if this is their first shared bucket. If two similar sets share no bucket, both have an
    ``allowance`` and a ``sketch`` of their common words, and the Hamming distance between the
    sketches is at most the sum of the allowances.
    """
    broadcast_costs = pieces.sparkSession.sparkContext.broadcast(
        _estimate_word_costs(pieces)
    )
    max_cost = PAIRS_PER_SET * _GAIN_PER_WORD ** (words - 1)
    piece_size = word_sets.PIECE_WORDS

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SET_BATCH_SIZE):
                rows = batch.slice(start, _SET_BATCH_SIZE)
                signatures = _compute_signatures(
                    rows,
                    broadcast_costs.value,
                    min_similarity,
                    words,
                    max_cost,
                    piece_size,
                )
                metadata = rows.drop_columns("hashes")
                yield pa.record_batch(
                    dict(zip(metadata.column_names, metadata.columns)) | signatures
                )

    metadata_ddl = pieces.drop("hashes").schema.toDDL()
    buckets_ddl = "buckets array<struct<key: bigint, remaining: bigint>>"
    return pieces.mapInArrow(
        add_signatures,
        f"{metadata_ddl}, {buckets_ddl}, sketch array<bigint>, allowance bigint",
    )


def _estimate_word_costs(pieces: DataFrame) -> np.ndarray:
    """Estimate the number of candidate pairs each word generates per set containing it."""
    slot_counts = (
        pieces.select("split", explode("hashes").alias("hash"))
        .groupBy(pmod("hash", _FREQUENCY_SLOTS))
        .agg(count_if(is_test()), count_if(is_train()))
        .toArrow()
    )
    slots, test_counts, train_counts = (
        column.to_numpy() for column in slot_counts.columns
    )
    costs = np.zeros(_FREQUENCY_SLOTS, np.float32)
    costs[slots] = (
        1.0 * test_counts * train_counts / np.maximum(test_counts + train_counts, 1)
    )
    return costs


def _compute_signatures(
    rows: pa.RecordBatch,
    costs: np.ndarray,
    min_similarity: float,
    words: int,
    max_cost: float,
    piece_size: int,
) -> dict[str, pa.Array]:
    hashes = rows["hashes"].flatten().to_numpy()
    counts = rows["hashes"].value_lengths().to_numpy()
    row_ids = np.repeat(np.arange(len(rows)), counts)
    word_costs = costs[hashes % _FREQUENCY_SLOTS]
    order = np.lexsort((hashes, word_costs, row_ids))
    hashes = hashes[order]
    in_both_splits = word_costs[order] > 0
    is_rare = word_costs[order] <= max_cost
    sizes = rows["size"].to_numpy()
    slack = WORD_CLASSES * (words - 1)

    # A multi-piece set has no sketch, so it and any set that could match it also use common words.
    is_eligible = in_both_splits & (
        is_rare | (sizes[row_ids] > min_similarity * piece_size)
    )
    buckets = _build_buckets(
        hashes, counts, sizes, is_eligible, min_similarity, words, piece_size
    )

    # A similar pair with no shared bucket has at most ``slack`` rare words in common.
    min_unshared = np.maximum(
        np.bincount(row_ids[is_rare], minlength=len(rows)) - slack, 0
    )
    is_tiled = (sizes - min_unshared >= min_similarity * sizes) & (sizes <= piece_size)
    allowance = (
        np.ceil(sizes * (1 - min_similarity) / (1 + min_similarity)).astype(np.int64)
        - min_unshared
    )
    sketch = build_sketches(
        hashes[~is_rare], row_ids[~is_rare], sizes * is_tiled, min_similarity
    )
    return {
        "buckets": buckets,
        "sketch": sketch,
        "allowance": pa.array(allowance, mask=~is_tiled),
    }


def _build_buckets(
    hashes: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    is_eligible: np.ndarray,
    min_similarity: float,
    words: int,
    piece_size: int,
) -> pa.Array:
    row_ids = np.repeat(np.arange(len(sizes)), counts)
    set_size = np.repeat(sizes, counts)
    remaining = set_size - _concat_ranges(counts)
    size_limit = min(MAX_COMBINED_SIZE, piece_size)

    # Use single words if a pair's overlap may be too small for the pigeonhole principle to apply,
    # or if either set is large.
    slack = WORD_CLASSES * (words - 1)
    uses_singles = (
        (min_similarity * set_size <= slack)
        | (set_size > min_similarity * size_limit)
        | (words == 1)
    )
    single_idx = np.flatnonzero(
        is_eligible & uses_singles & (remaining >= min_similarity * set_size)
    )
    uses_combinations = (set_size > slack) & (set_size <= size_limit) & (words > 1)
    prefix_idx = np.flatnonzero(
        is_eligible
        & uses_combinations
        & (remaining + slack >= min_similarity * set_size)
    )
    keys, last_idx = _hash_combinations(hashes[prefix_idx], row_ids[prefix_idx], words)

    bucket_row_ids = np.append(row_ids[single_idx], row_ids[prefix_idx[last_idx]])
    max_overlap = np.append(
        remaining[single_idx], remaining[prefix_idx[last_idx]] + slack
    )
    fields = [np.append(hashes[single_idx], keys), max_overlap]
    buckets = pa.StructArray.from_arrays(fields, ["key", "remaining"]).take(
        np.argsort(bucket_row_ids)
    )
    offsets = np.append(0, np.cumsum(np.bincount(bucket_row_ids, minlength=len(sizes))))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), buckets)


def _hash_combinations(
    hashes: np.ndarray, row_ids: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and last-word index of each word combination within a row and class."""
    group_ids = row_ids * WORD_CLASSES + (hashes >> 32) % WORD_CLASSES
    order = np.argsort(group_ids, kind="stable")
    hashes = hashes[order]
    group_ends = np.searchsorted(group_ids[order], group_ids[order], "right")
    keys, last_idx = hashes, np.arange(len(order))
    for _ in range(words - 1):
        extension_counts = group_ends[last_idx] - last_idx - 1
        last_idx = np.repeat(last_idx + 1, extension_counts) + _concat_ranges(
            extension_counts
        )
        keys = np.repeat(keys, extension_counts) + hashes[last_idx]
    return keys, order[last_idx]


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., count - 1`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
