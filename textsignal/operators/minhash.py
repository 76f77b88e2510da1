"""MinHash signatures for Jaccard similarity estimation and locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from textsignal.core.joins import lookup_join
from textsignal.core.ordering import top_k_per_group
from textsignal.core.storage import checkpoint
from textsignal.functions.splits import TEST, TRAIN, is_test, is_train
from textsignal.operators.similarity_join import (
    SET_METADATA_COLUMNS,
    join_on_bucket,
    get_set_ids_for_split,
    may_reach_threshold,
    measure,
    prefix_columns,
    similarity_upper_bound,
)
from textsignal.operators.word_sets import WordSets

SIGNATURE_SIZE = 256

# False negative rate for pairs exactly at the threshold; it is far lower for more similar pairs.
MISS_RATE = 0.02
# Unrelated days still share common words. Each extra row per band makes these false positives
# about ten times rarer, but requires about twice as many bands.
BAND_ROWS = 5
# Nearest-neighbour search finds an initial match using this many bands, then searches only for
# sets that improve on it by at least the tolerance.
INITIAL_MATCH_BANDS = 8
NEAREST_TOLERANCE = 0.03

_SEED = 0
_MAX_BATCH_VALUES = 1 << 20


class LshBanding(NamedTuple):
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in any band.

    Collisions depend only on the two sets and these parameters.
    """

    bands: int
    rows: int
    miss_rate: float = MISS_RATE

    @classmethod
    def for_threshold(
        cls, threshold: float, rows: int = BAND_ROWS, miss_rate: float = MISS_RATE
    ) -> LshBanding:
        """Use the fewest bands that keep false negatives at ``threshold`` within ``miss_rate``."""
        if not 0 < threshold < 1:
            raise ValueError("The similarity threshold must lie between 0 and 1")
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows))),
            rows,
            miss_rate,
        )

    def bands_to_find(self, similarity: Column) -> Column:
        """Return the number of bands needed to find pairs with at least this similarity."""
        required_bands = ceil(
            math.log(self.miss_rate) / log1p(-(similarity**self.rows))
        )
        return when(similarity < 1, required_bands).otherwise(0).cast("int")


def compute_signatures(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each set's bottom-k MinHash from ``build_set_pieces``, as ``keys..., signature``."""
    merged_hashes = flatten(collect_list(_bottom_k_hashes("hashes")))
    signatures = pieces.groupBy(*keys).agg(
        _bottom_k_hashes(merged_hashes).alias("signature")
    )
    return signatures.filter(array_size("signature") > 0)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two sets from their ``compute_signatures`` output.

    The smallest hashes of the union are a uniform sample of it. The estimate is the fraction of
    that sample present in both sets.
    """
    sample = _bottom_k_hashes(array_union(left, right))
    shared_hashes = array_intersect(sample, array_intersect(left, right))
    return array_size(shared_hashes) / array_size(sample)


def band_candidates(
    sets: WordSets, threshold: float, banding: LshBanding | None = None
) -> DataFrame:
    """Return LSH candidates, covering identical sets and nearly all pairs meeting ``threshold``."""
    hashed_sets = _hash_bands(sets, banding or LshBanding.for_threshold(threshold))
    return join_on_bucket(
        hashed_sets.select(*SET_METADATA_COLUMNS, explode("buckets").alias("bucket"))
    )


def find_approximate_nearest(
    sets: WordSets,
    threshold: float,
    banding: LshBanding | None = None,
    initial_bands: int = INITIAL_MATCH_BANDS,
    tolerance: float = NEAREST_TOLERANCE,
) -> DataFrame:
    """Return ``test_<key>..., train_<key>..., jaccard`` per test set, with nulls if unmatched.

    If the nearest training set meets ``threshold``, the match is within ``tolerance`` of it with
    high probability. ``jaccard`` is always exact. Ties between identical training sets are broken
    by the smallest keys.

    An initial match sets the minimum similarity for the main search. A higher minimum needs fewer
    bands and lets the sketch prune more pairs, so even a large group of near-duplicates yields few
    candidates.
    """
    banding = banding or LshBanding.for_threshold(threshold)
    hashed_sets = _hash_bands(sets, banding)
    initial_matches = checkpoint(
        measure(sets, _find_initial_matches(hashed_sets, initial_bands))
    )
    initial_scores = initial_matches.select(lit(TEST), "test_set_id", "jaccard").toDF(
        "split", "set_id", "jaccard"
    )
    min_similarity = greatest(col("jaccard") + tolerance, lit(threshold))
    buckets = checkpoint(
        hashed_sets.join(initial_scores, ["split", "set_id"], "left")
    ).select(
        *SET_METADATA_COLUMNS,
        min_similarity.alias("bar"),
        _explode_first_buckets(banding.bands_to_find(min_similarity)),
    )
    candidates = measure(
        sets, join_on_bucket(buckets).filter(may_reach_threshold(col("test_bar")))
    )
    order = [desc("jaccard"), "train_set_id"]
    nearest = top_k_per_group(
        initial_matches.unionByName(candidates), ["test_set_id"], order, 1
    )

    test_keys, train_keys = (
        [f"{split}_{key}" for key in sets.keys] for split in (TEST, TRAIN)
    )
    min_train_key = F.min(struct(train_keys)).alias("first")
    train_key_lookup = (
        get_set_ids_for_split(sets, TRAIN).groupBy("train_set_id").agg(min_train_key)
    )
    nearest_with_keys = lookup_join(nearest, train_key_lookup, ["train_set_id"])
    matches = lookup_join(
        get_set_ids_for_split(sets, TEST), nearest_with_keys, ["test_set_id"], "left"
    )
    return matches.select(*test_keys, "first.*", "jaccard")


def _hash_bands(sets: WordSets, banding: LshBanding) -> DataFrame:
    """Hash each set to one bucket per band, returning ``SET_METADATA_COLUMNS..., buckets``."""
    # Multiplying by an odd number, with overflow, permutes the 64-bit hashes.
    multipliers = (
        np.random.default_rng(_SEED).integers(-(2**63), 2**63, banding[:2]) | 1
    )

    def compute_buckets(
        hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        for band in multipliers:
            yield sum(
                np.minimum.reduceat(hashes * multiplier, offsets) for multiplier in band
            )

    def find_min_elements(
        hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        for multiplier in multipliers.ravel():
            inverse = np.uint64(pow(int(multiplier), -1, 2**64)).astype(np.int64)
            yield np.minimum.reduceat(hashes * multiplier, offsets) * inverse

    single_piece = sets.pieces.filter("pieces = 1")
    multi_piece = sets.pieces.filter("pieces > 1")
    # Reducing a multi-piece set to each piece's minimum elements preserves its MinHash values.
    merged_hashes = array_distinct(flatten(collect_list("hashes"))).alias("hashes")
    reduced_sets = (
        _map_piece_hashes(multi_piece, find_min_elements, multipliers.size)
        .groupBy(*SET_METADATA_COLUMNS)
        .agg(merged_hashes)
    )
    unsplit_sets = single_piece.select(reduced_sets.columns)
    hashed_sets = _map_piece_hashes(
        unsplit_sets.union(reduced_sets) if sets.has_pieces else unsplit_sets,
        compute_buckets,
        banding.bands,
    )
    return checkpoint(hashed_sets.withColumnRenamed("hashes", "buckets"))


def _find_initial_matches(hashed_sets: DataFrame, num_bands: int) -> DataFrame:
    """Pick one training set per bucket, then match test sets by highest similarity upper bound."""
    buckets = hashed_sets.select(
        *SET_METADATA_COLUMNS, _explode_first_buckets(num_bands)
    )
    test_buckets = buckets.filter(is_test()).select(
        "bucket", *prefix_columns(TEST, *SET_METADATA_COLUMNS)
    )
    representative = F.min(struct(prefix_columns(TRAIN, *SET_METADATA_COLUMNS))).alias(
        "speaker"
    )
    representatives = buckets.filter(is_train()).groupBy("bucket").agg(representative)
    return (
        lookup_join(
            test_buckets, representatives.select("bucket", "speaker.*"), ["bucket"]
        )
        .groupBy("test_set_id")
        .agg(F.max(struct(similarity_upper_bound(), "train_set_id")).alias("closest"))
        .select("test_set_id", "closest.train_set_id")
    )


def _explode_first_buckets(count: Column | int) -> Column:
    return explode(F.slice("buckets", 1, count)).alias("bucket")


def _bottom_k_hashes(hashes: Column | str) -> Column:
    return F.slice(sort_array(hashes), 1, SIGNATURE_SIZE)


def _map_piece_hashes(
    pieces: DataFrame, map_fn: Callable[..., Iterator[np.ndarray]], count: int
) -> DataFrame:
    """Replace each piece's ``hashes`` with ``count`` values, splitting batches to limit memory."""
    batch_size = max(_MAX_BATCH_VALUES // count, 1)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start:][:batch_size]
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            offsets = chunk["hashes"].offsets.to_numpy()[:-1]
            columns = map_fn(chunk["hashes"].flatten().to_numpy(), offsets - offsets[0])
            values = np.column_stack(list(columns)).ravel()
            mapped_hashes = pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, count, np.int32), values
            )
            yield chunk.drop_columns("hashes").append_column("hashes", mapped_hashes)

    schema = pieces.select(*SET_METADATA_COLUMNS).schema.add(
        "hashes", ArrayType(LongType())
    )
    return pieces.select(*SET_METADATA_COLUMNS, "hashes").mapInArrow(
        map_batches, schema
    )
