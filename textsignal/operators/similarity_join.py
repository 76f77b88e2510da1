"""Find highly similar pairs of test and training sets without a cross join.

Candidate pairs come from an equi-join on *buckets* that similar sets share: rare words for the exact
search, a MinHash band for the approximate one. Three optimisations limit the cost of that join:

* Identical sets are deduplicated before comparison, and the duplicates are joined back at the end.
* Skewed buckets are salted: each side is split into slices, and each pair of slices is a join key.
* A small bit sketch prunes dissimilar pairs inside the join, so they are never materialised.

Sets of mostly common words have no selective bucket, so the exact search also compares them in tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from textsignal.core.joins import Lookup, lookup_join
from textsignal.core.session import run_concurrently
from textsignal.core.storage import checkpoint
from textsignal.functions.splits import TEST, TRAIN, is_test
from textsignal.operators.prefix_filter import build_prefix_buckets
from textsignal.operators.sketch_tiles import join_by_sketch_distance
from textsignal.operators.word_sets import SKETCH_COLUMNS, WordSets

# Target number of sets per slice on each side of a bucket, and the sample fraction for detecting skew.
SLICE_SETS = 2_000
CROWDING_SAMPLE = 0.02

# The columns of ``WordSets.pieces`` that are passed through the bucket join.
SET_METADATA_COLUMNS = ("split", "set_id", "size", *SKETCH_COLUMNS)

# Bounds are relaxed by this much so that floating-point error cannot exclude a pair at the threshold.
_EPSILON = 1e-9
_SPLITS = (TEST, TRAIN)


def prefix_candidates(sets: WordSets, threshold: float, words: int = 1) -> DataFrame:
    """Generate candidate pairs that include every pair with a similarity of at least ``threshold``.

    Columns are prefixed as in ``join_on_bucket``. Bucket keys are combinations of ``words`` rare
    words; pairs that can match on common words alone come from the tiled sketch join. Every value of
    ``words`` finds the same similar pairs. Higher values send fewer sets to the tiled join, but each
    additional word takes several times the disk space.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    min_similarity = threshold - _EPSILON
    prefixes = checkpoint(
        build_prefix_buckets(
            sets.pieces.select(*SET_METADATA_COLUMNS, "hashes"), min_similarity, words
        )
    )
    size = col("size")
    remaining = col("remaining")
    # The smaller set of a similar pair must match within an even shorter prefix. Two sub-buckets
    # (``lane``) avoid joining rows that are both outside their short prefix, which is the usual case.
    overlap_ratio = min_similarity / (1 + min_similarity)
    in_short_prefix = remaining >= 2 * overlap_ratio * size
    sub_buckets = when(is_test(), array(in_short_prefix)).when(
        in_short_prefix, lit([True, False])
    )
    buckets = (
        prefixes.select(*SET_METADATA_COLUMNS, inline("buckets"))
        .withColumn("lane", explode(sub_buckets.otherwise(lit([True]))))
        .select(
            *SET_METADATA_COLUMNS, "remaining", xxhash64("key", "lane").alias("bucket")
        )
    )
    min_overlap = overlap_ratio * (col("test_size") + col("train_size"))
    bucket_pairs = join_on_bucket(buckets).filter(
        least("test_remaining", "train_remaining") >= min_overlap
    )
    sketch_pairs = join_by_sketch_distance(
        prefixes.dropna(subset="allowance"), SET_METADATA_COLUMNS[1:], min_similarity
    )
    return sketch_pairs.union(bucket_pairs.select(sketch_pairs.columns))


def join_on_bucket(buckets: DataFrame) -> DataFrame:
    """Join test and training rows on ``bucket``, salting skewed buckets.

    The other columns, including ``SET_METADATA_COLUMNS``, are prefixed with ``test_`` and ``train_``.
    """
    samples_per_slice = CROWDING_SAMPLE * SLICE_SETS
    counts = [count_if(col("split") == split) for split in _SPLITS]
    skewed_buckets = (
        buckets.sample(CROWDING_SAMPLE, seed=0)
        .groupBy("bucket")
        .agg(
            array([1 + floor(count / samples_per_slice) for count in counts]).alias(
                "slices"
            )
        )
        .filter(array_max("slices") > 1)
    )
    buckets_with_slices = lookup_join(buckets, skewed_buckets, ["bucket"], "left")
    num_slices = {
        split: coalesce(col("slices")[i], lit(1)) for i, split in enumerate(_SPLITS)
    }
    metadata_columns = [
        name for name in buckets.columns if name not in ("bucket", "split")
    ]

    def salt_split(split: str, other_split: str) -> DataFrame:
        """Assign each row to one slice of its split and replicate it to every slice of the other."""
        return buckets_with_slices.filter(col("split") == split).select(
            "bucket",
            pmod("set_id.low", num_slices[split]).alias(f"{split}_slice"),
            explode(sequence(lit(0), num_slices[other_split] - 1)).alias(
                f"{other_split}_slice"
            ),
            *prefix_columns(split, *metadata_columns),
        )

    salted_train = salt_split(TRAIN, TEST).hint("merge")
    return salt_split(TEST, TRAIN).join(
        salted_train, ["bucket", "test_slice", "train_slice"]
    )


def similarity_upper_bound() -> Column:
    """Return an upper bound on the Jaccard similarity of a pair from ``join_on_bucket``.

    The Hamming distance between two sketches is at most the size of their sets' symmetric difference.
    """
    hamming_distance = expr(
        " + ".join(f"bit_count(test_{name} ^ train_{name})" for name in SKETCH_COLUMNS)
    )
    min_difference = greatest(
        hamming_distance, F.abs(col("test_size") - col("train_size"))
    )
    total_size = col("test_size") + col("train_size")
    return 2 * total_size / (total_size + min_difference) - 1


def may_reach_threshold(threshold: Column | float) -> Column:
    """Return a predicate that rejects only ``join_on_bucket`` pairs provably below ``threshold``."""
    return similarity_upper_bound() >= threshold - _EPSILON


def measure(sets: WordSets, candidates: DataFrame) -> DataFrame:
    """Compute the exact ``shared_words, jaccard`` for each distinct ``test_set_id, train_set_id``."""
    id_columns = ["test_set_id", "train_set_id"]
    pairs = checkpoint(candidates.select(id_columns).distinct())

    def build_piece_lookup(split: str) -> Lookup:
        join_key = f"{split}_set_id"
        pieces = sets.pieces.filter(col("split") == split)
        pieces = pieces.select(
            prefix_columns(split, "set_id", "size", "piece", "pieces", "hashes")
        )
        return Lookup(
            pieces.join(pairs.select(join_key).distinct(), join_key, "left_semi"),
            [join_key],
        )

    test_lookup, train_lookup = run_concurrently(
        pairs.sparkSession,
        [lambda: build_piece_lookup(TEST), lambda: build_piece_lookup(TRAIN)],
    )
    min_pieces = least("test_pieces", "train_pieces")
    intersection_size = F.sum(
        array_size(array_intersect("test_hashes", "train_hashes"))
    )
    union_size = F.max("test_size") + F.max("train_size") - intersection_size
    return (
        train_lookup.join(test_lookup.join(pairs))
        .filter(col("test_piece") % min_pieces == col("train_piece") % min_pieces)
        .groupBy(id_columns)
        .agg(
            intersection_size.alias("shared_words"),
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def find_similar_pairs(
    sets: WordSets, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs with a Jaccard similarity of at least ``threshold``.

    The output columns are ``test_<key>..., train_<key>..., shared_words, jaccard``.
    """
    pairs = measure(sets, candidates.filter(may_reach_threshold(threshold)))
    pairs = pairs.filter(col("jaccard") >= threshold)
    for split in _SPLITS:
        pairs = lookup_join(
            get_set_ids_for_split(sets, split), pairs, [f"{split}_set_id"]
        )
    key_columns = [f"{split}_{key}" for split in _SPLITS for key in sets.keys]
    return pairs.select(*key_columns, "shared_words", "jaccard")


def get_set_ids_for_split(sets: WordSets, split: str) -> DataFrame:
    """Return ``<split>_<key>..., <split>_set_id`` for every set in ``split``."""
    return sets.copies.filter(col("split") == split).select(
        prefix_columns(split, *sets.keys, "set_id")
    )


def prefix_columns(split: str, *names: str) -> list[Column]:
    """Alias columns as ``<split>_<name>`` to distinguish the two sides of a pair."""
    return [col(name).alias(f"{split}_{name}") for name in names]
