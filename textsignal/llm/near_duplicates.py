"""Near-duplicate detection with b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are deduplicated first. The join then assigns *pivots* to the
remaining documents, and candidate pairs are verified on their full shingle sets in two passes:

1. Every document is compared with two of its pivots. This connects most groups in linear time.
2. A pivot and its documents are compared pairwise, unless they are already connected.

Together the passes cover every pair within the signature distance, so the groups are the same as
if all such pairs had been verified.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from textsignal.core.joins import Lookup, lookup_join
from textsignal.core.storage import materialize
from textsignal.llm import arrays
from textsignal.llm.components import connected_components, compute_spanning_edges
from textsignal.llm.hamming_join import (
    MAX_TILE_SIDE_WEIGHT,
    MultiIndex,
    candidate_pair_mask,
    build_candidate_tiles,
    merge_neighbourhoods,
    find_neighbourhoods,
    map_tiles,
)
from textsignal.llm.shingles import build_shingle_sets, compute_minhash_signatures

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

# A document's weight is its shingle count plus this overhead, which bounds the rows per tile side.
_ROW_WEIGHT = 256
_SHINGLE_BATCH_SIZE = 2048


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    index: MultiIndex | None = None,
    side_weight: int = MAX_TILE_SIDE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents match if the shingle sets of their full texts have a Jaccard similarity of at
    least ``min_percent``. ``component_id`` is the smallest ``doc_id`` in the connected component,
    and that document is ``kept``. There are no false positives. With the default ``index``, the
    false negative rate for a pair exactly at the threshold is below 1 in 100,000.

    A text that is null or has no words matches nothing. A row with a null ``doc_id`` is not
    compared, has a null component and is kept. Rows that share a ``doc_id`` are treated as copies
    of one document. Other columns are ignored, and an empty input gives an empty result.
    """
    index = index or MultiIndex.for_similarity(min_percent / 100)
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    sketch_udf = arrays.make_text_udf(
        lambda: partial(_compute_sketches, shingle_words=shingle_words, index=index),
        "struct<n_shingles: bigint, digest: binary, signature: binary>",
    )
    sketches = materialize(
        texts.select("id", sketch_udf("text").alias("of")).select("id", "of.*")
    )

    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    grouped_sets = valid_sketches.groupBy("digest", "signature", weight)
    distinct_sets = materialize(
        grouped_sets.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    verify_pairs = partial(
        _verify_candidate_pairs,
        shingle_words=shingle_words,
        min_percent=min_percent,
        index=index,
    )
    components = _find_duplicate_components(
        distinct_sets, texts, index, side_weight, verify_pairs
    )

    has_rows_to_drop = (col("copies") > 1) | (col("component") != col("id"))
    component_by_digest = (
        _with_component(distinct_sets, components)
        .filter(has_rows_to_drop)
        .select("digest", "component")
    )
    component = when(col("id").isNotNull(), coalesce("component", "id"))
    return lookup_join(sketches, component_by_digest, ["digest"], "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return the unchanged rows of ``docs`` that ``near_duplicate_groups`` marks as ``kept``."""
    duplicates = near_duplicate_groups(docs, shingle_words, min_percent).filter(
        ~col("kept")
    )
    deduplicated = docs.join(
        materialize(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    return deduplicated.select(docs.columns)


def _find_duplicate_components(
    distinct_sets: DataFrame,
    texts: DataFrame,
    index: MultiIndex,
    side_weight: int,
    verify_pairs: Callable,
) -> DataFrame:
    """Return ``id, component`` for each distinct shingle set connected to one with a smaller id."""
    members = find_neighbourhoods(distinct_sets, index)
    closest_pivot = min_by("pivot", struct(-col("keys"), "pivot")).alias("closest")
    selected_pivots = materialize(
        members.groupBy("id").agg(F.min("pivot").alias("least"), closest_pivot)
    )
    candidate_ids = (
        selected_pivots.select("id").union(members.select("pivot")).distinct()
    )
    texts = materialize(lookup_join(texts, candidate_ids, ["id"], "left_semi"))
    signatures = distinct_sets.select("id", "weight", "signature")

    def cluster_candidates(candidates: DataFrame) -> DataFrame:
        tiles = build_candidate_tiles(
            candidates.join(signatures, "id"), index, side_weight
        ).join(texts, "id")
        return connected_components(
            map_tiles(tiles, verify_pairs, "high bigint, low bigint")
        )

    first_pass = cluster_candidates(_build_initial_candidates(selected_pivots))
    second_pass = cluster_candidates(
        _build_remaining_candidates(
            _with_component(merge_neighbourhoods(members), first_pass)
        )
    )
    merge_lookup = Lookup(
        second_pass.toDF("component", "merged"), ["component"], stored=True
    )
    merged = merge_lookup.join(first_pass, "left")
    return merged.select(
        "id", coalesce("merged", "component").alias("component")
    ).union(second_pass)


def _build_initial_candidates(selected_pivots: DataFrame) -> DataFrame:
    """Assign each selected pivot to the left side and its documents to the right."""
    pivot = explode(array_distinct(array("least", "closest"))).alias("pivot")
    pairs = selected_pivots.select(pivot, "id")
    self_pairs = pairs.select("pivot").distinct().withColumn("id", col("pivot"))
    is_pivot = col("id") == col("pivot")
    side_flags = {"on_left": is_pivot, "on_right": ~is_pivot}
    return pairs.union(self_pairs).withColumns({"component": col("id"), **side_flags})


def _build_remaining_candidates(members: DataFrame) -> DataFrame:
    """Pair members outside a pivot's largest component (left) with all its members (right)."""
    members = materialize(members)
    component_sizes = members.groupBy("pivot", "component").count().groupBy("pivot")
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    unresolved_pivots = component_sizes.agg(
        largest_component, count("*").alias("parts")
    ).filter(col("parts") > 1)
    side_flags = {"on_left": col("component") != col("largest"), "on_right": lit(True)}
    return materialize(
        lookup_join(members, unresolved_pivots, ["pivot"]).withColumns(side_flags)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _verify_candidate_pairs(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    shingle_words: int,
    min_percent: int,
    index: MultiIndex,
) -> pa.RecordBatch:
    """Check Jaccard similarity and return ``high, low`` edges spanning the matching components."""
    shingle_sets = build_shingle_sets(
        pa.concat_arrays([left["text"], right["text"]]), shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection = _intersection_sizes(shingle_sets, len(left))
    union = sizes[: len(left), None] + sizes[len(left) :] - intersection
    is_similar = (100 * intersection >= min_percent * union) & (intersection > 0)
    left_idx, right_idx = np.nonzero(
        is_similar & candidate_pair_mask(left, right, index)
    )
    endpoints = (
        left["component"].to_numpy()[left_idx],
        right["component"].to_numpy()[right_idx],
    )
    return pa.record_batch(list(compute_spanning_edges(*endpoints)), ["high", "low"])


def _intersection_sizes(shingle_sets: list[np.ndarray], num_left: int) -> np.ndarray:
    """Return pairwise intersection sizes between the first ``num_left`` sets and the rest."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    run_starts = arrays.find_run_starts(shingles[order])
    set_counts = np.diff(run_starts, append=len(shingles))
    left_counts = np.add.reduceat(set_idx < num_left, run_starts, dtype=np.int64)
    on_both_sides = (left_counts > 0) & (left_counts < set_counts)
    run_starts = run_starts[on_both_sides]
    set_counts = set_counts[on_both_sides]

    sizes = np.zeros((num_left, len(shingle_sets) - num_left), np.int64)
    for start in range(0, len(run_starts), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros((len(shingle_sets), len(run_starts[batch])), np.float32)
        shingle_idx = np.repeat(np.arange(incidence.shape[1]), set_counts[batch])
        incidence[
            set_idx[arrays.concat_ranges(run_starts[batch], set_counts[batch])],
            shingle_idx,
        ] = 1
        sizes += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
    return sizes


def _compute_sketches(
    texts: pa.Array, shingle_words: int, index: MultiIndex
) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, shingle_words)
    signatures = compute_minhash_signatures(shingle_sets, index.size, index.bits)
    fields = {
        "n_shingles": pa.array(
            [len(shingles) for shingles in shingle_sets], pa.int64()
        ),
        "digest": pa.array(
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ]
        ),
        "signature": arrays.binary_array(
            signatures.ravel(), np.arange(len(shingle_sets) + 1) * index.size
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
