"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Candidates are hash-partitioned into shards and queries into blocks, and a task searches one shard
for one block. It scans the shard's postings in segments of ascending ids. For each query and
segment, the terms whose combined upper bounds cannot beat the current k-th best score are
*non-essential*. Only the essential terms' postings are traversed. The others are probed, largest
bound first, while a candidate can still reach the top k. The per-shard results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from textsignal.core.ordering import top_k_per_group
from textsignal.functions.values import is_finite
from textsignal.llm import arrays

# Approximate limits on the postings per shard and the terms per query block.
SHARD_POSTINGS = 1 << 21
BLOCK_TERMS = 1 << 19

# Segments start small, since all terms are essential until a query has its first k scores.
_FIRST_SEGMENT_ROWS, _SEGMENT_ROWS = 256, 4096
_QUERY_BATCH_SIZE = 64

# Posting lists covering at least this fraction of a segment use direct lookup, not binary search.
_DIRECT_SCORING_FRACTION = 0.25


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors to ``id, terms, weights``, with weights ``floor(scale * x[d])``.

    Each dimension d is a term. Null vectors and those with a null or non-finite value are dropped.
    """
    values = col(vector_column).cast("array<double>")
    is_valid = forall(values, lambda value: coalesce(is_finite(value), lit(False)))
    return df.filter(is_valid).select(
        col(id_column).alias("id"),
        transform(values, lambda _, dimension: dimension).alias("terms"),
        transform(values, lambda value: floor(value * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return ``query_id, rank, id, score`` for up to ``k`` highest inner products per query.

    Both inputs have ``id, terms, weights``: integer terms with signed integer weights, such as
    quantized term impacts or vector components. Scores are exact while the sum of the absolute
    term contributions is below 2**53, and are clamped to the 64-bit range. Ties go to the smaller
    id, and a candidate that shares no term with the query scores 0.

    Rows containing nulls or arrays of unequal length are dropped, and rows are deduplicated by id.
    Other columns are ignored. The result is empty if either input is empty.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(_count_terms(candidates, 1) / shard_postings), 1)
    num_blocks = max(
        math.ceil(_count_terms(queries, k) / BLOCK_TERMS),
        math.ceil(2 * parallelism / num_shards),
    )

    def replicate_to_tiles(df: DataFrame, tile_ids: Column) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        aliased_columns = [col(name).alias(name) for name in df.columns]
        return df.select(explode(tile_ids).alias("tile"), *aliased_columns)

    shard_id, block_id = (
        pmod(xxhash64("id"), lit(count)) for count in (num_shards, num_blocks)
    )
    tiled_queries = replicate_to_tiles(
        queries, sequence(block_id * num_shards, (block_id + 1) * num_shards - 1)
    )
    tiled_candidates = replicate_to_tiles(
        candidates,
        sequence(shard_id, lit(num_blocks * num_shards - 1), lit(num_shards)),
    )

    def search_tile(block_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        return _search_shard(
            _SparseVectors.of(block_rows),
            _SparseVectors.of(shard_rows),
            k,
            exclude_own_id,
        )

    tiles = tiled_queries.groupBy("tile").cogroup(tiled_candidates.groupBy("tile"))
    shard_hits = tiles.applyInArrow(
        search_tile, "query_id bigint, id bigint, score double"
    )
    top_hits = top_k_per_group(shard_hits, ["query_id"], [desc("score"), "id"], k)
    rank = col("place").alias("rank")
    score = floor("score").alias("score")
    return top_hits.select("query_id", rank, "id", score)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    terms, weights = col("terms"), col("weights")
    sizes = list(
        map(array_size, [weights, array_compact(terms), array_compact(weights)])
    )
    sizes_match = array(*sizes) == array_repeat(array_size(terms), len(sizes))
    valid_vectors = df.filter(col("id").isNotNull() & terms.isNotNull() & sizes_match)
    return valid_vectors.select(col("id").cast("bigint"), "terms", "weights")


def _count_terms(df: DataFrame, overhead_per_row: int) -> int:
    return df.agg(F.sum(F.size("terms") + overhead_per_row)).first()[0] or 0


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout, sorted by id. ``offsets`` delimit each vector's entries."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _SparseVectors:
        ids, first_idx = np.unique(table["id"].to_numpy(), return_index=True)
        terms = table["terms"].take(first_idx)
        weights = table["weights"].take(first_idx)
        offsets = arrays.sizes_to_offsets(pc.list_value_length(terms).to_numpy())
        flat_weights = pc.list_flatten(weights).to_numpy().astype(np.float64)
        return cls(ids, offsets, pc.list_flatten(terms).to_numpy(), flat_weights)

    def parts(self, initial_size: int, size: int) -> Iterator[_SparseVectors]:
        """Yield consecutive slices that grow fourfold from ``initial_size`` rows up to ``size``."""
        start, step = 0, initial_size
        while start < len(self.ids):
            offsets = self.offsets[start : start + step + 1]
            entries = slice(offsets[0], offsets[-1])
            ids = self.ids[start : start + step]
            yield _SparseVectors(
                ids, offsets - offsets[0], self.terms[entries], self.weights[entries]
            )
            start, step = start + step, min(4 * step, size)


class _IndexSegment:
    """An inverted index over a slice of candidates, with weight bounds for each posting list."""

    def __init__(self, vectors: _SparseVectors):
        self.ids = vectors.ids
        self.size = len(vectors.ids)
        self.terms, term_idx = np.unique(vectors.terms, return_inverse=True)
        row_idx = np.repeat(np.arange(self.size), np.diff(vectors.offsets))
        self._keys, posting_idx = np.unique(
            term_idx * self.size + row_idx, return_inverse=True
        )
        self._weights = np.bincount(posting_idx, vectors.weights)
        term_idx, self._rows = np.divmod(self._keys, self.size)
        self._starts = arrays.find_run_starts(term_idx)
        self._lengths = np.diff(self._starts, append=len(term_idx))
        self._highest = np.maximum.reduceat(self._weights, self._starts).clip(min=0)
        self._lowest = np.minimum.reduceat(self._weights, self._starts).clip(max=0)

        self._is_direct = self._lengths >= _DIRECT_SCORING_FRACTION * self.size
        self._slot = np.cumsum(self._is_direct) * self._is_direct
        self._direct = np.zeros((self._is_direct.sum() + 1, self.size))
        self._direct[self._slot[term_idx], self._rows] = self._weights
        self._direct[0] = 0
        self._has_short_lists = not self._is_direct.all()

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query term's score contribution in this segment."""
        return weights * np.where(
            weights > 0, self._highest[terms], self._lowest[terms]
        )

    def traverse(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score every row using the full posting lists of the given query terms."""
        is_direct = self._is_direct[terms]
        scores = weights[is_direct] @ self._direct[self._slot[terms[is_direct]]]
        if self._has_short_lists:
            lengths = self._lengths[terms[~is_direct]]
            postings = arrays.concat_ranges(self._starts[terms[~is_direct]], lengths)
            contributions = (
                np.repeat(weights[~is_direct], lengths) * self._weights[postings]
            )
            scores += np.bincount(self._rows[postings], contributions, self.size)
        return scores

    def probe(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the weight of each (term, row) pair, or 0 if it has no posting."""
        weights = self._direct.take(self._slot[terms] * self.size + rows)
        if self._has_short_lists:
            sparse_idx = np.flatnonzero(~self._is_direct[terms])
            keys = terms[sparse_idx] * self.size + rows[sparse_idx]
            positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            weights[sparse_idx] = np.where(
                self._keys[positions] == keys, self._weights[positions], 0
            )
        return weights


def _search_shard(
    queries: _SparseVectors, shard: _SparseVectors, k: int, exclude_own_id: bool
) -> pa.Table:
    best_scores = np.full((len(queries.ids), k), -np.inf)
    best_ids = np.zeros(best_scores.shape, np.int64)
    for segment in map(_IndexSegment, shard.parts(_FIRST_SEGMENT_ROWS, _SEGMENT_ROWS)):
        for batch_idx, batch in enumerate(
            queries.parts(_QUERY_BATCH_SIZE, _QUERY_BATCH_SIZE)
        ):
            batch_slice = slice(
                batch_idx * _QUERY_BATCH_SIZE, (batch_idx + 1) * _QUERY_BATCH_SIZE
            )
            query_idx, rows, scores = _find_hits_above_threshold(
                batch, best_scores[batch_slice, -1], segment
            )
            if exclude_own_id:
                scores[segment.ids[rows] == batch.ids[query_idx]] = -np.inf
            _merge_top_hits(
                best_scores[batch_slice],
                best_ids[batch_slice],
                query_idx,
                scores,
                segment.ids[rows],
            )
    query_idx, ranks = np.nonzero(best_scores > -np.inf)
    columns = [
        queries.ids[query_idx],
        best_ids[query_idx, ranks],
        best_scores[query_idx, ranks],
    ]
    return pa.table(columns, ["query_id", "id", "score"])


def _find_hits_above_threshold(
    queries: _SparseVectors, thresholds: np.ndarray, segment: _IndexSegment
) -> list[np.ndarray]:
    """Return the query indices, segment rows and scores of hits above each query's threshold.

    Scores equal to the threshold are excluded, because earlier segments have smaller ids.
    """
    matched_idx = np.flatnonzero(np.isin(queries.terms, segment.terms))
    terms = np.searchsorted(segment.terms, queries.terms[matched_idx])
    weights = queries.weights[matched_idx]
    offsets = np.searchsorted(matched_idx, queries.offsets)
    term_query_idx = np.repeat(np.arange(len(thresholds)), np.diff(offsets))
    bounds = segment.bounds(terms, weights)
    order = np.lexsort((bounds, term_query_idx))
    terms = terms[order]
    weights = weights[order]
    bounds = bounds[order]

    # ``cutoffs[t]`` is the partial score that a candidate must exceed after term t is added.
    cutoffs, splits, rows, scores = np.empty(len(terms)), [], [], []
    for threshold, start, end in zip(thresholds, offsets, offsets[1:]):
        residuals = threshold - np.append(0, np.cumsum(bounds[start:end]))
        cutoffs[start:end] = residuals[:-1]
        split = start + np.count_nonzero(residuals[1:] >= 0)
        partial_scores = segment.traverse(terms[split:end], weights[split:end])
        splits.append(split)
        rows.append(np.flatnonzero(partial_scores > residuals[split - start]))
        scores.append(partial_scores[rows[-1]])

    query_idx = np.repeat(
        np.arange(len(thresholds)), [len(candidate_rows) for candidate_rows in rows]
    )
    rows, scores, term_cursors = (
        np.concatenate(rows),
        np.concatenate(scores),
        np.array(splits),
    )
    hits = [(query_idx[:0], rows[:0], scores[:0])]
    while len(query_idx):
        if (is_done := (term_cursors == offsets[:-1])[query_idx]).any():
            hits.append((query_idx[is_done], rows[is_done], scores[is_done]))
            query_idx, rows, scores = (
                query_idx[~is_done],
                rows[~is_done],
                scores[~is_done],
            )
        term_cursors -= 1
        probe_idx = term_cursors[query_idx]
        scores += weights[probe_idx] * segment.probe(terms[probe_idx], rows)
        competitive = np.flatnonzero(scores > cutoffs[probe_idx])
        query_idx, rows, scores = (
            query_idx[competitive],
            rows[competitive],
            scores[competitive],
        )
    return [np.concatenate(column) for column in zip(*hits)]


def _merge_top_hits(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new hits into each query's top k, in place."""
    num_queries, k = best_scores.shape
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    scores = np.append(best_scores, scores)
    ids = np.append(best_ids, ids)
    order = np.lexsort((ids, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    best_scores[:], best_ids[:] = scores[top_idx], ids[top_idx]
