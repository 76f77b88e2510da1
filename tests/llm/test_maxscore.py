"""Test that MaxScore matches exhaustive top-k search while traversing fewer postings."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_tuples
from textsignal.llm import maxscore
from textsignal.llm.maxscore import quantize_vectors, top_k

VECTOR_SCHEMA = "id bigint, terms array<int>, weights array<bigint>"


def brute_force_top_k(queries, candidates, k, exclude_own_id):
    expected = []
    for query_id, *query in queries:
        scored = [
            (
                -sum(w * v for t, w in zip(*query) for u, v in zip(*vector) if t == u),
                vec_id,
            )
            for vec_id, *vector in candidates
            if not (exclude_own_id and vec_id == query_id)
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(expected)


def generate_sparse_vectors(count, min_weight):
    """Generate vectors with a few common terms and many rare ones. A vector may repeat a term."""
    rng = random.Random(count)
    term_lists = [
        [int(rng.paretovariate(0.6)) for _ in range(n % 9)] for n in range(count)
    ]
    return [
        (n, [term % 999 for term in terms], [rng.randint(min_weight, 9) for _ in terms])
        for n, terms in enumerate(term_lists)
    ]


@pytest.mark.parametrize(
    "lowest, shard_postings", [(1, 10**6), (-9, 10**6), (-9, 2500)]
)
def test_sparse_search_matches_brute_force(spark, lowest, shard_postings):
    rows = generate_sparse_vectors(1500, lowest)
    queries, candidates = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (rows[::20], rows)
    )
    result = top_k(queries, candidates, 7, shard_postings=shard_postings)
    assert collect_sorted_tuples(result) == brute_force_top_k(
        rows[::20], rows, 7, False
    )


def test_dense_search_with_ties_and_edge_case_rows(spark):
    rng = random.Random(3)
    tied_vector = [0.5, -0.25, 0.1, 0.0]
    rows = [
        (n, tied_vector if n % 3 == 0 else [rng.gauss(0, 1) for _ in tied_vector])
        for n in range(700)
    ]
    rows += [(-20, [1.0]), (720, []), (740, [-9.0] * 3000)]
    invalid_rows = [
        (760, None),
        (780, [1.0, None]),
        (800, [math.nan]),
        (820, [math.inf]),
    ]
    invalid_rows += [(None, [9.0])]
    embeddings = table(spark, "embeddings", [*rows, *rows[:50], *invalid_rows])
    vectors = quantize_vectors(embeddings, "vec_id", "embedding", 64)
    vectors = with_conflicting_columns(vectors, "tile", "score", "rank")
    result = top_k(vectors.filter("id % 20 = 0"), vectors, 20, exclude_own_id=True)
    quantized = [(n, range(len(v)), [math.floor(64 * x) for x in v]) for n, v in rows]
    assert collect_sorted_tuples(result) == brute_force_top_k(
        [row for row in quantized if row[0] % 20 == 0], quantized, 20, True
    )


def test_fewer_candidates_than_k_and_empty_inputs(spark):
    vectors = spark.createDataFrame(
        [(1, [0], [2]), (2, [0], [-3]), (3, [0, 1], [1])], VECTOR_SCHEMA
    )
    assert collect_sorted_tuples(top_k(vectors, vectors, 5, True)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_k(vectors.limit(0), vectors, 5).count() == 0
    assert top_k(vectors, vectors.limit(0), 5).count() == 0


def test_common_low_weight_term_is_probed_but_not_traversed(monkeypatch):
    rows = [
        {"id": n, "terms": [0, 1 + n % 50], "weights": [1, 10 + n]} for n in range(1000)
    ]
    traversed_terms = []
    original_traverse = maxscore._IndexSegment.traverse

    def traverse_spy(segment, terms, weights):
        traversed_terms.append(segment.terms[terms].tolist())
        return original_traverse(segment, terms, weights)

    monkeypatch.setattr(maxscore._IndexSegment, "traverse", traverse_spy)
    query, shard = (
        maxscore._SparseVectors.of(pa.Table.from_pylist(data))
        for data in (rows[:1], rows)
    )
    result = maxscore._search_shard(query, shard, 2, False)
    assert traversed_terms == [[0, 1], [1]]
    assert np.array_equal(result["score"], [9601, 9101])
