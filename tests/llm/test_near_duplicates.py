"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from textsignal.llm.components import connected_components
from textsignal.llm.hamming_join import MultiIndex
from textsignal.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((n, len(shingle_sets[n]), labels[n], labels[n] == n) for n, _ in rows)


def generate_near_duplicates():
    """Generate texts and edited copies with Jaccard similarities above and below 0.8."""
    rng, texts = random.Random(2), []
    for seed, n_copies in enumerate([90, 30, 8, 3, 2, 2, 1]):
        variants = [generate_words(120, seed)]
        for _ in range(n_copies):
            edited = list(rng.choice(variants))
            for position in rng.sample(range(120), rng.choice([0, 1, 2, 3, 6, 7, 8])):
                edited[position] = f"edit{rng.random()}"
            variants.append(edited)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "index", [MultiIndex(8, 4, 0), MultiIndex(40, 6), MultiIndex(5, 8, 2, 4)]
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**index.bits, (300, index.size), np.uint8)
    # Worst case: mismatches are spread evenly, so all chunks but one exceed chunk_errors.
    flip_mask = np.tile(
        np.arange(index.chunk_symbols) <= index.chunk_errors, (300, index.chunks, 1)
    )
    non_neighbours = signatures ^ flip_mask.reshape(300, -1)
    flip_mask[np.arange(300), rng.integers(0, index.chunks, 300), 0] = False
    neighbours = signatures ^ rng.permuted(flip_mask, axis=2).reshape(300, -1)
    assert ((signatures != neighbours).sum(axis=1) == index.max_distance).all()
    assert (index.keys(signatures) == index.keys(neighbours)).any(axis=1).all()
    assert index.are_close(signatures, neighbours).diagonal().all()
    assert not index.are_close(signatures, non_neighbours).diagonal().any()


@pytest.mark.parametrize("width, side_weight", [(2, 4000), (5, 1 << 18)])
def test_groups_match_brute_force(spark, width, side_weight):
    rows = generate_near_duplicates()
    groups = near_duplicate_groups(
        documents(spark, rows), width, side_weight=side_weight
    )
    assert collect_sorted_tuples(groups) == brute_force_duplicate_groups(rows, width)


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_joins_preserve_large_exact_and_near_duplicate_groups(spark):
    exact = generate_text(100, 1)
    near = generate_text(100, 2)
    texts = [
        (exact, f"{near} edit{n}", generate_text(30, n + 10))[n % 3]
        for n in range(3000)
    ]
    groups = near_duplicate_groups(documents(spark, list(enumerate(texts))))
    expected = [(n, n if n % 3 == 2 else n % 3) for n in range(3000)]
    assert collect_sorted_tuples(groups.select("doc_id", "component_id")) == expected


def test_finds_edges_between_documents_that_only_share_a_pivot(spark):
    # With one-bit keys, the pivots are the first few documents, which have no near-duplicates.
    rows = [
        (n - 600, generate_text(50, n)) for n in range(20, 50)
    ] + generate_near_duplicates()
    groups = near_duplicate_groups(
        documents(spark, rows), 2, index=MultiIndex(12, 2, bits=1)
    )
    assert collect_sorted_tuples(groups) == brute_force_duplicate_groups(rows, 2)


def test_edge_case_rows(spark):
    long_text = generate_text(80_000, 1)
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c d",
    ]
    rows = list(enumerate([*texts, long_text, f"{long_text} and more"])) + [
        (5, "ONE\t")
    ]
    docs = documents(spark, [*rows, (None, "one")])
    docs = with_conflicting_columns(docs, "id", "kept", "signature")
    assert collect_sorted_tuples(near_duplicate_groups(docs, 2)) == [
        (None, 1, None, True),
        *brute_force_duplicate_groups(rows, 2),
    ]


def test_deduplication_keeps_lowest_id_row_of_each_group_unchanged(spark):
    docs = documents(
        spark, [(3, "a b", "en"), (2, "A  b", "de"), (1, None), (None, "a b")]
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        docs.filter("doc_id is distinct from 3")
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_long_paths(spark):
    ids = random.Random(0).sample(range(200), 200)
    paths = [ids[:150], ids[150:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    components = connected_components(
        spark.createDataFrame(edges, "high bigint, low bigint")
    )
    assert collect_sorted_tuples(components) == sorted(
        (n, min(path)) for path in paths for n in path if n > min(path)
    )
