"""Test substring deduplication and its run-length index against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, with_conflicting_columns
from textsignal.llm.repeated_spans import remove_repeats
from textsignal.llm.run_index import RunLengthIndex

BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=24).map(bytes)
)


def to_padded_matrix(strings):
    matrix = np.zeros((len(strings), max(map(len, strings), default=0)), np.uint8)
    for row, string in zip(matrix, strings):
        row[: len(string)] = list(string)
    return matrix, np.array([len(string) for string in strings], np.int64)


def brute_force_remove_repeats(rows, length):
    """Return ``doc_id -> (n_bytes, spans, kept)``, removing windows seen in earlier documents."""
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        spans = []
        for start in (start for start, window in enumerate(windows) if window in seen):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        kept_bytes = b"".join(
            data[low:high] for low, high in zip(offsets[::2], offsets[1::2])
        )
        expected[doc_id] = (len(data), spans, kept_bytes)
        seen.update(windows)
    return expected


def outcome(row):
    return row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept)


def generate_overlapping_docs(seed):
    """Generate documents with random ids by concatenating excerpts of a few shared passages."""
    rng = random.Random(seed)
    passages = [generate_text(60, n) for n in range(6)] + ["ab" * 90, "=" * 200]

    def sample_excerpt():
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randint(20, 130)] + generate_text(
            2, rng.random()
        )

    ids = rng.sample(range(-(10**12), 10**12), 150)
    return [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randint(0, 6))))
        for doc_id in ids
    ]


@given(BYTE_STRINGS, BYTE_STRINGS)
@settings(max_examples=200, deadline=None)
def test_matching_statistics_return_longest_match_lengths(indexed, patterns):
    actual = RunLengthIndex(*to_padded_matrix(indexed)).matching_statistics(
        *to_padded_matrix(patterns)
    )
    for pattern, lengths in zip(patterns, actual):
        for start in range(len(pattern)):
            ends = range(start + 1, len(pattern) + 1)
            longest_match = sum(
                any(pattern[start:end] in text for text in indexed) for end in ends
            )
            assert lengths[start] == longest_match


def test_duplicates_do_not_increase_index_run_count():
    text = generate_text(20, 1).encode()
    two_copies, many_copies = (
        RunLengthIndex(*to_padded_matrix([text] * n)) for n in (2, 200)
    )
    assert (
        len(many_copies.last_samples) == len(two_copies.last_samples) <= len(text) + 3
    )


@pytest.mark.parametrize(
    "length, crowded_pieces", [(50, 8192), (50, 3), (8, 20), (23, 8192)]
)
def test_removed_spans_match_brute_force(spark, length, crowded_pieces):
    rows = generate_overlapping_docs(length + crowded_pieces)
    result = remove_repeats(documents(spark, rows), length, crowded_pieces).collect()
    assert {row.doc_id: outcome(row) for row in result} == brute_force_remove_repeats(
        rows, length
    )


def test_edge_case_rows(spark):
    long_text = generate_text(60_000, 7)
    min_span = "0123456789" * 4 + "abcdefghij"
    rows = [
        (1, long_text),
        (2, f"{long_text[:200_000]}!{long_text[200_000:]}"),
        (3, None),
        (4, ""),
        (5, f"<{min_span}> and again <{min_span}>"),
        (6, f"({min_span})"),
        (7, f"[{min_span[:49]}]"),
        (8, "\0" * 70_000),
        (9, "\0" * 50 + "é"),
    ]
    docs = documents(spark, [*rows, rows[4], rows[5], (None, min_span)])
    result = remove_repeats(
        with_conflicting_columns(docs, "spans", "kept", "bucket")
    ).collect()
    expected = brute_force_remove_repeats(rows, 50) | {
        None: (50, [], min_span.encode())
    }
    assert len(result) == 12
    assert all(outcome(row) == expected[row.doc_id] for row in result)
    assert [expected[doc_id][1] for doc_id in (5, 6, 7)] == [[], [(1, 51)], []]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
