"""Word-shingle sets of texts, and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from textsignal.llm import arrays

_SPACE = ord(" ")
_CANONICAL_BYTE = np.frombuffer(
    bytes.maketrans(b"\t\n\v\f\r", b"     ").lower(), np.uint8
)
_HASH_BATCH_SIZE = 512


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text without words yields none.
    """
    data, offsets = arrays.utf8_bytes(texts)
    data = _CANONICAL_BYTE.take(np.insert(data, offsets[1:], _SPACE))
    starts, sizes = arrays.find_true_runs(data != _SPACE)
    word_hashes = arrays.hash_spans(data, starts, sizes)
    shingle_hashes = arrays.hash_windows(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(
        np.searchsorted(starts, offsets + np.arange(len(offsets))).tolist()
    ):
        if end - start < width:
            shingle_sets.append(
                arrays.hash_windows(word_hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[arrays.find_run_starts(sorted_hashes)])
    return shingle_sets


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], size: int, bits: int
) -> np.ndarray:
    """Compute each set's MinHash under ``size`` permutations, keeping ``bits`` bits per hash."""
    multipliers = (
        arrays.mix64(np.arange(1, size + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.full((len(shingle_sets), size), np.iinfo(np.uint32).max, np.uint32)
    for row, shingle_hashes in zip(min_hashes, shingle_sets):
        odd_hashes = shingle_hashes.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _HASH_BATCH_SIZE):
            permuted = (
                multipliers[:, None] * odd_hashes[start : start + _HASH_BATCH_SIZE]
            )
            np.minimum(row, permuted.min(axis=1), out=row)
    return (arrays.mix64(min_hashes.astype(np.uint64)) >> (64 - bits)).astype(np.uint8)
