"""NumPy and Arrow helpers for vectorized processing of text blocks within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in blocks of about this size to bound a task's temporary arrays.
BLOCK_BYTES = 1 << 18
_ROW_BYTES = 256

ODD = np.uint64(0x9E3779B97F4A7C15)
_SECOND_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` bytes without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slices(sizes + _ROW_BYTES, block_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``block_bytes`` bytes in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], block_bytes)
    )


def make_text_udf(
    make_kernel: Callable[[], Callable[[pa.Array], pa.Array]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that builds a kernel once per task and applies it to each text block."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            yield from (
                kernel(texts[row_slice])
                for row_slice in iter_text_slices(texts, block_bytes)
            )

    return arrow_udf(apply, schema)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in raw]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return all code points and the text offsets."""
    padded = [f" {text} " for text in strings(texts)]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return codepoints.astype(np.intp), sizes_to_offsets([len(text) for text in padded])


def build_character_table(
    codepoints: np.ndarray, map_char: Callable[[str], int]
) -> np.ndarray:
    """Build a lookup table from each code point present to ``map_char(character)``."""
    table = np.bincount(codepoints).astype(np.uint32)
    present = np.flatnonzero(table)
    table[present] = [map_char(chr(codepoint)) for codepoint in present.tolist()]
    return table


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in every column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each element, zero-padded past the end."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values) + 1, "<u8", padded, strides=values.itemsize)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = (values ^ (values >> 32)) * ODD
    mixed ^= mixed >> 29
    mixed *= _SECOND_HASH_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, independent of its offset in ``data``."""
    word_counts = (sizes + 7) >> 3
    word_offsets = sizes_to_offsets(word_counts)
    byte_offsets = concat_ranges(0, word_counts) << 3
    words = sliding_uint64(data)[np.repeat(starts, word_counts) + byte_offsets]
    words[word_offsets[1:] - 1] <<= ((-sizes & 7) << 3).astype(np.uint64)
    remaining_bytes = (np.repeat(sizes, word_counts) - byte_offsets).astype(np.uint64)
    prefix_sums = np.cumsum(mix64(words + remaining_bytes * _SECOND_HASH_MULTIPLIER))[
        word_offsets[1:] - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= ODD
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
