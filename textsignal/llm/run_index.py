"""A run-length Burrows-Wheeler transform (BWT) index with streaming matching statistics.

The index is that of Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded
space" (2018). The one-pass matching statistics follow Boucher et al., "PHONI" (2021).
"""

from __future__ import annotations

import numpy as np

from textsignal.llm.arrays import sliding_uint64, sizes_to_offsets, find_run_starts

# Byte values are offset by two to reserve symbols for the end-of-text sentinel and the separator.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_SYMBOLS_PER_WORD = 4


class RunLengthIndex:
    """A run-length BWT index over byte strings, given as matrix rows and their lengths.

    Stores one BWT entry per run of equal symbols and samples the suffix array at both ends of each
    run. The text is retained for longest common extension (LCE) queries.
    """

    def __init__(self, strings: np.ndarray, lengths: np.ndarray):
        self.text = _concat_with_separators(strings, lengths)
        suffix_array = build_suffix_array(self.text)
        bwt = self.text[suffix_array - 1]

        self.first_rows = find_run_starts(bwt)
        self.last_rows = np.append(self.first_rows[1:], len(bwt)) - 1
        self.symbols = bwt[self.first_rows]
        self.first_samples = suffix_array[self.first_rows]
        self.last_samples = suffix_array[self.last_rows]

        # Sorting the runs by symbol gives the first column of the sorted suffixes, so the
        # LF mapping shifts every row of a run by the same offset.
        self._by_symbol = np.argsort(self.symbols, kind="stable")
        self._symbol_keys = (
            self.symbols[self._by_symbol].astype(np.int64) << 32 | self._by_symbol
        )
        run_lengths = self.last_rows - self.first_rows + 1
        self._moves = np.empty_like(self.first_rows)
        self._moves[self._by_symbol] = sizes_to_offsets(run_lengths[self._by_symbol])[
            :-1
        ]
        self._moves -= self.first_rows

        is_run_start = np.zeros(-(-len(bwt) // 64) * 64, bool)
        is_run_start[self.first_rows] = True
        self._start_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._run_before = sizes_to_offsets(np.bitwise_count(self._start_bits)) - 1
        self._words = sliding_uint64(self.text)

    def matching_statistics(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the byte length of the longest indexed match starting at each pattern position.

        All patterns are scanned together from right to left, one column at a time.
        """
        order = np.argsort(-lengths, kind="stable")
        columns = patterns[order].T.astype(np.int16, order="C") + _FIRST_BYTE
        match_lengths = np.zeros(columns.shape, np.int32)
        # Per pattern: the best-matching suffix's BWT row, text position and match length.
        state = np.zeros((3, len(order)), np.int64)
        for column in reversed(range(lengths.max(initial=0))):
            n_active = np.count_nonzero(lengths > column)
            symbol, (row, position, match_len) = (
                columns[column, :n_active],
                state[:, :n_active],
            )
            run = self._run_of(row)
            misses = np.flatnonzero(self.symbols[run] != symbol)
            if len(misses):
                jumped = self._jump(
                    symbol[misses], run[misses], position[misses], match_len[misses]
                )
                run[misses], row[misses], position[misses], match_len[misses] = jumped
            row += self._moves[run]
            position -= 1
            match_len += 1
            match_lengths[column, :n_active] = match_len
        return match_lengths.T[np.argsort(order)]

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_index = rows >> 6
        prefix_bits = self._start_bits[word_index] << (~rows & 63).view(np.uint64)
        return self._run_before[word_index] + np.bitwise_count(prefix_bits)

    def _jump(
        self,
        symbol: np.ndarray,
        run: np.ndarray,
        position: np.ndarray,
        match_len: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Jump to the previous or next run of ``symbol``, whichever preserves the longer match.

        If no run has the symbol, the match length is -1, so the next step brings it to zero.
        """
        insert_at = np.searchsorted(
            self._symbol_keys, symbol.astype(np.int64) << 32 | run
        )
        above = self._by_symbol[insert_at - 1]
        below = self._by_symbol.take(insert_at, mode="clip")
        runs = np.concatenate([above, below])
        rows = np.concatenate([self.last_rows[above], self.first_rows[below]])
        samples = np.concatenate([self.last_samples[above], self.first_samples[below]])
        limits = np.where(
            self.symbols[runs] == np.tile(symbol, 2), np.tile(match_len, 2), -1
        )
        lce = self._common_length(np.tile(position, 2), samples, limits)
        best = np.arange(len(run)) + len(run) * (lce[len(run) :] > lce[: len(run)])
        return runs[best], rows[best], samples[best], lce[best]

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length for each pair of text positions, capped at ``limits``."""
        lce = np.zeros_like(limits)
        active, offset = np.flatnonzero(limits > 0), 0
        while len(active):
            diff_bits = (
                self._words[left[active] + offset] ^ self._words[right[active] + offset]
            )
            lce[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 4
            offset += _SYMBOLS_PER_WORD
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lce, limits)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique zero sentinel."""
    size, prefix_len = len(text), _SYMBOLS_PER_KEY
    padded = np.append(text, np.zeros(prefix_len, text.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    rows = tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + prefix_len]
        prefix_len *= 2
    return suffix_array


def _concat_with_separators(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate strings as symbols, with a separator after each and a sentinel at the end."""
    symbols = np.pad(strings, ((0, 0), (0, 1))).astype(np.int16) + _FIRST_BYTE
    symbols[np.arange(len(strings)), lengths] = _SEPARATOR
    return np.append(
        symbols[np.arange(symbols.shape[1]) <= lengths[:, None]], np.int16(_END)
    )
