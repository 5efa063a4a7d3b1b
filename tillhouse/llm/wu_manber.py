"""Wu-Manber search for multiple equal-length patterns in a sequence of integer symbols.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import GOLDEN_RATIO_64

_MAX_BLOCK_SIZE = 3
_MAX_SHIFT = 255
_LANE_SIZE = 256


class WuManber:
    """Matcher for the patterns ``symbols[start : start + length]``, which must be distinct."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._symbols, self._starts = symbols, starts
        self._block = min(_MAX_BLOCK_SIZE, (length + 1) // 2)
        self._bits = min(24, (len(starts) * length).bit_length() + 4)

        suffix_offset = length - self._block
        self._shifts = np.full(
            2**self._bits, min(suffix_offset + 1, _MAX_SHIFT), np.uint8
        )
        for offset in range(suffix_offset + 1):
            self._shifts[self._block_hash(symbols, starts + offset)] = min(
                suffix_offset - offset, _MAX_SHIFT
            )

        keys = self._bucket_key(symbols, starts)
        self._patterns = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._patterns]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern indices of all matches in ``text``, including overlapping ones."""
        positions = self.stops(text)
        keys = self._bucket_key(text, positions)
        cursors = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, "right")
        matched_ids = np.full(len(positions), -1)
        pending = np.flatnonzero(cursors < bucket_ends)
        while len(pending):
            candidate_ids = self._patterns[cursors[pending]]
            patterns = sliding_window_view(self._symbols, self.length)[
                self._starts[candidate_ids]
            ]
            is_match = (
                sliding_window_view(text, self.length)[positions[pending]] == patterns
            ).all(axis=1)
            matched_ids[pending[is_match]] = candidate_ids[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < bucket_ends[pending])]
        return positions[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match positions using the shift table. The scan is vectorized, with one cursor per lane."""
        num_windows = len(text) - self.length + 1
        cursors = np.arange(0, num_windows, _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hash(text, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def _block_hash(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[positions + offset].astype(np.uint64)
            ) * GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def _bucket_key(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return sort keys that bucket patterns by suffix hash and order each bucket by prefix hash."""
        suffix_hash = self._block_hash(symbols, starts + self.length - self._block)
        return suffix_hash << self._bits | self._block_hash(symbols, starts)
