"""Utilities for ragged arrays stored as flat values and offsets.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the offsets of consecutive sequences with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    return sort_and_cap_duplicates(values, 1)


def sort_and_cap_duplicates(values: np.ndarray, max_count: int) -> np.ndarray:
    """Sort the values in ascending order, keeping at most ``max_count`` occurrences of each."""
    values = np.sort(values)
    keep_mask = np.ones(len(values), bool)
    keep_mask[max_count:] = values[max_count:] != values[:-max_count]
    return values[keep_mask]


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit keys to ``2 ** bits`` slots using Fibonacci hashing."""
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - bits)).view(
        np.int64
    )


class PairHashTable:
    """An immutable hash table from pairs of non-negative 32-bit integers to integers, with vectorised lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        keys = np.fromiter(
            (first << 32 | second for first, second in entries), np.int64, len(entries)
        )
        values = np.fromiter(entries.values(), np.int32, len(entries))
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys, self._values = np.full(2**self._bits, -1), np.full(
            2**self._bits, default, np.int32
        )
        while len(keys):
            slots = self._find(keys)
            self._keys[slots] = keys
            is_inserted = self._keys[slots] == keys
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values.take(self._find(first.astype(np.int64) << 32 | second))

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = hash_to_slots(keys, self._bits)
        stored_keys = self._keys.take(slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = next_slots = slots[collisions] + 1 & len(self._keys) - 1
            stored_keys = self._keys.take(next_slots)
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return slots
