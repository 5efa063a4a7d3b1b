"""Flat-array representations of a batch of texts as bytes, characters or words."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

OTHER, LETTER, NUMBER, WHITE = range(4)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_code_point_table() -> pa.Array:
    """Build an array with one string per code point, replacing surrogates with question marks."""
    text = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return to_binary_array(data, _character_offsets(data)).cast(pa.large_string())


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to ``LETTER``, ``NUMBER``, ``WHITE`` or ``OTHER``."""
    characters = _build_code_point_table()
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[_WHITE_SPACE] = WHITE
    return classes


@cache
def spelling_characters() -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks, such as accents and vowel signs."""
    is_mark = pc.match_substring_regex(_build_code_point_table(), r"^\pM").to_numpy(
        zero_copy_only=False
    )
    return is_mark | (character_classes() == LETTER)


def byte_mask_excluding(separators: bytes) -> np.ndarray:
    """Return a mask that is true for every byte value not in ``separators``."""
    return ~np.isin(np.arange(256), list(separators))


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts. Nulls are treated as empty strings."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Texts:
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ascii_lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def characters(self) -> Characters:
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = _character_offsets(self.data)
        return Characters(code_points, offsets, np.searchsorted(offsets, self.bounds))

    def words(self, word_mask: np.ndarray) -> Words:
        """Extract the runs of bytes where ``word_mask`` is true as words. Words never cross text boundaries."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:])
        return Words(
            self.data[word_mask],
            lengths_to_offsets(ends + 1 - starts),
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Characters:
    """Code points, their byte offsets, and the text boundaries as code point indices."""

    points: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Words:
    """Concatenated word bytes, each word's byte offset, and the text boundaries as word indices."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        return to_binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, in 8-byte blocks."""
        lengths = np.diff(self.offsets)
        n_blocks = (lengths + 7) // 8
        block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        block_sizes = np.minimum(np.repeat(lengths, n_blocks) - block_offsets, 8)
        blocks = (
            self._eight_bytes(np.repeat(self.offsets[:-1], n_blocks) + block_offsets)
            & _LOW_BYTE_MASKS[block_sizes]
        )
        block_hashes = mix64(
            mix64(blocks)
            + (block_offsets + block_sizes).astype(np.uint64) * GOLDEN_RATIO_64
        )
        return np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1])

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``n_bytes`` bytes, and their prefixes of that length.

        Each prefix is packed into an integer, so ``n_bytes`` must be at most 8.
        """
        word_indices = np.flatnonzero(np.diff(self.offsets) >= n_bytes)
        return (
            word_indices,
            self._eight_bytes(self.offsets[word_indices]) & _LOW_BYTE_MASKS[n_bytes],
        )

    def _eight_bytes(self, offsets: np.ndarray) -> np.ndarray:
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))[offsets]
