"""Shingling, MinHash signatures, and pairwise comparison within a bounded-size tile of a posting list."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    distinct,
    mix64,
    parent_indices,
    concat_ranges,
)
from tillhouse.llm.texts import Texts, byte_mask_excluding

# A posting key packs the coordinate index into its high bits and the signature value into its low bits.
VALUE_BITS = 55
MAX_COORDINATES = 256

_WORD_BYTES = byte_mask_excluding(b" \t\n\v\f\r")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``min_percent``. The false negative rate is at most ``miss_rate`` for pairs exactly at the
    threshold, and much lower for more similar pairs. Shingles are compared by their 64-bit hashes.

    Signatures have ``coordinates`` values, of which the first ``screen_coordinates`` are computed for every text.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 128
    screen_coordinates: int = 28
    miss_rate: float = 1e-6

    def __post_init__(self):
        sizes_valid = (
            self.shingle_words > 0
            and 0 < self.screen_coordinates <= self.coordinates <= MAX_COORDINATES
        )
        if not (sizes_valid and 0 < self.min_percent <= 100 and self.miss_rate < 1):
            raise ValueError(f"{self} is out of range")
        if not self.min_screen_matches:
            raise ValueError(
                f"{self.screen_coordinates} coordinates cannot reach a miss rate of {self.miss_rate}"
            )

    @cached_property
    def min_screen_matches(self) -> int:
        return self._most_matches(self.screen_coordinates, self.miss_rate / 4)

    @cached_property
    def min_matches(self) -> int:
        return self._most_matches(self.coordinates, self.miss_rate * 3 / 4)

    def _most_matches(self, n: int, miss_rate: float) -> int:
        """Return the highest collision threshold for ``n`` coordinates that stays within ``miss_rate``."""
        similarity = self.min_percent / 100
        binomial_pmf = (
            comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        )
        return sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))

    def sketch(self, strings: pa.Array) -> tuple:
        """Return each text's distinct shingle count, 128-bit shingle set digest and screening signature."""
        sets = self._sets(strings)
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return (
            list(map(len, sets)),
            digests,
            _compute_signatures(sets, self.screen_coordinates),
        )

    def profile(self, strings: pa.Array) -> tuple:
        """Return each text's shingle set and full signature."""
        sets = self._sets(strings)
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )
        return shingles, _compute_signatures(sets, self.coordinates)

    def _sets(self, strings: pa.Array) -> list[np.ndarray]:
        texts = Texts.of(strings).ascii_lower()
        words = texts.words(_WORD_BYTES.take(texts.data))
        pad_width = self.shingle_words - 1
        # Zero-pad the end of each text so that a short text still yields one complete shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_width), 0)
        window_hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for offset in range(self.shingle_words):
            window_hashes = (
                window_hashes * GOLDEN_RATIO_64
                + padded[offset : offset + len(window_hashes)]
            )
        counts = np.where(
            words.counts() > 0, np.maximum(words.counts() - pad_width, 1), 0
        )
        shingles = mix64(
            window_hashes[
                concat_ranges(
                    words.bounds[:-1] + pad_width * np.arange(len(counts)), counts
                )
            ]
        )
        return [
            distinct(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts).tolist())
        ]

    def candidates_in(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's two blocks and return the rows of pairs with at least ``min_matches`` collisions.

        Each pair is listed in the ``partners`` column of one of its two rows. A pair is skipped if its nodes are
        already in the same component, if their set sizes differ too much to reach the threshold, or if they also
        share a posting list at a lower coordinate. ``probe`` holds truncated signature values, each with a low
        bit that flags whether the row is in that coordinate's posting list.
        """
        nodes, components, sizes, blocks = _columns_to_numpy(
            tile, "node", "component", "n_shingles", "block"
        )
        probes = (
            tile["probe"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        )
        key, low, high = (tile[name][0].as_py() for name in ("key", "low", "high"))
        values = probes >> 1
        prefixes = probes[:, : key >> VALUE_BITS]

        partners = [nodes[:0]] * len(nodes)
        is_paired = np.zeros(len(nodes), bool)
        is_eligible = blocks == high
        node_order = np.argsort(nodes)
        # Iterate in node order rather than input order so that a retried task lists each pair in the same row.
        for row in node_order[blocks[node_order] == low]:
            is_eligible[row] = False
            size_mask = 100 * np.minimum(
                sizes, sizes[row]
            ) >= self.min_percent * np.maximum(sizes, sizes[row])
            others = np.flatnonzero(
                is_eligible & size_mask & (components != components[row])
            )
            others = others[
                ~(
                    prefixes[others] == np.where(prefixes[row] & 1, prefixes[row], -1)
                ).any(axis=1)
            ]
            others = others[
                (values[others] == values[row]).sum(axis=1) >= self.min_matches
            ]
            if len(others):
                partners[row] = nodes[others]
                is_paired[row] = is_paired[others] = True
        partner_lists = to_list_array(
            np.concatenate(partners), lengths_to_offsets([len(ids) for ids in partners])
        )
        projected = tile.select(["key", "low", "high", "node", "component"])
        return projected.append_column("partners", partner_lists).filter(is_paired)

    def links_in(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidates by exact Jaccard similarity and return a spanning forest of component edges."""
        tile = tile.sort_by("node")
        nodes, components = _columns_to_numpy(tile, "node", "component")
        sets = tile["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        bitmaps = _build_shared_shingle_bitmaps(sets.flatten().to_numpy(), sizes)

        components = components.copy()
        left_ids = []
        right_ids = []
        for row, partners in enumerate(tile["partners"].to_numpy()):
            others = np.searchsorted(nodes, partners)
            others = others[components[others] != components[row]]
            if len(others):
                overlap = np.bitwise_count(bitmaps[others] & bitmaps[row]).sum(
                    axis=1, dtype=np.int64
                )
                is_similar = 100 * overlap >= self.min_percent * (
                    sizes[others] + sizes[row] - overlap
                )
                matched_components = distinct(components[others[is_similar]])
                left_ids += [components[row]] * len(matched_components)
                right_ids += matched_components.tolist()
                components[np.isin(components, matched_components)] = components[row]
        return pa.table(
            {
                "left": pa.array(left_ids, pa.int64()),
                "right": pa.array(right_ids, pa.int64()),
            }
        )


def _compute_signatures(sets: list[np.ndarray], n_coordinates: int) -> pa.Array:
    """Return the first ``n_coordinates`` MinHash values of each set as posting keys. Empty sets get no keys."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    coordinates = np.arange(n_coordinates, dtype=np.uint64)
    min_hashes = np.empty((len(starts), n_coordinates), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate, multiplier in enumerate(
        mix64(coordinates + GOLDEN_RATIO_64) | np.uint64(1)
    ):
        min_hashes[:, coordinate] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    keys = coordinates << np.uint64(VALUE_BITS) | min_hashes & np.uint64(
        2**VALUE_BITS - 1
    )
    return to_list_array(
        keys.ravel().view(np.int64), lengths_to_offsets((sizes > 0) * n_coordinates)
    )


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _build_shared_shingle_bitmaps(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    bits = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    rows = parent_indices(lengths_to_offsets(sizes))[is_shared]
    np.bitwise_or.at(
        bitmaps, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps
