"""Exact token counts for every prefix of a text, by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is compatible, meaning that
the pair is the encoding of its own bytes. A prefix's encoding therefore ends in the unique token compatible with
the last token of the preceding prefix, and its count is that shorter prefix's count plus one. The token list is
never materialized.

Each prefix count matches the tokenizer's output for the text truncated at that point, even in the middle of a
word. Counts can therefore decrease as the prefix grows.
"""

import re
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    PairHashTable,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    hash_to_slots,
)
from tillhouse.llm.merging import BpeMerger
from tillhouse.llm.piece_cache import PieceCache
from tillhouse.llm.pretokenizer import find_piece_offsets
from tillhouse.llm.tasks import to_valid_utf8, with_arrow_columns
from tillhouse.llm.texts import WHITE, Characters, Texts, character_classes
from tillhouse.llm.vocabulary import Vocabulary

_PAIR_CACHE_BITS = 21
# Vectorization is not worth the overhead for the few pieces above this length, or for batches below this many pairs.
_JOINT_STEPS, _FEW_PAIRS = 48, 100
# Pieces that split in two when their last letter is truncated.
_LONG_CONTRACTION_SUFFIXES = (b"'re", b"'ve", b"'ll")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, and check it against a token limit.

    ``over_limit`` flags texts with more than ``limit`` tokens, and ``fit_chars`` is the length of the longest
    prefix within the limit. Each special token counts as one token. Null and empty texts get zero counts.
    """
    if limit < 0:
        raise ValueError("a token budget cannot be negative")
    schema = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    return with_arrow_columns(
        docs,
        to_valid_utf8("text"),
        partial(PrefixCounter(vocabulary).against, limit),
        schema,
    )


def with_prefix_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prefix_tokens``: the token counts of the first 1, 2, ... characters of ``text`` (empty for null text).

    Persist the column to query it repeatedly with :func:`tokens_in_prefix` and :func:`longest_prefix`.
    """
    return with_arrow_columns(
        docs,
        to_valid_utf8("text"),
        PrefixCounter(vocabulary).listed,
        "prefix_tokens array<int>",
    )


def tokens_in_prefix(prefix_tokens: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return F.coalesce(
        F.get(
            prefix_tokens,
            F.least(F.lit(n_chars), F.size(prefix_tokens)).cast("int") - 1,
        ),
        F.lit(0),
    )


def longest_prefix(prefix_tokens: Column | str, limit: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``limit`` tokens."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= limit, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


class PrefixCounter:
    """Computes prefix token counts once per distinct piece and accumulates them across each text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _piece_tables(self) -> PieceCache:
        return PieceCache(_PieceCounter(self._vocabulary).tables)

    def against(self, limit: int, strings: pa.Array) -> tuple:
        tables = self.tables(strings)
        totals = np.array([table[-1] if len(table) else 0 for table in tables])
        fit_chars = [
            np.flatnonzero(table <= limit).max(initial=-1) + 1 for table in tables
        ]
        return pc.binary_length(strings).fill_null(0), totals, totals > limit, fit_chars

    def listed(self, strings: pa.Array) -> tuple[pa.Array]:
        tables = self.tables(strings)
        return (
            to_list_array(
                np.concatenate(tables),
                lengths_to_offsets([len(table) for table in tables]),
            ),
        )

    def tables(self, strings: pa.Array) -> list[np.ndarray]:
        """Return one array per text with the token count after each character."""
        tables = self._ordinary_tables(strings)
        special_masks = (
            pc.match_substring(strings, special)
            for special in self._vocabulary.special_tokens
        )
        for row in {
            row
            for mask in special_masks
            for row in pc.indices_nonzero(mask).to_pylist()
        }:
            tables[row] = self._table_with_specials(strings[row].as_py())
        return tables

    def _table_with_specials(self, text: str) -> np.ndarray:
        """Compute prefix counts for a text that contains special tokens.

        A partial special token counts as ordinary text. Once complete, it is one token and ends the preceding segment.
        """
        specials = sorted(self._vocabulary.special_tokens, key=len, reverse=True)
        *parts, tail = re.split(f"({'|'.join(map(re.escape, specials))})", text)
        segments = parts[::2]
        *tables, tail_table = self.tables(
            pa.array(
                [
                    segment + special[:-1]
                    for segment, special in zip(segments, parts[1::2])
                ]
                + [tail]
            )
        )
        chunks, total = [], 0
        for segment, table in zip(segments, tables):
            next_total = total + (table[len(segment) - 1] if segment else 0) + 1
            chunks += [table + total, [next_total]]
            total = next_total
        return np.concatenate([*chunks, tail_table + total])

    def _ordinary_tables(self, strings: pa.Array) -> list[np.ndarray]:
        texts = Texts.of(strings)
        characters = texts.characters()
        piece_offsets = find_piece_offsets(characters)
        piece_counts, _ = self._piece_tables.get(
            to_binary_array(texts.data, piece_offsets)
        )
        token_offsets = lengths_to_offsets(piece_counts[piece_offsets[1:] - 1]).astype(
            np.int32
        )
        counts_by_byte = np.append(
            np.int32(0),
            piece_counts + np.repeat(token_offsets[:-1], np.diff(piece_offsets)),
        )

        piece_indices, ends = _find_white_space_merges(characters, piece_offsets)
        if len(piece_indices):
            runs = [
                texts.data[start:end].tobytes()
                for start, end in zip(
                    piece_offsets[piece_indices].tolist(), ends.tolist()
                )
            ]
            piece_counts, bounds = self._piece_tables.get(
                pa.array(runs, pa.large_binary())
            )
            counts_by_byte[ends] = (
                token_offsets[piece_indices] + piece_counts[bounds[1:] - 1]
            )

        counts_by_char = counts_by_byte.take(characters.offsets)
        return [
            counts_by_char[start + 1 : end + 1] - counts_by_char[start]
            for start, end in pairwise(characters.bounds)
        ]


def _find_white_space_merges(
    characters: Characters, piece_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find whitespace runs whose last character starts the next piece, unless the text is truncated after it.

    Return the index of the first piece and the end byte offset of each run.
    """
    is_whitespace = character_classes().take(characters.points) == WHITE
    candidates = np.setdiff1d(
        np.flatnonzero(is_whitespace[:-1] & is_whitespace[1:]) + 1, characters.bounds
    )
    piece_indices = np.searchsorted(piece_offsets, characters.offsets[candidates])
    is_piece_start = piece_offsets[piece_indices] == characters.offsets[candidates]
    return (
        piece_indices[is_piece_start] - 1,
        characters.offsets[candidates[is_piece_start] + 1],
    )


class _PieceCounter:
    """Computes prefix counts within pieces by dynamic programming, vectorized across a batch, one byte per step."""

    def __init__(self, vocabulary: Vocabulary):
        self._merger = BpeMerger(vocabulary)
        # An empty sentinel token marks the start of a piece.
        self._spellings = pa.concat_arrays(
            [vocabulary.spellings(), pa.array([b""], pa.large_binary())]
        )
        self._start = len(self._spellings) - 1
        self._lengths, self._next_shorter = np.zeros((2, self._start + 1), np.int64)

        edges, token_by_node = {}, {}
        for token in sorted(vocabulary.ids, key=len):
            node, token_id = 0, vocabulary.ids[token]
            for byte in reversed(token):
                if node in token_by_node:
                    self._next_shorter[token_id] = token_by_node[node]
                node = edges.setdefault((node, byte), len(edges) + 1)
            token_by_node[node], self._lengths[token_id] = token_id, len(token)
        self._backward_trie = PairHashTable(edges, 0)
        self._token_at_node = np.array(
            [token_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )

        self._fits = lru_cache(2**16)(self._is_encoding)
        self._recent_pairs = np.full(2**_PAIR_CACHE_BITS, -1)
        self._recent_fits = np.zeros(2**_PAIR_CACHE_BITS, bool)

    def tables(self, pieces: pa.Array) -> pa.Array:
        """Return the token count after each byte of each piece."""
        texts = Texts.of(pieces)
        starts = texts.bounds[:-1] + np.arange(len(texts))
        lengths = np.diff(texts.bounds)
        last_tokens = self._longest_tokens(
            np.insert(texts.data.astype(np.int16), texts.bounds[:-1], 256)
        )
        counts = np.zeros(len(last_tokens), np.int32)

        for step in range(1, min(lengths.max(initial=0), _JOINT_STEPS) + 1):
            ends = starts[lengths >= step] + step
            while len(ends):
                tokens = last_tokens.take(ends)
                prev_ends = ends - self._lengths.take(tokens)
                counts[ends] = counts.take(prev_ends) + 1
                incompatible = np.flatnonzero(
                    ~self._all_fit(last_tokens.take(prev_ends) << 32 | tokens)
                )
                ends = ends.take(incompatible)
                last_tokens[ends] = self._next_shorter.take(tokens.take(incompatible))
        for start, length in zip(
            starts[lengths > _JOINT_STEPS].tolist(),
            lengths[lengths > _JOINT_STEPS].tolist(),
        ):
            self._finish(
                last_tokens.data,
                counts.data,
                range(start + _JOINT_STEPS + 1, start + length + 1),
            )

        is_contraction = pc.is_in(
            pieces, pa.array(_LONG_CONTRACTION_SUFFIXES, pieces.type)
        ).to_numpy(zero_copy_only=False)
        counts[starts[is_contraction] + 2] = 2
        return to_list_array(np.delete(counts, starts), texts.bounds)

    def _finish(self, last_tokens: memoryview, counts: memoryview, ends: range) -> None:
        lengths = self._lengths.data
        next_shorter = self._next_shorter.data
        for end in ends:
            token = last_tokens[end]
            while not self._fits(last_tokens[end - lengths[token]] << 32 | token):
                token = next_shorter[token]
            last_tokens[end], counts[end] = token, counts[end - lengths[token]] + 1

    def _longest_tokens(self, data: np.ndarray) -> np.ndarray:
        """Find the longest token ending at each position, the first candidate for that prefix's last token.

        The separator value 256 never occurs in a token.
        """
        longest = np.full(len(data), self._start)
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        while len(ends):
            nodes = self._backward_trie.get(nodes, data.take(ends - depth))
            active = np.flatnonzero(nodes)
            ends = ends.take(active)
            nodes = nodes.take(active)
            depth = depth + 1
            tokens = self._token_at_node.take(nodes)
            matches = np.flatnonzero(tokens >= 0)
            longest[ends.take(matches)] = tokens.take(matches)
        return longest

    def _all_fit(self, pairs: np.ndarray) -> np.ndarray:
        slots = hash_to_slots(pairs, _PAIR_CACHE_BITS)
        is_compatible = self._recent_fits.take(slots)
        misses = np.flatnonzero(self._recent_pairs.take(slots) != pairs)
        uncached = pairs[misses]
        is_compatible[misses] = (
            self._are_encodings(uncached)
            if len(misses) > _FEW_PAIRS
            else list(map(self._fits, uncached.tolist()))
        )
        self._recent_pairs[slots[misses]], self._recent_fits[slots[misses]] = (
            uncached,
            is_compatible[misses],
        )
        return is_compatible

    def _are_encodings(self, pairs: np.ndarray) -> np.ndarray:
        left, right = np.divmod(pairs, 2**32)
        token_bytes = Texts.of(
            self._spellings.take(np.column_stack([left, right]).ravel())
        )
        merged = self._merger.merge(
            to_binary_array(token_bytes.data, token_bytes.bounds[::2])
        )
        bounds = merged.offsets.to_numpy()
        return (np.diff(bounds) == 1 + (left != self._start)) & (
            merged.flatten().to_numpy()[bounds[1:] - 1] == right
        )

    def _is_encoding(self, pair: int) -> bool:
        """Check whether a token pair, packed into one integer, is the BPE encoding of its own bytes."""
        left, right = divmod(pair, 2**32)
        merged = self._merger.merge_one(
            self._spellings[left].as_py() + self._spellings[right].as_py()
        )
        return merged == ([right] if left == self._start else [left, right])
