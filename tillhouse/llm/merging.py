"""Byte-pair encoding (BPE): start from single bytes and repeatedly merge the lowest-ranked pair, leftmost first."""

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import PairHashTable, to_list_array
from tillhouse.llm.texts import Texts
from tillhouse.llm.vocabulary import Vocabulary

# Longer pieces are too rare to benefit from vectorization, so they are merged one at a time.
_MAX_ROW_WIDTH = 48
_TOMBSTONE = -1


class BpeMerger:
    """Applies a vocabulary's BPE merges in rank order."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        rank_to_id = dict(vocabulary.merges.values())
        self._made = np.array(
            [
                rank_to_id.get(rank, _TOMBSTONE)
                for rank in range(max(rank_to_id, default=0) + 1)
            ],
            np.int32,
        )
        self._ranks = PairHashTable(
            {pair: rank for pair, (rank, _) in vocabulary.merges.items()},
            len(self._made),
        )
        self._packed_ranks = {
            left << 32 | right: rank
            for (left, right), (rank, _) in vocabulary.merges.items()
        }

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each piece in a batch, using vectorized merges.

        Pieces are the rows of a matrix that shrinks by one column per step. A piece is added when the matrix
        width equals its length, and removed when it has no mergeable pairs left.
        """
        pieces = Texts.of(pieces)
        starts = pieces.bounds[:-1]
        lengths = np.diff(pieces.bounds)
        byte_tokens = np.array(self._byte_ids, np.int32).take(pieces.data)
        byte_pair_ranks = self._ranks.get(byte_tokens[:-1], byte_tokens[1:])
        merged = np.full(len(byte_tokens), _TOMBSTONE, np.int32)
        for start, length in zip(
            starts[lengths > _MAX_ROW_WIDTH], lengths[lengths > _MAX_ROW_WIDTH]
        ):
            ids = self.merge_one(pieces.data[start : start + length].tobytes())
            merged[start : start + len(ids)] = ids

        max_width = min(lengths.max(initial=0), _MAX_ROW_WIDTH)
        offsets = starts[:0, None]
        tokens = np.empty((0, max_width), np.int32)
        ranks = tokens[:, 1:]
        for width in range(max_width, 0, -1):
            new_indices = starts[lengths == width, None] + np.arange(width)
            offsets = np.concatenate([offsets, new_indices[:, :1]])
            tokens = np.concatenate([tokens, byte_tokens[new_indices]])
            ranks = np.concatenate([ranks, byte_pair_ranks[new_indices[:, :-1]]])
            is_done = ranks.min(axis=1, initial=len(self._made)) == len(self._made)
            merged[offsets[is_done] + np.arange(width)] = tokens[is_done]
            if width > 1:
                offsets, (tokens, ranks) = offsets[~is_done], self._merge_best_pairs(
                    tokens[~is_done], ranks[~is_done]
                )
        valid_indices = np.flatnonzero(merged != _TOMBSTONE)
        return to_list_array(
            merged[valid_indices], np.searchsorted(valid_indices, pieces.bounds)
        )

    def _merge_best_pairs(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and update the ranks of the two adjacent pairs."""
        rows = np.arange(len(tokens))
        best_col = ranks.argmin(axis=1)
        merged_ids = self._made.take(ranks[rows, best_col])
        is_before = np.arange(ranks.shape[1]) < best_col[:, None]
        tokens = np.where(is_before, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, best_col] = merged_ids
        for pair_col in (best_col - 1, best_col):
            valid_rows = np.flatnonzero((pair_col >= 0) & (pair_col < ranks.shape[1]))
            left = valid_rows * tokens.shape[1] + pair_col[valid_rows]
            ranks.put(
                left - valid_rows,
                self._ranks.get(tokens.take(left), tokens.take(left + 1)),
            )
        return tokens, ranks

    def merge_one(self, piece: bytes) -> list[int]:
        """Return the token IDs of one piece in O(n log n) time, using a heap over a doubly linked list."""
        get_rank = self._packed_ranks.get
        rank_to_id = self._made.data
        size = len(piece)
        tokens = [*map(self._byte_ids.__getitem__, piece), _TOMBSTONE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if (rank := get_rank(tokens[left] << 32 | tokens[right])) is not None:
                heappush(heap, (rank, left))

        for pos in range(size - 1):
            push_pair(pos, pos + 1)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) == rank:
                tokens[pos], tokens[right_pos] = rank_to_id[rank], _TOMBSTONE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos], pos)
                push_pair(pos, next_pos[pos])
        return [token for token in tokens if token != _TOMBSTONE]
