"""Byte-level BPE encoding and decoding of a text column, without any shuffle."""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from tillhouse.llm.merging import BpeMerger
from tillhouse.llm.piece_cache import PieceCache
from tillhouse.llm.pretokenizer import find_piece_offsets
from tillhouse.llm.tasks import to_valid_utf8, with_arrow_columns
from tillhouse.llm.texts import Texts
from tillhouse.llm.vocabulary import Vocabulary

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"
_DECODED_SCHEMA = "decoded binary"
_SLICE_SIZE, _CACHE_SIZE = 2**18, 2**20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise ``text`` without truncation, adding ``token_ids`` and their byte offsets as ``token_offsets``.

    The offsets mark where each token starts, mapping any token span back to the text. Special tokens are
    treated as ordinary text. Null or empty text produces no tokens, and memory use for a long text is
    proportional only to its own length.
    """
    return with_arrow_columns(
        docs,
        to_valid_utf8("text"),
        Encoder(vocabulary).encode,
        _ENCODED_SCHEMA,
        _SLICE_SIZE,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token sequence may end inside a multi-byte character. A null or empty list
    decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    return with_arrow_columns(
        df,
        F.col("token_ids").cast("array<int>"),
        Decoder(vocabulary).decode,
        _DECODED_SCHEMA,
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python worker instead of two."""
    round_trip = partial(_round_trip, Encoder(vocabulary), Decoder(vocabulary))
    return with_arrow_columns(
        docs,
        to_valid_utf8("text"),
        round_trip,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        _SLICE_SIZE,
    )


class Encoder:
    """BPE encoder that caches token ids per piece and runs merges only on cache misses."""

    def __init__(self, vocabulary: Vocabulary):
        self._merger = BpeMerger(vocabulary)
        self._spellings = vocabulary.spellings()
        self._lengths = np.diff(Texts.of(self._spellings).bounds)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._ids, _CACHE_SIZE)

    def encode(self, strings: pa.Array) -> tuple[pa.Array, pa.Array]:
        texts = Texts.of(strings)
        piece_offsets = find_piece_offsets(texts.characters())
        ids, piece_id_offsets = self._cache.get(
            to_binary_array(texts.data, piece_offsets)
        )
        row_offsets = piece_id_offsets[np.searchsorted(piece_offsets, texts.bounds)]
        byte_offsets = lengths_to_offsets(self._lengths.take(ids))[:-1] - np.repeat(
            texts.bounds[:-1], np.diff(row_offsets)
        )
        return to_list_array(ids, row_offsets), to_list_array(
            byte_offsets.astype(np.int32), row_offsets
        )

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. A piece in the vocabulary maps directly to its id, even if no merges produce it."""
        vocab_ids = pc.index_in(pieces, self._spellings)
        return pc.if_else(
            vocab_ids.is_valid(),
            to_list_array(vocab_ids, np.arange(len(pieces) + 1)),
            self._merger.merge(pieces),
        )


class Decoder:
    """BPE decoder that looks up the bytes of all tokens in a slice in one vectorised operation."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings()

    def decode(self, id_lists: pa.Array) -> tuple[pa.Array]:
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        token_bytes = Texts.of(tokens)
        decoded = to_binary_array(token_bytes.data, token_bytes.bounds[row_offsets])
        if tokens.null_count:
            unknown_counts = np.diff(
                lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                    row_offsets
                ]
            )
            decoded = decoded.take(
                pa.array(np.arange(len(id_lists)), mask=unknown_counts > 0)
            )
        return (decoded,)


def _round_trip(encoder: Encoder, decoder: Decoder, strings: pa.Array) -> tuple:
    ids, offsets = encoder.encode(strings)
    return ids, offsets, *decoder.decode(ids)
