"""Bloom filter for pre-filtering rows during a scan when the key set is too large to broadcast."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.scratch import checkpoint

# A key sets one bit in each 64-bit word of its block. At 16 keys per block, the false positive rate is about 1 in 300.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
_BLOCK_BYTES = 64
# Types for which equal values are guaranteed to have equal hashes.
_HASHABLE_TYPES = {"int", "bigint", "date", "string"}


class BloomFilter:
    """A blocked Bloom filter over ``keys_df``, stored as a table with a broadcast size of at most ``max_bytes``.

    It needs 4 bytes per key. A smaller budget raises the false positive rate but never causes false negatives.
    """

    def __init__(self, keys_df: DataFrame, max_bytes: int):
        self._types = dict(keys_df.dtypes)
        num_blocks = max(
            1, min(keys_df.count() // _KEYS_PER_BLOCK, max_bytes // _BLOCK_BYTES)
        )
        key_hash = F.xxhash64(*keys_df.columns)
        self._block = F.pmod(
            F.shiftright(key_hash, 6 * _WORDS_PER_BLOCK), F.lit(num_blocks)
        )
        self._bits = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_WORDS_PER_BLOCK)
        ]
        words = [
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
            for bit in self._bits
        ]
        self._blocks = checkpoint(
            keys_df.groupBy(self._block.alias("block")).agg(*words)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and candidate matches. Each result scans ``df`` separately."""
        input_types = dict(df.dtypes)
        if any(
            input_types.get(name) != dtype or dtype not in _HASHABLE_TYPES
            for name, dtype in self._types.items()
        ):
            return df.limit(0), df
        block_column, *word_columns = bloom_columns = [
            f"_bloom_{i}" for i in range(1 + _WORDS_PER_BLOCK)
        ]
        joined_df = df.join(
            F.broadcast(self._blocks.toDF(*bloom_columns)),
            self._block == F.col(block_column),
            "left",
        )
        all_bits_set = reduce(
            and_,
            [F.bit_get(word, bit) == 1 for word, bit in zip(word_columns, self._bits)],
        )
        might_match = F.coalesce(all_bits_set, F.lit(False))
        return joined_df.filter(~might_match).drop(*bloom_columns), joined_df.filter(
            might_match
        ).drop(*bloom_columns)
