"""Detect benchmark contamination in training documents, so that a model is not evaluated on its training data.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every 13-word
n-gram of a benchmark item is a pattern for a Wu-Manber search, whose alphabet is the benchmark vocabulary.
The patterns are broadcast, so the search does not shuffle the documents.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, distinct, parent_indices, concat_ranges
from tillhouse.llm.tasks import (
    to_valid_utf8,
    unique_column_name,
    with_arrow_columns,
    with_struct_fields,
)
from tillhouse.llm.texts import Texts, Words, byte_mask_excluding
from tillhouse.llm.wu_manber import WuManber
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

_WORD_BYTES = byte_mask_excluding(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HITS_SCHEMA = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"

BenchmarkItem = tuple[str, str]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_hit_percent: int = 5,
    block_chars: int = 2**23,
) -> DataFrame:
    """Search each full ``text`` for the word windows of the ``benchmark`` items (``item_id``, ``text``). Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    - ``hit_spans``: the contiguous spans of matched words, as zero-based positions with ``end`` exclusive;
    - ``item_ids``: the sorted, distinct IDs of the matching items, as strings;
    - ``contaminated``: whether there is a match and at least ``min_hit_percent`` of the words are covered.

    An item with fewer than ``window`` words is a single window. A null or empty text has no words, so such an item
    matches nothing and such a document is clean. All documents are clean if the benchmark is empty. A null
    ``item_id`` is reported as the empty string. A window shared by several items matches all of them.

    The benchmark is broadcast in blocks of at most ``block_chars`` characters plus one item. Each additional
    block costs one more scan of the documents, from which only the hits are checkpointed.
    """
    blocks = _iter_item_blocks(benchmark, block_chars)
    docs_with_hits = _find_benchmark_hits(docs, next(blocks, []), window)
    texts = docs.select("text", _text_digest().alias("digest"))
    extra_hits = [
        checkpoint(
            _find_benchmark_hits(texts, block, window)
            .filter(F.size("item_ids") > 0)
            .drop("text", "n_words")
            .distinct()
        )
        for block in blocks
    ]
    if extra_hits:
        docs_with_hits = _merge_block_hits(
            docs_with_hits, reduce(DataFrame.unionByName, extra_hits)
        )
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return with_struct_fields(
        docs_with_hits, F.struct(n_hit.alias("n_hit"))
    ).withColumn("contaminated", is_contaminated)


def _find_benchmark_hits(
    docs: DataFrame, items: Sequence[BenchmarkItem], window: int
) -> DataFrame:
    return with_arrow_columns(
        docs, to_valid_utf8("text"), _BenchmarkIndex(items, window).search, _HITS_SCHEMA
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[BenchmarkItem]]:
    items = benchmark.filter("text IS NOT NULL").select(
        F.coalesce(to_valid_utf8("item_id"), F.lit("")), to_valid_utf8("text")
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(item_id) + len(text) + 1
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _text_digest() -> Column:
    return F.unhex(F.sha2(to_valid_utf8("text"), 256))


def _merge_block_hits(docs_with_hits: DataFrame, extra_hits: DataFrame) -> DataFrame:
    """Merge in the hits from additional benchmark blocks. ``extra_hits`` has at most one row per text and block."""
    digest_col = unique_column_name(docs_with_hits, "digest")
    extra_col = unique_column_name(docs_with_hits, "more")
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_spans", "item_ids")
    ]
    hits_by_digest = extra_hits.groupBy(F.col("digest").alias(digest_col)).agg(
        F.struct(*agg_exprs).alias(extra_col)
    )

    def concat_and_sort(name: str) -> Column:
        return F.sort_array(F.coalesce(F.concat(name, F.col(extra_col)[name]), name))

    joined = lookup_join(
        docs_with_hits.withColumn(digest_col, _text_digest()),
        hits_by_digest,
        [digest_col],
    )
    merged = {
        "hit_spans": _merge_spans(concat_and_sort("hit_spans")),
        "item_ids": F.array_distinct(concat_and_sort("item_ids")),
    }
    return joined.withColumns(merged).drop(digest_col, extra_col)


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = last.withField("end", F.greatest(last["end"], span["end"]))
        updated_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(span["start"] <= last["end"], updated_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), merge_span)


def _words(strings: pa.Array) -> Words:
    texts = Texts.of(strings).ascii_lower()
    return texts.words(_WORD_BYTES.take(texts.data))


class _WindowIndex:
    """Inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        window_bytes = (
            sliding_window_view(symbols, length)[starts]
            .view(f"V{symbols.itemsize * length}")
            .ravel()
        )
        _, first_indices, pattern_ids = np.unique(
            window_bytes, return_index=True, return_inverse=True
        )
        self.matcher = WuManber(symbols, starts[first_indices], length)
        pattern_ids, self._items = _distinct_pairs(pattern_ids, item_indices)
        self._bounds = np.searchsorted(pattern_ids, np.arange(len(first_indices) + 1))

    def items_in(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, pattern) pairs into (text, item) pairs."""
        text_indices, pattern_ids = _distinct_pairs(text_indices, pattern_ids)
        counts = self._bounds[pattern_ids + 1] - self._bounds[pattern_ids]
        return (
            np.repeat(text_indices, counts),
            self._items[concat_ranges(self._bounds[pattern_ids], counts)],
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(first.astype(np.int64) << 32 | second), 2**32)


class _BenchmarkIndex:
    """Search index for one benchmark block.

    Each window length has its own Wu-Manber tables, so short items do not reduce the shift distance for longer ones.
    """

    def __init__(self, items: Sequence[BenchmarkItem], window: int):
        self._ids = pa.array(sorted({item_id for item_id, _ in items}), pa.string())
        item_indices = pc.index_in(
            pa.array([item_id for item_id, _ in items], pa.string()), self._ids
        ).to_numpy()
        words = _words(pa.array([text for _, text in items], pa.large_string()))
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()

        lengths = np.minimum(words.counts(), window)
        self._windows = []
        for length in distinct(lengths[lengths > 0]).tolist():
            row_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts()[row_indices] - length + 1
            starts = concat_ranges(words.bounds[row_indices], window_counts)
            self._windows.append(
                _WindowIndex(
                    symbols,
                    starts,
                    np.repeat(item_indices[row_indices], window_counts),
                    length,
                )
            )

    def search(self, strings: pa.Array) -> tuple:
        words = _words(strings)
        # Append an out-of-vocabulary sentinel to each text so that matches cannot cross text boundaries.
        oov_symbol = len(self._vocabulary)
        bounds = words.bounds + np.arange(len(strings) + 1)
        symbols = (
            pc.index_in(words.to_arrow(), self._vocabulary)
            .fill_null(oov_symbol)
            .to_numpy()
        )
        symbols = np.insert(symbols, words.bounds[1:], oov_symbol)
        position_to_text = parent_indices(bounds)

        is_hit = np.zeros(len(symbols), bool)
        pairs = [(position_to_text[:0], position_to_text[:0])]
        for window_index in self._windows:
            positions, pattern_ids = window_index.matcher.find(symbols)
            for offset in range(window_index.matcher.length):
                is_hit[positions + offset] = True
            pairs.append(
                window_index.items_in(position_to_text[positions], pattern_ids)
            )
        text_indices, item_indices = _distinct_pairs(*map(np.concatenate, zip(*pairs)))

        edges = np.flatnonzero(np.diff(is_hit, prepend=False))
        relative_edges = edges - bounds[position_to_text[edges]]
        spans = pa.StructArray.from_arrays(
            [relative_edges[::2], relative_edges[1::2]], ["start", "end"]
        )
        return (
            words.counts(),
            to_list_array(spans, np.searchsorted(edges[::2], bounds)),
            to_list_array(
                self._ids.take(item_indices),
                np.searchsorted(text_indices, np.arange(len(strings) + 1)),
            ),
        )
