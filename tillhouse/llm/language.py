"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
stored slot by slot, one bit per language, so ANDing three slots gives a bitmask of all languages that contain
an n-gram. A language's score is the fraction of a text's n-grams that match its filter, corrected for the
filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    parent_indices,
)
from tillhouse.llm.sampling import in_sample
from tillhouse.llm.tasks import (
    prepare_workers,
    slices,
    to_valid_utf8,
    with_arrow_columns,
)
from tillhouse.llm.texts import LETTER, Texts, character_classes, spelling_characters
from tillhouse.plans.scratch import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (1, 3, 5)
_SLOT_BITS = 20
_NUM_HASHES = 3
_SLICE_SIZE = 2**17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``filters[i // 8, slot]`` belongs to language ``i``, so every eight languages take one megabyte.
    """

    languages: tuple[str, ...]
    filters: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, strings: pa.Array) -> tuple:
        """Return each text's top-scoring language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return [UNDETERMINED] * len(strings), np.zeros(len(strings))
        normalised = _NormalisedTexts(strings)
        hits = np.zeros((len(strings), len(self.filters), 8), np.int64)
        totals = np.zeros((len(strings), 1), np.int64)
        for ngram_hashes, text_indices in normalised.ngrams():
            slots, row_offsets = _bloom_slots(ngram_hashes), text_indices * 256
            for plane, bits in enumerate(self.filters):
                masks = np.bitwise_and.reduce([bits.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(strings)
                ).reshape(-1, 256)
                hits[:, plane] += mask_counts @ _BYTE_TO_BITS
            totals += mask_counts.sum(axis=1, keepdims=True)

        hit_rates = hits.reshape(len(strings), -1)[
            :, : len(self.languages)
        ] / np.maximum(totals, 1)
        corrected_rates = (
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)
        ).clip(0, 1)
        best_indices = np.where(
            normalised.has_letter, corrected_rates.argmax(axis=1), len(self.languages)
        )
        scores = corrected_rates.max(axis=1) * normalised.has_letter
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), scores


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` (0 to 1), computed over each full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    A text in an unknown script scores near 0. Ties go to the language whose name sorts first.
    """
    return with_arrow_columns(
        docs,
        to_valid_utf8("text"),
        model.predict,
        "lang_pred string, score double",
        _SLICE_SIZE,
    )


def train_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 10_000,
    max_ngrams: int = 200_000,
    min_ratio: float = 0.25,
) -> LanguageModel:
    """Train a model on the distinct ``text`` and ``lang`` pairs, skipping rows where either is null.

    A language with more than ``max_documents`` rows is downsampled by hash to about that many. Its filter keeps
    the n-grams whose relative frequency is at least ``1 / max_ngrams`` and at least ``min_ratio`` times their
    frequency in any other language. This excludes n-grams from quotations and mislabelled documents.
    """
    labelled = docs.select(
        to_valid_utf8("lang").alias("lang"), to_valid_utf8("text").alias("text")
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    fractions = {lang: max_documents / count for lang, count in doc_counts.items()}
    sample = labelled.filter(
        F.col("text").isNotNull()
        & in_sample(_lookup_by_language(fractions, "double"), "text")
    ).distinct()

    prepare_workers(docs.sparkSession)
    partial_counts = sample.sortWithinPartitions("lang").mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    counts = checkpoint(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = dict(sorted(counts.groupBy("lang").sum("count").collect()))
    selected_ngrams = (
        counts.withColumn("rate", F.col("count") / _lookup_by_language(totals, "long"))
        .filter(F.col("rate") * max_ngrams >= 1)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_ratio * F.col("top_rate"))
    )
    return _build_bloom_filters(selected_ngrams, tuple(totals))


def _lookup_by_language(values: dict, value_type: str) -> Column:
    lookup_map = F.create_map(
        *[F.lit(part) for entry in values.items() for part in entry]
    )
    return lookup_map.cast(f"map<string, {value_type}>")[F.col("lang")]


def _build_bloom_filters(
    ngrams: DataFrame, languages: tuple[str, ...]
) -> LanguageModel:
    """Build the filters in Spark and collect them as 64-bit words, so the filter size bounds the data sent to the driver."""
    lang_index = _lookup_by_language(
        {lang: i for i, lang in enumerate(languages)}, "long"
    )
    slots = [
        F.shiftrightunsigned("gram", _SLOT_BITS * probe).bitwiseAND(2**_SLOT_BITS - 1)
        for probe in range(_NUM_HASHES)
    ]
    bit_index = (
        F.shiftright(lang_index, 3) * 2**_SLOT_BITS + F.col("slot")
    ) * 8 + lang_index % 8
    packed_words = (
        ngrams.select("lang", F.explode(F.array(*slots)).alias("slot"))
        .select(
            F.shiftright(bit_index, 6).alias("word"),
            (bit_index % 64).cast("int").alias("place"),
        )
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, place))").alias("bits"))
        .toArrow()
    )
    filters = np.zeros((-(-len(languages) // 8), 2**_SLOT_BITS), np.uint8)
    filters.ravel().view("<i8")[packed_words["word"].to_numpy()] = packed_words[
        "bits"
    ].to_numpy()
    set_bit_counts = [
        np.count_nonzero(filters[i // 8] & 1 << i % 8) for i in range(len(languages))
    ]
    return LanguageModel(
        languages, filters, (np.array(set_bit_counts) / 2**_SLOT_BITS) ** _NUM_HASHES
    )


def _bloom_slots(ngram_hashes: np.ndarray) -> list[np.ndarray]:
    return [
        ngram_hashes >> _SLOT_BITS * probe & 2**_SLOT_BITS - 1
        for probe in range(_NUM_HASHES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for strings in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                for ngram_hashes, _ in _NormalisedTexts(strings).ngrams():
                    ngram_hashes, counts = np.unique(ngram_hashes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngram_hashes)),
                            "gram": ngram_hashes,
                            "count": counts,
                        }
                    )


class _NormalisedTexts:
    """Lowercased texts with a single separator before, between and after their runs of letters."""

    def __init__(self, strings: pa.Array):
        characters = Texts.of(pc.utf8_lower(strings)).characters()
        letter_indices = np.flatnonzero(
            character_classes().take(characters.points) == LETTER
        )
        self.has_letter = (
            np.diff(np.searchsorted(letter_indices, characters.bounds)) > 0
        )

        pad_positions = np.repeat(characters.bounds, 2)[1:-1]
        code_points = np.insert(
            characters.points * spelling_characters().take(characters.points),
            pad_positions,
            0,
        )
        bounds = lengths_to_offsets(np.diff(characters.bounds) + 2)
        keep_mask = code_points != 0
        keep_mask[1:] |= code_points[:-1] != 0
        keep_mask[bounds[:-1]] = True
        indices = np.flatnonzero(keep_mask)
        self._points = code_points[indices].astype(np.uint64)
        self._texts = parent_indices(np.searchsorted(indices, bounds))

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram hashes and their text indices for each n-gram order."""
        rolling_hashes = self._points
        is_valid = self._points != 0
        for order in range(1, max(_NGRAM_ORDERS) + 1):
            if order > 1:
                rolling_hashes = (
                    rolling_hashes[:-1] * GOLDEN_RATIO_64 + self._points[order - 1 :]
                )
            if order in _NGRAM_ORDERS:
                text_indices = self._texts[: len(rolling_hashes)]
                if order > 1:
                    is_valid = text_indices == self._texts[order - 1 :]
                yield mix64(rolling_hashes[is_valid] + np.uint64(order << 32)).view(
                    np.int64
                ), text_indices[is_valid]
