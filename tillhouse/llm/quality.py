"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Each document is scored on several signals. A quantile sketch estimates the distribution for each language,
source and signal, and a document fails a signal if its value is an outlier. The thresholds are Tukey fences
based on the interquartile range (IQR) rather than fixed quantiles, so a clean source loses no documents.

The sketch counts values in geometrically growing buckets; see Masson, Rim and Lee, "DDSketch" (2019).
Sketches merge by adding counts, so the result does not depend on partitioning, order or retries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tasks import to_valid_utf8, unique_column_name, with_struct_fields
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUP = ("lang", "source")

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_SKETCH_VALUE = 1e-4


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``min_spread`` is a lower bound on its IQR, since the ratio may be zero for most texts.

    ``padding`` is added to the denominator as smoothing, so that one duplicate in three lines is not an outlier.
    """

    part: str
    whole: str
    min_spread: float
    can_be_too_low: bool = False
    padding: int = 0

    def value(self) -> Column:
        return F.try_divide(self.part, F.col(self.whole) + self.padding)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.4, can_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1, padding=5),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.1),
}


def assess_quality(
    docs: DataFrame, *, reach: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute quality counts once, fit thresholds on all documents and apply them. The output omits ``text``.

    See :func:`with_quality_counts` and :func:`apply_thresholds` for the added columns.
    """
    metrics = checkpoint(with_quality_counts(docs).drop("text"))
    thresholds = fit_thresholds(
        sketch_signals(metrics), reach=reach, min_documents=min_documents
    )
    return apply_thresholds(metrics, thresholds)


def drop_low_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return the rows of ``docs`` that :func:`apply_thresholds` keeps, with their columns unchanged.

    Null and empty texts are dropped, and duplicate rows get the same result. If ``thresholds`` is omitted,
    they are fitted in an extra scan of ``docs``.
    """
    metrics = with_quality_counts(
        docs.select("text", *GROUP, F.struct("*").alias("document"))
    )
    if thresholds is None:
        thresholds = fit_thresholds(sketch_signals(metrics))
    return apply_thresholds(metrics, thresholds).filter("kept").select("document.*")


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add quality counts computed over the full ``text``, splitting words on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``) and ``n_capitals``;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``: words in any word trigram that occurs more than once;
    - ``base_failed``: whether the text has fewer than 50 words, or more than half are in repeated trigrams.

    Null and empty texts get zero counts and therefore fail.
    """
    return with_struct_fields(
        docs, _let(F.coalesce(to_valid_utf8("text"), F.lit("")), _compute_text_counts)
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced, even inside lambdas."""
    return F.transform(F.array(value), func)[0]


def _compute_text_counts(text: Column) -> Column:
    def count_lines(lines: Column) -> Column:
        return F.array(F.size(F.array_distinct(lines)), F.size(lines))

    def count_words(words: Column) -> Column:
        return F.array(
            F.size(words),
            F.char_length(F.array_join(words, "")),
            _count_repeated_words(words),
        )

    def to_struct(counts: Column) -> Column:
        n_distinct_lines, n_lines, n_words, word_chars, n_repeats = (
            counts[i].cast("long") for i in range(5)
        )
        return F.struct(
            n_words.alias("n_words"),
            word_chars.alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (n_lines - n_distinct_lines).alias("n_dup_lines"),
            n_repeats.alias("n_repeat_words"),
            (
                (n_words < MIN_WORDS) | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words)
            ).alias("base_failed"),
            n_lines.alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )

    # Replacing and splitting on literal characters is much faster than regex matching.
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    words = F.array_remove(F.split(normalized, " "), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return _let(F.concat(_let(lines, count_lines), _let(words, count_words)), to_struct)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Trigrams are sorted by numeric hash; only collisions are compared as text."""

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def unpack_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def get_positions(entry: Column) -> Column:
        return F.array(*[entry["start"] + offset for offset in range(3)])

    candidates = _filter_duplicate_keys(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram),
        lambda e: F.shiftright(e, 32),
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, unpack_trigram), lambda entry: entry["words"]
    )
    return F.when(
        F.size(words) > 3,
        F.size(F.array_distinct(F.flatten(F.transform(repeated, get_positions)))),
    ).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return entries with a duplicate ``key``, which must be their leading sort key. Sorting makes this O(n log n)."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), filter_adjacent_duplicates)


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build quantile sketches from the documents that pass the base rules.

    Returns ``lang``, ``source``, ``signal``, ``bucket`` and ``count``. A sketch has at most about 1,500 buckets
    regardless of the document count. Sketches from several batches can be merged with a plain union.
    """
    values = F.create_map(
        *[
            item
            for name, signal in SIGNALS.items()
            for item in (F.lit(name), signal.value())
        ]
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(_MIN_SKETCH_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    observations = metrics.filter(~F.col("base_failed")).select(
        *GROUP, F.explode(values).alias("signal", "value")
    )
    return observations.groupBy(*GROUP, "signal", bucket.alias("bucket")).count()


def fit_thresholds(
    sketches: DataFrame, *, reach: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``: a map from signal name to ``low`` and ``high`` bounds.

    Each fence is ``reach`` interquartile ranges beyond its quartile. Groups with fewer than ``min_documents``
    fall back to their language's fences, or to corpus-wide fences if the language is also too small.
    """
    sketches = checkpoint(sketches)
    by_group = _compute_fences(sketches, GROUP, reach).toDF(*GROUP, "own", "own_size")
    by_language = _compute_fences(sketches, ["lang"], reach).toDF(
        "lang", "language", "language_size"
    )
    corpus_fences_json = (
        _compute_fences(sketches, [], reach)
        .select(F.to_json(F.col("fences")))
        .collect()[0][0]
    )
    fences = (
        F.when(F.col("own_size") >= min_documents, F.col("own"))
        .when(F.col("language_size") >= min_documents, F.col("language"))
        .otherwise(
            F.from_json(F.lit(corpus_fences_json), by_group.schema["own"].dataType)
        )
    )
    return lookup_join(by_group, by_language, ["lang"], null_safe=True).select(
        *GROUP, fences.alias("fences")
    )


def _compute_fences(
    sketches: DataFrame, keys: Sequence[str], reach: float
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's keys, fences and document count."""
    window = Window.partitionBy(*keys, "signal")
    ranked = (
        sketches.groupBy(*keys, "signal", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "rank": F.sum("count").over(window.orderBy("bucket")),
                "size": F.sum("count").over(window),
            }
        )
    )

    def quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(F.col("rank") >= probability * F.col("size"), F.col("bucket"))
        )
        return (
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (_BUCKET_GROWTH_FACTOR + 1)
        )

    min_spreads = F.create_map(
        *[
            F.lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.min_spread)
        ]
    )
    margin = reach * F.greatest(
        quantile(0.75) - quantile(0.25), min_spreads[F.col("signal")]
    )
    fence = F.struct(
        (quantile(0.25) - margin).alias("low"), (quantile(0.75) + margin).alias("high")
    )
    by_signal = ranked.groupBy(*keys, "signal", "size").agg(fence.alias("fence"))
    fences = F.map_from_entries(F.collect_list(F.struct("signal", "fence")))
    return by_signal.groupBy(*keys).agg(fences.alias("fences"), F.max("size"))


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``failed_signals`` and ``kept``, which is true if a document passes every signal and the base rules.

    A null language or source forms its own group. Fences are inclusive, and groups without thresholds pass
    every signal.
    """
    fences_col = unique_column_name(metrics, "fences")

    def flag_outlier(name: str, signal: Signal) -> Column:
        fence = F.col(fences_col)[name]
        too_low = (signal.value() < fence["low"]) & signal.can_be_too_low
        return F.when(too_low | (signal.value() > fence["high"]), name)

    failed = F.array_compact(
        F.array(*[flag_outlier(name, signal) for name, signal in SIGNALS.items()])
    )
    result = F.struct(
        (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_signals"),
    )
    joined = lookup_join(
        metrics,
        thresholds.withColumnRenamed("fences", fences_col),
        GROUP,
        null_safe=True,
    )
    return with_struct_fields(joined, result).drop(fences_col)
