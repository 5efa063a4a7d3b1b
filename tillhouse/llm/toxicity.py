"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The features are unigrams, word stems, bigrams and 1-skip bigrams. Counts are capped and not normalized by text
length, so a toxic term contributes equally in long and short texts, and more when repeated. Shards of the
labelled data are fitted in parallel with FTRL-proximal, and their weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sort_and_cap_duplicates,
    distinct,
    mix64,
    parent_indices,
)
from tillhouse.llm.ftrl import Ftrl
from tillhouse.llm.sampling import in_sample
from tillhouse.llm.tasks import (
    prepare_workers,
    slices,
    to_valid_utf8,
    with_arrow_columns,
)
from tillhouse.llm.texts import NUMBER, Texts, character_classes, spelling_characters
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint_as_parquet

MAX_WEIGHTS = 2**22

_STEM_BYTES = (4, 5, 6, 7)
_PAIR_DISTANCES = (1, 2)
_MAX_FEATURE_COUNT = 4
_BIAS = -1
_PREFILTER_BITS = 20
_SLICE_SIZE = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model stored as sorted 32-bit feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the low hash bits that rejects most of a text's features before the binary search."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.features & len(prefilter) - 1] = True
        return prefilter

    def predict(
        self, strings: pa.Array, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        occurrences = _features(strings)
        candidates = occurrences[self._sieve.take(occurrences & len(self._sieve) - 1)]
        text_indices, features = np.divmod(
            sort_and_cap_duplicates(candidates, _MAX_FEATURE_COUNT), 2**32
        )
        indices, is_known = _places(self.features, features)
        margins = self.bias + np.bincount(
            text_indices[is_known], self.weights[indices[is_known]], len(strings)
        )
        scores = 0.5 + 0.5 * np.tanh(margins / 2)
        return scores, (scores >= threshold).astype(np.int32)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null and empty texts have no features, so their score depends only on the bias.
    """
    predict = partial(model.predict, threshold=threshold)
    return with_arrow_columns(
        docs, to_valid_utf8("text"), predict, "score double, predicted int", _SLICE_SIZE
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 40_000,
    shard_bytes: int = 2**24,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs``, joined on ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Labels are downsampled by hash to about ``max_documents`` if there are more, and each task fits about
    ``shard_bytes`` of text. Null ids and labels are ignored. Identical texts are deduplicated and treated as toxic
    if any copy is. With no examples, the model scores every text 0. The ``MAX_WEIGHTS`` largest weights are kept.
    """
    valid_labels_df = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).dropna()
    sampled_df = valid_labels_df.filter(
        in_sample(max_documents / max(valid_labels_df.count(), 1), "doc_id")
    )
    texts_df = docs.select(
        "doc_id", F.coalesce(to_valid_utf8("text"), F.lit("")).alias("text")
    )
    labelled_df = (
        lookup_join(texts_df, sampled_df, ["doc_id"], "inner")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples_df = checkpoint_as_parquet(
        labelled_df.withColumn("size", F.octet_length("text") + 1), "examples"
    )
    n_shards = math.ceil(
        (examples_df.agg(F.sum("size")).collect()[0][0] or 1) / shard_bytes
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _fit_shard(shard, ftrl)

    prepare_workers(docs.sparkSession)
    sharded_df = examples_df.withColumn(
        "shard", F.pmod(F.xxhash64("text"), F.lit(n_shards)).cast("int")
    )
    shard_models = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    shard_models = shard_models.applyInArrow(
        fit_shard, "feature long, weight double, examples long"
    )
    merged = (
        shard_models.groupBy("feature")
        .agg(
            F.sum(F.col("weight") * F.col("examples")).alias("weight"),
            F.sum("examples").alias("examples"),
        )
        .orderBy(F.col("feature") != _BIAS, F.abs("weight").desc(), "feature")
        .limit(MAX_WEIGHTS)
        .toArrow()
        .sort_by("feature")
    )
    features, weights, counts = (column.to_numpy() for column in merged.columns)
    if not len(features):
        return ToxicityModel(features, weights, -math.inf)
    return ToxicityModel(features[1:], weights[1:] / counts[0], weights[0] / counts[0])


def _features(strings: pa.Array) -> np.ndarray:
    """Extract all feature occurrences, packing the text index into the high 32 bits and the hash into the low 32."""
    texts = Texts.of(pc.utf8_lower(strings))
    characters = texts.characters()
    word_mask = spelling_characters().take(characters.points) | (
        character_classes().take(characters.points) == NUMBER
    )
    words = texts.words(np.repeat(word_mask, np.diff(characters.offsets)))
    hashes = words.hashes()
    text_indices = parent_indices(words.bounds)

    groups = [(hashes, text_indices)]
    groups += [
        (stems * GOLDEN_RATIO_64, text_indices[indices])
        for indices, stems in map(words.stems, _STEM_BYTES)
    ]
    for distance in _PAIR_DISTANCES:
        same_text = text_indices[:-distance] == text_indices[distance:]
        groups.append(
            (
                (hashes[:-distance] * GOLDEN_RATIO_64 + hashes[distance:])[same_text],
                text_indices[distance:][same_text],
            )
        )
    packed = [
        indices << 32
        | (mix64(ngrams + np.uint64(group_id)) >> np.uint64(32)).view(np.int64)
        for group_id, (ngrams, indices) in enumerate(groups)
    ]
    return np.concatenate(packed)


def _places(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, keys)
    is_known = indices < len(sorted_values)
    is_known[is_known] = sorted_values[indices[is_known]] == keys[is_known]
    return indices, is_known


def _fit_shard(shard: pa.Table, ftrl: Ftrl) -> pa.Table:
    order = pc.sort_indices(shard["text"]).to_numpy()
    examples = [
        features
        for chunk in shard["text"].chunks
        for features in _iter_feature_arrays(chunk)
    ]
    labels, examples = shard["toxic"].to_numpy()[order] > 0, [
        examples[row] for row in order
    ]

    vocabulary = _find_recurring_features(examples)
    counts = np.zeros((2, len(vocabulary)))
    for row, features in enumerate(examples):
        indices, is_known = _places(vocabulary, features)
        np.add.at(counts[int(labels[row])], indices[is_known], 1.0)
        examples[row] = np.append(indices[is_known], len(vocabulary)).astype(np.int32)

    scales = np.append(
        _compute_feature_scales(counts, np.bincount(labels, minlength=2)), 1
    )
    weights = (
        ftrl.fit(
            [features[scales[features] > 0] for features in examples], labels, scales
        )
        * scales
    )
    keep_mask = np.append(weights[:-1] != 0, True)
    features = np.append(vocabulary.astype(np.int64), _BIAS)[keep_mask]
    return pa.table(
        {
            "feature": features,
            "weight": weights[keep_mask],
            "examples": np.full(len(features), len(labels)),
        }
    )


def _iter_feature_arrays(texts: pa.Array) -> Iterator[np.ndarray]:
    for strings in slices(texts, _SLICE_SIZE):
        occurrences = sort_and_cap_duplicates(_features(strings), _MAX_FEATURE_COUNT)
        for start, end in pairwise(
            np.searchsorted(occurrences, np.arange(len(strings) + 1) << 32)
        ):
            yield occurrences[start:end].astype(np.uint32)


def _find_recurring_features(examples: list[np.ndarray]) -> np.ndarray:
    """Return the features present in at least two examples. Most occur in just one and would only cause overfitting."""
    occurrences = np.concatenate([distinct(features) for features in examples])
    occurrences.sort()
    return distinct(occurrences[1:][occurrences[1:] == occurrences[:-1]])


def _compute_feature_scales(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute a scale from 0 to 1 for each feature, reflecting confidence that its frequency differs between classes.

    Scaling features by their log-count ratio (Wang and Manning, 2012) prevents many common words from outweighing
    one discriminative word when labels are scarce. The ratio is first reduced by two standard errors.
    """
    prior = (class_sizes + 1) / (class_sizes.sum() + 2)
    rates = (counts + prior[:, None]) / (class_sizes + 1)[:, None]
    log_ratio = np.abs(np.log(rates[1] / rates[0]))
    std_error = np.sqrt((1 / (counts + 1)).sum(axis=0))
    return ((log_ratio - 2 * std_error) / 3).clip(0, 1)
