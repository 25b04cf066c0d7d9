"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

The optimizer follows McMahan et al. (2013). Per-coordinate learning rates let rare words train as fast as common
ones, and L1 regularization zeroes all but a few hundred weights, so the model is cheap to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.batches import (
    mixed,
    offsets_to_segment_ids,
    map_texts_packed,
    chunk_texts,
    with_memory_release,
    unpack_arrays,
)
from countylens.llm.documents import doc_id, sanitize_text
from countylens.llm.words import ALPHANUMERIC, ODD_MULTIPLIER, distinct, hash_words
from countylens.workspace import checkpoint

# Words hash into the lower half of the feature space and word pairs into the upper half, so the far more numerous
# pairs cannot collide with a toxic word. The last index is the intercept.
_HALF_BITS = 21
_INTERCEPT_INDEX = 2 << _HALF_BITS
_ROW_SHIFT = _HALF_BITS + 2
# Distance 1 gives bigrams; distances 2 and 3 give skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_VALUE = 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and the training sample size limit.

    Online learning is sequential, so training uses a sample: up to ``max_per_label`` documents per label, chosen by
    lowest id hash. Examples are weighted to preserve the original class proportions.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 3.0
    l2: float = 0.01
    smoothing: float = 4.0
    epochs: int = 3
    max_per_label: int = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of at most 34 MB: non-zero ``weights``, their indices (``coordinates``) and ``prior`` log-odds."""

    coordinates: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return the probability that each whole text is toxic. Null or empty text gets the intercept-only score."""
        broadcast_weights = spark.sparkContext.broadcast(
            (self.coordinates, self.weights)
        )
        prior = self.prior

        @F.arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
            weights.put(*broadcast_weights.value)
            for texts in with_memory_release(batches):
                margins = []
                for chunk in chunk_texts(texts):
                    indices, offsets = hashed_features(texts[chunk])
                    terms = weights[indices] * compute_feature_values(indices, offsets)
                    margins.append(
                        np.add.reduceat(terms, offsets[:-1], dtype=np.float64)
                    )
                yield pa.array(_sigmoid(prior + np.concatenate(margins)))

        return predict_probability(sanitize_text(text_col))

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns."""
        return docs.filter(self.score(docs.sparkSession) < threshold)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``docs`` and ``labels`` (``doc_id``, ``toxic``). Features come from the text only.

    Features are hashed in parallel and checkpointed; a single task then streams through them once per epoch.

    Labels that are null, not 0 or 1, or have no matching document are ignored. An id with multiple labels is toxic if
    any of them is, and an id with multiple texts uses the maximum. With no labels, every score is 0.5.
    """
    grouped_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        doc_id()
    )
    labelled = checkpoint(
        grouped_labels.agg(F.expr("int(max(toxic)) AS toxic")).withColumn(
            "draw", F.xxhash64("doc_id")
        )
    )
    counts = dict(labelled.groupBy("toxic").count().collect())
    downsample_factors = [
        max(1.0, counts.get(label, 0) / config.max_per_label) for label in (0, 1)
    ]
    class_weights = [factor / min(downsample_factors) for factor in downsample_factors]
    prior = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    label_samples = [
        labelled.filter(f"toxic = {label}").orderBy("draw").limit(config.max_per_label)
        for label in (0, 1)
    ]

    sample = docs.select(doc_id(), "text").join(
        F.broadcast(label_samples[0].union(label_samples[1])), "doc_id"
    )
    examples = checkpoint(
        sample.groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
        .orderBy("draw")
        .select(
            "toxic",
            map_texts_packed(hashed_features, sanitize_text()).alias("features"),
        )
    )
    epoch_dfs = [
        examples.withColumn("epoch", F.lit(epoch)) for epoch in range(config.epochs + 1)
    ]
    train_df = reduce(DataFrame.union, epoch_dfs).coalesce(1)
    weights_df = train_df.mapInArrow(
        lambda batches: _train_ftrl(batches, class_weights, prior, config),
        "at INT, weight FLOAT",
    )
    return ToxicityModel(
        *(column.to_numpy() for column in weights_df.toArrow().columns), prior
    )


def _train_ftrl(
    batches: Iterator[pa.RecordBatch],
    class_weights: list[float],
    prior: float,
    config: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    """Count features per label in epoch 0, then train in the remaining epochs.

    Each feature is scaled by its log-count ratio (Wang and Manning 2012). Otherwise common words, which appear in
    every update, would overfit a small sample before the informative ones are learned. The scale factors are folded
    into the output weights.
    """
    learner = FtrlProximal(_INTERCEPT_INDEX + 1, config, prior)
    counts = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)

    def compute_scales(indices: np.ndarray) -> np.ndarray:
        class_sizes = counts[:, _INTERCEPT_INDEX:] + 1
        clean_counts, toxic_counts = (
            counts.take(indices, axis=1) * (class_sizes.sum() / class_sizes)
            + config.smoothing
        )
        return np.where(
            indices == _INTERCEPT_INDEX, 1, np.abs(np.log(toxic_counts / clean_counts))
        )

    for batch in (
        batch[chunk]
        for batch in with_memory_release(batches)
        for chunk in chunk_texts(batch["features"])
    ):
        features, offsets = unpack_arrays(batch["features"], np.int32)
        examples = (
            np.split(array, offsets[1:-1])
            for array in (features, compute_feature_values(features, offsets))
        )
        for indices, values, label, epoch in zip(
            *examples, batch["toxic"].to_pylist(), batch["epoch"].to_pylist()
        ):
            if epoch == 0:
                counts[label, indices] += 1
            else:
                learner.update(
                    indices,
                    values * compute_scales(indices),
                    label,
                    class_weights[label],
                )
    active = learner.active()
    yield pa.record_batch(
        {
            "at": active.astype(np.int32),
            "weight": learner.weights(active) * compute_scales(active),
        }
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices, concatenated, and the per-text offsets."""
    word_hashes, offsets = hash_words(texts, ALPHANUMERIC)
    row_prefixes = np.arange(len(offsets)) << _ROW_SHIFT
    word_rows = row_prefixes[offsets_to_segment_ids(offsets)]

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _HALF_BITS)).view(np.int64)

    keys = [row_prefixes[:-1] | _INTERCEPT_INDEX, word_rows | to_bucket(word_hashes)]
    for distance in _PAIR_DISTANCES:
        pair_hashes = mixed(
            word_hashes[:-distance] * ODD_MULTIPLIER
            + word_hashes[distance:]
            + np.uint64(distance)
        )
        keys.append(
            (word_rows[distance:] | 1 << _HALF_BITS | to_bucket(pair_hashes))[
                word_rows[distance:] == word_rows[:-distance]
            ]
        )
    unique_keys = distinct(np.concatenate(keys))
    return (unique_keys & ((1 << _ROW_SHIFT) - 1)).astype(np.int32), np.searchsorted(
        unique_keys, row_prefixes
    )


def compute_feature_values(indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return feature values, normalized by the square root of each text's vocabulary size to avoid length bias."""
    is_word = indices < 1 << _HALF_BITS
    vocab_sizes = np.add.reduceat(is_word, offsets[:-1], dtype=np.int64)
    values = np.repeat(
        (10 / np.sqrt(vocab_sizes + 20)).astype(np.float32), np.diff(offsets)
    )
    values[~is_word] *= _PAIR_VALUE
    values[offsets[1:] - 1] = 1
    return values


class FtrlProximal:
    """Online logistic regression that tracks an adjusted gradient sum and a squared gradient sum per feature."""

    def __init__(self, num_features: int, config: TrainingConfig, prior: float = 0.0):
        self.training, self.prior = config, prior
        self.sums = np.zeros(num_features, np.float32)
        self.squares = np.zeros(num_features, np.float32)

    def active(self) -> np.ndarray:
        """Return the indices of features with non-zero weight."""
        return np.flatnonzero(np.abs(self.sums) > self.training.l1)

    def weights(self, indices: np.ndarray) -> np.ndarray:
        """Return the current weights at the given feature indices."""
        sums, config = self.sums[indices], self.training
        inverse_rate = (config.beta + np.sqrt(self.squares[indices])) / config.alpha
        return (np.clip(sums, -config.l1, config.l1) - sums) / (
            inverse_rate + config.l2
        )

    def update(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float = 1.0,
    ) -> None:
        """Update the model with one example. Its feature indices must be distinct."""
        weights = self.weights(indices)
        squares = self.squares[indices]
        gradient = (
            float(sample_weight * (_sigmoid(self.prior + weights @ values) - label))
            * values
        )
        new_squares = squares + gradient * gradient
        self.sums[indices] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(squares)) / self.training.alpha * weights
        )
        self.squares[indices] = new_squares


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
