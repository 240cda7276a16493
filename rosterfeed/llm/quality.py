"""Text quality classification using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Each task trains on its own partition of the examples. Spark then sums the
per-task FTRL accumulators, and the final weights are computed from those sums.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.llm.arrays import columns, rolling_hashes
from rosterfeed.llm.runtime import required_group_count, stage
from rosterfeed.llm.texts import annotate_texts
from rosterfeed.operators.joins import semi_join

# Matches a run of letters and digits, or a run of punctuation.
TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
# Replaces any token equal to the previous one, so repetition is a single feature across all words.
REPEAT_TOKEN = 1 << 32
EXAMPLES_PER_TASK = 2_500


@dataclass(frozen=True)
class FeatureConfig:
    """Hashes word n-grams up to `longest_ngram` into `2 ** bits` features, plus a bias term."""

    bits: int = 18
    longest_ngram: int = 2

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and values (square roots of relative frequencies)."""
        tokens = np.fromiter(map(zlib.crc32, TOKEN_PATTERN.findall(text)), np.uint64)
        tokens[1:][tokens[1:] == tokens[:-1]] = REPEAT_TOKEN
        ngrams = np.concatenate(
            [rolling_hashes(tokens, n + 1) for n in range(self.longest_ngram)]
        )
        hashed = (ngrams >> np.uint64(64 - self.bits)).astype(np.int32)
        indices, counts = np.unique(hashed, return_counts=True)
        return np.append(indices, self.size - 1), np.append(
            np.sqrt(counts / len(ngrams)), 1.0
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.0001
    epochs: int = 10

    def leader(self, linear: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        return (
            -np.sign(linear)
            * np.maximum(np.abs(linear) - self.l1, 0)
            / (curvature + self.l2)
        )

    def learn(self, examples: pa.Table, num_features: int) -> pa.Table:
        """Run online updates in a deterministic order and return the per-feature accumulators."""
        examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
        vectors = [
            (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
            for indices, values, label in zip(
                *examples.select(["slots", "values", "label"]).columns
            )
        ]
        linear = np.zeros(num_features)
        squared_grads = np.zeros(num_features)
        for indices, values, label in vectors * self.epochs:
            curvature = self._curvature(squared_grads[indices])
            weights = self.leader(linear[indices], curvature)
            gradient = (_sigmoid(weights @ values) - label) * values
            squared_grads[indices] += gradient**2
            linear[indices] += (
                gradient
                - (self._curvature(squared_grads[indices]) - curvature) * weights
            )
        updated_indices = np.flatnonzero(squared_grads)
        return pa.table(
            {
                "slot": updated_indices,
                "linear": linear[updated_indices],
                "curvature": self._curvature(squared_grads[updated_indices]),
            }
        )

    def _curvature(self, squared_grads: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(squared_grads)) / self.alpha


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A model with one weight per feature: 2 MiB by default, regardless of corpus size."""

    features: FeatureConfig
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        indices, values = self.features.of(text)
        return _sigmoid(self.weights[indices] @ values)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    features: FeatureConfig = FeatureConfig(),
    learner: FtrlParams = FtrlParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a model on the texts of at most `max_examples` labelled ids, sampled by hash.

    Labels other than 0 and 1, null ids and ids with no matching document are ignored. Multiple
    labels for an id are averaged, and an id with multiple texts uses the first in sort order. With
    no training examples, all weights are zero and every text scores 0.5.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = semi_join(doc_labels, texts, ["id"]).withColumn(
        "draw", F.xxhash64("id")
    )
    sample = stage(matched_labels.orderBy("draw").limit(max_examples))
    num_tasks = required_group_count(sample.count(), EXAMPLES_PER_TASK)

    examples = texts.join(F.broadcast(sample), "id").groupBy("draw", "label")
    vectors = annotate_texts(
        examples.agg(F.min("text").alias("text")),
        "text",
        lambda batch: [features.of(text) for text in batch],
        "slots array<int>, values array<double>",
    )
    accumulators = (
        vectors.select(
            "draw", "label", "slots", "values", F.pmod("draw", num_tasks).alias("task")
        )
        .groupBy("task")
        .applyInArrow(
            lambda partition: learner.learn(partition, features.size),
            "slot long, linear double, curvature double",
        )
        .groupBy("slot")
        .agg(F.sum("linear").alias("linear"), F.sum("curvature").alias("curvature"))
    )
    indices, linear, curvature = columns(
        accumulators.toArrow(), "slot", "linear", "curvature"
    )
    weights = np.zeros(features.size)
    weights[indices] = learner.leader(linear, curvature)
    return QualityModel(features, weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Each row is scored on its full text only, so duplicate rows get the same score. Null and empty
    texts are scored using only the bias term. Existing columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = annotate_texts(
        docs,
        text_column,
        lambda batch: [(broadcast_model.value.score(text),) for text in batch],
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sigmoid(logit: float) -> float:
    return float(0.5 + 0.5 * np.tanh(logit / 2))
