"""A text quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal, the follow-the-regularised-leader algorithm of McMahan et al. (2013).
FTRL is sequential, so tasks train on shards of the examples and Spark averages their weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.llm.frames import hash_sample
from pledgecast.llm.ngrams import SparseVector, featurize
from pledgecast.llm.texts import map_blocks, to_utf8_bytes
from pledgecast.workspace import materialize

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifier.

    At most ``max_examples`` labelled documents are used, in shards of about ``shard_examples``.
    Each shard runs enough epochs to make at least ``steps`` updates, regardless of its size.
    ``alpha`` and ``beta`` set the per-feature learning rate; ``l1`` and ``l2`` are the
    regularisation strengths.
    """

    max_examples: int = 20_000
    shard_examples: int = 1_000
    order: int = 2
    n_features: int = 1 << 20
    steps: int = 8_000
    alpha: float = 8.0
    beta: float = 0.3
    l1: float = 0.05
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Weights for hashed n-gram features up to ``order``, with the intercept stored last."""

    weights: np.ndarray
    order: int

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality.

        Null and empty texts are scored from the intercept alone.
        """
        weights, order = self.weights, self.order

        def predict_proba(texts: list[bytes]) -> list[float]:
            vectors = (_with_intercept(text, order, len(weights) - 1) for text in texts)
            return [_sigmoid(weights[indices] @ values) for indices, values in vectors]

        return map_blocks(text, predict_proba, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        row = pa.table({"weights": [self.weights], "order": [self.order]})
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).toArrow()
        return cls(row["weights"][0].values.to_numpy(), row["order"][0].as_py())


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train on the documents whose ``key`` has a ``label`` of 0 (bad) or 1 (good) in ``labels``.

    Other labels and null keys are ignored. Documents are deduplicated by key and their labels are
    averaged. With no training examples, every text scores 0.5. The text is the only model input.
    """
    valid_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("id"))
        .agg(F.avg(label).alias("label"))
        .join(documents.select(F.col(key).alias("id")).distinct(), "id")
    )
    sampled_labels = materialize(
        hash_sample(materialize(valid_labels), "id", settings.max_examples)
    )
    n_shards = max(math.ceil(sampled_labels.count() / settings.shard_examples), 1)
    shard_weights = (
        documents.select(
            F.col(key).alias("id"), to_utf8_bytes(F.col(text)).alias("text")
        )
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy(F.pmod(F.hash("id"), n_shards).alias("shard"))
        .applyInArrow(
            lambda shard: _train_shard(shard, settings), "feature bigint, weight double"
        )
    )
    totals = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(settings.n_features + 1)
    weights[totals["feature"].to_numpy()] = totals["weight"].to_numpy() / n_shards
    return QualityModel(weights, settings.order)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Existing columns with these names are overwritten. Scoring is row-wise and needs no shuffle.
    """
    scored = documents.withColumn("score", model.score(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, unchanged."""
    return documents.filter(model.score(F.col(text)) >= threshold)


def fit_ftrl(
    examples: Sequence[SparseVector],
    labels: Sequence[float],
    settings: TrainingSettings,
) -> np.ndarray:
    """Run one FTRL-Proximal update per example, in input order, and return the weights."""
    z_accumulator = np.zeros(settings.n_features + 1)
    squared_grad_sum = np.zeros_like(z_accumulator)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for (indices, values), label in zip(examples, labels):
        z, n = z_accumulator[indices], squared_grad_sum[indices]
        sqrt_n = np.sqrt(n)
        weights = compute_weights(z, sqrt_n)
        gradient = (_sigmoid(weights @ values) - label) * values.astype(np.float64)
        n += gradient**2
        z_accumulator[indices] = (
            z + gradient - (np.sqrt(n) - sqrt_n) / settings.alpha * weights
        )
        squared_grad_sum[indices] = n
    return compute_weights(z_accumulator, np.sqrt(squared_grad_sum))


def _train_shard(shard: pa.Table, settings: TrainingSettings) -> pa.Table:
    vectors = [
        _with_intercept(text.as_py(), settings.order, settings.n_features)
        for text in shard["text"]
    ]
    id_order = np.argsort(shard["id"].to_numpy())
    rng = np.random.default_rng(0)
    n_epochs = math.ceil(settings.steps / len(vectors))
    example_indices = np.concatenate(
        [rng.permutation(id_order) for _ in range(n_epochs)]
    )
    labels = shard["label"].to_numpy()
    weights = fit_ftrl(
        [vectors[i] for i in example_indices], labels[example_indices], settings
    )
    features = np.flatnonzero(weights)
    return pa.table({"feature": features, "weight": weights[features]})


def _with_intercept(text: bytes, order: int, n_features: int) -> SparseVector:
    indices, values = featurize(text, order, n_features)
    return SparseVector(
        np.append(indices, n_features), np.append(values, np.float32(1))
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
