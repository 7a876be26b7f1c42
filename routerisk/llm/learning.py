"""Shared text classifier utilities: the holdout split, size-limited training samples and logistic regression."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.llm.words import to_list_array
from routerisk.llm.workers import apply_text_udf


def held_out() -> Column:
    """Return a predicate on `doc_id` that selects the 20% of documents held out for evaluation."""
    return F.expr("crc32(CAST(CAST(doc_id AS string) AS binary)) % 5 = 0")


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning `doc_id`, `text` and a boolean `label`.

    Rows with a null id or label are dropped, as are labels with no matching document. An id with multiple labels is
    positive if any of them is positive. An id with multiple texts uses the first in sort order.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col(label_col).cast("int") != 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(
            documents.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
        )
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def collect_labelled_features(
    sample: DataFrame, extract_features: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a training sample's feature matrix and labels, sorted by id. Texts stay on the executors."""
    n_features = extract_features(pa.array([""])).shape[1]

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_features(texts).ravel(), n_features * np.arange(len(texts) + 1)
        )

    features = sample.select(
        "doc_id",
        "label",
        apply_text_udf(sample.sparkSession, featurize_batch, "array<double>").alias(
            "row"
        ),
    )
    table = features.toArrow().sort_by("doc_id")
    return pc.list_flatten(table["row"]).to_numpy().reshape(-1, n_features), table[
        "label"
    ].to_numpy().astype(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class Calibration:
    """A logistic regression on a few dense features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.1,
        max_iter: int = 50,
    ) -> Self:
        """Fit by Newton's method with step halving. `l2_penalty` keeps the weights finite on separable data."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        weights = np.zeros(design_matrix.shape[1])

        def loss(candidate: np.ndarray) -> float:
            log_odds = design_matrix @ candidate
            return (
                np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
                + l2_penalty * (candidate @ candidate) / 2
            )

        for _ in range(max_iter):
            probs = sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (probs * (1 - probs))
            ) @ design_matrix + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (labels - probs) - l2_penalty * weights
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(weights[:-1], float(weights[-1]))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of features."""
        return sigmoid((features * self.weights).sum(axis=1) + self.intercept)
