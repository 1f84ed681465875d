"""Sparse linear models: feature vectors, bounded training samples and an online learner."""

import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.llm.ragged import Ragged
from sensepick.llm.text import iter_text_chunks, sanitize_text
from sensepick.sources.scratch import materialize


class SparseVectors(NamedTuple):
    """Sparse row vectors: each row's distinct feature indices, with values in the same layout."""

    features: Ragged
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.features.with_values(
            weights[self.features.values] * self.values
        ).sums()


class LogisticModel(NamedTuple):
    """A logistic regression over hashed features."""

    weights: np.ndarray
    bias: float

    def probabilities(self, vectors: SparseVectors) -> np.ndarray:
        return sigmoid(vectors.dot(self.weights) + self.bias)


class Ftrl(NamedTuple):
    """Follow-the-regularised-leader with per-feature learning rates (McMahan et al., 2013).

    Attributes:
        alpha: Learning rate scale.
        beta: Smoothing term that damps each feature's initial updates.
        l1: L1 penalty. A weight is exactly zero while its accumulated gradient is below this.
        l2: L2 (ridge) penalty.
        epochs: Number of passes over the examples, in input order.
    """

    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.1
    epochs: int = 4

    def fit(
        self, vectors: SparseVectors, targets: np.ndarray, n_features: int
    ) -> LogisticModel:
        """Fit a model to targets in [0, 1]. With no examples, the model always predicts 0.5."""
        # Treat the bias as an extra feature present in every example.
        z = np.zeros(n_features + 1)
        grad_sq_sums = np.zeros(n_features + 1)
        row_bounds = list(itertools.pairwise(vectors.features.offsets.tolist()))
        for _ in range(self.epochs):
            for (start, end), target in zip(row_bounds, targets.tolist()):
                indices = np.append(vectors.features.values[start:end], n_features)
                values = np.append(vectors.values[start:end], 1.0)
                old_sums = grad_sq_sums[indices]
                weights = self._leader(z[indices], old_sums)
                gradient = (sigmoid(weights @ values) - target) * values
                grad_sq_sums[indices] = new_sums = old_sums + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
                )
        weights = self._leader(z, grad_sq_sums)
        return LogisticModel(weights[:-1], float(weights[-1]))

    def _leader(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised linear loss.

        `z` is the accumulator of adjusted gradients, named as in the paper.
        """
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def sample_labelled_vectors(
    docs: DataFrame,
    labels: DataFrame,
    vectorize: Callable[[pa.Array], SparseVectors],
    max_examples: int,
    max_entries: int,
) -> tuple[SparseVectors, np.ndarray]:
    """Return the vectors and labels of a deterministic random sample of the labelled documents.

    `labels` has doc_id and an integer `label`. Null ids and labels are skipped. For duplicate ids,
    the highest label and the text that sorts first are used. Full texts are vectorized on the
    executors, and the sample is capped at `max_examples` rows and `max_entries` non-zero values.
    """

    def to_struct(vectors: SparseVectors) -> pa.StructArray:
        values = vectors.features.with_values(vectors.values.astype(np.float32))
        packed = [
            [row.tobytes() for row in rows] for rows in (vectors.features, values)
        ]
        fields = [
            pa.array(values.lengths),
            *(pa.array(rows, pa.binary()) for rows in packed),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "features", "values"])

    @F.arrow_udf("struct<size: long, features: binary, values: binary>")
    def vectorize_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct(vectorize(chunk)) for chunk in iter_text_chunks(texts)]
        )

    valid_labels = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.max("label"))
    )
    matched = valid_labels.toDF("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled = (
        matched.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sampled, "drawn")), "doc_id"
    )
    texts = texts.groupBy("draw", "label").agg(F.min(sanitize_text()).alias("text"))
    vectors = texts.select("draw", "label", vectorize_udf("text").alias("vector"))
    examples = materialize(vectors.selectExpr("draw", "label", "vector.*"), "examples")

    metadata = examples.select("draw", "label", "size").toArrow().sort_by("draw")
    metadata = metadata[
        : np.searchsorted(np.cumsum(metadata["size"].to_numpy()), max_entries, "right")
    ]
    return _fetch_vectors(examples, metadata), metadata["label"].to_numpy()


def _fetch_vectors(examples: DataFrame, metadata: pa.Table) -> SparseVectors:
    """Collect the vectors listed in `metadata` into preallocated arrays, one partition at a time."""
    sample_keys = metadata["draw"].to_pylist()
    sizes = metadata["size"].to_numpy()
    features = Ragged.of_lengths(np.zeros(sizes.sum(), np.int32), sizes)
    values = np.zeros(sizes.sum(), np.float32)
    slices_by_key = dict(
        zip(sample_keys, itertools.starmap(slice, itertools.pairwise(features.offsets)))
    )
    for row in (
        examples.where(F.col("draw") <= sample_keys[-1]).toLocalIterator()
        if sample_keys
        else ()
    ):
        features.values[slices_by_key[row.draw]] = np.frombuffer(row.features, np.int32)
        values[slices_by_key[row.draw]] = np.frombuffer(row.values, np.float32)
    return SparseVectors(features, values)
