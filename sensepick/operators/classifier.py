"""A multinomial Naive Bayes topic classifier over TF-IDF weights, trained in one aggregation.

MLlib's trainer shuffles a dense vector of the full hash width per topic and task, and it reindexes
the classes. This implementation sums only observed (topic, feature) pairs and preserves topic ids.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.functions import vectors
from sensepick.functions.kernels import SparseMatrix, SparseRows
from sensepick.operators.partitioning import get_input_bytes, salted_join
from sensepick.settings import DEFAULT_SETTINGS, HASH_WIDTH
from sensepick.sources.scratch import materialize
from sensepick.sources.shared_arrays import share

# Every vector is scored against every topic, so higher label cardinality is treated as an error.
MAX_TOPICS = 100_000
# A fully dense model with this many topics takes 580 MiB. Larger models use a shuffle join.
MAX_BROADCAST_TOPICS = 64
# Collect a broadcast model in chunks of about this on-disk size, well below the result size limit.
FETCH_BYTES = 32 << 20
# Topics whose log scores are within this margin of the maximum are treated as tied.
TIE_MARGIN = 1e-9

PREDICTION_TYPE = "struct<topic: int, log_score: double>"


class Topic(NamedTuple):
    """Per-class parameters. `log_unseen` is the log likelihood of a feature unseen in the class."""

    topic: int
    log_prior: float
    log_unseen: float


def build_training_set(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `topic` and `vector` for labelled articles with a non-zero vector."""
    valid_labels = labels.where("topic IS NOT NULL").selectExpr("doc_id", "topic")
    return valid_labels.join(
        articles.selectExpr("doc_id", "vector").where("vector.norm2 > 0"), "doc_id"
    )


@dataclass(frozen=True)
class TopicClassifier:
    """A fitted model: topics sorted by id, and a `topic`, `feature`, `log_likelihood` table."""

    topics: tuple[Topic, ...]
    likelihoods: DataFrame

    @classmethod
    def fit(
        cls, training_set: DataFrame, smoothing: float = DEFAULT_SETTINGS.smoothing
    ) -> "TopicClassifier":
        """Train on `topic` and `vector` rows, counting each article by its first vector entry."""
        weight_sums = materialize(
            training_set.selectExpr(
                "topic", "posexplode(arrays_zip(vector.features, vector.weights))"
            )
            .groupBy("topic", F.expr("col.features AS feature"))
            .agg(
                F.expr("sum(col.weights) AS weight"),
                F.expr("count_if(pos = 0) AS n_first"),
            ),
            "topic-weights",
        )
        totals = weight_sums.groupBy("topic").agg(F.sum("n_first"), F.sum("weight"))
        totals = totals.orderBy("topic").take(MAX_TOPICS + 1)
        if len(totals) > MAX_TOPICS:
            raise ValueError(f"the labels hold more than {MAX_TOPICS} different topics")
        prior_mass = sum(n_articles + smoothing for _, n_articles, _ in totals)
        topics = tuple(
            Topic(
                topic,
                math.log((n_articles + smoothing) / prior_mass),
                math.log(smoothing / (weight + smoothing * HASH_WIDTH)),
            )
            for topic, n_articles, weight in totals
        )
        likelihood = (
            f"log1p(weight / {smoothing}D) + {_topic_lookup_sql(topics, 'log_unseen')}"
        )
        return cls(
            topics,
            weight_sums.selectExpr(
                "topic", "feature", f"{likelihood} AS log_likelihood"
            ),
        )

    def table(self) -> DataFrame:
        """Return the full model as a table with one row per observed (topic, feature) pair."""
        return self.likelihoods.selectExpr(
            "topic",
            "feature",
            f"{_topic_lookup_sql(self.topics, 'log_prior')} AS log_prior",
            "log_likelihood",
            f"{_topic_lookup_sql(self.topics, 'log_unseen')} AS log_unseen",
        )

    def with_prediction(self, df: DataFrame, vector: str = "vector") -> DataFrame:
        """Add `prediction`: the most likely `topic` for each row's vector, and its `log_score`.

        Ties go to the lowest topic id, and an empty vector gets the topic with the highest prior.
        The prediction is null if the training set was empty.
        """
        if not self.topics:
            return df.selectExpr("*", f"cast(NULL AS {PREDICTION_TYPE}) AS prediction")
        if len(self.topics) > MAX_BROADCAST_TOPICS:
            return self._predict_by_join(df, vector)
        return df.withColumn(
            "prediction", self._predict(f"{vector}.features", f"{vector}.weights")
        )

    def _gains(self) -> DataFrame:
        """Return log-likelihood gains over an unseen feature, by feature and topic index `slot`."""
        return self.likelihoods.selectExpr(
            "feature",
            f"int(array_position({_topic_array_sql(self.topics, 'topic')}, topic) - 1) AS slot",
            f"log_likelihood - {_topic_lookup_sql(self.topics, 'log_unseen')} AS gain",
        )

    def _gain_cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collect the gains as the arrays of a `SparseMatrix` with one row per feature."""
        entries = self._gains().selectExpr("feature", "tinyint(slot) AS slot", "gain")
        n_chunks = min(get_input_bytes(entries) // FETCH_BYTES + 1, len(self.topics))
        chunk_width = math.ceil(HASH_WIDTH / n_chunks)
        row_sizes = np.zeros(HASH_WIDTH, np.int64)
        slots = []
        gains = []
        for chunk_id in range(n_chunks):
            chunk = (
                entries.where(f"feature DIV {chunk_width} = {chunk_id}")
                .toArrow()
                .sort_by("feature")
            )
            row_sizes += np.bincount(chunk["feature"].to_numpy(), minlength=HASH_WIDTH)
            slots.append(chunk["slot"].to_numpy())
            gains.append(chunk["gain"].to_numpy())
        return row_sizes.astype(np.uint8), np.concatenate(slots), np.concatenate(gains)

    @cached_property
    def _predict(self):
        """A vectorized UDF that uses the executor-local copy of the model to avoid a shuffle."""
        load_gains = share(self.likelihoods.sparkSession, self._gain_cells())
        topic_ids, log_priors, log_unseen = map(np.array, zip(*self.topics))

        @F.arrow_udf(PREDICTION_TYPE)
        def predict_topic(features: pa.Array, weights: pa.Array) -> pa.Array:
            gains = SparseMatrix(*load_gains(), len(topic_ids))
            scores = np.empty((len(features), len(topic_ids)))
            for rows, chunk in SparseRows.slices_of(features, weights):
                totals = chunk.row_sums(chunk.weights)
                scores[rows] = (
                    log_priors + np.outer(totals, log_unseen) + gains.products(chunk)
                )
            slots = (scores >= scores.max(axis=1, keepdims=True) - TIE_MARGIN).argmax(
                axis=1
            )
            return pa.StructArray.from_arrays(
                [
                    topic_ids[slots].astype(np.int32),
                    scores[np.arange(len(slots)), slots],
                ],
                ["topic", "log_score"],
            )

        # Mark the UDF nondeterministic so Spark does not duplicate it into each filter or join on
        # the topic. Each copy would use a separate Python worker in the same task.
        return predict_topic.asNondeterministic()

    def _predict_by_join(self, df: DataFrame, vector: str) -> DataFrame:
        """Add `prediction` using a shuffle join, salting frequent features to reduce skew."""
        df = materialize(
            df.selectExpr("*", "monotonically_increasing_id() AS _row"), "unscored"
        )
        entries = df.select("_row", vectors.entries(vector))
        row_gains = (
            salted_join(entries, self._gains(), "feature", left_id="_row")
            .groupBy("_row", "slot")
            .agg(F.expr("sum(weight * gain) AS gain"))
            .groupBy("_row")
            .agg(F.expr("map_from_entries(collect_list(struct(slot, gain))) AS _gains"))
        )
        topic_ids, log_priors, log_unseen = (
            _topic_array_sql(self.topics, field) for field in Topic._fields
        )
        score = f"prior + _total * {log_unseen}[slot] + coalesce(_gains[slot], 0D)"
        is_tied = f"transform(_scores, score -> score >= _best - {TIE_MARGIN}D)"
        prediction = (
            f"named_struct('topic', {topic_ids}[_slot], 'log_score', _scores[_slot])"
        )
        return (
            df.join(row_gains, "_row", "left")
            .selectExpr(
                "*",
                f"aggregate({vector}.weights, 0D, (total, x) -> total + x) AS _total",
            )
            .selectExpr(
                "*", f"transform({log_priors}, (prior, slot) -> {score}) AS _scores"
            )
            .selectExpr("*", "array_max(_scores) AS _best")
            .selectExpr("*", f"array_position({is_tied}, true) - 1 AS _slot")
            .selectExpr(*df.drop("_row").columns, f"{prediction} AS prediction")
        )


def _topic_array_sql(topics: tuple[Topic, ...], field: str) -> str:
    """Build a SQL array literal containing `field` for every topic."""
    sql_type = "int" if field == "topic" else "double"
    values = ", ".join(f"'{getattr(topic, field)!r}'" for topic in topics)
    return f"cast(array({values}) AS array<{sql_type}>)"


def _topic_lookup_sql(topics: tuple[Topic, ...], field: str) -> str:
    """Build a SQL expression that looks up `field` for the row's `topic`."""
    return f"{_topic_array_sql(topics, field)}[array_position({_topic_array_sql(topics, 'topic')}, topic) - 1]"
