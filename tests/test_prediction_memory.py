"""Test Python worker memory usage during topic prediction, using synthetic models and vectors."""

import re
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from sensepick.functions import kernels
from sensepick.operators.classifier import TopicClassifier
from tests.support import get_physical_plan


def measure_peak_memory(func: Callable, *args: object) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_take_on_fully_populated_model_has_low_memory_overhead():
    n_features, n_topics = 50_000, 30
    model = np.random.default_rng(0).random((n_features, n_topics))
    topic_indices = np.tile(np.arange(n_topics, dtype=np.int8), n_features)
    sparse = kernels.SparseMatrix(
        np.full(n_features, n_topics), topic_indices, model.ravel(), n_topics
    )
    dense, peak_bytes = measure_peak_memory(sparse.take, np.arange(n_features)[::-1])
    assert np.array_equal(dense, model[::-1])
    assert peak_bytes < 1.5 * dense.nbytes


def test_peak_memory_does_not_grow_with_batch_size(spark):
    features_expr = "sequence(int(id) * 1000, int(id) * 1000 + 999)"
    vector_expr = f"named_struct('features', {features_expr}, 'weights', array_repeat(1D, 1000)) AS vector"
    model = TopicClassifier.fit(
        spark.range(3).selectExpr("int(id) AS topic", vector_expr)
    )
    memory_peaks = []
    for n_rows in (400, 4000):
        topics = np.arange(n_rows) % 3
        scales = np.arange(1.0, n_rows + 1)
        feature_indices = (topics[:, None] * 1000 + np.arange(1000)).astype(np.int32)
        batch = kernels.to_lists(feature_indices), kernels.to_lists(
            np.outer(scales, np.ones(1000))
        )
        predictions, peak_bytes = measure_peak_memory(model._predict.func, *batch)
        _, log_prior, unseen_log_likelihood = model.topics[0]
        expected_scores = log_prior + 1000 * scales * (
            unseen_log_likelihood + np.log(2)
        )
        assert predictions.field("topic") == pa.array(topics, pa.int32())
        assert predictions.field("log_score").to_numpy() == pytest.approx(
            expected_scores, rel=1e-10
        )
        memory_peaks.append(peak_bytes)
    assert memory_peaks[1] < 1.2 * memory_peaks[0]


def count_arrow_eval_nodes(df: DataFrame) -> int:
    return len(re.findall(r"\(\d+\) ArrowEvalPython", get_physical_plan(df)))


def test_topic_filter_does_not_duplicate_udf_evaluation(small):
    index = small.trained_index()
    assert (
        count_arrow_eval_nodes(index.with_topic(index.articles).where("topic > 0")) == 1
    )
