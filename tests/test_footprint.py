"""Test the shuffle volume, disk usage and memory footprint of jobs on synthetic data."""

import itertools
import time
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from sensepick.functions import kernels
from sensepick.functions.learners import KMeans, ImplicitALS
from sensepick.functions.packed_vectors import pack, unpack
from sensepick.operators import matrices
from sensepick.operators.classifier import TopicClassifier
from sensepick.operators.index import Index
from sensepick.operators.partitioning import get_input_bytes
from sensepick.settings import HASH_WIDTH
from sensepick.sources.tables import SEARCH_LOG
from sensepick.streaming import searches
from tests.support import (
    collect_sorted_rows,
    list_shuffle_files,
    get_shuffle_write_bytes,
)

N_FEATURES = 4000


@pytest.fixture(scope="module")
def matrix(spark):
    features_expr = f"transform(sequence(1, 50), i -> pmod(hash(id, i), {N_FEATURES}))"
    df = spark.range(3000).selectExpr(
        "id AS doc_id", f"array_distinct({features_expr}) AS features"
    )
    return df.selectExpr(
        "*", "transform(features, x -> 2 + sin(x + doc_id)) AS weights"
    )


def get_leftover_shuffle_files(spark, files_before: set[str]) -> set[str]:
    """Return new shuffle files that remain after waiting up to 5 seconds for Spark's cleanup."""
    deadline = time.monotonic() + 5
    while (
        remaining := list_shuffle_files(spark) - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def test_fit_stores_one_model_copy_and_cleans_up_shuffle_files(spark, matrix):
    with matrices.fitting(
        matrix, N_FEATURES, ImplicitALS(50, 0.01, 0.01, seed=0)
    ) as initial_state:
        files_before = list_shuffle_files(spark)
        fitted_state = initial_state.advance(2)
        assert not get_leftover_shuffle_files(spark, files_before)
    assert initial_state.n_blocks == 4
    assert get_input_bytes(fitted_state.model().table) < 1.5 * N_FEATURES * 50 * 4


def test_kmeans_iteration_shuffles_only_current_centroids(spark, matrix):
    learner = KMeans(matrix.limit(10).toArrow())
    with matrices.fitting(matrix, N_FEATURES, learner) as initial_state:
        fitted_state = initial_state.advance(2)
        files_before = list_shuffle_files(spark)
        bytes_before = get_shuffle_write_bytes(spark)
        fitted_state.advance(1)
        assert not get_leftover_shuffle_files(spark, files_before)
    round_trip_bytes = 2 * initial_state.n_blocks * N_FEATURES * 10 * 8
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < round_trip_bytes


def test_classifier_broadcasts_only_observed_feature_topic_pairs(spark):
    features_expr = "sequence(int(id) * 5000, int(id) * 5000 + 4999)"
    vector_expr = f"named_struct('features', {features_expr}, 'weights', array_repeat(1D, 5000)) AS vector"
    labelled_df = spark.range(50).selectExpr("int(id) AS topic", vector_expr)
    sc = spark.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        predictions_df = TopicClassifier.fit(labelled_df).with_prediction(
            labelled_df.coalesce(1)
        )
    assert collect_sorted_rows(predictions_df.select("topic", "prediction.topic")) == [
        (n, n) for n in range(50)
    ]
    dense_bytes = 250_000 * 50 * 8
    assert len(cloudpickle.dumps(broadcast_spy.call_args.args[0])) < dense_bytes / 10


@pytest.mark.parametrize("n_rows", [0, 1, 40])
def test_chunked_sparse_matmul_matches_dense(monkeypatch, n_rows):
    monkeypatch.setattr(kernels, "_SLICE_ENTRIES", 7)
    rng = np.random.default_rng(0)
    model = rng.random((20, 5)) * (rng.random((20, 5)) < 0.3)
    rows = rng.random((n_rows, 20)) * (np.arange(n_rows) % 3 > 0)[:, None]
    sparse = kernels.SparseMatrix(
        (model > 0).sum(1), model.nonzero()[1], model[model > 0], 5
    )
    batch = kernels.SparseRows.of_entries(*rows.nonzero(), rows[rows > 0], n_rows)
    assert sparse.products(batch) == pytest.approx(rows @ model)


def test_packed_vectors_are_compact_and_round_trip_losslessly():
    idf = np.random.default_rng(0).random(HASH_WIDTH) + 0.01
    features = [[0, 5, HASH_WIDTH - 1], [], [0, 1, 2, 3, 4]]
    counts = [[1, 15, 2], [], [16, 30, 31, 1, 100_000]]
    weights = [list(idf[indices] * tfs) for indices, tfs in zip(features, counts)]
    packed = pack(pa.array(features), pa.array(weights), idf)
    assert len(packed[0].as_py()) == 9
    assert [array.to_pylist() for array in unpack(packed, idf)] == [features, weights]


def test_route_count_stream_cleans_up_micro_batch_shuffle_files(
    spark, small, stored_index, tmp_path
):
    log_path = str(tmp_path / "log")
    output_path = str(tmp_path / "routes")
    small.read(SEARCH_LOG).limit(20).write.parquet(log_path)
    original_start = searches.micro_batches.start
    files_before = set()

    def snapshot_files_and_start(*args):
        files_before.update(list_shuffle_files(spark))
        return original_start(*args)

    with mock.patch.object(searches.micro_batches, "start", snapshot_files_and_start):
        searches.start_counting_routes(
            spark, stored_index, log_path, output_path
        ).awaitTermination()
    assert not get_leftover_shuffle_files(spark, files_before)
    assert searches.read_route_counts(spark, output_path).count() > 0
