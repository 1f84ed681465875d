"""Test invariants, optimality and editor label agreement for models with no exact reference."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from sensepick.functions import learners
from sensepick.functions.kernels import SparseRows, exp_digamma, to_lists
from sensepick.functions.learners import ImplicitALS
from sensepick.operators import factorization, matrices
from sensepick.operators.factorization import FeatureFactors
from sensepick.plans import indexing
from sensepick.plans import topics as queries
from sensepick.settings import Settings
from sensepick.sources.index_store import IndexStore
from sensepick.sources.tables import EMBEDDINGS, TOPIC_LABELS
from tests.support import to_dense_matrix, run_reference_query, collect_sorted_rows


@pytest.fixture(scope="module")
def labels(medium) -> dict[int, int]:
    return dict(medium.read(TOPIC_LABELS).where("topic IS NOT NULL").collect())


@pytest.fixture(scope="module")
def small_index(spark, stored_index):
    return replace(
        IndexStore(spark, stored_index).load(), settings=Settings(rank=4, iterations=3)
    )


def lift(groups: dict[int, int], labels: dict[int, int]) -> float:
    """Return the lift P(same label | same group) / P(same label) over labeled article pairs."""
    group_labels = [
        (group, labels[doc_id]) for doc_id, group in groups.items() if doc_id in labels
    ]

    def count_pairs(key) -> int:
        return sum(math.comb(n, 2) for n in Counter(map(key, group_labels)).values())

    within_group_rate = count_pairs(lambda row: row) / count_pairs(lambda row: row[0])
    return within_group_rate / (
        count_pairs(lambda row: row[1]) / math.comb(len(group_labels), 2)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def solve_least_squares(weights: np.ndarray, column_factors: np.ndarray) -> np.ndarray:
    """Solve for the exact row factors of a dense matrix, given its column factors."""
    row_factors = []
    for row in weights:
        weighted_factors = column_factors.T * (1 + 0.01 * row)
        ridge = 0.01 * np.count_nonzero(row) * np.eye(column_factors.shape[1])
        row_factors.append(
            np.linalg.solve(
                weighted_factors @ column_factors + ridge, weighted_factors @ (row > 0)
            )
        )
    return np.array(row_factors)


def factorization_loss(weights: np.ndarray, article_factors: np.ndarray) -> float:
    """Return the regularized ALS loss for the given article factors and optimal feature factors."""
    feature_factors = solve_least_squares(weights.T, article_factors)
    preference = weights > 0
    error = (
        (1 + 0.01 * weights) * (preference - article_factors @ feature_factors.T) ** 2
    ).sum()
    l2_penalty = preference.sum(1) @ (article_factors**2).sum(1) + preference.sum(
        0
    ) @ (feature_factors**2).sum(1)
    return error + 0.01 * l2_penalty


def collect_article_factors(df) -> np.ndarray:
    return np.array(
        [factors for _, factors in collect_sorted_rows(df.select("doc_id", "factors"))]
    )


def collect_feature_factors(model: FeatureFactors) -> np.ndarray:
    return np.array([factors for _, factors in collect_sorted_rows(model.table)])


def max_relative_residual(
    weights: np.ndarray, row_factors: np.ndarray, column_factors: np.ndarray
) -> float:
    """Return the maximum relative residual of the normal equations across all rows."""
    confidence = 1 + 0.01 * np.abs(weights)
    preference = weights > 0
    rhs = (confidence * preference) @ column_factors
    lhs = (
        confidence * (row_factors @ column_factors.T)
    ) @ column_factors + 0.01 * preference.sum(1, keepdims=True) * row_factors
    return (np.linalg.norm(lhs - rhs, axis=1) / np.linalg.norm(rhs, axis=1)).max()


def test_als_half_steps_satisfy_normal_equations_at_rank_50(medium_index):
    _, weights = to_dense_matrix(medium_index.articles)
    previous_model, updated_model = (
        FeatureFactors.fit(
            replace(medium_index, settings=Settings(iterations=n_iterations))
        )
        for n_iterations in (1, 2)
    )
    article_factors = collect_article_factors(
        previous_model.with_factors(medium_index.articles.select("doc_id", "vector"))
    )
    assert (
        max_relative_residual(
            weights, article_factors, collect_feature_factors(previous_model)
        )
        < 1e-4
    )
    assert (
        max_relative_residual(
            weights.T, collect_feature_factors(updated_model), article_factors
        )
        < 1e-4
    )


@pytest.mark.parametrize("pending_entries", [0, 60, 10**6])
def test_feature_factors_are_independent_of_entry_buffer_size(
    monkeypatch, pending_entries
):
    monkeypatch.setattr(learners, "_PENDING_ENTRIES", pending_entries)
    rng = np.random.default_rng(0)
    features = np.arange(12)
    weights = (
        40 * rng.random((90, 12)) * (rng.random((90, 12)) < np.linspace(0.1, 1, 12))
    )
    learner = ImplicitALS(3, 0.01, 0.01, seed=0)
    initial_factors = learner.start(features)

    def compute_block_stats(block: np.ndarray):
        rows = SparseRows.of_entries(*np.nonzero(block), block[block > 0], len(block))
        return features, *learner.observe(
            rows, initial_factors, learner.summarize(initial_factors), [slice(0, 12)]
        )

    expected = solve_least_squares(
        weights.T, solve_least_squares(weights, initial_factors)
    )
    assert learner.update(map(compute_block_stats, np.split(weights, 3))) == approx(
        expected, abs=1e-4
    )


def test_iterations_match_exact_alternating_least_squares(small_index, monkeypatch):
    _, weights = to_dense_matrix(small_index.articles)
    # Lower the size limits to force three blocks and four shards.
    monkeypatch.setattr(matrices, "BLOCK_CELLS", 1.5 * np.count_nonzero(weights))
    monkeypatch.setattr(matrices, "SHARD_CELLS", 7 * weights.shape[1])
    settings = Settings(rank=4)
    model = FeatureFactors.fit(replace(small_index, settings=settings))
    article_factors = collect_article_factors(model.with_factors(small_index.articles))
    assert article_factors == approx(
        solve_least_squares(weights, collect_feature_factors(model)), abs=1e-3
    )

    direct_factors_df = factorization.compute_article_factors(
        replace(small_index, settings=settings)
    )
    assert collect_article_factors(direct_factors_df) == approx(
        article_factors, abs=1e-4
    )

    expected_factors = ImplicitALS(4, 0.01, 0.01, seed=0).start(
        small_index.idf.vocabulary
    )
    for _ in range(settings.iterations):
        expected_factors = solve_least_squares(
            weights.T, solve_least_squares(weights, expected_factors)
        )
    assert collect_feature_factors(model) == approx(expected_factors, abs=1e-3)

    mllib_factors_df = factorization.compute_article_factors(
        replace(small_index, settings=replace(settings, solver="mllib"))
    )
    assert factorization_loss(weights, article_factors) == approx(
        factorization_loss(weights, collect_article_factors(mllib_factors_df)), rel=0.03
    )


def test_embedding_reconstruction_error_is_near_rank_50_optimum(spark, medium):
    weights = np.array(
        [vector for _, vector in collect_sorted_rows(medium.read(EMBEDDINGS))]
    )
    rows = collect_sorted_rows(queries.factorize_triples(spark, medium.data_dir))
    doc_factors, feature_factors = (
        np.array([factors for side, _, factors in rows if side == name])
        for name in ("document", "feature")
    )
    optimal_error = (np.linalg.svd(weights > 0, compute_uv=False)[50:] ** 2).sum()
    assert (
        ((weights > 0) - doc_factors @ feature_factors.T) ** 2
    ).sum() <= 1.15 * optimal_error
    assert max_relative_residual(weights, doc_factors, feature_factors) < 1e-4


def test_factorize_triples_handles_large_ids_duplicates_and_invalid_entries(spark):
    large_id = 1 << 40
    entries = [
        (large_id, -large_id, 2.0),
        (1, -large_id, 1.5),
        (1, -large_id, 0.5),
        (2, 7, -3.0),
    ]
    entries += [
        (3, 7, float("nan")),
        (3, 8, float("inf")),
        (None, 9, 1.0),
        (4, 9, None),
    ]
    triples_df = spark.createDataFrame(
        entries, "doc_id bigint, feature bigint, weight double"
    )
    rows = collect_sorted_rows(
        factorization.factorize_triples(triples_df, Settings(rank=2, iterations=1))
    )
    assert [row[1] for row in rows] == [1, 2, large_id, -large_id, 7]
    assert rows[0][2] == rows[2][2] != [0, 0] and rows[1][2] == rows[4][2] == [0, 0]


def test_factorization_ignores_unseen_features(spark, small_index):
    vocabulary, (_, weights) = small_index.idf.vocabulary, to_dense_matrix(
        small_index.articles
    )
    is_known = np.count_nonzero(weights, axis=0) > 3
    feature_factors = np.random.default_rng(1).standard_normal(
        (is_known.sum(), 4), np.float32
    )
    table = pa.table(
        {"feature": vocabulary[is_known], "factors": to_lists(feature_factors)}
    )
    model = FeatureFactors(spark.createDataFrame(table), small_index.settings)
    article_factors = collect_article_factors(model.with_factors(small_index.articles))
    has_known_features = weights[:, is_known].any(axis=1)
    assert article_factors[has_known_features] == approx(
        solve_least_squares(weights[has_known_features][:, is_known], feature_factors),
        abs=1e-4,
    )
    assert not article_factors[~has_known_features].any()


def test_factors_recover_labeled_topics(spark, medium, medium_index, labels):
    rows = collect_sorted_rows(queries.factorize_topics(spark, medium.data_dir))
    ids, weights = to_dense_matrix(medium_index.articles)
    factors = np.array([factors for _, factors in rows])
    assert [doc_id for doc_id, _ in rows] == list(ids)
    assert factors.shape == (len(ids), 50) and np.isfinite(factors).all()
    assert lift(dict(zip(ids, factors.argmax(axis=1))), labels) >= 1.3

    factors_by_vector = {}
    for vector, row_factors in zip(weights, factors):
        assert row_factors == approx(
            factors_by_vector.setdefault(vector.tobytes(), row_factors), abs=1e-4
        )

    is_labeled = np.isin(ids, list(labels))
    topics = np.array([labels[doc_id] for doc_id in ids[is_labeled]])
    cosines = (
        normalize_rows(factors[is_labeled]) @ normalize_rows(factors[is_labeled]).T
    )
    same_topic = topics[:, None] == topics
    assert (
        cosines[same_topic & ~np.eye(len(topics), dtype=bool)].mean()
        - cosines[~same_topic].mean()
        >= 0.1
    )


def test_cluster_assignments_and_similarities_match_centroids(
    spark, medium, medium_index, labels
):
    ids, weights = to_dense_matrix(medium_index.articles)
    actual_ids, assignments, similarities = map(
        np.array,
        zip(*collect_sorted_rows(queries.cluster_articles(spark, medium.data_dir))),
    )
    assert list(actual_ids) == list(ids) and set(assignments) <= set(range(50))
    cluster_ids, centroid_indices = np.unique(assignments, return_inverse=True)
    unit_vectors = normalize_rows(weights)
    cosines = (
        unit_vectors
        @ normalize_rows(
            np.array(
                [
                    unit_vectors[assignments == cluster_id].mean(axis=0)
                    for cluster_id in cluster_ids
                ]
            )
        ).T
    )
    assert similarities == approx(
        cosines[np.arange(len(ids)), centroid_indices], abs=1e-9
    )
    assert (cosines.max(axis=1) <= similarities + 1e-9).mean() >= 0.97
    assert lift(dict(zip(ids, assignments)), labels) >= 3


def test_lda_mixtures_are_valid_distributions_and_recover_labeled_topics(
    spark, medium, labels
):
    ids, topics, mixtures = map(
        np.array, zip(*collect_sorted_rows(queries.lda_topics(spark, medium.data_dir)))
    )
    assert len(ids) == medium.index().articles.where("vector.norm2 > 0").count()
    assert mixtures.shape[1] == 50 and mixtures.min() >= 0
    assert mixtures.sum(axis=1) == approx(1, abs=1e-9)
    assert list(topics) == list(mixtures.argmax(axis=1))
    assert lift(dict(zip(ids, topics)), labels) >= 5


@pytest.mark.parametrize("x", [0.1, 0.5, 1, 3, 40, 5000])
def test_digamma_approximation(x):
    digamma = (math.lgamma(x + 1e-5) - math.lgamma(x - 1e-5)) / 2e-5
    assert exp_digamma(np.float64(x)) == approx(math.exp(digamma), rel=1e-3)


def test_evaluation_fits_classifier_on_training_split_only(
    spark, small_dir, small_index
):
    result_df = queries.evaluate_topic_model(spark, small_dir)
    training_labels = (
        result_df.where("split = 'train'").select("doc_id", "topic").toArrow()
    )
    predictions = run_reference_query(
        small_dir, "predict_topic", topic_labels=training_labels
    )
    expected = {doc_id: topic for doc_id, topic, _ in collect_sorted_rows(predictions)}
    rows = result_df.collect()
    assert len(rows) == small_index.articles.where("vector.norm2 > 0").count()
    assert all(row.predicted_topic == expected[row.doc_id] for row in rows)
    is_correct = [
        row.predicted_topic == row.topic for row in rows if row.split == "test"
    ]
    assert {row.accuracy for row in rows} == {sum(is_correct) / len(is_correct)}


def test_tuning_evaluates_three_ranks_on_same_split(spark, small_dir):
    rows = sorted(queries.tune_topic_rank(spark, small_dir).collect())
    assert [row.rank for row in rows] == [10, 25, 50]
    assert len({(row.n_train, row.n_test) for row in rows}) == 1
    assert all(
        1 < row.n_topics_used <= row.rank and row.accuracy > 1 / row.rank
        for row in rows
    )


def test_build_index_assigns_topics_to_articles_with_nonzero_vectors(
    spark, small, small_dir
):
    rows = indexing.build_index(spark, small_dir).collect()
    assert len(rows) == small.articles().count()
    assert all(row.topic in (range(50) if row.norm2 else [None]) for row in rows)
    assert {row.predicted_topic for row in rows} <= {row.topic for row in rows} - {None}


def test_fold_in_uses_latest_edit_per_page(spark, small_dir):
    latest_versions = run_reference_query(small_dir, "merge_article_edits").select(
        ["doc_id", "edit_id"]
    )
    rows = queries.fold_in_edits(spark, small_dir).collect()
    assert rows and {row[:2] for row in rows} <= set(
        collect_sorted_rows(latest_versions)
    )
    assert all(
        len(row.factors) == 50 and row.topic == np.argmax(row.factors) for row in rows
    )


def test_holdout_split_preserves_train_ratio_per_topic(spark, medium):
    split_pdf = queries.holdout_split(spark, medium.data_dir).toArrow().to_pandas()
    for _, topic_pdf in split_pdf.groupby("topic"):
        assert (topic_pdf.split == "train").sum() == approx(
            0.6 * len(topic_pdf), abs=2.5 * len(topic_pdf) ** 0.5
        )
