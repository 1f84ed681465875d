"""Test that approximate results match exact results within their error bounds."""

import itertools
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pytest import approx

from sensepick.functions.tokens import EnglishTokenizer
from sensepick.operators import similarity
from sensepick.operators.index import Index
from sensepick.plans import indexing, traffic
from tests.support import (
    connect_duckdb,
    to_dense_matrix,
    run_reference_query,
    collect_sorted_rows,
)


def check_neighbour_recall(index: Index, neighbours: DataFrame) -> float:
    """Validate each `find_similar_articles` row by brute force and return the recall."""
    doc_ids, weights = to_dense_matrix(index.articles)
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 0)
    top_scores = -np.sort(-similarities, axis=1)[:, :5]
    hits = 0
    neighbour_rows = collect_sorted_rows(neighbours)
    for doc_id, rows in itertools.groupby(neighbour_rows, key=lambda row: row[0]):
        doc_idx = np.searchsorted(doc_ids, doc_id)
        _, neighbours, scores, ranks = zip(
            *sorted(rows, key=lambda row: (-round(row[2], 9), row[1]))
        )
        assert ranks == tuple(range(1, len(set(neighbours)) + 1)) and len(ranks) <= 5
        assert scores == approx(
            similarities[doc_idx, np.searchsorted(doc_ids, neighbours)], abs=1e-9
        )
        assert min(scores) >= 0.5
        hits += sum(
            score >= top_scores[doc_idx][top_scores[doc_idx] >= 0.5].min() - 1e-9
            for score in scores
        )
    return hits / (top_scores >= 0.5).sum()


def test_recall_is_maintained_with_more_and_longer_lists(medium_index):
    neighbours_df = similarity.find_similar_articles(medium_index, width=3, n_lists=84)
    assert check_neighbour_recall(medium_index, neighbours_df) >= 0.9


def test_recall_with_many_duplicates_and_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PACKED_TILE_ROWS", 16)
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 16)
    words = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)]
    sample = np.random.default_rng(0).choice
    texts = [" ".join(words[:20])] * 60
    texts += [" ".join([*words[20:50], *sample(words, 3)]) for _ in range(60)]
    texts += [" ".join(sample(words, 20)) for _ in range(60)] + ["", None]
    pages_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    index = Index.build(pages_df, EnglishTokenizer())
    assert check_neighbour_recall(index, similarity.find_similar_articles(index)) >= 0.9


def test_approx_vocabulary_size_is_within_tolerance(spark, small_dir):
    file_by_doc_id = dict(
        connect_duckdb(small_dir)
        .sql("SELECT doc_id, source_file FROM articles")
        .fetchall()
    )
    tokens_by_group = defaultdict(list)
    for doc_id, words in collect_sorted_rows(
        run_reference_query(small_dir, "tokenize_corpus")
    ):
        tokens_by_group[False, file_by_doc_id[doc_id]] += words
        tokens_by_group[True, "*"] += words
    assert collect_sorted_rows(indexing.approx_vocabulary_size(spark, small_dir)) == [
        (*key, len(words), approx(len(set(words)), rel=0.05, abs=2))
        for key, words in sorted(tokens_by_group.items())
    ]


def test_approx_top_keywords_are_within_tolerance(spark, medium):
    visitors_by_group = defaultdict(list)
    daily_counts = Counter()
    for _, visitor_id, submitted_at, _, keyword, _ in collect_sorted_rows(
        run_reference_query(medium.data_dir, "searches")
    ):
        if keyword:
            visitors_by_group[submitted_at.date(), keyword].append(visitor_id)
            daily_counts[submitted_at.date()] += 1
    expected = [
        (
            day,
            keyword,
            daily_counts[day],
            len(ids),
            approx(len(set(ids) - {None}), rel=0.05, abs=2),
        )
        for (day, keyword), ids in sorted(visitors_by_group.items())
        if len(ids) >= 0.0015 * daily_counts[day]
    ]
    assert 0 < len(expected) < len(visitors_by_group)
    assert (
        collect_sorted_rows(traffic.approx_top_keywords(spark, medium.data_dir))
        == expected
    )


def test_approx_score_quantiles_are_within_tolerance(spark, small_dir):
    answers_pdf = run_reference_query(small_dir, "resolve_query_log").to_pandas()
    rows = collect_sorted_rows(traffic.approx_score_quantiles(spark, small_dir))
    routes = ("disambiguated", "topic_mismatch")
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:2] for row in rows] == list(itertools.product(routes, percentiles))
    for route, percentile, n_searches, score in rows:
        scores = np.sort(answers_pdf.score[answers_pdf.route == route])
        ranks = np.flatnonzero(np.isclose(scores, score, rtol=1e-9)) + 1
        assert n_searches == len(scores)
        assert (
            abs(ranks - n_searches * percentile / 100).min() <= 1 + 0.005 * n_searches
        )
