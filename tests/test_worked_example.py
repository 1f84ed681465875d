"""A nine-page corpus around "recall in statistics", with values worked out independently."""

from dataclasses import replace

import pytest
from pytest import approx

from sensepick.functions.tokens import EnglishTokenizer
from sensepick.operators import graph, links, relevance, traffic
from sensepick.operators.classifier import build_training_set
from sensepick.operators.index import Index
from sensepick.operators.search import Search, diff_answers, lookup_vectors
from tests.support import collect_sorted_rows

PAGES = [
    "'''recall''' may refer to: [[Precision and recall]], [[Product recall|returns]], "
    "[[Recall election]], [[Missing page]]",
    "'''Precision and recall''' in statistics: math, math, math, data, data. [[Statistics]]",
    "'''Product recall''' uses statistics",
    "'''Recall election''' is a vote",
    "'''Statistics''' is math <ref name=x>data</ref>",
    "#REDIRECT [[Statistics]]",
    "'''General election''' is a vote, a big vote",
    "no bold span: product safety",
    "",
]
LABELS = [(0, 9), (1, 3), (2, 7), (3, 9), (4, 3), (6, 9), (7, 7)]
REQUESTS = [
    (0, "recall", "statistics math math"),
    (1, "recall", "statistics"),
    (2, "recall", "vote"),
    (3, "recall", "the 123"),
    (4, "General election", "vote"),
    (5, "type  one error", "math"),
    (6, "Recall", "math"),
    (7, "recall", "math product"),
]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id bigint, topic int")


@pytest.fixture(scope="module")
def index(spark, labels):
    pages_df = spark.createDataFrame(
        list(enumerate(PAGES)), "doc_id bigint, text string"
    )
    tokenizer = EnglishTokenizer(["a", "and", "in", "is", "no", "the", "to"])
    return Index.build(pages_df, tokenizer).trained_on(labels)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        REQUESTS, "query_id bigint, keyword string, category string"
    )


def test_norms_and_predicted_topics(index):
    rows = collect_sorted_rows(
        index.with_topic(index.articles).select("doc_id", "vector.norm2", "topic")
    )
    expected_norms = [
        8.050055,
        19.873210,
        1.660709,
        2.210050,
        3.071506,
        5.485404,
        0.657608,
        0,
    ]
    assert [norm for _, norm, _ in rows] == approx(expected_norms, abs=1e-6)
    assert [topic for _, _, topic in rows] == [9, 3, 9, 9, 3, 9, 7, 9]


def test_search_disambiguates_keyword_by_category(index, requests):
    assert collect_sorted_rows(
        Search(index, requests).winners().select("query_id", "title", "score")
    ) == [
        (0, "Precision and recall", approx(0.819556, abs=1e-6)),
        (1, "Product recall", approx(0.629270, abs=1e-6)),
        (2, "Recall election", approx(0.738998, abs=1e-6)),
        (3, "Precision and recall", 0),
        (7, "Precision and recall", approx(0.594824, abs=1e-6)),
    ]


def test_topic_filter_can_change_top_result(index, requests):
    ranked_df = Search(index, requests.where("query_id = 1")).rank_within_topic()
    assert collect_sorted_rows(ranked_df.select("doc_id", "topic", "rank")) == [
        (1, 3, 1)
    ]


def test_lookups_by_title(index, labels, requests):
    requests_df = requests.where("query_id IN (0, 4, 6)")
    titles = [
        "Precision and recall",
        "Product recall",
        "Recall election",
        "Missing page",
    ]
    assert collect_sorted_rows(links.title_exists(index.articles, requests_df)) == [
        (0, True, True),
        (4, True, False),
        (6, False, False),
    ]
    assert collect_sorted_rows(
        links.get_keyword_links(index.articles, requests_df)
    ) == [(0, position, 0, title) for position, title in enumerate(titles)]
    assert collect_sorted_rows(
        links.get_candidate_articles(index.articles, requests_df)
    ) == [(0, doc_id, title) for doc_id, title in enumerate(titles[:3], 1)]
    vectors_df = lookup_vectors(index, requests_df.selectExpr("keyword AS title"))
    assert collect_sorted_rows(vectors_df.select("doc_id", "vector.norm2")) == [
        (0, approx(8.050055)),
        (6, approx(5.485404)),
    ]
    # The redirect and the empty page have no features, so they are excluded from training.
    extended_labels_df = labels.union(
        labels.where("doc_id IN (0, 3)").selectExpr("doc_id + 5", "topic")
    )
    assert (
        collect_sorted_rows(
            build_training_set(index.articles, extended_labels_df).drop("vector")
        )
        == LABELS
    )


def test_link_reports(index):
    assert collect_sorted_rows(links.find_dangling_links(index.articles)) == [
        ("Missing page", 1, 1, 1)
    ]
    assert collect_sorted_rows(links.default_senses(index.articles)) == [
        ("recall", 1, "Precision and recall", 0, 3)
    ]
    # Ranks are relative to a page with no inbound links. Before damping, each sense receives a
    # third of such a page's rank, and "Statistics" receives the full rank of one sense.
    sense_rank = 1 + 0.85 / 3
    relative_ranks = [
        1,
        sense_rank,
        sense_rank,
        sense_rank,
        1 + 0.85 * sense_rank,
        1,
        1,
        1,
    ]
    ranks = collect_sorted_rows(graph.pagerank(index.articles, iterations=8))
    assert [row[1] for row in ranks] == approx(
        [rank / sum(relative_ranks) for rank in relative_ranks], abs=1e-4
    )
    assert [row[2:] for row in ranks[:5]] == [(0, 3), (1, 1), (1, 0), (1, 0), (1, 0)]


def test_search_log_reports(spark, index):
    searches = [
        (1, "recall", 0),
        (1, "recall in math", 60),
        (2, "recall", 0),
        (2, "recall in vote", 1801),
        (2, "STATISTICS", 2000),
        (None, "STATISTICS in math", 3000),
    ]
    rows = [(log_id, *row) for log_id, row in enumerate(searches)] * 2
    log_df = spark.createDataFrame(
        rows, "log_id long, visitor_id long, user_input string, at long"
    )
    log_df = log_df.selectExpr("*", "timestamp_seconds(at) AS submitted_at")
    assert collect_sorted_rows(traffic.find_query_refinements(log_df)) == [
        ("STATISTICS", 1, 0, None),
        ("recall", 2, 1, "math"),
    ]
    (unresolved,) = traffic.find_unresolved_keywords(index.articles, log_df).collect()
    assert (*unresolved[:3], unresolved.last_at.timestamp(), unresolved[4]) == (
        "STATISTICS",
        2,
        1,
        3000,
        4,
    )


def test_removing_article_affects_only_queries_that_returned_it(index, requests):
    filtered_index = replace(index, articles=index.articles.where("doc_id != 3"))
    assert collect_sorted_rows(diff_answers(index, filtered_index, requests)) == [
        (2, "switched", 3, approx(0.738998, abs=1e-6), 1, 0)
    ]


def test_topic_filter_scores_highest_on_relevance_votes(spark, index, requests):
    vote_rows = [(1, 1, True), (1, 2, True), (1, 2, False), (4, 6, True), (2, 3, None)]
    votes_df = spark.createDataFrame(
        vote_rows, "query_id long, doc_id long, relevant boolean"
    )
    assert collect_sorted_rows(
        relevance.evaluate_search_quality(index, requests, votes_df)
    ) == [
        ("cosine", 2, 1, 0, 0, 0),
        ("squared_norm", 2, 1, 0, 0, 0),
        ("within_topic", 2, 1, 1, 0.5, 1),
    ]
