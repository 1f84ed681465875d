"""Test that streams interrupted mid-batch match the batch results after a restart."""

import random
import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensepick.sources.tables import ARTICLE_EDITS, ARTICLES, SEARCH_LOG
from sensepick.streaming import pages, searches
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    collect_sorted_rows,
    stop_at_commit,
)


@pytest.fixture
def interrupted(small, tmp_path):
    """Return a runner that streams shuffled rows in two halves, interrupting the first once."""

    def run(
        table, start_stream, stop_at: int = 1, with_duplicates: bool = True
    ) -> Path:
        rows = pq.read_table(small.location(table))
        rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
        input_dir = tmp_path / "feed"
        output_dir = tmp_path / "output"
        midpoint = len(rows) // 2
        input_dir.mkdir()
        pq.write_table(rows[:midpoint], input_dir / "first.parquet")
        with stop_at_commit(stop_at):
            start_stream(str(input_dir), output_dir).awaitTermination()
        pq.write_table(
            rows[midpoint // 2 if with_duplicates else midpoint :],
            input_dir / "second.parquet",
        )
        start_stream(str(input_dir), output_dir).awaitTermination()
        return output_dir

    return run


@pytest.fixture(scope="module")
def batch_answers(small_dir) -> pa.Table:
    timestamps = run_reference_query(small_dir, "searches").select(
        ["log_id", "submitted_at", "received_at"]
    )
    return run_reference_query(small_dir, "resolve_query_log").join(
        timestamps, "log_id"
    )


def test_answers_match_batch(spark, stored_index, batch_answers, interrupted):
    output_dir = interrupted(
        SEARCH_LOG, lambda *paths: searches.start_answering(spark, stored_index, *paths)
    )
    answers_df = searches.read_answers(spark, output_dir)
    columns = [
        "log_id",
        "submitted_at",
        "keyword",
        "category",
        "route",
        "doc_id",
        "score",
        "url",
    ]
    assert_same_rows(answers_df, batch_answers.select(columns))


def test_route_counts_recover_from_failure_between_commits(
    spark, stored_index, batch_answers, interrupted
):
    output_dir = interrupted(
        SEARCH_LOG,
        lambda *paths: searches.start_counting_routes(spark, stored_index, *paths),
        stop_at=2,
    )
    expected = duckdb.from_arrow(batch_answers).aggregate("""
        to_timestamp(floor(epoch(submitted_at) / 3600) * 3600) AS hour_start,
        route,
        count(*) AS n_searches,
        count(*) FILTER (received_at > submitted_at + INTERVAL 1 HOUR) AS n_late,
        avg(score) AS mean_score""")
    assert_same_rows(
        searches.read_route_counts(spark, output_dir), expected.to_arrow_table()
    )


def test_title_index_matches_batch(spark, small, interrupted):
    dump_path = small.location(ARTICLES)
    output_dir = interrupted(
        ARTICLE_EDITS,
        lambda *paths: pages.start_title_index(spark, dump_path, *paths),
        stop_at=2,
    )
    title_index_df = pages.read_title_index(spark, output_dir)
    merged_articles = run_reference_query(small.data_dir, "merge_article_edits")
    outlines = run_reference_query(
        small.data_dir, "article_outlines", articles=merged_articles
    )
    assert_same_rows(title_index_df.drop("edit_id"), outlines)
    versions = merged_articles.drop_columns("text").join(
        outlines.select(["doc_id"]), "doc_id", None, "inner"
    )
    assert_same_rows(title_index_df.select("doc_id", "edit_id"), versions)


def test_restart_without_checkpoint_loses_no_data(spark, small, tmp_path):
    edits = pq.read_table(small.location(ARTICLE_EDITS))
    dump_path = small.location(ARTICLES)
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    pq.write_table(edits[:5], input_dir / "first.parquet")
    pages.start_title_index(
        spark, dump_path, str(input_dir), tmp_path / "before"
    ).awaitTermination()

    output_dir = tmp_path / "restored"
    shutil.copytree(
        tmp_path / "before", output_dir, ignore=shutil.ignore_patterns("checkpoint")
    )
    pq.write_table(edits[5:], input_dir / "second.parquet")
    pages.start_title_index(
        spark, dump_path, str(input_dir), output_dir
    ).awaitTermination()
    merged_articles = run_reference_query(small.data_dir, "merge_article_edits")
    outlines = run_reference_query(
        small.data_dir, "article_outlines", articles=merged_articles
    )
    assert_same_rows(
        pages.read_title_index(spark, output_dir).drop("edit_id"), outlines
    )


def test_edit_topics_match_batch(spark, small_dir, stored_index, interrupted):
    output_dir = interrupted(
        ARTICLE_EDITS,
        lambda *paths: pages.start_classifying_edits(spark, stored_index, *paths),
    )
    edit_texts = connect_duckdb(small_dir).sql("""
        SELECT DISTINCT edit_id AS query_id, doc_id, text AS category
        FROM article_edits
        WHERE edit_kind != 'delete' AND NOT contains(text, '#REDIRECT')""")
    edit_texts = edit_texts.to_arrow_table()
    weights = run_reference_query(
        small_dir, "vectorize_queries", search_requests=edit_texts
    )
    n_features = Counter(weights["query_id"].to_pylist())
    edit_topics = dict(
        collect_sorted_rows(
            run_reference_query(
                small_dir, "category_topics", search_requests=edit_texts
            )
        )
    )
    dump_topics = dict(
        collect_sorted_rows(
            run_reference_query(small_dir, "predict_topic").drop_columns("log_score")
        )
    )
    assert collect_sorted_rows(pages.read_edit_topics(spark, output_dir)) == [
        (
            edit_id,
            doc_id,
            n_features[edit_id],
            edit_topics[edit_id],
            dump_topics.get(doc_id),
        )
        for edit_id, doc_id, _ in collect_sorted_rows(edit_texts)
    ]


def test_idf_matches_batch(spark, small, interrupted):
    output_dir = interrupted(
        ARTICLES,
        lambda *paths: pages.start_fitting_idf(spark, *paths, small.tokenizer),
        with_duplicates=False,
    )
    idf_df = pages.read_idf(spark, output_dir)
    assert_same_rows(
        idf_df.drop("n_articles"), run_reference_query(small.data_dir, "fit_idf")
    )
    assert collect_sorted_rows(idf_df.select("n_articles").distinct()) == [
        (small.articles().count(),)
    ]
