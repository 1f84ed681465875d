"""Test every deterministic query against its reference SQL."""

import pyarrow.parquet as pq
import pytest

from sensepick import plans
from sensepick.plans import sql
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    recorded_plans,
)

QUERIES = plans.catalog()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & sql.names()))
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_reference_query(small_dir, name)
    assert len(expected) > 0
    with recorded_plans() as physical_plans:
        assert_same_rows(QUERIES[name](spark, small_dir), expected)
    plan = "\n".join(physical_plans)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", ["save_load_index", "topic_accuracy"])
def test_summary_queries_return_rows_for_empty_input(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_reference_query(empty_dir, name)
    )


@pytest.mark.parametrize("name", ["cluster_articles", "lda_topics", "assign_doc_ids"])
def test_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_term_counting_and_weighting_do_not_shuffle(spark, small_dir):
    for name in ("hashed_tf", "tfidf", "predict_topic"):
        assert "Exchange" not in get_physical_plan(QUERIES[name](spark, small_dir))


def test_redirect_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(QUERIES["extract_titles"](spark, small_dir))
    assert "Not(StringContains(text,#REDIRECT))" in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
