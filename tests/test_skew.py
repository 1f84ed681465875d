"""Test the code paths for large or skewed inputs by lowering the thresholds that trigger them."""

import functools
import math
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick import plans
from sensepick.operators import graph, ordering, partitioning, search, traffic
from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize
from sensepick.sources.tables import SEARCH_REQUESTS
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "MIN_SHARD_ROWS", 1)
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 1)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    key_expr = "CASE WHEN id < 300 THEN 1 WHEN id < 500 THEN NULL WHEN id < 700 THEN -1 ELSE id END"
    left_df = spark.range(900).selectExpr("id", f"{key_expr} AS key")
    right_df = spark.range(1600).selectExpr("id DIV 2 AS key", "id AS partner")
    joined_df = salted_join(left_df, right_df, "key", how, left_id="id")
    assert "_left_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_salted_join_reduces_input_skew(spark, as_if_large):
    left_df = spark.range(9000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    right_df = spark.range(9000).selectExpr("id AS key")
    assert largest_partition_fraction(left_df.join(right_df, "key")) > 0.33
    assert (
        largest_partition_fraction(salted_join(left_df, right_df, "key", left_id="id"))
        < 0.22
    )


def test_salted_join_reduces_output_skew_from_fan_out(spark, as_if_large):
    left_df = spark.range(20_000).selectExpr("id", "if(id < 300, 0, id) AS key")
    right_df = spark.range(20_000).selectExpr(
        "id AS partner", "if(id < 200, 0, id) AS key"
    )
    joined_df = salted_join(left_df, right_df, "key", left_id="id", right_id="partner")
    assert largest_partition_fraction(joined_df) < 0.25
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_salted_join_handles_empty_inputs(spark, as_if_large):
    empty_df = spark.range(5).where("id * id < 0")
    assert (
        salted_join(empty_df, empty_df, "id", left_id="id", right_id="id").count() == 0
    )
    assert salted_join(empty_df.limit(0), empty_df, "id", left_id="id").count() == 0


def test_salted_join_rejects_join_types_unsafe_for_replication(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        salted_join(df, df, "id", "full", left_id="id")
    with pytest.raises(ValueError):
        salted_join(df, df, "id", "left", left_id="id", right_id="id")


@pytest.mark.parametrize(
    "name",
    ["assign_doc_ids", "default_senses"],
)
def test_large_input_code_paths_match_reference_sql(
    spark, small_dir, as_if_large, name
):
    assert_same_rows(
        plans.catalog()[name](spark, small_dir), run_reference_query(small_dir, name)
    )


@pytest.mark.parametrize("metric, limit", [("cosine", 10), ("squared_norm", 1)])
def test_shortlist_prunes_full_corpus_and_retains_top_k(
    medium, medium_index, metric, limit
):
    requests_df = medium.read(SEARCH_REQUESTS).orderBy("query_id").limit(150)
    questions_df = search.get_distinct_questions(
        medium_index, requests_df.withColumn("keyword", F.lit("k"))
    )
    senses_df = medium_index.articles.selectExpr("'k' AS keyword", "doc_id", "vector")
    scored_df = search.score_senses(questions_df, senses_df, metric)
    top_k_df = ordering.top_per_group(
        scored_df, ["question_id"], ordering.score_sort_keys(), limit
    )
    candidates = set(
        collect_sorted_rows(
            search.shortlist_senses(questions_df, senses_df, limit, metric)
        )
    )
    assert (
        set(collect_sorted_rows(top_k_df.select("question_id", "keyword", "doc_id")))
        <= candidates
    )
    assert len(candidates) < 0.1 * questions_df.count() * senses_df.count()


def test_shortlist_prunes_senses_for_links_to_hot_keyword(medium_index):
    senses_df = medium_index.articles.selectExpr("'k' AS keyword", "doc_id", "vector")
    link_sources_df = senses_df.orderBy(F.xxhash64("doc_id")).limit(100)
    questions_df = link_sources_df.selectExpr(
        "doc_id AS question_id", "keyword", "vector AS category_vector"
    )
    scored_df = search.score_senses(questions_df, senses_df)
    top_k_df = ordering.top_per_group(
        scored_df, ["question_id"], ordering.score_sort_keys(), 2
    )
    candidates = set(
        collect_sorted_rows(
            search.shortlist_senses(questions_df, senses_df, 2, "cosine")
        )
    )
    assert (
        set(collect_sorted_rows(top_k_df.select("question_id", "keyword", "doc_id")))
        <= candidates
    )
    assert len(candidates) < 0.25 * questions_df.count() * senses_df.count()


def test_shortest_paths_in_long_cycle(spark):
    n_nodes = 37
    cycle_df = spark.range(n_nodes).selectExpr(
        "id AS source", f"if(id + 1 < {n_nodes}, id + 1, 0) AS target"
    )
    exits_df = spark.range(n_nodes).selectExpr("id AS source", "id AS target")
    assert collect_sorted_rows(graph.shortest_paths_to_exits(cycle_df, exits_df)) == [
        (source, target, (target - source) % n_nodes + 1)
        for source in range(n_nodes)
        for target in range(n_nodes)
    ]


def test_shortest_paths_in_branching_graph(spark):
    edges = [(page, page + offset) for page in range(30) for offset in (1, 2, 3)]
    input_dfs = (
        spark.createDataFrame(rows, "source int, target int")
        for rows in (edges, [(30, -1)])
    )
    assert collect_sorted_rows(graph.shortest_paths_to_exits(*input_dfs)) == [
        (page, -1, math.ceil((30 - page) / 3) + 1) for page in range(31)
    ]


def test_long_page_chain_materializes_no_redundant_paths(spark):
    chain_length, materialized = 1000, []
    chain_df = spark.range(chain_length + 1).selectExpr(
        "id AS doc_id",
        "string(id) AS title",
        f"id < {chain_length} AS is_disambiguation",
        "array(string(id + 1)) AS targets",
    )

    def materialize_and_record(df, label):
        materialized.append((label, materialize(df, label)))
        return materialized[-1][1]

    with mock.patch.object(graph, "materialize", materialize_and_record):
        actual = collect_sorted_rows(graph.find_nested_senses(chain_df))
    assert actual == sorted(
        (str(page), chain_length, str(chain_length), chain_length - page)
        for page in range(chain_length)
    )
    iteration_dfs = [df for label, df in materialized if label == "paths"]
    assert (
        len(iteration_dfs) <= 12
        and functools.reduce(DataFrame.union, iteration_dfs).count() == chain_length
    )


def test_find_hot_keys_returns_all_keys_above_threshold(spark, as_if_large):
    df = spark.range(40_000).selectExpr("if(id < 30000, id % 300, id) AS key")
    with mock.patch.object(partitioning, "SHARDS_PER_TASK", 200):
        assert len(partitioning.find_hot_keys(["key"], df)) == 300


def test_approx_top_keywords_are_unchanged_without_broadcast(
    spark, small_dir, monkeypatch
):
    query = plans.catalog()["approx_top_keywords"]
    expected = query(spark, small_dir).toArrow()
    monkeypatch.setattr(traffic, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(query(spark, small_dir), expected)
