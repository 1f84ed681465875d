"""Queries on the search log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensepick.functions import urls
from sensepick.jobs import answering
from sensepick.operators import routing, traffic
from sensepick.plans.inputs import InputTables
from sensepick.sources.scratch import materialize, new_scratch_location
from sensepick.sources.tables import SEARCH_LOG


def split_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each search into a keyword and a category."""
    return traffic.searches(InputTables(spark, data_dir).read(SEARCH_LOG))


def search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site search URL for each logged user input."""
    queries_df = (
        InputTables(spark, data_dir)
        .read(SEARCH_LOG)
        .select("log_id", "user_input")
        .distinct()
    )
    return queries_df.select(
        "log_id", urls.search_url(F.col("user_input")).alias("url")
    )


def resolve_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the full log against a stored index and return the date-partitioned answers."""
    inputs = InputTables(spark, data_dir)
    index_path = inputs.store_trained_index()
    log_path = inputs.location(SEARCH_LOG)
    return answering.resolve_query_log(
        spark, index_path, log_path, new_scratch_location(spark, "answers")
    )


def upsert_answer_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the answers for each day of the log and return the resulting answer cache."""
    inputs = InputTables(spark, data_dir)
    index_path = inputs.store_trained_index()
    log_path = inputs.location(SEARCH_LOG)
    return answering.upsert_answer_cache(
        spark, index_path, log_path, new_scratch_location(spark, "cache")
    )


def unresolved_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords routed to the fallback search, with their search volume."""
    inputs = InputTables(spark, data_dir)
    return traffic.find_unresolved_keywords(inputs.outlines(), inputs.read(SEARCH_LOG))


def query_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that visitors immediately search for again with a category added."""
    return traffic.find_query_refinements(InputTables(spark, data_dir).read(SEARCH_LOG))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most searched keywords with approximate distinct visitor counts."""
    return traffic.find_frequent_keywords(InputTables(spark, data_dir).read(SEARCH_LOG))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of top-candidate scores in real traffic, to help set a minimum score."""
    index = InputTables(spark, data_dir).trained_index()
    searches_df = materialize(split_query_log(spark, data_dir), "searches")
    return traffic.estimate_score_quantiles(
        routing.resolve(index, searches_df, "log_id")
    )
