"""Queries on titles and links."""

from pyspark.sql import DataFrame, SparkSession

from sensepick.operators import corpus, graph, links
from sensepick.plans.inputs import InputTables
from sensepick.sources.tables import SEARCH_REQUESTS


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link, with its resolved target article."""
    return links.resolve_links(InputTables(spark, data_dir).outlines())


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets that do not resolve to an article."""
    return links.find_dangling_links(InputTables(spark, data_dir).outlines())


def title_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's keyword matches a title and whether it is ambiguous."""
    inputs = InputTables(spark, data_dir)
    return links.title_exists(
        corpus.with_outline(inputs.articles()), inputs.read(SEARCH_REQUESTS)
    )


def keyword_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the senses listed on the disambiguation page for each request's keyword."""
    inputs = InputTables(spark, data_dir)
    return links.get_keyword_links(
        corpus.with_outline(inputs.articles()), inputs.read(SEARCH_REQUESTS)
    )


def candidate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing candidate articles for each ambiguous request."""
    inputs = InputTables(spark, data_dir)
    return links.get_candidate_articles(inputs.outlines(), inputs.read(SEARCH_REQUESTS))


def disambiguation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's request count and how many of its listed senses search can reach."""
    inputs = InputTables(spark, data_dir)
    return links.disambiguation_coverage(
        inputs.outlines(), inputs.read(SEARCH_REQUESTS)
    )


def default_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's most-linked sense, for requests without a usable category."""
    return links.default_senses(InputTables(spark, data_dir).outlines())


def nested_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all senses of each keyword by following disambiguation pages transitively."""
    return graph.find_nested_senses(InputTables(spark, data_dir).outlines())


def article_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank as a measure of its importance."""
    return graph.pagerank(InputTables(spark, data_dir).outlines())
