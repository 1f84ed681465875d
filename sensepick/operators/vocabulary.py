"""Vocabulary reports on the terms that map to the hashed features.

Each report takes articles with a `tokens` column, or an index built with `keep_tokens`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensepick.functions.stemming import porter_stem
from sensepick.functions.tokens import hash_token
from sensepick.operators.features import Idf, with_item_counts
from sensepick.operators.index import Index
from sensepick.operators.ordering import (
    SCORE_DECIMALS,
    descending_sort_keys,
    top_per_group,
)
from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def find_hash_collisions(index: Index) -> DataFrame:
    """Return terms that hash to the same feature, with term and feature document frequencies."""
    terms = (
        index.articles.selectExpr("explode(array_distinct(tokens)) AS term")
        .groupBy("term")
        .agg(F.expr("count(*) AS term_df"))
    )
    return (
        _with_idf(terms, index.idf)
        .withColumn("n_terms", F.count("*").over(Window.partitionBy("feature")))
        .where("n_terms > 1")
        .selectExpr("term", "feature", "n_terms", "term_df", "df AS feature_df")
    )


def build_stemmed_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return each term's `stem`, occurrence count, and term and stem document frequencies."""
    occurrences = materialize(_count_terms(tokenized), "occurrences")
    terms = occurrences.groupBy("term").agg(
        F.expr("sum(n) AS n_occurrences"), F.expr("count(*) AS term_df")
    )
    terms = materialize(terms.withColumn("stem", porter_stem(F.col("term"))), "terms")
    stems = (
        salted_join(occurrences, terms.select("term", "stem"), "term", left_id="doc_id")
        .groupBy("stem")
        .agg(F.expr("count(DISTINCT doc_id) AS stem_df"))
    )
    return terms.join(stems, "stem").selectExpr(
        "term", "stem", "n_occurrences", "term_df", "stem_df"
    )


def extract_article_keywords(index: Index, limit: int = 5) -> DataFrame:
    """Return each article's top terms by TF-IDF: the term's count times its feature's IDF."""
    return _rank_top_terms(
        _count_terms(index.articles), index.idf, "doc_id", limit, SCORE_DECIMALS
    )


def get_topic_top_terms(index: Index, limit: int = 10) -> DataFrame:
    """Return the top TF-IDF terms and the article count for each predicted topic."""
    # Append a null sentinel term to each article to count articles in the same pass.
    counts = materialize(
        index.with_topic(index.articles)
        .selectExpr("topic", "explode(array_append(tokens, string(NULL))) AS term")
        .groupBy("topic", "term")
        .agg(F.expr("count(*) AS n")),
        "topic-terms",
    )
    topic_sizes = counts.where("term IS NULL").selectExpr("topic", "n AS n_articles")
    return _rank_top_terms(counts, index.idf, "topic", limit, decimals=6).join(
        topic_sizes, "topic"
    )


def estimate_vocabulary_size(tokenized: DataFrame) -> DataFrame:
    """Return token counts and approximate distinct term counts, per `source_file` and in total."""
    file_sketches = materialize(
        tokenized.selectExpr("source_file", "explode_outer(tokens) AS term")
        .groupBy("source_file")
        .agg(
            F.expr("count(term) AS n_tokens"),
            F.expr(f"hll_sketch_agg(term, {SKETCH_BITS}) AS terms"),
        ),
        "sketches",
    )
    total = file_sketches.selectExpr(
        "true", "'*'", "coalesce(sum(n_tokens), 0)", "hll_union_agg(terms)"
    )
    return (
        file_sketches.selectExpr(
            "false AS is_total", "source_file", "n_tokens", "terms"
        )
        .union(total)
        .selectExpr("* EXCEPT (terms)", "hll_sketch_estimate(terms) AS n_terms")
    )


def _count_terms(tokenized: DataFrame) -> DataFrame:
    """Return the frequency `n` of each `term` in each article."""
    counts = with_item_counts(tokenized.select("doc_id", "tokens"), F.col("tokens"))
    return counts.selectExpr(
        "doc_id", "inline(arrays_zip(distinct_items, item_counts)) AS (term, n)"
    )


def _with_idf(terms: DataFrame, idf: Idf) -> DataFrame:
    hashed = terms.withColumn("feature", hash_token(F.col("term")))
    # The IDF table has at most one row per hash bucket, so it is safe to broadcast.
    return hashed.join(F.broadcast(idf.table()), "feature")


def _rank_top_terms(
    counts: DataFrame, idf: Idf, group_col: str, limit: int, decimals: int
) -> DataFrame:
    positive_idf_terms = _with_idf(counts, idf).where("idf > 0")
    weighted = positive_idf_terms.selectExpr(group_col, "term", "n * idf AS weight")
    ranked = top_per_group(
        weighted, [group_col], descending_sort_keys("weight", "term", decimals), limit
    )
    return ranked.selectExpr(group_col, "rank", "term", "weight")
