"""Queries that build, store and inspect the TF-IDF index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensepick.functions import vectors
from sensepick.functions.tokens import unicode_words
from sensepick.jobs import indexing
from sensepick.operators import features, search, vocabulary
from sensepick.operators.index import Index
from sensepick.plans.inputs import InputTables
from sensepick.sources import text_files
from sensepick.sources.index_store import IndexStore
from sensepick.sources.scratch import materialize, new_scratch_location
from sensepick.sources.tables import (
    ARTICLE_EDITS,
    ARTICLES,
    DOCUMENTS,
    EMBEDDINGS,
    SEARCH_REQUESTS,
)


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's term frequencies by hash bucket."""
    return features.term_frequencies(
        features.with_counts(InputTables(spark, data_dir).tokenized())
    )


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's document frequency and inverse document frequency."""
    counts_df = features.with_counts(InputTables(spark, data_dir).tokenized())
    doc_freq_df = materialize(features.document_frequencies(counts_df), "frequencies")
    return features.Idf(doc_freq_df).table().drop("n_articles")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the TF-IDF matrix."""
    return features.to_triples(InputTables(spark, data_dir).index().articles)


def tfidf_custom_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF matrix of the multilingual documents using a Unicode tokenizer."""
    return features.to_triples(
        Index.build(
            InputTables(spark, data_dir).read(DOCUMENTS), unicode_words
        ).articles
    )


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squared L2 norm of each article's vector."""
    return (
        InputTables(spark, data_dir).index().articles.select("doc_id", "vector.norm2")
    )


def vectorize_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize each request's category using the corpus IDF weights."""
    inputs = InputTables(spark, data_dir)
    categories_df = inputs.read(SEARCH_REQUESTS).select("query_id", "category")
    return features.to_triples(
        inputs.index().vectorize(categories_df, "category"), "query_id"
    )


def vector_to_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the embeddings to coordinate (COO) triples for matrix factorization."""
    embeddings_df = InputTables(spark, data_dir).read(EMBEDDINGS)
    return features.to_triples(
        embeddings_df.selectExpr("vec_id AS doc_id", "embedding AS vector")
    )


def write_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vectors as text, one per line, and read them back."""
    location = new_scratch_location(spark, "vectors")
    text_files.write_vectors(InputTables(spark, data_dir).index().articles, location)
    return text_files.read_vectors(spark, location)


def title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each article's title and vector, and return feature counts and squared norms."""
    titles_df = materialize(
        InputTables(spark, data_dir)
        .index()
        .articles.select("doc_id", "title", "vector"),
        "titles",
    )
    return titles_df.select("doc_id", "title", vectors.n_features(), "vector.norm2")


def lookup_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vector of the first article whose title matches each requested keyword."""
    inputs = InputTables(spark, data_dir)
    matched_df = search.lookup_vectors(
        inputs.index(), inputs.read(SEARCH_REQUESTS).selectExpr("keyword AS title")
    )
    return matched_df.select("*", vectors.entries()).select(
        "title", "feature", "doc_id", "weight"
    )


def index_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexing job and summarise each stored vector."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_location(spark, "index")
    index = indexing.index_corpus(
        spark, inputs.location(ARTICLES), output_path, inputs.tokenizer
    )
    return features.with_struct_counts(index.articles).select(
        "doc_id",
        vectors.array_sum("counts.values").cast("bigint").alias("n_tokens"),
        vectors.n_features(),
        vectors.array_sum("vector.weights").alias("weight_sum"),
        "vector.norm2",
    )


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each stored article's learned and predicted topic."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_location(spark, "index")
    index = indexing.build_index(
        spark, inputs.location(ARTICLES), output_path, inputs.tokenizer
    )
    return (
        index.with_topic(index.articles, "predicted_topic")
        .join(index.topics, "doc_id", "left")
        .select(
            "doc_id",
            "title",
            "is_disambiguation",
            "vector.norm2",
            "topic",
            "predicted_topic",
        )
    )


def save_load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a trained index, reload it and summarise its contents."""
    return (
        IndexStore(spark, InputTables(spark, data_dir).store_trained_index())
        .load()
        .describe()
    )


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dump's index, refresh it with the edits and summarise the new version."""
    inputs = InputTables(spark, data_dir)
    index_path = new_scratch_location(spark, "index")
    IndexStore(spark, index_path).save(inputs.index())
    index = indexing.refresh_index(spark, index_path, inputs.location(ARTICLE_EDITS))
    return index.articles.join(index.edits, "doc_id", "left").select(
        "doc_id",
        "title",
        vectors.n_features(),
        "vector.norm2",
        F.expr("edit_id IS NOT NULL AS was_edited"),
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that share a hash bucket with another term."""
    return vocabulary.find_hash_collisions(
        InputTables(spark, data_dir).index(keep_tokens=True)
    )


def stemmed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term with its stem, showing which terms stemming would merge."""
    return vocabulary.build_stemmed_vocabulary(InputTables(spark, data_dir).tokenized())


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per dump file and overall, to help size the hash space."""
    return vocabulary.estimate_vocabulary_size(InputTables(spark, data_dir).tokenized())


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's top five keywords."""
    return vocabulary.extract_article_keywords(
        InputTables(spark, data_dir).index(keep_tokens=True)
    )
