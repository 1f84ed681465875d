"""Queries for topic modelling and for training and evaluating the topic classifier."""

from pyspark.sql import DataFrame, SparkSession

from sensepick.functions import vectors
from sensepick.jobs import indexing
from sensepick.operators import clustering, factorization, topics, vocabulary
from sensepick.operators.classifier import build_training_set
from sensepick.operators.features import to_triples
from sensepick.plans.inputs import InputTables
from sensepick.sources.index_store import IndexStore
from sensepick.sources.scratch import new_scratch_location
from sensepick.sources.tables import (
    ARTICLE_EDITS,
    EMBEDDINGS,
    SEARCH_REQUESTS,
    TOPIC_LABELS,
)


def factorize_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50 latent factors for each article."""
    return factorization.compute_article_factors(
        InputTables(spark, data_dir).index()
    ).drop("vector")


def factorize_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize the embeddings, as triples, into 50 latent factors per document and feature."""
    embeddings_df = (
        InputTables(spark, data_dir).read(EMBEDDINGS).toDF("doc_id", "vector")
    )
    return factorization.factorize_triples(to_triples(embeddings_df))


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each document, using its embedding as the latent factors."""
    embeddings_df = InputTables(spark, data_dir).read(EMBEDDINGS)
    factors_df = embeddings_df.selectExpr("vec_id AS doc_id", "embedding AS factors")
    return topics.assign_topics(factors_df).select("doc_id", "topic")


def label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's training set: feature weights and topics of labelled articles."""
    entries_df = _load_labelled_vectors(spark, data_dir).select("*", vectors.entries())
    return entries_df.select("doc_id", "feature", "topic", "weight")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled articles 60/40 into training and test sets."""
    return topics.with_split(
        _load_labelled_vectors(spark, data_dir).select("doc_id", "topic")
    )


def fit_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Naive Bayes model on the editor-assigned labels and return it as a table."""
    return InputTables(spark, data_dir).trained_index().classifier.table()


def predict_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the topic of every article, including unlabelled ones."""
    index = InputTables(spark, data_dir).trained_index()
    return index.classifier.with_prediction(index.articles).select(
        "doc_id", "prediction.*"
    )


def category_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the topic of each request's category to show which subjects users search for."""
    inputs = InputTables(spark, data_dir)
    index = inputs.trained_index()
    categories_df = index.vectorize(
        inputs.read(SEARCH_REQUESTS).drop("keyword"), "category"
    )
    return index.with_topic(categories_df, "category_topic").select(
        "query_id", "category_topic"
    )


def topic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's accuracy on a holdout set of editor-assigned labels."""
    return topics.holdout_accuracy(
        topics.holdout_predictions(_load_labelled_vectors(spark, data_dir))
    )


def topic_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's confusion matrix, with recall and precision."""
    inputs = InputTables(spark, data_dir)
    return topics.confusion(inputs.trained_index(), inputs.read(TOPIC_LABELS))


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms for each topic."""
    return vocabulary.get_topic_top_terms(
        InputTables(spark, data_dir).trained_index(keep_tokens=True)
    )


def evaluate_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn topics, train on 60% of the articles and measure accuracy on the rest."""
    return topics.evaluate_topic_model(InputTables(spark, data_dir).index())


def tune_topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare topic usage and holdout accuracy at ranks 10, 25 and 50."""
    return topics.compare_ranks(InputTables(spark, data_dir).index(), (10, 25, 50))


def fold_in_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dump's factorization, then use it to infer factors and topics for edited pages."""
    inputs = InputTables(spark, data_dir)
    index_path = new_scratch_location(spark, "index")
    IndexStore(spark, index_path).save(inputs.index())
    indexing.factorize_index(spark, index_path)
    output_path = new_scratch_location(spark, "factors")
    return indexing.fold_in_edits(
        spark, index_path, inputs.location(ARTICLE_EDITS), output_path
    )


def cluster_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the articles into 50 clusters using k-means."""
    return clustering.cluster_articles(InputTables(spark, data_dir).index())


def lda_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's distribution over 50 topics using latent Dirichlet allocation."""
    return clustering.lda_topics(InputTables(spark, data_dir).index())


def _load_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return build_training_set(inputs.index().articles, inputs.read(TOPIC_LABELS))
