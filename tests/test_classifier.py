"""Test IDF, the topic classifier and the ranker against reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pytest import approx

from sensepick.operators import classifier, features, relevance
from sensepick.operators.partitioning import get_input_bytes
from sensepick.operators.search import Search
from sensepick.sources.index_store import IndexStore
from sensepick.sources.tables import RELEVANCE_VOTES, SEARCH_REQUESTS, TOPIC_LABELS
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def index(spark, stored_index):
    return IndexStore(spark, stored_index).load()


@pytest.fixture(scope="module")
def mllib_weighted(index):
    counts_df = index.articles.select("doc_id", "counts", "vector.norm2").coalesce(1)
    return (
        IDF(minDocFreq=2, inputCol="counts", outputCol="features")
        .fit(counts_df)
        .transform(counts_df)
    )


def test_tfidf_weights_match_mllib(index, mllib_weighted):
    expected_df = features.to_triples(mllib_weighted, vector="features")
    assert_same_rows(features.to_triples(index.articles), expected_df)


def test_predictions_match_mllib(index, mllib_weighted):
    labelled_df = mllib_weighted.where("norm2 > 0").selectExpr(
        "*", "if(norm2 > 300, 1, 0) AS label"
    )
    expected_df = NaiveBayes(smoothing=1.0).fit(labelled_df).transform(mllib_weighted)
    trained_index = index.trained_on(labelled_df.selectExpr("doc_id", "label AS topic"))
    actual_df = trained_index.classifier.with_prediction(index.articles).select(
        "doc_id", "prediction.*"
    )
    assert collect_sorted_rows(actual_df) == [
        (row.doc_id, row.prediction, approx(max(row.rawPrediction), rel=1e-10))
        for row in sorted(
            expected_df.select("doc_id", "prediction", "rawPrediction").collect()
        )
    ]


def test_prediction_falls_back_to_join_above_broadcast_topic_limit(small, index):
    labels_df = index.articles.selectExpr("doc_id", "pmod(hash(doc_id), 100) AS topic")
    model = index.trained_on(labels_df).classifier
    assert len(model.topics) > classifier.MAX_BROADCAST_TOPICS
    predictions_df = model.with_prediction(index.articles).select(
        "doc_id", "prediction.*"
    )
    assert "ArrowEvalPython" not in get_physical_plan(predictions_df)
    assert_same_rows(
        predictions_df,
        run_reference_query(
            small.data_dir, "predict_topic", topic_labels=labels_df.toArrow()
        ),
    )


def test_chunked_model_fetch_preserves_predictions(small, index, monkeypatch):
    model = replace(index.classifier)
    monkeypatch.setattr(
        classifier, "FETCH_BYTES", get_input_bytes(model.likelihoods) // 3
    )
    predictions_df = model.with_prediction(index.articles).select(
        "doc_id", "prediction.*"
    )
    assert_same_rows(
        predictions_df, run_reference_query(small.data_dir, "predict_topic")
    )


@pytest.fixture(scope="module")
def pairs(small, index):
    return Search(index, small.read(SEARCH_REQUESTS)).topic_scores()


def test_ranker_returns_null_probability_for_single_class_votes(small, pairs):
    ranked_df = relevance.with_relevance_probability(
        pairs, small.read(RELEVANCE_VOTES).where("relevant")
    )
    assert collect_sorted_rows(ranked_df.select("probability").distinct()) == [(None,)]
