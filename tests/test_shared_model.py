"""Test that job results are unchanged when the classifier is too large to broadcast."""

from unittest import mock

import numpy as np
import pytest
from sensepick.sources import shared_arrays
from sensepick.sources.tables import ARTICLE_EDITS, SEARCH_LOG
from sensepick.streaming import pages, searches
from tests.support import assert_same_rows, run_reference_query


@pytest.fixture
def broadcast(spark, small, monkeypatch):
    """Spy on broadcasts, with the size threshold lowered so even a small classifier exceeds it."""
    monkeypatch.setattr(shared_arrays, "MAX_COPIED_BYTES", 0)
    sc, classifier_attrs = spark.sparkContext, vars(small.trained_index().classifier)
    broadcast_patch = mock.patch.object(sc, "broadcast", wraps=sc.broadcast)
    with mock.patch.dict(classifier_attrs), broadcast_patch as broadcast_spy:
        classifier_attrs.pop("_predict", None)
        yield broadcast_spy


def test_workers_memory_map_large_arrays(spark):
    values = np.arange(shared_arrays.MAX_COPIED_BYTES // 8 + 1)
    load_arrays = shared_arrays.share(spark, [values, values[:0]])

    def inspect_arrays(_):
        return [
            (isinstance(array.base, np.memmap), array.sum()) for array in load_arrays()
        ]

    results = spark.sparkContext.range(2, numSlices=2).map(inspect_arrays).collect()
    assert results == [[(True, values.sum()), (True, 0)]] * 2


def test_answer_stream_does_not_broadcast_large_classifier(
    spark, small, stored_index, broadcast, tmp_path
):
    log_path = str(tmp_path / "log")
    output_path = str(tmp_path / "answers")
    small.read(SEARCH_LOG).write.parquet(log_path)
    searches.start_answering(
        spark, stored_index, log_path, output_path
    ).awaitTermination()
    expected = run_reference_query(small.data_dir, "resolve_query_log").drop_columns(
        "search_date"
    )
    assert_same_rows(
        searches.read_answers(spark, output_path).drop("submitted_at"), expected
    )
    broadcast.assert_not_called()


def test_edit_classification_does_not_broadcast_large_classifier(
    spark, small, stored_index, broadcast, tmp_path, monkeypatch
):
    feed_path = str(tmp_path / "feed")
    small.read(ARTICLE_EDITS).write.parquet(feed_path)

    def classify_edits(output_path: str):
        pages.start_classifying_edits(
            spark, stored_index, feed_path, output_path
        ).awaitTermination()
        return pages.read_edit_topics(spark, output_path)

    mmap_result_df = classify_edits(str(tmp_path / "mapped"))
    broadcast.assert_not_called()
    monkeypatch.setattr(shared_arrays, "MAX_COPIED_BYTES", 1 << 30)
    assert mmap_result_df.count() > 0
    assert_same_rows(mmap_result_df, classify_edits(str(tmp_path / "copied")))
