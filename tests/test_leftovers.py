"""Test that long-running jobs clean up temporary files after each step."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sensepick.functions.learners import ImplicitALS
from sensepick.operators import matrices
from sensepick.settings import Settings
from sensepick.sources.scratch import iterate_materialized, new_scratch_location
from sensepick.sources.tables import ARTICLES
from tests.support import assert_same_rows, list_shuffle_files
from tests.test_footprint import get_leftover_shuffle_files

FAST_SETTINGS = Settings(rank=2, iterations=1)
TRAINING_TABLES = {
    "articles",
    "frequencies",
    "shards",
    "documents",
    "topics",
    "topic-weights",
}


@pytest.fixture(scope="module")
def index(small):
    return replace(small.index(), settings=FAST_SETTINGS)


def list_scratch_tables(spark) -> set[Path]:
    scratch_dir = Path(urlparse(new_scratch_location(spark, "probe")).path).parent
    return {marker.parent for marker in scratch_dir.rglob("_SUCCESS")}


@contextmanager
def tables_left(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the block's leftover scratch table labels."""
    labels = []
    tables_before = list_scratch_tables(spark)
    yield labels
    labels += sorted(
        table.name.rsplit("-", 1)[0]
        for table in list_scratch_tables(spark) - tables_before
    )


def test_cached_blocks_can_be_recomputed_after_shuffle_cleanup(spark, index):
    matrix = matrices.vectors_to_matrix(index.articles)
    learner = ImplicitALS(2, 0.01, 0.01, seed=0)
    files_before = list_shuffle_files(spark)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_cached_rdds())
    with matrices.fitting(matrix, len(index.idf.vocabulary), learner) as initial_state:
        assert not get_leftover_shuffle_files(spark, files_before)
        expected_df = initial_state.advance(1).model().table
        (blocks_rdd_id,) = set(get_cached_rdds()) - rdd_ids_before
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            blocks_rdd_id, True
        )
        assert_same_rows(initial_state.advance(1).model().table, expected_df)


def test_iterate_materialized_drops_previous_table_after_each_write(spark, index):
    tables_before = list_scratch_tables(spark)
    table_counts = []

    def increment_ids(df):
        table_counts.append(len(list_scratch_tables(spark) - tables_before))
        return df.selectExpr("doc_id + 1 AS doc_id")

    ids_df = index.articles.select("doc_id")
    assert_same_rows(
        iterate_materialized(ids_df, increment_ids, 3, "ids"),
        ids_df.selectExpr("doc_id + 3 AS doc_id"),
    )
    assert table_counts == [1, 1, 1]
