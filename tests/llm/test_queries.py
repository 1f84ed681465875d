"""Tests for the built-in queries on sample and empty tables."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pytest import approx

from sensepick.llm import queries, toxicity
from sensepick.llm.tables import LABELS, read_documents, read_table
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_pii import find_reference_spans
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    recorded_plans,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_pandas_table(folder: str, name: str):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["components", "inner_products"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with recorded_plans() as plans, connect_duckdb(folder) as connection:
        assert_same_rows(query(spark, folder), connection.sql(sql).to_arrow_table())
    assert not [
        plan for plan in plans if "CartesianProduct" in plan or "NestedLoop" in plan
    ]


def test_approximate_neighbours_meet_recall_target(spark, folder):
    rows = dict(read_pandas_table(folder, "embeddings")[["vec_id", "embedding"]].values)
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id in rows if vec_id % 50 == 0], 5, cosine=True
    )
    actual = {
        (row[0], row[2])
        for row in collect_sorted_rows(queries.approximate_neighbours(spark, folder))
    }
    assert len(actual) == len(expected)
    assert len(actual & {(row[0], row[2]) for row in expected}) >= 0.9 * len(expected)


def test_pii_span_digests_match_reference(spark, folder):
    texts = dict(read_pandas_table(folder, "documents")[["doc_id", "text"]].values)
    actual = queries.personal_data_spans(spark, folder).collect()
    assert len(actual) == len(texts) and any("secret" in row.spans for row in actual)
    for row in actual:
        rule_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(rule_spans)
        assert set(rule_spans) <= set(row.spans.split(","))


def test_quality_accuracy_on_held_out_data(spark, folder):
    predictions = queries.quality_scores(spark, folder).toArrow().to_pandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in predictions.doc_id
    ]
    eval_pdf = predictions[predictions.held_out].merge(
        read_pandas_table(folder, "labels")
    )
    assert list(eval_pdf.groupby("quality").predicted.mean()) == approx(
        [0, 1], abs=0.05
    )


def test_language_accuracy_on_held_out_data(spark, folder):
    predictions = queries.predicted_languages(spark, folder).toArrow().to_pandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in predictions.doc_id
    ]
    eval_pdf = predictions[predictions.held_out].merge(
        read_pandas_table(folder, "documents")
    )
    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() >= 0.98


def test_toxicity_accuracy_on_held_out_data(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, LABELS)
    train_labels = labels.where("doc_id % 4 != 0").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = toxicity.fit_severity_model(docs, train_labels, queries.N_TOXIC_GRADES)
    held_out_df = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    eval_pdf = held_out_df.select(
        "toxic", toxicity.predict_severity(model)["grade"].alias("grade")
    ).toPandas()
    false_positive_rate, recall = (eval_pdf.grade > 0).groupby(eval_pdf.toxic).mean()
    assert false_positive_rate <= 0.01 and recall >= 0.75
    assert set(eval_pdf.grade) == {0, 1, 2, 3}


def test_packed_sequences_are_nearly_full(spark, folder):
    pieces = queries.packed_sequences(spark, folder).toArrow().to_pandas()
    n_words = sum(
        len(text.encode().split())
        for text in read_pandas_table(folder, "documents").text
    )
    assert pieces.length.sum() == n_words
    assert n_words >= 0.97 * pieces.groupby("sequence_id").capacity.first().sum()


@pytest.mark.parametrize(
    "query",
    [
        queries.approximate_neighbours,
        queries.top_inner_products,
        queries.personal_data_spans,
        queries.quality_scores,
        queries.predicted_languages,
        queries.toxicity_grades,
        queries.source_mix,
    ],
)
def test_empty_tables_give_empty_results(spark, folder, tmp_path, query):
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
