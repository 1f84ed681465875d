"""Tests for source mixing: target sizes, sampling accuracy and unbiased rounding."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from sensepick.llm.mixing import apply_mix, plan_mix
from tests.llm.corpora import table
from tests.support import recorded_plans, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def test_source_targets_are_capped_redistributed_and_met(spark):
    sizes = {"B": 40, "a": 300, "é": 4000, "😀": 0, None: 1000}
    rows = [
        ("w\tw " * 5, source)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ]
    rows += [(None, "a"), ("", "😀"), ("w\n" * 200_000, "z")]
    docs = table(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    with recorded_plans() as query_plans:
        plan = plan_mix(docs, (5, 2, 1), share=0.05, fan_in=8).toArrow().to_pandas()
    assert not [text for text in query_plans if "Python" in text or "InArrow" in text]

    # In sort order, the source weights are 5, 2, 1 (z), 5, 2 and 1. Three sources reach their cap.
    unit_target = (0.05 * 205_340 - 3 * 340) / 7
    expected = {
        "B": 120,
        "a": 900,
        "z": unit_target,
        "é": 5 * unit_target,
        "😀": 0,
        "null": unit_target,
    }
    plan = plan.fillna({"source": "null"}).assign(taken=plan["size"] * plan["copies"])
    assert sorted(plan["doc_id"]) == list(range(len(rows)))
    for source, group in plan.groupby("source"):
        rate = expected[source] / max(group["size"].sum(), 1)
        assert set(group["source_size"]) == {group["size"].sum()}
        assert list(group["target"].unique()) == [approx(expected[source])]
        assert abs(group["taken"].sum() - expected[source]) <= group["size"].max() / 2
        assert set(group["copies"]) <= {np.floor(rate), np.ceil(rate)}


def test_sampling_rate_is_independent_of_document_length(spark):
    lengths = [0, 1, 5, 40] * 1000
    docs = table(
        spark, SCHEMA, [(n, "w " * length, "s") for n, length in enumerate(lengths)]
    )
    plan = plan_mix(docs, {"s": 1}, share=1.3)
    plan_pdf = plan.toArrow().to_pandas()
    assert list(plan_pdf.groupby("size")["copies"].mean()) == approx(
        [1.3] * 4, abs=0.05
    )
    assert (plan_pdf["size"] * plan_pdf["copies"]).sum() == approx(
        1.3 * sum(lengths), abs=20
    )
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), {"s": 1}, share=1.3)
    ) == collect_sorted_rows(plan)


def test_apply_mix_replicates_whole_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d", None),
        (2, "e " * 6, "unweighted"),
    ]
    docs = table(spark, SCHEMA, rows)
    mixed_df = apply_mix(docs, plan_mix(docs, {None: 1}))
    assert mixed_df.columns == docs.columns
    row_counts = Counter(
        collect_sorted_rows(mixed_df.select("doc_id", "text", "copies"))
    )
    assert row_counts == {
        (1, "a b", "extra copies"): 4,
        (None, "c d", "extra copies"): 2,
    }


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(table(spark, SCHEMA, []), (1, -1))
