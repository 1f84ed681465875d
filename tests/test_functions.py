"""Test column expressions on edge cases and randomly generated text."""

import functools
import hashlib
import itertools
import operator
import random
import re
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sensepick.functions import markup, times, vectors
from sensepick.functions.tokens import EnglishTokenizer, unicode_words
from sensepick.operators import corpus, features, traffic
from sensepick.settings import Settings
from tests.support import collect_sorted_rows

STOP_WORDS = {"the", "and", "s", "it's"}
TOKENIZER = EnglishTokenizer(STOP_WORDS)


def assert_outputs_match(spark, column_func, cases: dict) -> None:
    df = spark.createDataFrame(pa.table({"value": list(cases)}))
    results = df.select(column_func(F.col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results)) == cases


def test_tokenizes_english_text(spark):
    cases = {
        "The <b>Quick</b> fox's 2nd café": ["quick", "fox", "nd", "caf"],
        "x < y and z > W2nd": ["x", "w", "nd"],
        "<a\nb>c": ["a", "b", "c"],
        "<a\r\u2028b>c": ["c"],
        "<>a>b": ["b"],
        "&lt;ref&gt; running runs": ["lt", "ref", "gt", "running", "runs"],
        "\u212aelvin": ["elvin"],
        "": [],
    }
    assert_outputs_match(spark, TOKENIZER, cases)


def test_tokenizes_unicode_text(spark):
    cases = {"Été ΟΔΟΣ e\u0301te 2x": ["été", "οδος", "e", "te", "x"], "İ": ["i\u0307"]}
    assert_outputs_match(spark, unicode_words, cases)


def test_extracts_titles(spark):
    cases = {
        "none": None,
        "'''''BI''''' x": "''BI",
        "''''''": "",
        "'''a\nb''' c'''": " c",
        "x ''' a\r\u2028b ''' '''c'''": " a\r\u2028b ",
    }
    assert_outputs_match(spark, markup.title, cases)


def test_extracts_link_targets(spark):
    text = "[[A]] [[B|b]] [[C]x]] [[]] [[A#s]] [[File:x|see [[D]]]] [[no\nlink]] [[A]] [[open"
    targets = ["A", "B", "C", "", "A#s", "File:x", "D", "A"]
    assert_outputs_match(spark, markup.link_targets, {text: targets, "": []})


def test_splits_submissions_on_last_separator(spark):
    cases = {
        "man in black in film": ("man in black", "film"),
        " recall \t in\nstatistics ": ("recall", "statistics"),
        "a in in b": ("a in", "b"),
        "plug in": ("plug in", ""),
        "a IN b": ("a IN b", ""),
        "😀é in 😀": ("😀é", "😀"),
        None: ("", ""),
    }
    input_df = spark.createDataFrame(pa.table({"user_input": list(cases)}))
    assert traffic.split_submissions(input_df).collect() == list(cases.values())


def test_utc_date_and_hour_ignore_session_timezone(spark):
    late = datetime(2024, 3, 1, 23, 59, tzinfo=UTC)
    early = datetime(1969, 12, 31, 0, 1, tzinfo=UTC)
    assert_outputs_match(
        spark, times.utc_date, {late: date(2024, 3, 1), early: date(1969, 12, 31)}
    )
    assert_outputs_match(
        spark, times.utc_hour, {ts: ts.replace(minute=0) for ts in (late, early)}
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abAsé <>\n'", max_size=40), min_size=40, max_size=40))
def test_term_counts_match_python_reference(spark, texts):
    df = spark.createDataFrame(pa.table({"text": texts}))
    for row in features.with_counts(corpus.with_tokens(df, TOKENIZER)).collect():
        plain_text = " ".join(re.split("<.[^>\n]*>", row.text))
        words = [word.lower() for word in re.findall("[A-Za-z]+", plain_text)]
        digests = [
            hashlib.md5(word.encode()) for word in words if word not in STOP_WORDS
        ]
        expected = Counter(int(digest.hexdigest()[:5], 16) for digest in digests)
        assert list(zip(row.counts.indices, row.counts.values)) == sorted(
            expected.items()
        )


@pytest.mark.parametrize(
    "vector",
    [
        [0.0, 2.0, 0.0, -1.0],
        {1: 2.0, 2: 0.0, 3: -1.0},
        Vectors.dense([0, 2, 0, -1]),
        Vectors.sparse(9, [1, 2, 3], [2, 0, -1]),
    ],
)
def test_all_vector_types_unpivot_to_same_triples(spark, vector):
    df = spark.createDataFrame([(5, vector)], ["doc_id", "vector"])
    assert collect_sorted_rows(features.to_triples(df)) == [(5, 1, 2.0), (5, 3, -1.0)]


@pytest.mark.parametrize(
    "wrong", [{"metric": "x"}, {"solver": "x"}, {"rank": 0}, {"train_share": 2}]
)
def test_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_dot_product_sums_in_feature_order_for_any_vector_length(spark):
    rng = random.Random(0)
    sparse_vectors = [
        {
            feature: rng.random()
            for feature in sorted(rng.sample(range(2 * size + 5), size))
        }
        for size in (0, 3, 40, 70, 4000, 4001)
    ]
    pairs = list(itertools.product(sparse_vectors, repeat=2))
    rows = [
        (n, *((list(vec), list(vec.values())) for vec in pair))
        for n, pair in enumerate(pairs)
    ]
    vector_type = "struct<features: array<int>, weights: array<double>>"
    df = spark.createDataFrame(rows, f"n int, a {vector_type}, b {vector_type}")
    assert collect_sorted_rows(df.select("n", vectors.dot("a", "b"))) == [
        (
            n,
            functools.reduce(
                operator.add, (a[key] * b[key] for key in a if key in b), 0
            ),
        )
        for n, (a, b) in enumerate(pairs)
    ]
