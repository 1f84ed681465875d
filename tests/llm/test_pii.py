"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from sensepick.llm import pii
from sensepick.llm.pii_labelers import LABELERS, find_candidates
from tests.llm.corpora import TEXT_SCHEMA, table

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "😀 é\nwrite to jo.b@mail.example.org.": "😀 é\nwrite to [EMAIL].",
    "version 10.0.0.1, card 4111 1111 1111 1111": "version [IP], card [CARD]",
    "+1 (202) 555-0143 or call (202) 555-0199": "[PHONE] or call [PHONE]",
    "4111111111111111@example.org": "[EMAIL]",
    "Dear Mary Johnson, meet Dr. Quoxley": "Dear [NAME], meet Dr. [NAME]",
    "password=a1b2c3d4e5f6a7b8c9": "password=[SECRET]",
    "SSN 123-45-6789, IBAN GB82 WEST 1234 5698 7654 32": "SSN [SSN], IBAN [IBAN]",
    "mail jo [at] example [dot] org, lives at 12 Elm Street": "mail [EMAIL], lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    "The GNU General Public License, version 3.",
    "order 4111111111111112 of 999.1.1.1 and 9807915762804491",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "Oned Reinheon and the Apache License. Heat Heat Heat",
    "invoice 2024 5550143 and 000-00-0000",
    "",
    None,
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn = sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits))
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark,
        TEXT_SCHEMA,
        [(None, text) for text in [*MASKING_CASES, *NON_PII_TEXTS] * 2],
    )


@pytest.fixture(scope="module")
def model(docs):
    return pii.fit_span_model(docs)


TEXT_FRAGMENTS = [
    *"@.+- ()\n01é٣_a",
    *"b.c @b.c 255. 256. 1.2. 0001 +1202555 4111111111111111".split(),
]
FUZZ_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(FUZZ_TEXTS, min_size=1, max_size=3))
def test_rule_based_spans_match_reference_patterns(texts):
    actual = [
        (text_idx, *span[:3])
        for text_idx, span in find_candidates(pa.array(texts))
        if span.by_rule
    ]
    expected = [
        (text_idx, *span)
        for text_idx, text in enumerate(texts)
        for span in find_reference_spans(text)
    ]
    assert sorted(actual) == sorted(expected)


def test_masks_pii_and_preserves_other_text(docs, model):
    expected = [*MASKING_CASES.items(), *zip(NON_PII_TEXTS, NON_PII_TEXTS)] * 2
    assert Counter(
        map(tuple, docs.select("text", pii.mask_pii(model)).collect())
    ) == Counter(expected)


def test_spans_use_code_point_offsets_and_flag_rule_matches(docs, model):
    spans_by_text = dict(docs.select("text", pii.detect_pii_spans(model)).collect())
    texts = list(MASKING_CASES)
    assert spans_by_text[texts[0]] == [("email", 13, 34, True)]
    assert spans_by_text[texts[2]] == [("phone", 0, 17, True), ("phone", 26, 40, False)]
    assert spans_by_text[texts[3]] == [("email", 0, 28, True), ("card", 0, 16, True)]
    assert spans_by_text[None] == spans_by_text[""] == []


@pytest.mark.parametrize("filler", ["a", "7", "a1", "a-", "@a", "1.", "+1 "])
def test_detects_pii_after_long_repetitive_prefix(model, filler):
    text = filler * 50_000 + ", jo@example.org"
    assert model.find(pa.array([text]))[0][-1][:3] == (
        "email",
        len(text) - 14,
        len(text),
    )


def test_estimates_labeler_accuracies_from_agreement_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(
        rng.random((len(true_labels), 4)) < accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    estimated = pii.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == approx(accuracies, abs=0.02)


def test_model_fitted_on_empty_table_still_applies_rules(spark):
    model = pii.fit_span_model(table(spark, TEXT_SCHEMA, []))
    assert len(model.accuracies) == len(LABELERS)
    (spans,) = model.find(pa.array(["Mary Johnson, jo@example.org"]))
    assert [span.kind for span in spans] == ["email"]
