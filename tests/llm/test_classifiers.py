"""Tests for the quality, toxicity and language classifiers: math and accuracy on synthetic text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from sensepick.llm import language, quality, toxicity
from sensepick.llm.linear import Ftrl, SparseVectors, sample_labelled_vectors, sigmoid
from sensepick.llm.ragged import Ragged
from tests.llm.corpora import TEXT_SCHEMA, generate_words, generate_text, table

WORDS = generate_words(400, seed=1)
UNSEEN_WORDS = generate_words(400, seed=2)
# Synthetic toxic words, keyed by severity grade.
TOXIC_WORDS = {1: "zwonk", 2: "quazzy", 3: "jyxvex"}
EMPTY_TEXTS = [None, "", " \n"]


def evaluate_on_texts(spark, column, texts: list) -> list:
    result = (
        table(spark, TEXT_SCHEMA, list(enumerate(texts)))
        .select("doc_id", column)
        .toArrow()
    )
    return result.sort_by("doc_id").column(1).to_pylist()


def generate_junk_text(words: list[str], seed: int) -> str:
    tokens = generate_text(words, 40, seed).split()
    repeated = [word for word in tokens[:4] for _ in range(10)]
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(repeated)][
        seed % 3
    ]


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    dense = rng.random((30, 5)) * (rng.random((30, 5)) < 0.6)
    targets = (dense[:, 0] > dense[:, 1]).astype(int)
    learner = Ftrl(0.3, 1.0, 0.4, 0.2, epochs=2)
    z, n = [0.0] * 6, [0.0] * 6

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= 0.4:
            return 0.0
        return -(z[i] - math.copysign(0.4, z[i])) / (
            (1.0 + math.sqrt(n[i])) / 0.3 + 0.2
        )

    for row, target in [*zip(dense, targets)] * 2:
        values = [*row, 1.0]
        weights = [compute_weight(i) for i in range(6)]
        error = 1 / (1 + math.exp(-np.dot(values, weights))) - target
        for i, value in enumerate(values):
            gradient = error * value
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.3 * weights[i]
            )
            n[i] += gradient**2
    features = Ragged.of_lengths(np.nonzero(dense)[1], np.count_nonzero(dense, axis=1))
    model = learner.fit(SparseVectors(features, dense[dense > 0]), targets, 5)
    assert [*model.weights, model.bias] == approx([compute_weight(i) for i in range(6)])


def test_quality_model_generalizes_to_unseen_words(spark):
    texts = [
        generate_text(WORDS, 40, n) if n % 4 else generate_junk_text(WORDS, n)
        for n in range(240)
    ]
    docs = table(
        spark,
        TEXT_SCHEMA,
        [*enumerate(texts + EMPTY_TEXTS), (1, texts[1]), (None, "no id")],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(240)] + [
        (1, 1),
        (240, None),
        (None, 0),
        (999, 0),
    ]
    model = quality.fit_quality_model(
        docs, table(spark, "doc_id long, quality int", labels)
    )

    good_texts = [generate_text(UNSEEN_WORDS, 60, n) for n in range(9)]
    junk_texts = [generate_junk_text(UNSEEN_WORDS, n) for n in range(9)]
    long_junk_text = f"{good_texts[0]} " + junk_texts[0] * 5000
    scores = evaluate_on_texts(
        spark,
        quality.quality_score(model),
        [*good_texts, good_texts[0], *junk_texts, long_junk_text, *EMPTY_TEXTS],
    )
    assert min(scores[:10]) > 0.5 > max(scores[10:20]) and scores[0] == scores[9]
    assert scores[20:] == [approx(sigmoid(model.bias))] * 3


@pytest.mark.parametrize(
    "max_examples, max_entries, wanted", [(7, 10**6, 7), (99, 22, 5)]
)
def test_training_sample_respects_example_and_entry_limits(
    spark, max_examples, max_entries, wanted
):
    docs = table(spark, TEXT_SCHEMA, list(enumerate(WORDS[:50])))
    labels = docs.selectExpr("doc_id", "1 AS label")
    vectors, targets = sample_labelled_vectors(
        docs, labels, quality.ngram_vectors, max_examples, max_entries
    )
    assert len(targets) == wanted and list(vectors.features.lengths) == [4] * wanted


def test_cumulative_link_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((6000, 3)) < 0.4
    weights = np.array([0.5, 1.5, 3.0])
    thresholds = np.array([1.0, 2.0, 4.0])
    grades = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    features = Ragged.of_lengths(np.nonzero(feature_mask)[1], feature_mask.sum(axis=1))
    model = toxicity.fit_cumulative_link(
        features, grades, np.arange(3), toxicity.Regularization(0, 0)
    )
    assert model.weights == approx(weights, abs=0.15)
    assert model.thresholds == approx(thresholds, abs=0.15)
    assert model.exceeding(features).sum(axis=1).mean() == approx(
        grades.mean(), abs=0.02
    )


def test_severity_increases_with_grade_regardless_of_text_length(spark):
    grades = [random.Random(n).choice([0, 0, 0, 1, 2, 3]) for n in range(300)]
    texts = [
        f"{generate_text(WORDS, 30, n)} {TOXIC_WORDS.get(grade, '')}"
        for n, grade in enumerate(grades)
    ]
    docs = table(
        spark,
        TEXT_SCHEMA,
        [*enumerate(texts + EMPTY_TEXTS), (0, texts[0]), (None, "no id")],
    )
    labels = table(
        spark, "doc_id long, grade int", [*enumerate(grades + [0, None]), (None, 3)]
    )
    model = toxicity.fit_severity_model(docs, labels)

    clean_text = generate_text(UNSEEN_WORDS, 50, 0)
    long_text = generate_text(WORDS, 200_000, 0)
    texts = [
        clean_text,
        *(f"«{insult.upper()}S», {clean_text}" for insult in TOXIC_WORDS.values()),
    ]
    texts += [
        *(f"{clean_text},{insult}!" for insult in TOXIC_WORDS.values()),
        long_text,
        f"{long_text} {TOXIC_WORDS[3]}",
    ]
    predictions = evaluate_on_texts(
        spark, toxicity.predict_severity(model), texts + EMPTY_TEXTS
    )
    assert [pred["grade"] > 0 for pred in predictions[:4]] == [False, True, True, True]
    assert [pred["grade"] for pred in predictions[4:]] == [1, 2, 3, 0, 3, 0, 0, 0]
    assert [pred["severity"] for pred in predictions[4:]] == approx(
        [1, 2, 3, 0, 3, 0, 0, 0], abs=0.2
    )
    filtered_df = toxicity.drop_toxic(docs, model, max_grade=1)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == sum(grade <= 1 for grade in [*grades, grades[0]]) + 4


def fit_toxicity_model(
    spark, toxic_texts: list[str], clean_texts: list[str]
) -> toxicity.OrdinalModel:
    docs = table(spark, TEXT_SCHEMA, list(enumerate(toxic_texts + clean_texts)))
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS grade")
    return toxicity.fit_severity_model(docs, labels)


def test_clean_passage_repeated_in_toxic_documents_is_not_flagged(spark):
    passage = generate_text(UNSEEN_WORDS, 150, 0)
    toxic_texts = [f"{passage} {WORDS[n]} {TOXIC_WORDS[1]}" for n in range(60)]
    toxic_texts += [
        f"{generate_text(WORDS, 80, n)} {TOXIC_WORDS[1]}" for n in range(20)
    ]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(WORDS, 80, n) for n in range(20, 300)]
    )
    predictions = evaluate_on_texts(
        spark, toxicity.predict_severity(model), [passage, TOXIC_WORDS[1]]
    )
    assert [pred["grade"] for pred in predictions] == [0, 1]


def test_flags_toxic_words_seen_only_with_other_toxic_words(spark):
    cooccurring_words = TOXIC_WORDS[2], TOXIC_WORDS[3]
    toxic_texts = [
        f"{generate_text(WORDS, 30, n)} {TOXIC_WORDS[1]} {cooccurring_words[n % 2]}"
        for n in range(40)
    ]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(WORDS, 30, n) for n in range(40, 300)]
    )
    predictions = evaluate_on_texts(
        spark,
        toxicity.predict_severity(model),
        [" ".join(cooccurring_words), " ".join(WORDS)],
    )
    assert [pred["grade"] for pred in predictions] == [1, 0]


def test_models_fitted_without_labels_return_neutral_predictions(spark):
    docs = table(spark, TEXT_SCHEMA, [(1, "some text")])
    labels = table(spark, "doc_id long, quality int, grade int", [(1, None, None)])
    score_col = quality.quality_score(quality.fit_quality_model(docs, labels))
    severity_col = toxicity.predict_severity(
        toxicity.fit_severity_model(docs, labels, split_flags_into=3)
    )
    assert tuple(docs.select(score_col, severity_col).first()) == (0.5, (0, 0, 0))


def test_profiles_sum_products_of_rotated_letter_vectors(monkeypatch):
    monkeypatch.setattr(language, "_NGRAMS_AT_ONCE", 4)
    encoder = language.ProfileEncoder(dimensions=128)

    def build_profile(letters: str) -> np.ndarray:
        vectors = encoder.letter_vectors(np.array(list(map(ord, letters)))).astype(int)
        trigrams = zip(vectors, vectors[1:], vectors[2:])
        return sum(np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in trigrams)

    runs = language.extract_letter_runs(
        pa.array(["Banana, 42 ÉTÉS!", "12 ...", "x", "𝒜語"])
    )
    expected = np.array(
        [
            build_profile(" banana étés "),
            np.zeros(128),
            build_profile(" x "),
            build_profile(" 𝒜語 "),
        ]
    )
    assert (encoder.profiles(runs) == expected).all()
    assert (encoder.profiles(runs, pooled=True) == expected.sum(axis=0)).all()


def test_language_model_generalizes_to_unseen_words(spark):
    alphabets = {
        "aa": "aeiklmnst",
        "bb": "aouklprst",
        "ru": "абвгдеклм",
        "twin": "абвгдеклм",
    }
    rows = [
        (generate_text(generate_words(300, 1, letters), 30, n), lang)
        for lang, letters in alphabets.items()
        for n in range(200 if lang == "aa" else 20)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None), rows[0]]
    model = language.fit_language_model(table(spark, "text string, lang string", rows))
    assert model.languages == list(alphabets)

    unseen_words = {
        lang: generate_words(300, 2, alphabets[lang]) for lang in ("aa", "bb", "ru")
    }
    texts = [
        generate_text(words, 12, n).upper()
        for words in unseen_words.values()
        for n in range(10)
    ]
    mixed_language_text = f"{generate_text(unseen_words['aa'], 5000, 0)} {generate_text(unseen_words['bb'], 200_000, 0)}"
    texts += [mixed_language_text, *EMPTY_TEXTS, "4²!"]
    predictions = evaluate_on_texts(spark, language.identify_language(model), texts)
    assert [pred["lang"] for pred in predictions[:31]] == [
        *sorted([*unseen_words] * 10),
        "bb",
    ]
    assert all(0 < pred["score"] <= 1 for pred in predictions[:31])
    assert predictions[31:] == [{"lang": "und", "score": 0}] * 4


def test_empty_language_model_returns_undetermined(spark):
    model = language.fit_language_model(table(spark, "text string, lang string", []))
    predictions = evaluate_on_texts(spark, language.identify_language(model), ["text"])
    assert predictions == [{"lang": "und", "score": 0}]
