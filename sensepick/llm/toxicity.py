"""Toxicity grading by cumulative-link ordinal regression on sparse text features.

One weight vector is shared by all grades: P(grade > k) = sigmoid(weights . x - thresholds[k]), with
ascending thresholds. Features are binary indicators of words and word prefixes. Weights are
non-negative and vectors are not normalised, so adding non-toxic text never lowers a score.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensepick.llm.linear import SparseVectors, sample_labelled_vectors, sigmoid
from sensepick.llm.ragged import Ragged
from sensepick.llm.text import (
    buckets,
    byte_hash_terms,
    iter_text_chunks,
    splitmix64,
    dictionary_encode_words,
    sanitize_text,
)

# Wide enough that hash collisions between non-toxic and toxic words are very rare.
FEATURE_BITS = 31
# Lengths, in bytes, of the word prefixes used as additional features to match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
# Maximum number of weights in a model.
MAX_TERMS = 4096
SEVERITY_TYPE = "struct<severity: double, grade: int, p_toxic: double>"

# Critical value (p = 1e-4) of the likelihood-ratio test used for feature selection.
_SIGNIFICANCE_THRESHOLD = 15.1
# Near-duplicates are detected by MinHash: the minimum feature in each of 2^7 hash ranges, grouped
# into bands of 16 ranges. A band with fewer than 8 such features could match by chance.
_RANGE_BITS = 7
_RANGES_PER_BAND = 16
_MIN_BAND_FEATURES = 8
_N_ADAM_STEPS = 400
_LEARNING_RATE = 0.3
_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")
_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚¡¿…–—"


class Regularization(NamedTuple):
    """Regularization parameters for the weights of the selected features.

    Attributes:
        l1: L1 penalty, which excludes features that co-occur with toxic terms by chance.
        l2: L2 penalty, which shrinks weights towards `usual`. Toxic terms tend to co-occur, so
            without it a term that never appears alone would lose all its weight to the others.
        usual: Prior mean of a selected feature's weight, in log-odds.
    """

    l1: float = 0.1
    l2: float = 0.3
    usual: float = 1.5


class OrdinalModel(NamedTuple):
    """Sorted features, their weights, and one threshold per pair of adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def margins(self, features: Ragged) -> np.ndarray:
        term_indices = _to_term_indices(self.terms, features)
        return term_indices.with_values(self.weights[term_indices.values]).sums()

    def exceeding(self, features: Ragged) -> np.ndarray:
        """Return P(grade > k) for each row and each grade k except the highest."""
        return sigmoid(self.margins(features)[:, None] - self.thresholds)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    split_flags_into: int | None = None,
    penalty: Regularization = Regularization(),
    max_examples: int = 10_000,
    max_entries: int = 1 << 23,
) -> OrdinalModel:
    """Fit a model on documents (doc_id, text) and labels (doc_id, grade), where 0 is non-toxic.

    Training uses `sample_labelled_vectors` to draw at most `max_examples` documents and
    `max_entries` features in total. Null labels are skipped and documents are deduplicated. With
    no toxic examples, the model grades every text as non-toxic. Other columns are ignored.

    Args:
        split_flags_into: For binary labels, the number of grades to split the toxic examples into
            before fitting, using quantiles of a binary model's margins.
    """
    grades = labels.selectExpr("doc_id", "int(grade) AS label").where("label >= 0")
    vectors, grades = sample_labelled_vectors(
        docs, grades, _build_term_vectors, max_examples, max_entries
    )
    features, is_toxic = vectors.features, grades > 0
    terms = _select_significant_terms(features, is_toxic)
    if split_flags_into and is_toxic.any():
        binary_model = fit_cumulative_link(
            features, is_toxic.astype(int), terms, penalty
        )
        margins = binary_model.margins(features)
        cutoffs = np.quantile(
            margins[is_toxic], np.arange(1, split_flags_into) / split_flags_into
        )
        grades = np.where(is_toxic, 1 + np.searchsorted(cutoffs, margins), 0)
    return fit_cumulative_link(features, grades, terms, penalty)


def predict_severity(model: OrdinalModel, text: Column | str = "text") -> Column:
    """Return a struct of `severity` (expected grade), median `grade` and `p_toxic`, P(grade > 0).

    Predictions depend only on the full text, so identical texts get identical scores. Null or
    blank text has no features and gets the model's lowest possible scores.
    """

    @F.arrow_udf(SEVERITY_TYPE)
    def score_texts(texts: pa.Array) -> pa.Array:
        features = (
            extract_text_features(chunk, model.terms)
            for chunk in iter_text_chunks(texts)
        )
        p_above = np.vstack([model.exceeding(chunk) for chunk in features])
        fields = [
            p_above.sum(axis=1),
            (p_above >= 0.5).sum(axis=1, dtype=np.int32),
            p_above[:, 0],
        ]
        return pa.StructArray.from_arrays(fields, ["severity", "grade", "p_toxic"])

    return score_texts(sanitize_text(text))


def drop_toxic(docs: DataFrame, model: OrdinalModel, max_grade: int = 0) -> DataFrame:
    """Keep rows whose predicted grade is at most `max_grade`, preserving all columns."""
    return docs.where(predict_severity(model)["grade"] <= max_grade)


def extract_text_features(
    texts: pa.Array, known_terms: np.ndarray | None = None
) -> Ragged:
    """Return each text's distinct features, skipping words with none in `known_terms`, if given."""
    raw = Ragged.of_bytes(texts)
    buffers = map(pa.py_buffer, (raw.offsets, _PUNCTUATION_TO_SPACE[raw.values]))
    word_ids, vocabulary = dictionary_encode_words(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    hash_terms = byte_hash_terms(
        Ragged.of_bytes(pc.utf8_trim(pc.utf8_lower(vocabulary), _TYPOGRAPHIC_MARKS))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hash_terms.values)])
    starts = hash_terms.offsets[:-1]
    ends = hash_terms.offsets[1:]
    word_hashes = splitmix64(prefix_sums[ends] - prefix_sums[starts])
    stem_hashes = [
        np.where(
            starts + n <= ends,
            prefix_sums[np.minimum(starts + n, ends)] - prefix_sums[starts],
            word_hashes,
        )
        for n in STEM_LENGTHS
    ]
    word_features = buckets(np.stack([word_hashes, *stem_hashes], axis=1), FEATURE_BITS)
    if known_terms is not None:
        is_known = (
            _is_in(known_terms, word_features.ravel())
            .reshape(word_features.shape)
            .any(axis=1)
        )
        word_ids = word_ids.where(is_known[word_ids.values])
    features = Ragged(
        word_features[word_ids.values].ravel(),
        word_ids.offsets * word_features.shape[1],
    )
    return features.distinct()


def fit_cumulative_link(
    features: Ragged, grades: np.ndarray, terms: np.ndarray, penalty: Regularization
) -> OrdinalModel:
    """Maximise the penalised likelihood over the given terms using projected Adam.

    The parameters are the weights, the first threshold and the gaps between thresholds, so that
    lower bounds alone keep the thresholds in order.
    """
    if not grades.any():
        return OrdinalModel(terms[:0], np.zeros(0), np.array([np.inf]))
    design = _to_term_indices(terms, features)
    n_terms = len(terms)
    cumulative_counts = np.cumsum(np.bincount(grades) + 0.5)
    logits = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
    )
    parameters = np.concatenate([np.zeros(n_terms), np.diff(logits, prepend=0)])
    lower_bounds = np.concatenate(
        [np.zeros(n_terms), [-np.inf], np.full(len(logits) - 1, 1e-3)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _N_ADAM_STEPS + 1):
        gradient = _loss_gradient(
            design, grades, parameters[:n_terms], parameters[n_terms:]
        )
        gradient[:n_terms] += penalty.l1 + penalty.l2 * (
            parameters[:n_terms] - penalty.usual
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        step_size = _LEARNING_RATE * (1 - step / _N_ADAM_STEPS)
        parameters = np.maximum(parameters - step_size * direction, lower_bounds)
    weights = parameters[:n_terms]
    return OrdinalModel(
        terms[weights > 0], weights[weights > 0], np.cumsum(parameters[n_terms:])
    )


def _loss_gradient(
    design: Ragged, grades: np.ndarray, weights: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights, then the gaps."""
    bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    margins = design.with_values(weights[design.values]).sums()
    p_above = sigmoid(margins - upper)
    p_below = sigmoid(lower - margins)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    weight_grad = np.bincount(
        design.values, design.spread(p_above - p_below), len(weights)
    )
    bound_grad = np.bincount(grades, p_below + gap_term, len(bounds))
    bound_grad -= np.bincount(grades + 1, p_above + gap_term, len(bounds))
    return np.concatenate([weight_grad, np.cumsum(bound_grad[-2:0:-1])[::-1]])


def _select_significant_terms(features: Ragged, is_toxic: np.ndarray) -> np.ndarray:
    """Select features significantly overrepresented in toxic texts, controlling for text length.

    Near-duplicates count once. Otherwise every rare word in a heavily duplicated toxic text would
    be selected.
    """
    dedup_mask = _near_dedup_mask(features, is_toxic)
    toxic_features = features.values[features.spread(dedup_mask & is_toxic)]
    benign_features = features.values[features.spread(dedup_mask & ~is_toxic)]
    terms, n_toxic = np.unique(toxic_features, return_counts=True)
    if not len(toxic_features) or not len(benign_features):
        return terms[:0]
    benign_features.sort()
    n_benign = np.searchsorted(benign_features, terms, "right") - np.searchsorted(
        benign_features, terms
    )
    toxic_rate = n_toxic / (n_toxic + n_benign)
    base_rate = len(toxic_features) / (len(toxic_features) + len(benign_features))
    g_statistic = 2 * n_toxic * np.log(toxic_rate / base_rate)
    g_statistic += (
        2 * n_benign * np.log(np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate))
    )
    g_statistic[toxic_rate < base_rate] = 0
    top_indices = np.argsort(-g_statistic, kind="stable")[:MAX_TERMS]
    return np.sort(
        terms[top_indices[g_statistic[top_indices] >= _SIGNIFICANCE_THRESHOLD]]
    )


def _near_dedup_mask(features: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return a mask of rows that share no MinHash band with an earlier row of the same label."""
    shift = FEATURE_BITS - _RANGE_BITS
    min_hashes = features.where(
        features.with_values(features.values >> shift).run_starts()
    )
    dedup_mask = np.ones(len(features), bool)
    for band in range((1 << _RANGE_BITS) // _RANGES_PER_BAND):
        band_hashes = min_hashes.where(
            (min_hashes.values >> shift) // _RANGES_PER_BAND == band
        )
        keys = band_hashes.with_values(splitmix64(band_hashes.values)).sums() + labels
        _, first_indices, key_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        is_first = first_indices[key_indices] == np.arange(len(keys))
        dedup_mask &= is_first | (band_hashes.lengths < _MIN_BAND_FEATURES)
    return dedup_mask


def _build_term_vectors(texts: pa.Array) -> SparseVectors:
    features = extract_text_features(texts)
    return SparseVectors(features, np.ones(len(features.values), np.float32))


def _is_in(terms: np.ndarray, features: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(features), pa.array(terms)).to_numpy(zero_copy_only=False)


def _to_term_indices(terms: np.ndarray, features: Ragged) -> Ragged:
    """Map each row's features to indices into the sorted `terms`, dropping unknown features."""
    known = features.where(_is_in(terms, features.values))
    return known.with_values(np.searchsorted(terms, known.values))
