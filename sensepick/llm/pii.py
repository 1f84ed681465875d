"""Detect and mask PII using weak supervision (Ratner et al., 2016).

No manual labels are required. Regex, gazetteer and context labelers vote on every candidate span in
the corpus, and expectation-maximisation estimates each labeler's accuracy from their agreement.
The weighted votes serve as soft labels for a span classifier, which also uses shape and context
features and makes the final prediction.

Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
numbers are detected by rule. They inform the estimates and are reported regardless of model score.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensepick.llm.linear import Ftrl, LogisticModel, SparseVectors, sigmoid
from sensepick.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
    votes,
)
from sensepick.llm.ragged import Ragged
from sensepick.llm.text import iter_text_chunks, sanitize_text
from sensepick.sources.scratch import materialize

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
N_FEATURES = 1 << 16

# Prior on labeler accuracy, equivalent to being correct on 80% of 20 votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
# Assume every labeler is better than chance but none is perfect.
_ACCURACY_RANGE = 0.55, 0.99
# Log-odds assigned to a candidate when every labeler abstains.
_NO_VOTE_LOG_ODDS = -2.0
# Value of each shape or context feature. Feature 0 holds the log-odds of the votes.
_CONTEXT_FEATURE_VALUE = 0.2
_SHAPE_PATTERNS = [
    (re.compile(pat), repl) for pat, repl in [(r"[^\W\d_]+", "a"), (r"\d+", "0")]
]
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)
_EVIDENCE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)


class SpanModel(NamedTuple):
    """The estimated accuracy of each of `LABELERS`, and the classifier trained on their votes."""

    accuracies: np.ndarray
    classifier: LogisticModel
    min_probability: float

    def find(self, texts: pa.Array) -> list[list[Candidate]]:
        """Return the PII spans in each text, sorted by start offset and then by kind."""
        results: list[list[Candidate]] = []
        for chunk in iter_text_chunks(texts):
            candidates = list(find_candidates(chunk))
            vote_matrix = _to_vote_matrix([votes(span) for _, span in candidates])
            features = [_extract_context_features(span) for _, span in candidates]
            vectors = _build_span_vectors(
                _compute_log_odds(vote_matrix, self.accuracies), features
            )
            spans: list[list[Candidate]] = [[] for _ in range(len(chunk))]
            for (text_idx, span), prob in zip(
                candidates, self.classifier.probabilities(vectors)
            ):
                if span.by_rule or prob >= self.min_probability:
                    spans[text_idx].append(span)
            results += [
                sorted(row, key=lambda s: (s.start, PII_KINDS.index(s.kind)))
                for row in spans
            ]
        return results


def fit_span_model(
    docs: DataFrame,
    min_probability: float = 0.6,
    max_examples: int = 20_000,
    max_per_stratum: int = 500,
) -> SpanModel:
    """Fit a span model on the documents' `text` column; other columns are ignored.

    Labeler accuracies are estimated from the votes on all candidates. The classifier is trained on
    at most `max_examples` distinct candidates, stratified by kind and vote pattern with up to about
    `max_per_stratum` each, so that rare patterns are represented. If the input has no candidates,
    the model returns only rule-based matches.
    """

    def extract_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_chunks(batch.column(0)):
                spans = [span for _, span in find_candidates(texts)]
                columns = (
                    [s.kind for s in spans],
                    map(votes, spans),
                    map(_extract_context_features, spans),
                )
                yield pa.record_batch(list(map(list, columns)), schema=_EVIDENCE_SCHEMA)

    schema = "kind string, votes array<tinyint>, features array<int>"
    evidence = docs.select(sanitize_text()).mapInArrow(extract_evidence, schema)
    evidence = materialize(evidence.groupBy(*evidence.columns).count(), "evidence")
    # Each kind has at most 3 ** len(LABELERS) distinct vote patterns.
    strata = evidence.groupBy("kind", "votes")
    stats = strata.agg(
        F.sum("count").alias("n_spans"), F.count("*").alias("n_distinct")
    ).toArrow()
    vote_matrix = _to_vote_matrix(stats["votes"].to_pylist())
    accuracies = estimate_accuracies(vote_matrix, stats["n_spans"].to_numpy())

    # A uniform draw times the stratum size approximates the rank in the stratum without a sort.
    joined = evidence.join(
        F.broadcast(docs.sparkSession.createDataFrame(stats)), ["kind", "votes"]
    )
    joined = joined.selectExpr(
        "*", "xxhash64(kind, votes, features) / pow(2, 64) + 0.5 AS draw"
    )
    rank = F.col("draw") * F.col("n_distinct")
    sample = (
        joined.where(rank <= max_per_stratum)
        .orderBy(rank)
        .limit(max_examples)
        .toArrow()
    )
    sample = sample.sort_by("draw")
    log_odds = _compute_log_odds(
        _to_vote_matrix(sample["votes"].to_pylist()), accuracies
    )
    vectors = _build_span_vectors(log_odds, sample["features"].to_pylist())
    classifier = Ftrl(l1=0.01).fit(vectors, sigmoid(log_odds), N_FEATURES)
    return SpanModel(accuracies, classifier, min_probability)


def estimate_accuracies(vote_matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    `vote_matrix` has one row per vote pattern, and `counts` gives each row's frequency. A single
    vote carries no information about accuracy, so only rows with at least two votes are used.
    """
    counts = counts * (np.count_nonzero(vote_matrix, axis=1) > 1)
    n_votes = counts @ (vote_matrix != 0) + _PRIOR_VOTES
    accuracies = np.full(vote_matrix.shape[1], _PRIOR_ACCURACY)
    delta = 1.0
    while delta > 1e-7:
        pii_prob = sigmoid(_compute_log_odds(vote_matrix, accuracies))[:, None]
        n_correct = counts @ (
            (vote_matrix > 0) * pii_prob + (vote_matrix < 0) * (1 - pii_prob)
        )
        updated = np.clip(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / n_votes, *_ACCURACY_RANGE
        )
        accuracies, delta = updated, np.abs(updated - accuracies).max()
    return accuracies


def detect_pii_spans(model: SpanModel, text: Column | str = "text") -> Column:
    """Return the PII spans in the full text, as code point offsets with exclusive ends.

    Spans are sorted by start, then by kind in `PII_KINDS` order, and may overlap. `by_rule` marks
    rule-based matches. Null or empty text has no spans, and identical texts have identical spans.
    """

    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        spans_per_text = model.find(texts)
        fields = [
            [(s.kind, s.start, s.end, s.by_rule) for s in spans]
            for spans in spans_per_text
        ]
        return pa.array(fields, _SPANS_ARROW_TYPE)

    return find(sanitize_text(text))


def mask_pii(model: SpanModel, text: Column | str = "text") -> Column:
    """Replace each PII span with a tag for its kind, e.g. "[EMAIL]". Nulls are preserved.

    Overlapping spans are merged and take the kind of the first span. All other text is unchanged.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, model.find(texts))
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None for text, spans in pairs
        ]
        return pa.array(masked, pa.string())

    # The UDF returns null for unchanged texts to avoid serialising them back to the JVM.
    return F.coalesce(mask(sanitize_text(text)), text)


def _mask_spans(text: str, spans: Sequence[Candidate]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _to_vote_matrix(rows: Sequence[Sequence[int]]) -> np.ndarray:
    return np.array(rows, np.int8).reshape(-1, len(LABELERS))


def _compute_log_odds(vote_matrix: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    weighted_sum = (vote_matrix * np.log(accuracies / (1 - accuracies))).sum(axis=1)
    return np.where(vote_matrix.any(axis=1), weighted_sum, _NO_VOTE_LOG_ODDS)


def _extract_context_features(span: Candidate) -> list[int]:
    shape = span.text
    for pattern, replacement in _SHAPE_PATTERNS:
        shape = pattern.sub(replacement, shape)
    names = ["", f"shape {shape}", f"length {len(span.text).bit_length()}"]
    names += [f"before {word}" for word in span.before] + [
        f"after {word}" for word in span.after
    ]
    hashes = (zlib.crc32(f"{span.kind} {name}".encode()) for name in names)
    return sorted({1 + value % (N_FEATURES - 1) for value in hashes})


def _build_span_vectors(
    log_odds: np.ndarray, context: Sequence[Sequence[int]]
) -> SparseVectors:
    features = Ragged.of_lists(
        pa.array([[0, *ids] for ids in context], pa.list_(pa.int32()))
    )
    values = np.where(
        features.values == 0, features.spread(log_odds), _CONTEXT_FEATURE_VALUE
    )
    return SparseVectors(features, values)
