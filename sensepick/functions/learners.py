"""The two halves of each topic model's iteration, as `operators.matrices` runs them in tasks."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from sensepick.functions.kernels import (
    SparseRows,
    exp_digamma,
    infer_topic_mixtures,
    solve_row_factors,
)

# Tasks carry this module with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries that a feature shard gathers before it adds them to its equations.
_PENDING_ENTRIES = 1 << 20
# Copies of its parameters that a shard needs room for while it adds to them and stores them.
_WORKING_COPIES = 8


class Learner(Protocol):
    """A model with one row of parameters per feature."""

    @property
    def width(self) -> int:
        """Parameters per feature."""

    @property
    def update_width(self) -> int:
        """Numbers per feature that `update` holds."""

    def start(self, features: np.ndarray) -> np.ndarray:
        """The first parameters of some features, whichever others come with them."""

    def summarize(self, parameters: np.ndarray) -> np.ndarray:
        """What every document must know about these features. Summaries add up."""

    def observe(
        self,
        rows: SparseRows,
        parameters: np.ndarray,
        summary: np.ndarray,
        shards: list[slice],
    ) -> Iterable[Any]:
        """A block of documents' evidence about each of the given ranges of its columns."""

    def update(self, evidence: Iterator[tuple[np.ndarray, Any]]) -> np.ndarray:
        """New parameters from all blocks' evidence, each with the result rows that it is about."""


class EvidenceWithState(NamedTuple):
    """Evidence with a `note` that the block gets back, as a last argument, in its next pass."""

    evidence: Any
    note: Any


def build_message(block: int, shard: int, content: object) -> pa.RecordBatch:
    """What a block sends to a shard, or a shard to a block, as one row."""
    numbers = [pa.array([number], pa.int32()) for number in (block, shard)]
    return pa.record_batch(
        [*numbers, [cloudpickle.dumps(content)]], ["block", "shard", "content"]
    )


def decode_replies(replies: pa.Table) -> tuple:
    """The parameters of a block's features, the model's summary and any notes, from all shards."""
    opened = [
        cloudpickle.loads(x.as_buffer()) for x in replies.sort_by("shard")["content"]
    ]
    parameters, summaries, notes = zip(*opened)
    return (
        np.concatenate([decompress_matrix(x) for x in parameters]),
        sum(summaries),
        *sum(notes, []),
    )


def compress_matrix(matrix: np.ndarray) -> np.ndarray | tuple:
    """A matrix for sending. If it is mostly zeros: its shape, a mask and the other numbers."""
    is_set = matrix != 0
    if 2 * np.count_nonzero(is_set) >= matrix.size:
        return matrix
    return matrix.shape, np.packbits(is_set), matrix[is_set]


def decompress_matrix(sent: np.ndarray | tuple) -> np.ndarray:
    """The matrix that `without_zeros` was given."""
    if isinstance(sent, np.ndarray):
        return sent
    shape, mask, values = sent
    matrix = np.zeros(shape, values.dtype)
    matrix[np.unpackbits(mask, count=matrix.size).view(bool).reshape(shape)] = values
    return matrix


class Entries(NamedTuple):
    """Entries of a matrix, with the `factors` of the documents that their `rows` point to."""

    columns: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def only(self, chosen: np.ndarray) -> "Entries":
        """Some of the entries, with no more factors than they need."""
        used, rows = np.unique(self.rows[chosen], return_inverse=True)
        places = self.columns[chosen].astype(np.int32), rows.astype(np.int32)
        return self._make((*places, self.weights[chosen], self.factors[used]))


class NormalEquations(NamedTuple):
    """What a block of documents adds to the normal equations of a range of its features.

    A feature with many entries comes summed, and the others as entries, whichever is smaller.
    """

    gram: np.ndarray
    sums: dict[int, np.ndarray]
    entries: Entries


class ImplicitALS(NamedTuple):
    """Alternating least squares for implicit feedback. Both halves are solved in full.

    Given the documents' factors x, a feature's factors y solve (G + E + ridge * n) y = b. G sums
    x x' over all documents, and E sums extra * x x' over the feature's entries, where `extra` is
    the confidence that an entry's weight adds. Over its n positive entries, b sums (1 + extra) x.
    """

    width: int
    confidence: float
    ridge: float
    seed: int

    @property
    def update_width(self) -> int:
        return (self.width + 1) ** 2

    def start(self, features: np.ndarray) -> np.ndarray:
        noise = _seeded_uniform_rows(features, self.width, self.seed) - 0.5
        return (noise / np.linalg.norm(noise, axis=1, keepdims=True)).astype(np.float32)

    def summarize(self, parameters: np.ndarray) -> np.ndarray:
        precise = parameters.astype(np.float64)
        return precise.T @ precise

    def factors(
        self, rows: SparseRows, parameters: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        return solve_row_factors(rows, parameters, gram, self.confidence, self.ridge)

    def observe(
        self,
        rows: SparseRows,
        parameters: np.ndarray,
        summary: np.ndarray,
        shards: list[slice],
    ) -> Iterator[NormalEquations]:
        factors = self.factors(rows, parameters, summary)
        gram = self.summarize(factors)
        by_feature = SparseRows.of_entries(
            rows.columns, rows.rows, rows.weights, len(parameters)
        )
        for shard in shards:
            entries = slice(
                *np.searchsorted(by_feature.rows, [shard.start, shard.stop])
            )
            columns = by_feature.rows[entries] - shard.start
            docs, weights = by_feature.columns[entries], by_feature.weights[entries]
            is_common = (by_feature.sizes[shard] > 4 * self.width)[columns]
            common = (part[is_common] for part in (columns, docs, weights))
            sums = dict(self._sums(*common, factors))
            yield NormalEquations(
                gram, sums, Entries(columns, docs, weights, factors).only(~is_common)
            )

    def update(
        self, evidence: Iterator[tuple[np.ndarray, NormalEquations]]
    ) -> np.ndarray:
        gram = np.zeros((self.width, self.width))
        sums = defaultdict(float)
        pending, counts, n_new = [], np.zeros(0), 0

        def add_up(is_summed: np.ndarray) -> None:
            """Sum the pending entries of these features, and of those that have a sum already."""
            is_summed[list(sums)] = True
            moved = [part.only(is_summed[part.columns]) for part in pending]
            for number, part in enumerate(pending):
                if len(moved[number].rows):
                    pending[number] = part.only(~is_summed[part.columns])
            for slot, own in self._sums(*_drain_and_concat(moved)):
                sums[slot] += own

        for slots, part in evidence:
            gram += part.gram
            for column, own in part.sums.items():
                sums[slots[column]] += own
            pending.append(part.entries._replace(columns=slots[part.entries.columns]))
            counts = _pad_for_new_slots(counts, slots)
            counts[slots] += np.bincount(part.entries.columns, minlength=len(slots))
            n_new += len(part.entries.rows)
            if n_new > _PENDING_ENTRIES:
                # The sum of a few entries would take more room than they do.
                add_up(counts > self.width)
                n_new = 0

        # Features that are still just entries are solved from those, as documents are.
        add_up(np.zeros(len(counts), bool))
        *entries, factors = _drain_and_concat(pending)
        few = SparseRows.of_entries(*entries, len(counts))
        solved = solve_row_factors(
            few, factors, gram, self.confidence, self.ridge, np.float64
        )
        upper, own = np.triu_indices(self.width + 1), np.empty(
            (self.width + 1, self.width + 1)
        )
        for slot, triangle in sums.items():
            own[upper] = own.T[upper] = triangle
            penalty = self.ridge * max(own[-1, -1], 1) * np.eye(self.width)
            solved[slot] = np.linalg.solve(gram + own[:-1, :-1] + penalty, own[:-1, -1])
        return solved.astype(np.float32)

    def _sums(
        self,
        columns: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        factors: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each column of some entries, the upper triangle of E with b beside it and n below."""
        upper = np.flatnonzero(np.triu(np.ones((self.width + 1, self.width + 1))))
        by_feature = SparseRows.of_entries(columns, rows, weights, 0)
        for features, entries, is_real in by_feature.padded_groups():
            present = factors[by_feature.columns[entries]].astype(np.float64)
            given = by_feature.weights[entries] * is_real
            extra = self.confidence * np.abs(given)
            sums = np.zeros((len(features), self.width + 1, self.width + 1))
            sums[:, :-1, :-1] = (present * extra[:, :, None]).mT @ present
            sums[:, :-1, -1] = np.vecmat((given > 0) * (1 + extra), present)
            sums[:, -1, -1] = (given > 0).sum(axis=1)
            yield from zip(
                features.tolist(), sums.reshape(len(sums), -1).take(upper, 1)
            )


class KMeans(NamedTuple):
    """k-means under cosine similarity, starting from the `drawn` vectors as centres.

    A feature's parameters are its weight in the sum of each cluster, and a count of documents that
    changed clusters on the way there. Each block notes the clusters of its own documents.
    """

    drawn: pa.Table

    @property
    def width(self) -> int:
        return len(self.drawn) + 1

    @property
    def update_width(self) -> int:
        return _WORKING_COPIES * self.width

    def start(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [_build_seed_columns(self.drawn, features), np.zeros(len(features))]
        )

    def summarize(self, parameters: np.ndarray) -> np.ndarray:
        return np.append((parameters[:, :-1] ** 2).sum(axis=0), parameters[:, -1].sum())

    def cosines(
        self, rows: SparseRows, parameters: np.ndarray, summary: np.ndarray
    ) -> np.ndarray:
        """Each row's cosines with the means of the clusters."""
        centres = parameters[:, :-1] / np.sqrt(
            np.where(summary[:-1] > 0, summary[:-1], 1)
        )
        return rows.times(centres) / rows.norms()[:, None]

    def observe(
        self,
        rows: SparseRows,
        parameters: np.ndarray,
        summary: np.ndarray,
        shards: list[slice],
        before: np.ndarray | None = None,
    ) -> list:
        nearest = (
            self.cosines(rows, parameters, summary).argmax(axis=1).astype(np.int32)
        )
        sums = np.zeros_like(parameters)
        scaled = rows.weights / rows.per_entry(rows.norms())
        np.add.at(sums, (rows.columns, rows.per_entry(nearest)), scaled)
        if before is not None:
            np.add.at(
                sums[:, -1], rows.columns[np.cumsum(rows.sizes) - 1], before != nearest
            )
        first, *others = (compress_matrix(sums[shard]) for shard in shards)
        return [EvidenceWithState(first, nearest), *others]

    def update(self, evidence: Iterator[tuple[np.ndarray, Any]]) -> np.ndarray:
        parameters = np.zeros((0, self.width))
        for slots, part in evidence:
            parameters = _pad_for_new_slots(parameters, slots)
            parameters[slots] += decompress_matrix(part)
        return parameters


class LDA(NamedTuple):
    """Latent Dirichlet allocation. A feature's parameters are its pseudo-counts in the topics."""

    width: int
    drawn: pa.Table
    prior: float
    inference_steps: int
    seed: int

    @property
    def update_width(self) -> int:
        return _WORKING_COPIES * self.width

    def start(self, features: np.ndarray) -> np.ndarray:
        """Noise that leans towards one document per topic, which sets the topics apart."""
        pseudo_counts = _seeded_uniform_rows(features, self.width, self.seed) + 2
        pseudo_counts[:, : len(self.drawn)] += 50 * _build_seed_columns(
            self.drawn, features
        )
        return pseudo_counts.astype(np.float32)

    def summarize(self, parameters: np.ndarray) -> np.ndarray:
        return parameters.sum(axis=0, dtype=np.float64)

    def mixtures(
        self, rows: SparseRows, parameters: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        posterior = self._infer(rows, parameters, totals)[0].astype(np.float64)
        return posterior / posterior.sum(axis=1, keepdims=True)

    def observe(
        self,
        rows: SparseRows,
        parameters: np.ndarray,
        summary: np.ndarray,
        shards: list[slice],
    ) -> list[np.ndarray]:
        posterior, surprise, likelihoods = self._infer(rows, parameters, summary)
        sums = np.zeros(parameters.T.shape)
        rows.add_to_columns(sums, surprise, exp_digamma(posterior))
        return [sums.T[shard] * likelihoods[shard] for shard in shards]

    def update(self, evidence: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        counts = np.zeros((0, self.width))
        for slots, part in evidence:
            counts = _pad_for_new_slots(counts, slots)
            counts[slots] += part
        return (self.prior + counts).astype(np.float32)

    def _infer(
        self, rows: SparseRows, parameters: np.ndarray, totals: np.ndarray
    ) -> tuple:
        likelihoods = exp_digamma(parameters) / exp_digamma(totals).astype(np.float32)
        return (
            *infer_topic_mixtures(rows, likelihoods, self.prior, self.inference_steps),
            likelihoods,
        )


def _drain_and_concat(parts: list[Entries]) -> Entries:
    """The parts as one. The list is emptied on the way, so their factors are never held twice."""
    first = parts[0].factors[:0].copy()
    factors = np.empty(
        (sum(len(part.factors) for part in parts), first.shape[1]), first.dtype
    )
    entries, n_rows = [], 0
    while parts:
        columns, rows, weights, own = parts.pop(0)
        factors[n_rows : n_rows + len(own)] = own
        entries.append((columns, n_rows + rows, weights))
        n_rows += len(own)
    return Entries(*map(np.concatenate, zip(*entries)), factors)


def _seeded_uniform_rows(features: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A row of random numbers from 0 to 1 per feature, which depends on nothing but the seed."""
    salted = features[:, None] + np.random.default_rng(seed).integers(
        1 << 62, size=width
    )
    return (pd.util.hash_array(salted.ravel()) >> 11).reshape(salted.shape) / (1 << 53)


def _build_seed_columns(drawn: pa.Table, features: np.ndarray) -> np.ndarray:
    """The given features' weights in each of some vectors, scaled to length 1."""
    rows = SparseRows.of_lists(drawn["features"], drawn["weights"], features)
    columns = np.zeros((len(features) + 1, len(drawn)))
    columns[rows.columns, rows.rows] = rows.weights / rows.per_entry(rows.norms())
    return columns[:-1]


def _pad_for_new_slots(sums: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The sums, with rows of zeros added for slots that are new."""
    if slots.max(initial=-1) < len(sums):
        return sums
    larger = np.zeros((slots.max() + 1, *sums.shape[1:]))
    larger[: len(sums)] = sums
    return larger
