"""Shared utilities for nearest-neighbour search: vector validation, exact scoring and ranking."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.llm.ragged import Ragged
from sensepick.operators.ordering import top_per_group
from sensepick.sources.scratch import materialize

METRICS = ("inner_product", "cosine")
# Number of scores a task holds in memory at a time.
_SCORE_BATCH_SIZE = 1 << 21
# Allowed relative error between matrix-product scores and row-wise scores.
_ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Vector ids and an int64 or float64 matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.matrix[rows])

    def norms(self) -> np.ndarray:
        return np.sqrt(
            np.einsum("ij,ij->i", self.matrix, self.matrix, dtype=np.float64)
        )

    def directions(self) -> np.ndarray:
        """Return the L2-normalised vectors. Zero vectors are unchanged."""
        norms = self.norms()
        return self.matrix / np.where(norms > 0, norms, 1)[:, None]


def read_vectors(batch: pa.Table | pa.RecordBatch, width: int) -> Vectors:
    return Vectors(batch["vec_id"].to_numpy(), to_matrix(batch["embedding"], width))


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of at most `width` numbers to a matrix with zero-padded rows."""
    lists = Ragged.of_lists(embeddings)
    matrix = np.zeros(
        (len(lists), width), np.int64 if lists.values.dtype.kind == "i" else float
    )
    matrix[np.arange(width) < lists.lengths[:, None]] = lists.values
    return matrix


def filter_valid_vectors(df: DataFrame, metric: str) -> DataFrame:
    """Return the valid (vec_id, embedding) rows, deduplicated by id.

    Drops null ids, null vectors, vectors with a null or non-finite component and, for cosine, zero
    vectors. For duplicate ids, the lexicographically smallest vector is kept.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    df = df.selectExpr("bigint(vec_id)", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    if metric == "cosine":
        df = df.where("exists(embedding, x -> x != 0)")
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def prune_candidates(df: DataFrame, metric: str, k: int) -> DataFrame:
    """Return the valid rows, keeping at most `k` + 1 per distinct embedding.

    Ties go to the smaller id, so only the first `k` duplicates can be in a query's top `k`. One
    extra is kept because a query excludes its own id.
    """
    pruned = top_per_group(
        filter_valid_vectors(df, metric), ["embedding"], [F.col("vec_id")], k + 1
    )
    return materialize(pruned.drop("rank"), "candidates")


class VectorStats(NamedTuple):
    n_rows: int
    width: int
    largest_norm: float


def compute_vector_stats(vectors: DataFrame) -> VectorStats:
    squared_norm = "aggregate(embedding, 0d, (total, x) -> total + double(x) * x)"
    agg_exprs = (
        "count(*)",
        "greatest(max(size(embedding)), 1)",
        f"coalesce(sqrt(max({squared_norm})), 0)",
    )
    return VectorStats(*vectors.selectExpr(*agg_exprs).first())


def sample_vectors(vectors: DataFrame, n_rows: int, width: int, seed: int) -> Vectors:
    """Collect a reproducible random sample of at most `n_rows` vectors, in random order."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(n_rows)
    return read_vectors(sample.toArrow(), width)


def find_nearest(
    queries: Vectors, candidates: Vectors, k: int, metric: str
) -> pa.Table:
    """Return each query's top `k` candidates as (query_id, vec_id, score), excluding self-matches.

    A matrix product selects a shortlist, which is then rescored row by row so that a pair's score
    does not depend on its batch and integer inner products are exact.
    """
    left = queries.directions()
    right = candidates.matrix.astype(float, copy=False)
    norms = candidates.norms()
    scale = 1 / (norms if metric == "cosine" else norms.max(initial=0) or 1)
    empty = candidates.take(slice(0))
    hits = [
        (
            empty.ids,
            empty.ids,
            _compute_exact_scores(queries.take(slice(0)), empty, metric),
        )
    ]
    batch_size = max(1, _SCORE_BATCH_SIZE // max(1, len(right)))
    for start in range(0, len(left) if len(right) else 0, batch_size):
        approx_scores = left[start : start + batch_size] @ right.T * scale
        cutoff_index = max(0, len(right) - k - 1)
        shortlisted = (
            approx_scores
            >= np.partition(approx_scores, cutoff_index, axis=1)[:, [cutoff_index]]
            - _ROUNDING_TOLERANCE
        )
        for row, mask in enumerate(shortlisted, start):
            query = queries.take(slice(row, row + 1))
            indices = np.flatnonzero(mask)
            shortlist = candidates.take(indices[candidates.ids[indices] != query.ids])
            scores = _compute_exact_scores(query, shortlist, metric)
            top_k = np.lexsort((shortlist.ids, -scores))[:k]
            hits.append(
                (query.ids.repeat(len(top_k)), shortlist.ids[top_k], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def brute_force_nearest(queries: Vectors, candidates: DataFrame, k: int) -> DataFrame:
    """Find the top `k` candidates by cosine similarity for a batch of queries in one full scan."""
    width = queries.matrix.shape[1]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_nearest(
                queries, read_vectors(batch, width), k, "cosine"
            ).to_batches()

    return rank_hits(
        candidates.mapInArrow(
            search_partition, "query_id long, vec_id long, score double"
        ),
        k,
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` hits with their `rank`. Ties go to the smaller vec_id."""
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _compute_exact_scores(
    query: Vectors, candidates: Vectors, metric: str
) -> np.ndarray:
    products = (candidates.matrix.astype(float, copy=False) * query.matrix).sum(axis=1)
    if metric == "cosine":
        return products / (query.norms() * candidates.norms())
    if np.result_type(query.matrix, candidates.matrix) != np.int64:
        return products
    int64_max = np.iinfo(np.int64).max
    exact = (candidates.matrix * query.matrix).sum(axis=1)
    return np.where(
        np.abs(products) < int64_max, exact, np.sign(products).astype(int) * int64_max
    )
