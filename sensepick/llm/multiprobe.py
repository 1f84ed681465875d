"""Approximate cosine nearest neighbour search using multiprobe p-stable LSH (Lv et al., 2007).

Each hash table buckets unit vectors by quantising several Gaussian projections onto a grid. A query
probes its own bucket, then adjacent buckets in order of distance to their boundaries. This reaches
a given recall with a few tables where standard LSH needs hundreds, which matters because each table
adds one copy of the vectors to the shuffle.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.llm import vectors
from sensepick.llm.ragged import Ragged
from sensepick.llm.vectors import Vectors, find_nearest, read_vectors
from sensepick.llm.voronoi import find_exact_neighbours
from sensepick.operators.partitioning import lookup_join
from sensepick.sources.scratch import materialize

# Projection counts per table to try during calibration, most selective first.
_PROJECTION_COUNTS = (28, 24, 20, 18, 16, 14, 12, 10, 8, 6, 4, 2, 1)
# Grid spacing as a multiple of the 90th percentile neighbour distance, and that distance's floor.
_GRID_SPACING = 3.0
_MIN_DISTANCE = 0.02
_HITS_SCHEMA = "query_id long, vec_id long, score double"


class HashTables(NamedTuple):
    """Hash functions and probe settings for all LSH tables.

    Attributes:
        projections: Gaussian vectors divided by the grid spacing, indexed by table and projection.
        shifts: Grid offsets, uniformly distributed between 0 and 1.
        multipliers: A bucket id is the dot product of these and its grid coordinates, wrapping on
            overflow.
        steps: Perturbation vectors for likely adjacent buckets, from `build_probe_sequence`.
        n_probes: Number of buckets a query probes per table.
    """

    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    steps: np.ndarray
    n_probes: int

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        truncated = unit_vectors[..., : self.projections.shape[-1]]
        return np.tensordot(truncated, self.projections, (-1, -1)) + self.shifts

    def buckets(self, unit_vecs: np.ndarray) -> np.ndarray:
        """Return the bucket id in every table for a unit vector or a batch of them."""
        return (
            np.floor(self.coordinates(unit_vecs)).astype(int) * self.multipliers
        ).sum(axis=-1)

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the buckets to probe in each table for one query, most likely first.

        The probability that a neighbour lies across a set of boundaries decreases with the sum of
        squared distances to those boundaries.
        """
        offsets = self.coordinates(query) % 1
        margins = np.minimum(offsets, 1 - offsets)
        closest_first = np.argsort(margins, axis=1)
        crossing_deltas = np.where(offsets < 0.5, -self.multipliers, self.multipliers)
        crossing_deltas = np.take_along_axis(crossing_deltas, closest_first, axis=1)
        margins = np.take_along_axis(margins, closest_first, axis=1)
        costs = (
            margins**2 @ (self.steps > 0).T + (1 - margins) ** 2 @ (self.steps < 0).T
        )
        best_steps = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
        bucket_deltas = np.take_along_axis(
            crossing_deltas @ self.steps.T, best_steps, axis=1
        )
        return self.buckets(query)[:, None] + bucket_deltas


def build_probe_sequence(n_projections: int, count: int) -> np.ndarray:
    """Return the `count` perturbation vectors of lowest expected cost, zero vector first.

    Column j is the projection whose boundary is j-th closest to the query. A value of 1 crosses
    that boundary, -1 crosses the opposite one, and 0 leaves the coordinate unchanged.
    """
    margins = np.arange(1, n_projections + 1) / (2 * n_projections + 2)
    costs = (np.concatenate([margins, 1 - margins[::-1]]) ** 2).tolist()
    unit_steps = np.eye(n_projections, dtype=int)
    crossings = np.vstack([unit_steps, -unit_steps[::-1]])
    steps = [np.zeros(n_projections, int)]
    heap = [(costs[0], [0])]
    while heap and len(steps) < count:
        cost, boundaries = heapq.heappop(heap)
        step = crossings[boundaries].sum(axis=0)
        if np.count_nonzero(step) == len(boundaries):
            steps.append(step)
        *prefix, last = boundaries
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], [*prefix, last + 1])
            )
            heapq.heappush(heap, (cost + costs[last + 1], [*boundaries, last + 1]))
    return np.array(steps)


class MultiprobeIndex:
    """LSH index over (vec_id, embedding) rows, calibrated to a target recall on the indexed data.

    Rows are filtered by `vectors.filter_valid_vectors`, and shorter vectors are treated as
    zero-padded. Other columns are ignored. An empty index returns empty results.

    Args:
        k: Number of neighbours to return per query.
        recall: Target fraction of true neighbours to find. The grid and probe count are tuned to
            reach it on `n_samples` rows, with ground truth from a brute-force search of all rows.
        n_tables: Number of hash tables. Each one indexes every row.
        max_probes: Maximum buckets a query probes per table. Lower values give coarser buckets.
        block_rows: Rows a task holds at a time. Larger buckets are sharded, never truncated.

    Attributes:
        measured_recall: Recall achieved on the sampled rows.
    """

    def __init__(
        self,
        df: DataFrame,
        k: int = 5,
        recall: float = 0.98,
        n_tables: int = 12,
        max_probes: int = 256,
        n_samples: int = 200,
        block_rows: int = 1 << 14,
        seed: int = 0,
    ) -> None:
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        self._k = k
        self._rows = vectors.prune_candidates(df, "cosine", k)
        n_rows, self._width, _ = vectors.compute_vector_stats(self._rows)
        pairs = _sample_true_neighbours(self._rows, k, n_samples, self._width, seed)
        self.tables, self.measured_recall = _calibrate(
            *pairs, recall, n_tables, max_probes, seed
        )
        # Hash-partition buckets into cells averaging half a block; shard cells that exceed a block.
        self._n_cells = math.ceil(2 * max(n_rows, 1) / block_rows)
        self._entries = _entries(self._rows, self.tables, self._width, self._n_cells)
        n_shards = F.expr(f"int(ceil(count(*) / {block_rows})) AS n_shards")
        self._cells = materialize(
            self._entries.groupBy("table", "cell").agg(n_shards), "cells"
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Find approximate neighbours of each query (vec_id, embedding), excluding its own id.

        Returns query_id, rank, vec_id and the exact cosine similarity as `score`, with ties broken
        by ascending vec_id. Queries with fewer than `k` candidates fall back to exact search, so
        fewer than `k` neighbours are returned only if no more exist.
        """
        queries = materialize(
            vectors.filter_valid_vectors(queries, "cosine"), "queries"
        )
        width = max(self._width, vectors.compute_vector_stats(queries).width)
        probes = queries.mapInArrow(
            partial(_generate_cell_probes, self.tables, width, self._n_cells),
            f"{queries.schema.toDDL()}, table int, cell int, buckets array<long>",
        )
        keys = ["table", "cell"]
        probes = lookup_join(probes, self._cells, keys, row_id="vec_id").selectExpr(
            *probes.columns, "explode(sequence(0, n_shards - 1)) AS shard"
        )
        entries = lookup_join(
            self._entries, self._cells, keys, row_id="vec_id"
        ).selectExpr(
            *self._entries.columns, "int(pmod(xxhash64(vec_id), n_shards)) AS shard"
        )
        cogrouped = probes.groupBy(*keys, "shard").cogroup(
            entries.groupBy(*keys, "shard")
        )
        hits = cogrouped.applyInArrow(partial(_rerank, self._k, width), _HITS_SCHEMA)
        neighbours = materialize(
            vectors.rank_hits(hits.distinct(), self._k), "neighbours"
        )

        complete_ids = neighbours.where(F.col("rank") == self._k).select("query_id")
        fallback_queries = queries.join(
            complete_ids, F.col("vec_id") == F.col("query_id"), "anti"
        )
        if fallback_queries.isEmpty():
            return neighbours
        exact_neighbours = find_exact_neighbours(
            fallback_queries, self._rows, self._k, "cosine"
        )
        return neighbours.join(complete_ids, "query_id", "semi").union(exact_neighbours)


def _sample_true_neighbours(
    df: DataFrame, k: int, n_samples: int, width: int, seed: int
) -> tuple[Vectors, Vectors]:
    """Return sampled vectors and their exact neighbours' vectors, keyed by the sampled row's id."""
    sample = vectors.sample_vectors(df, n_samples, width, seed)
    truth = materialize(vectors.brute_force_nearest(sample, df, k), "truth")
    neighbours = df.join(F.broadcast(truth), "vec_id").selectExpr(
        "query_id vec_id", "embedding"
    )
    return sample, read_vectors(neighbours.toArrow(), width)


def _calibrate(
    sample: Vectors,
    neighbours: Vectors,
    recall: float,
    n_tables: int,
    max_probes: int,
    seed: int,
) -> tuple[HashTables, float]:
    """Find the finest grid and fewest probes for `recall`; return tables and measured recall."""
    targets = neighbours.directions()
    queries = zip(sample.ids, sample.directions())
    pairs = [
        (query, targets[neighbours.ids == query_id]) for query_id, query in queries
    ]
    distances = [
        np.linalg.norm(target - query) for query, truth in pairs for target in truth
    ]
    spacing = _GRID_SPACING * max(np.quantile(distances or [1], 0.9), _MIN_DISTANCE)
    rng = np.random.default_rng(seed)
    for n_projections in _PROJECTION_COUNTS:
        shape = n_tables, n_projections
        tables = HashTables(
            projections=rng.standard_normal((*shape, sample.matrix.shape[1])) / spacing,
            shifts=rng.random(shape),
            multipliers=rng.integers(1 << 62, size=shape),
            steps=build_probe_sequence(n_projections, 2 * max_probes),
            n_probes=max_probes,
        )
        probe_counts = [
            n
            for query, truth in pairs
            for n in _count_required_probes(tables, query, truth)
        ] or [1]
        required_probes = int(np.quantile(probe_counts, recall, method="higher"))
        if required_probes <= max_probes:
            break
    tables = tables._replace(n_probes=min(required_probes, max_probes))
    return tables, float(np.mean(np.array(probe_counts) <= tables.n_probes))


def _count_required_probes(
    tables: HashTables, query: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the probes per table needed to find each target, or `n_probes + 1` for a miss."""
    is_hit = (tables.buckets(targets)[:, :, None] == tables.probes(query)).any(axis=1)
    return np.where(is_hit.any(axis=1), is_hit.argmax(axis=1), tables.n_probes) + 1


def _entries(df: DataFrame, tables: HashTables, width: int, n_cells: int) -> DataFrame:
    """Build one index entry per row and hash table, with its bucket and cell."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = tables.buckets(read_vectors(batch, width).directions())
            bucket_lists = Ragged(
                buckets.ravel(), np.arange(len(batch) + 1) * buckets.shape[1]
            )
            yield batch.append_column("buckets", bucket_lists.to_lists())

    hashed = df.mapInArrow(add_buckets, f"{df.schema.toDDL()}, buckets array<long>")
    entries = materialize(hashed, "hashed").selectExpr(
        "vec_id", "embedding", "posexplode(buckets) AS (table, bucket)"
    )
    return entries.selectExpr("*", f"int(pmod(bucket, {n_cells})) AS cell")


def _generate_cell_probes(
    tables: HashTables, width: int, n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed cell, listing the buckets to probe in that cell."""
    for batch in batches:
        for row_idx, query in enumerate(read_vectors(batch, width).directions()):
            probes = tables.probes(query)
            cell_keys = (
                np.arange(len(probes))[:, None] * n_cells + probes % n_cells
            ).ravel()
            unique_keys, sizes = np.unique(cell_keys, return_counts=True)
            table, cell = (
                part.astype(np.int32) for part in np.divmod(unique_keys, n_cells)
            )
            buckets = Ragged.of_lengths(
                probes.ravel()[np.argsort(cell_keys)], sizes
            ).to_lists()
            replicated = batch.take(np.full(len(unique_keys), row_idx))
            names = [*batch.schema.names, "table", "cell", "buckets"]
            yield pa.record_batch([*replicated.columns, table, cell, buckets], names)


def _rerank(k: int, width: int, visits: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each query's top candidates by exact cosine from its probed buckets in one shard."""
    entries = entries.sort_by("bucket")
    queries = read_vectors(visits, width)
    indexed = read_vectors(entries, width)
    entry_buckets = entries["bucket"].to_numpy()
    hits = [find_nearest(queries.take(slice(0)), indexed.take(slice(0)), k, "cosine")]
    for i, probed_buckets in enumerate(Ragged.of_lists(visits["buckets"])):
        starts = np.searchsorted(entry_buckets, probed_buckets)
        sizes = np.searchsorted(entry_buckets, probed_buckets, "right") - starts
        if sizes.any():
            ranges = Ragged.of_lengths(np.repeat(starts, sizes), sizes)
            candidates = indexed.take(ranges.values + ranges.positions())
            hits.append(
                find_nearest(queries.take(slice(i, i + 1)), candidates, k, "cosine")
            )
    return pa.concat_tables(hits).combine_chunks()
