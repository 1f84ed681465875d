"""Exact k-nearest-neighbour join using Voronoi partitioning (Lu, Shen, Chen and Ooi, 2012).

Queries and rows are assigned to the cell of their nearest pivot. Per-cell statistics bound the
distance to the k-th neighbour of any query in a cell, which determines the cell's candidate rows.
Query cells are grouped, each group receives only its candidates, and each tile (a block of queries
paired with a block of rows) is searched locally.

The bounds require a distance metric, so vectors are first projected onto a unit sphere where a
shorter distance means a higher score. Pruning is effective on clustered data. On unclustered data
nothing is pruned, and the join degrades to a block nested-loop scan of all rows by each group.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sensepick.llm import vectors
from sensepick.llm.vectors import Vectors, find_nearest, read_vectors
from sensepick.sources.scratch import materialize

# The pruning bounds and routing tables are broadcast and have at most MAX_PIVOTS**2 entries.
MAX_PIVOTS = 1024

_SAMPLES_PER_PIVOT = 16
_PIVOT_ITERATIONS = 4
# Widen the bounds by this much so that rounding errors never prune a neighbour, including ties.
_DISTANCE_TOLERANCE = 1e-6


def find_exact_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    metric: str = "inner_product",
    query_block: int = 1 << 11,
    row_block: int = 1 << 13,
    seed: int = 0,
) -> DataFrame:
    """Return up to `k` highest-scoring rows for each query, excluding the query's own id.

    Both inputs need vec_id and embedding and are filtered by `vectors.filter_valid_vectors`.
    Shorter vectors are zero-padded, and other columns are ignored. Returns query_id, rank, vec_id
    and score; ties go to the smaller vec_id. Inner products of integer vectors are exact longs,
    clamped on overflow. If either input is empty, the result is empty.

    Args:
        metric: One of `vectors.METRICS`.
        query_block: Number of queries per tile. Rows are replicated at most once per query block.
        row_block: Number of rows per tile. A task holds one tile in memory at a time.
        seed: Seed for the bounded sample used to choose pivots. Does not affect the result.
    """
    return VoronoiJoin(
        queries, rows, k, metric, query_block, row_block, seed
    ).neighbours()


class VoronoiJoin:
    """Join plan for `find_exact_neighbours`, with `queries` and `rows` routed to their tiles."""

    def __init__(
        self,
        queries: DataFrame,
        rows: DataFrame,
        k: int,
        metric: str,
        query_block: int,
        row_block: int,
        seed: int,
    ) -> None:
        if k < 1:
            raise ValueError("k must be positive")
        spark = rows.sparkSession
        rows = vectors.prune_candidates(rows, metric, k)
        queries = materialize(vectors.filter_valid_vectors(queries, metric), "queries")
        n_rows, width, largest_norm = vectors.compute_vector_stats(rows)
        width = max(width, vectors.compute_vector_stats(queries).width)
        radius = (largest_norm or 1.0) if metric == "inner_product" else None

        n_pivots = min(MAX_PIVOTS, math.isqrt(n_rows) + 1)
        sample = vectors.sample_vectors(
            rows, n_pivots * _SAMPLES_PER_PIVOT, width, seed
        )
        pivots = _choose_pivots(_project_to_sphere(sample, radius), n_pivots)
        rows = _assign_cells(rows, pivots, radius)
        queries = _assign_cells(queries, pivots, None)
        row_stats = _summarize_cells(rows, len(pivots), n_inner=2 * (k + 1))
        query_stats = _summarize_cells(queries, len(pivots), n_inner=1)
        pivot_distances = _pairwise_distances(pivots, pivots)
        lower_bounds = _compute_pruning_bounds(
            query_stats, row_stats, pivot_distances, k
        )

        query_routes, row_routes = [], []
        for group, cells in enumerate(
            _group_cells(pivot_distances, query_stats.counts, query_block)
        ):
            bounds = lower_bounds[cells].min(axis=0)
            candidate_cells = np.flatnonzero(
                (row_stats.counts > 0) & (row_stats.radii >= bounds)
            )
            n_query_blocks = math.ceil(query_stats.counts[cells].sum() / query_block)
            n_row_blocks = max(
                1, math.ceil(row_stats.counts[candidate_cells].sum() / row_block)
            )
            query_routes += [
                (cell, group, n_query_blocks, n_row_blocks, 0.0) for cell in cells
            ]
            row_routes += [
                (cell, group, n_query_blocks, n_row_blocks, bounds[cell])
                for cell in candidate_cells
            ]
        self.queries = queries.join(
            _build_routing_table(queries, query_routes), "cell"
        ).selectExpr(
            *queries.columns,
            "group",
            "int(pmod(xxhash64(vec_id), n_across)) AS across",
            "explode(sequence(0, n_down - 1)) AS down",
        )
        routed = rows.join(_build_routing_table(rows, row_routes), "cell").where(
            "distance >= least"
        )
        self.rows = routed.selectExpr(
            *rows.columns,
            "group",
            "explode(sequence(0, n_across - 1)) AS across",
            "int(pmod(xxhash64(vec_id), n_down)) AS down",
        )
        self._solve = partial(
            _search_tile, spark.sparkContext.broadcast(lower_bounds), k, metric, width
        )
        dtypes = [df.schema["embedding"].dataType.elementType for df in (queries, rows)]
        is_integral = metric != "cosine" and all(
            isinstance(dtype, IntegralType) for dtype in dtypes
        )
        self._schema = (
            f"query_id long, vec_id long, score {'long' if is_integral else 'double'}"
        )
        self._k = k

    def neighbours(self) -> DataFrame:
        tile_keys = "group", "across", "down"
        # Tiles are compute-heavy for their size, so fix the partition count to stop AQE coalescing.
        n_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        queries, rows = (
            df.repartition(n_partitions, *tile_keys) for df in (self.queries, self.rows)
        )
        tiles = queries.groupBy(*tile_keys).cogroup(rows.groupBy(*tile_keys))
        return vectors.rank_hits(tiles.applyInArrow(self._solve, self._schema), self._k)


def _project_to_sphere(block: Vectors, radius: float | None) -> np.ndarray:
    """Project vectors onto a unit sphere with one extra dimension.

    With a `radius`, vectors are divided by it and the extra component brings them to unit length.
    Otherwise they are normalised and the extra component is zero. The distance between the two
    kinds of projection decreases as the original inner product increases.
    """
    if radius is None:
        return np.column_stack([block.directions(), np.zeros(len(block.ids))])
    extra_component = np.sqrt(np.maximum(1 - (block.norms() / radius) ** 2, 0))
    return np.column_stack([block.matrix / radius, extra_component])


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances)


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Choose pivots from a random sample and refine them with a few k-means iterations."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:n_pivots]
    for _ in range(_PIVOT_ITERATIONS):
        cells, _ = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell and its distance to that cell's pivot."""
    chunks = np.array_split(points, len(points) // 1024 + 1)
    cells = np.concatenate(
        [_pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )
    return cells.astype(np.int32), np.linalg.norm(points - pivots[cells], axis=1)


def _assign_cells(
    rows: DataFrame, pivots: np.ndarray, radius: float | None
) -> DataFrame:
    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _project_to_sphere(
                read_vectors(batch, pivots.shape[1] - 1), radius
            )
            columns = [*batch.columns, *_find_nearest_pivots(points, pivots)]
            yield pa.record_batch(columns, [*batch.schema.names, "cell", "distance"])

    assigned = rows.mapInArrow(
        add_cell_columns, f"{rows.schema.toDDL()}, cell int, distance double"
    )
    return materialize(assigned, "cells")


class CellSummaries(NamedTuple):
    """Per-cell counts and radii, plus the cells and distances of selected rows near each pivot."""

    counts: np.ndarray
    radii: np.ndarray
    inner_cells: np.ndarray
    inner_distances: np.ndarray


def _summarize_cells(assigned: DataFrame, n_cells: int, n_inner: int) -> CellSummaries:
    """Aggregate cell statistics, with the minimum distance in each of `n_inner` hash buckets."""
    buckets = assigned.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(n_inner)))
    stats = buckets.agg(F.count("*"), F.min("distance"), F.max("distance")).toArrow()
    cells, _, counts, min_distances, max_distances = (
        column.to_numpy() for column in stats.columns
    )
    radii = np.zeros(n_cells)
    np.maximum.at(radii, cells, max_distances)
    return CellSummaries(
        np.bincount(cells, counts, n_cells), radii, cells, min_distances
    )


def _compute_pruning_bounds(
    queries: CellSummaries, rows: CellSummaries, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return a candidate's minimum distance to its own pivot for each (query cell, row cell) pair.

    By the triangle inequality, any k + 1 inner rows bound the search radius within which every
    query in a cell has k neighbours other than itself. Rows closer to their own pivot than the
    returned bound lie outside that radius and can be pruned.
    """
    if len(rows.inner_cells) <= k:
        return np.full(pivot_distances.shape, -np.inf)
    upper_bounds = (
        distances[rows.inner_cells] + rows.inner_distances
        for distances in pivot_distances
    )
    search_radii = queries.radii + [
        np.partition(distances, k)[k] for distances in upper_bounds
    ]
    return (
        pivot_distances - (queries.radii + search_radii + _DISTANCE_TOLERANCE)[:, None]
    )


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Yield groups of nearby non-empty cells: up to `block_size` queries, or one larger cell."""
    remaining = np.flatnonzero(counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        n_cells = max(
            1, np.searchsorted(np.cumsum(counts[remaining]), block_size, "right")
        )
        yield remaining[:n_cells]
        remaining = remaining[n_cells:]


def _build_routing_table(df: DataFrame, routes: list[tuple]) -> DataFrame:
    """Build a broadcast table mapping each cell to its groups, block counts and pruning bounds."""
    dtypes = dict.fromkeys(["cell", "group", "n_across", "n_down"], np.int32) | {
        "least": float
    }
    columns = np.array(routes, list(dtypes.items()))
    table = pa.table({name: columns[name] for name in dtypes})
    return F.broadcast(df.sparkSession.createDataFrame(table))


def _search_tile(
    least: Broadcast, k: int, metric: str, width: int, queries: pa.Table, rows: pa.Table
) -> pa.Table:
    """Score each cell's queries against the rows that satisfy its pruning bounds in `least`."""
    query_vectors = read_vectors(queries, width)
    row_vectors = read_vectors(rows, width)
    query_cells = queries["cell"].to_numpy()
    row_cells = rows["cell"].to_numpy()
    distances = rows["distance"].to_numpy()
    hits = [
        find_nearest(
            query_vectors.take(slice(0)), row_vectors.take(slice(0)), k, metric
        )
    ]
    for cell in np.unique(query_cells):
        candidates = row_vectors.take(distances >= least.value[cell, row_cells])
        hits.append(
            find_nearest(query_vectors.take(query_cells == cell), candidates, k, metric)
        )
    return pa.concat_tables(hits).combine_chunks()
