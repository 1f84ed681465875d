"""Tests for exact and approximate nearest neighbour search against a brute-force reference."""

import itertools

import numpy as np
import pytest
from pytest import approx

from sensepick.llm.multiprobe import HashTables, MultiprobeIndex, build_probe_sequence
from sensepick.llm.vectors import Vectors, find_nearest
from sensepick.llm.voronoi import VoronoiJoin, find_exact_neighbours
from tests.llm.corpora import table
from tests.support import collect_sorted_rows

FLOATS, INTEGERS = (
    f"vec_id long, embedding array<{dtype}>" for dtype in ("double", "long")
)
INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf")],
    [-float("inf"), 2.0],
]


def brute_force_neighbours(
    rows: dict[int, list], query_ids, k: int, cosine: bool = False
) -> list[tuple]:
    n_dims = max(map(len, rows.values()))
    ids = np.array(sorted(rows))
    matrix = np.array([[*rows[i], *[0] * (n_dims - len(rows[i]))] for i in ids])
    if cosine:
        matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [
            row for row in np.argsort(-scores, kind="stable") if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[row], approx(scores[row]))
            for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def generate_clustered_vectors(n_rows: int, n_dims: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((20, n_dims))
    assigned_centroids = centroids[rng.integers(20, size=n_rows)]
    return assigned_centroids + spread * rng.standard_normal((n_rows, n_dims))


def test_inner_product_search_handles_ties_duplicates_and_invalid_rows(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (200, 4)).tolist()
    vectors += [[2, 2, 2, 2]] * 100 + [[0, 0, 0, 0], [], [5], [1, 1, 1, 1, 9]] * 3
    rows = dict(enumerate(vectors, -30))
    edge_cases = [
        (1001, None),
        (1002, [1, None]),
        (None, [9, 9]),
        (3, rows[3]),
        (6, [9, 9, 9, 9]),
    ]
    df = table(spark, INTEGERS, [*rows.items(), *edge_cases])
    neighbours_df = find_exact_neighbours(
        df.where("vec_id % 3 = 0"), df, 7, query_block=20, row_block=90
    )
    assert dict(neighbours_df.dtypes)["score"] == "bigint"
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        rows, [i for i in rows if i % 3 == 0], 7
    )


def test_pruning_reduces_replication_of_clustered_rows(spark):
    rows = dict(enumerate(generate_clustered_vectors(2000, 8, 0.02).tolist()))
    df = table(spark, FLOATS, list(rows.items()))
    join = VoronoiJoin(df.where("vec_id % 5 = 0"), df, 5, "cosine", 40, 1000, seed=0)
    assert collect_sorted_rows(join.neighbours()) == brute_force_neighbours(
        rows, range(0, 2000, 5), 5, cosine=True
    )
    n_groups = join.queries.select("group", "across").distinct().count()
    assert n_groups >= 10 and join.rows.count() < 0.4 * n_groups * len(rows)


def test_integer_scores_are_exact_beyond_double_precision():
    large_int = 1 << 30
    rows = Vectors(
        np.arange(3), np.array([[large_int, 1], [large_int, 2], [1 << 40, 0]])
    )
    actual = find_nearest(
        Vectors(np.array([9]), np.array([[large_int, 1]])), rows, 3, "inner_product"
    )
    assert actual["score"].to_pylist() == [
        (1 << 63) - 1,
        large_int**2 + 2,
        large_int**2 + 1,
    ]


@pytest.mark.parametrize("spread", [0.3, 100])
def test_lsh_meets_recall_target_with_exact_scores(spark, spread):
    matrix = generate_clustered_vectors(1500, 32, spread)
    matrix[1000:1300] = matrix[1000]
    rows = dict(enumerate(matrix.tolist()))
    invalid_rows = [
        (2000 + 10 * n, vector)
        for n, vector in enumerate([*INVALID_VECTORS, [0.0, 0.0], []])
    ]
    df = table(
        spark, FLOATS, [*rows.items(), *invalid_rows, (0, rows[0]), (None, rows[0])]
    )
    index = MultiprobeIndex(df, k=5, block_rows=200)
    actual = collect_sorted_rows(index.search(df.where("vec_id % 10 = 0")))

    expected = brute_force_neighbours(rows, range(0, 1500, 10), 5, cosine=True)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.93 * len(expected) and index.measured_recall >= 0.98
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert [row[3] for row in actual] == approx(
        [normalized[row[0]] @ normalized[row[2]] for row in actual]
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[2] for row in actual if row[0] == 1000] == [
        1001,
        1002,
        1003,
        1004,
        1005,
    ]
    if spread < 1:
        collisions = index.tables.buckets(normalized[:1000])[
            :, :, None
        ] == index.tables.probes(normalized[0])
        assert collisions.any(axis=(1, 2)).mean() < 0.2


def test_returns_all_neighbours_when_fewer_than_k(spark):
    rows = {0: [1.0, 0.0], 1: [-1.0, 0.0], 2: [0.0, 3.0], 3: [2.0]}
    df = table(spark, FLOATS, list(rows.items()))
    assert collect_sorted_rows(
        MultiprobeIndex(df).search(df)
    ) == brute_force_neighbours(rows, rows, 5, cosine=True)


def test_probes_cover_all_adjacent_buckets_in_distance_order():
    rng = np.random.default_rng(0)
    multipliers = np.array([[1, 1000, 1_000_000]])
    tables = HashTables(
        projections=rng.standard_normal((1, 3, 4)),
        shifts=rng.random((1, 3)),
        multipliers=multipliers,
        steps=build_probe_sequence(3, 99),
        n_probes=27,
    )
    query = np.full(4, 0.5)
    cell, offset = np.divmod(tables.coordinates(query)[0], 1)

    def squared_distance(step: np.ndarray) -> float:
        return ((step < 0) * offset**2 + (step > 0) * (1 - offset) ** 2).sum()

    steps = sorted(
        map(np.array, itertools.product((-1, 0, 1), repeat=3)), key=squared_distance
    )
    assert list(tables.probes(query)[0]) == [
        (cell + step) @ multipliers[0] for step in steps
    ]
