"""The Jaccard join of one tile of sets, by a prefix tree. It runs inside a task."""

import itertools
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from sensepick.llm.ragged import Ragged


class Node(NamedTuple):
    """A run of elements that all sets below it share, and what bounds those sets."""

    run: np.ndarray
    ending_here: list[int]
    longest_rest: int
    smallest_size: int
    children: list["Node"]


def find_similar_sets(
    sets: Ragged, stored: np.ndarray, probes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every stored row and other probe row of at least that Jaccard similarity, and their overlap.

    The rows of `sets` are ascending. An element that only one of them has adds to no overlap, so
    it is left out of the tree, where it would keep near copies from sharing a path.
    """
    _, elements, holders = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = holders > 1
    ranks = np.cumsum(is_shared) - 1
    paths = list(sets.with_values(ranks[elements]).where(is_shared[elements]))
    found = [np.empty((3, 0), np.int64)]
    if len(stored) and len(probes):
        root = build_tree(paths, sets.lengths, stored)
        found.extend(
            traverse(root, paths, sets.lengths, probes, int(is_shared.sum()), threshold)
        )
    first, second, overlap = np.hstack(found)
    return first, second, overlap


def build_tree(paths: list[np.ndarray], sizes: np.ndarray, stored: np.ndarray) -> Node:
    """The prefix tree of the stored rows' paths, with chains of single children merged."""
    top: list[Node] = []
    in_order = sorted(
        stored.tolist(), key=lambda row: paths[row].astype(">u4").tobytes()
    )
    pending = [(top, in_order, 0)]
    while pending:
        siblings, rows, depth = pending.pop()
        first, last = paths[rows[0]], paths[rows[-1]]
        shorter = min(len(first), len(last))
        differences = np.flatnonzero(first[depth:shorter] != last[depth:shorter])
        end = depth + int(differences[0]) if len(differences) else shorter
        node = Node(
            run=first[depth:end],
            ending_here=[row for row in rows if len(paths[row]) == end],
            longest_rest=max(len(paths[row]) for row in rows) - end,
            smallest_size=int(sizes[rows].min()),
            children=[],
        )
        siblings.append(node)
        branches = itertools.groupby(
            rows[len(node.ending_here) :], lambda row: paths[row][end]
        )
        pending.extend((node.children, list(branch), end) for _, branch in branches)
    return top[0]


def traverse(
    root: Node,
    paths: list[np.ndarray],
    sizes: np.ndarray,
    probes: np.ndarray,
    n_elements: int,
    threshold: Fraction,
) -> Iterator[np.ndarray]:
    """Walk the tree with all probes at once, yielding (stored row, probe row, overlap) columns.

    The overlap with a node's run is counted once for all sets below it. A probe leaves a subtree
    when even the longest rest of a set there, or its own rest, cannot bring enough overlap.
    """
    probe_paths = [paths[row] for row in probes]
    flat = Ragged.of_lengths(
        np.concatenate(probe_paths), np.array(list(map(len, probe_paths)))
    )
    holds = np.zeros((n_elements, len(probes)), bool)
    holds[flat.values, flat.rows()] = True
    ascending = flat.rows() * n_elements + flat.values

    def suffices(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sum - overlap
        )

    pending = [(root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while pending:
        node, alive, overlap = pending.pop()
        overlap = overlap + holds[node.run][:, alive].sum(axis=0)
        passed = node.run[-1] + 1 if len(node.run) else 0
        own_rest = flat.offsets[alive + 1] - np.searchsorted(
            ascending, alive * n_elements + passed
        )
        at_best = overlap + np.minimum(own_rest, node.longest_rest)
        hopeful = suffices(at_best, sizes[probes[alive]] + node.smallest_size)
        alive, overlap = alive[hopeful], overlap[hopeful]
        if not len(alive):
            continue
        others = probes[alive]
        for row in node.ending_here:
            linked = suffices(overlap, sizes[others] + sizes[row]) & (others != row)
            yield np.stack(
                [np.full(linked.sum(), row), others[linked], overlap[linked]]
            )
        pending.extend((child, alive, overlap) for child in node.children)
