"""Tests for the n-gram Jaccard similarity join against a brute-force reference."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensepick.llm.components import connected_components
from sensepick.llm.jaccard_join import JaccardJoin
from sensepick.llm.prefix_tree import build_tree, find_similar_sets
from sensepick.llm.ragged import Ragged
from tests.llm.corpora import TEXT_SCHEMA, generate_words, table
from tests.support import collect_sorted_rows


def shingle_set(text: str | None, n_words: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def find_component_roots(edges: list[tuple]) -> dict:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    unused_words = iter(generate_words(70_000, seed=1))

    def take_words(count: int) -> list[str]:
        return list(itertools.islice(unused_words, count))

    def replace_words(base: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(base)), n_edits)
        return [
            next(unused_words) if i in positions else word
            for i, word in enumerate(base)
        ]

    base = take_words(90)
    passage = take_words(60)
    window_source = take_words(200)
    long_doc = take_words(30_000)
    boundary_doc = take_words(12)
    texts = [replace_words(base, i % 6) for i in range(60)]
    texts += [passage + take_words(length) for length in range(25)]
    texts += [window_source[start : start + 50] for start in range(0, 150, 4)]
    texts += [
        long_doc,
        replace_words(long_doc, 300),
        long_doc[:20_000] + take_words(10_000),
    ]
    # Sharing eight of ten shingles puts this pair exactly at the similarity threshold.
    texts += [
        boundary_doc,
        boundary_doc[:10],
        *(take_words(length) for length in range(1, 30)),
    ]
    texts = [" ".join(text) for text in texts]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Two words",
        "two\x0bWORDS\r\n",
        "words two",
        "É",
        "é",
    ]
    texts += ["a b c", "a b c", "la " * 500, "la la la"] + [texts[-1]] * 60
    rng.shuffle(texts)
    rows = [(7 * i - 100, text) for i, text in enumerate(texts)]
    return (
        rows
        + rows[:5]
        + [(None, rows[0][1]), (None, None), (rows[1][0], "another text")]
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    return make_edge_case_corpus()


@pytest.fixture(scope="module")
def join(spark, corpus) -> JaccardJoin:
    docs = table(spark, TEXT_SCHEMA, corpus)
    return JaccardJoin(docs, n_words=3, threshold=0.8, block_shingles=15_000)


@pytest.fixture(scope="module")
def truth(corpus) -> tuple[list[tuple], list[tuple], dict]:
    """Return the expected links between distinct shingle sets, membership and component roots."""
    shingled_docs = [(doc_id, shingle_set(text, 3)) for doc_id, text in corpus]
    valid_docs = sorted(
        (row for row in shingled_docs if row[0] is not None and row[1]), reverse=True
    )
    min_id_by_set = {shingles: doc_id for doc_id, shingles in valid_docs}
    links = [
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in itertools.combinations(min_id_by_set, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    members = [
        (i, len(shingles), i if i is None else min_id_by_set.get(shingles, i))
        for i, shingles in shingled_docs
    ]
    edges = [link[:2] for link in links] + [
        (i, min_id_by_set[shingles]) for i, shingles in valid_docs
    ]
    return links, members, find_component_roots(edges)


def test_links_and_membership_match_brute_force(join, truth):
    links, members, _ = truth
    assert collect_sorted_rows(join.links()) == sorted(links)
    assert min(similarity for *_, similarity in links) == 0.8
    assert sorted(collect_sorted_rows(join.membership()), key=repr) == sorted(
        members, key=repr
    )


def test_link_counts_match_brute_force(join, truth):
    linked_pairs = {frozenset(link[:2]) for link in truth[0]}
    members = sorted(
        {(doc_id, set_id) for doc_id, _, set_id in truth[1] if doc_id is not None}
    )
    assert collect_sorted_rows(join.link_counts()) == [
        (
            doc_id,
            set_id,
            sum(
                other_id == set_id or {set_id, other_id} in linked_pairs
                for _, other_id in members
            )
            - 1,
        )
        for doc_id, set_id in members
    ]


def test_components_match_brute_force(join, truth):
    _, members, roots = truth
    expected = [
        (doc_id, size, roots.get(doc_id, doc_id)) for doc_id, size, _ in members
    ]
    assert sorted(collect_sorted_rows(join.components()), key=repr) == sorted(
        expected, key=repr
    )


def test_deduplicates_by_component_and_preserves_columns(spark, join, corpus, truth):
    roots = truth[2]
    deduplicated_df = join.one_per_component()
    root_ids = {
        doc_id for doc_id, _ in corpus if roots.get(doc_id, doc_id) == doc_id
    } - {None}
    assert deduplicated_df.columns == table(spark, TEXT_SCHEMA, []).columns
    actual = collect_sorted_rows(deduplicated_df.select("doc_id", "root"))
    assert actual == [
        (doc_id, "extra root") for doc_id in [*sorted(root_ids), None, None]
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        JaccardJoin(table(spark, TEXT_SCHEMA, []), threshold=0)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=12),
    st.fractions("1/10", 1, max_denominator=10),
)
def test_prefix_tree_search_matches_brute_force(sets, threshold):
    ragged_sets = Ragged.of_lengths(
        np.concatenate(list(map(sorted, sets))), list(map(len, sets))
    )
    indexed_ids = np.arange(len(sets) - 1)
    probe_ids = np.arange(1, len(sets))
    assert sorted(
        zip(*find_similar_sets(ragged_sets, indexed_ids, probe_ids, threshold))
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.product(indexed_ids, probe_ids)
        if a != b
        and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]


def test_sets_with_common_prefix_share_a_node():
    paths = [np.array(path) for path in ([1, 2, 3, 7], [1, 2, 3], [1, 2, 3, 5, 6])]
    root = build_tree(paths, np.array([4, 3, 5]), np.arange(3))
    assert (list(root.run), root.ending_here, root.longest_rest) == ([1, 2, 3], [1], 2)
    assert sorted(list(child.run) for child in root.children) == [[5, 6], [7]]


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *itertools.pairwise(chain),
        *((100, leaf) for leaf in range(70, 101)),
        (200, 200),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in find_component_roots(edges).items() if pair[0] != pair[1]
    )
