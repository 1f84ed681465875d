"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Convert each text to a globally ordered set of shingles, and deduplicate identical sets.
2. Apply a prefix filter: similar sets must share some of their first few shingles. Only those
   prefixes are shuffled, and sets with too few shared prefix shingles are pruned.
3. Group the sets that share a prefix shingle under their lowest id, so near-duplicates are compared
   once or twice rather than once per shingle.
4. Split groups into tiles of bounded size, and join each tile using a prefix tree.

No step drops a pair that meets the threshold. Shingles are compared by 63-bit keys, of which 52
bits are a hash.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sensepick.llm.components import connected_components, find_local_roots
from sensepick.llm.prefix_tree import find_similar_sets
from sensepick.llm.ragged import Ragged
from sensepick.llm.shingles import MIN_FREQUENT_KEY, ShingleOrder, fit_shingle_order
from sensepick.llm.text import iter_text_chunks, sanitize_text
from sensepick.operators.partitioning import lookup_join, prepare_for_lookup
from sensepick.sources.scratch import materialize

# Per-set overhead, in shingles, added when sizing blocks. This bounds the number of sets per block.
_SET_OVERHEAD = 2048
# Prefixes are extended by 1/N of their length, and the required overlap grows by the same amount.
_PREFIX_EXTENSION = 3
# The threshold is applied exactly, as a fraction with at most this denominator.
_MAX_DENOMINATOR = 10**6


class JaccardJoin:
    """Self-join that links documents (doc_id, text) whose shingle sets meet a Jaccard threshold.

    Only ASCII letters are lower-cased. A text shorter than `n_words` forms a single shingle. Null
    or blank texts have no shingles and are never linked, nor are rows with a null doc_id. Rows that
    share a doc_id are treated as one document with the links of all its texts. The threshold is
    inclusive. Texts are never truncated, and other columns are ignored.

    Args:
        n_words: Number of words per shingle.
        threshold: Minimum similarity for a link, in (0, 1].
        block_shingles: Target block size in shingles. A task holds two blocks at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = 1 << 18,
    ) -> None:
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0 and at most 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(_MAX_DENOMINATOR)
        total_size_sql = f"sum(size + {_SET_OVERHEAD})"
        self._n_blocks = (
            f"int(least(count(*), ceil({total_size_sql} / {block_shingles})))"
        )
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        order = fit_shingle_order(docs, n_words)
        self._profiles = _with_set_ids(_profiles(texts, order, self._threshold))
        self._members = self._in_blocks(
            _build_candidate_groups(self._profiles, self._threshold)
        )
        self._sets = _rebuild_shingle_sets(texts, order, self._members)

    def membership(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and set_id (lowest doc_id with an identical set)."""
        return self._profiles.selectExpr("doc_id", "size AS n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return all links between distinct sets, as set_a < set_b with their `similarity`.

        The output is quadratic in the size of a near-duplicate cluster. `components` does not need
        every link.
        """
        tile_links = _find_all_links(self._tiles(self._members), self._threshold)
        return tile_links.groupBy("set_a", "set_b").agg(
            F.max("similarity").alias("similarity")
        )

    def link_counts(self) -> DataFrame:
        """Return each distinct (doc_id, set_id) in `membership` with its degree, `n_links`.

        Exact duplicates are counted per set without generating pairs. Null doc_ids are excluded.
        """
        members = self._profiles.where("doc_id IS NOT NULL").select("doc_id", "set_id")
        members = materialize(members.distinct(), "membership")
        doc_counts = materialize(members.groupBy("set_id").count(), "set-sizes")
        adjacency = self.links().selectExpr(
            "stack(2, set_a, set_b, set_b, set_a) AS (own, set_id)"
        )
        neighbour_counts = lookup_join(
            materialize(adjacency, "links"), doc_counts, "set_id", row_id="own"
        )
        counts_by_set = doc_counts.union(
            neighbour_counts.select("own", "count")
        ).groupBy("set_id")
        degrees = prepare_for_lookup(
            counts_by_set.agg(F.expr("sum(count) - 1 AS n_links")), "degrees"
        )
        member_degrees = lookup_join(members, degrees, "set_id", row_id="doc_id")
        return member_degrees.select("doc_id", "set_id", "n_links")

    def components(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (its component's lowest doc_id)."""
        doc_sizes = self._profiles.select("doc_id", "size")
        labelled = lookup_join(
            doc_sizes, self._followers(), "doc_id", "left", row_id="size"
        )
        return labelled.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate documents, keeping the lowest doc_id of each component with all its columns.

        If several rows share that doc_id, the one whose text sorts first is kept.
        """
        id_counts = self._profiles.where("doc_id IS NOT NULL").groupBy("doc_id").count()
        duplicate_ids = materialize(
            id_counts.where("count > 1").select("doc_id"), "repeated"
        )
        rows = self._docs.select("doc_id", F.struct("*").alias("row"))
        root_rows = lookup_join(
            rows, self._followers(), "doc_id", "anti", row_id="row.text"
        )
        if duplicate_ids.isEmpty():
            return root_rows.select("row.*")
        unique_rows = lookup_join(
            root_rows, duplicate_ids, "doc_id", "anti", row_id="row.text"
        )
        duplicates = lookup_join(
            root_rows, duplicate_ids, "doc_id", "semi", row_id="row.text"
        )
        deduplicated = duplicates.groupBy("doc_id").agg(
            F.expr("min_by(row, struct(row.text)) AS row")
        )
        return unique_rows.union(deduplicated).select("row.*")

    def _followers(self) -> DataFrame:
        """Return the doc_id and `root` of each document that is not the root of its component."""
        duplicate_links = self._profiles.selectExpr("doc_id AS a", "set_id AS b")
        roots = connected_components(duplicate_links.union(self._spanning_links()))
        return roots.withColumnRenamed("node", "doc_id")

    def _spanning_links(self) -> DataFrame:
        """Return set pairs (a, b) that give the same connected components as the full link graph.

        Each block is first joined with itself and its group's anchor. Sets connected to the anchor
        already share a component, so only the remaining sets are joined with the whole group.
        Runtime is therefore linear in the size of a near-duplicate cluster.
        """
        block_assignments = self._members.selectExpr(
            "leader",
            "set_id",
            "explode(if(set_id = anchor, sequence(0, n_blocks - 1), array(block))) AS block",
            "set_id = anchor AS is_anchor",
            "true AS is_stored",
            "true AS is_probe",
        )
        blocks = self._sets.join(block_assignments, "set_id").groupBy("leader", "block")
        block_links = materialize(_find_star_links(blocks, self._threshold), "stars")
        anchor_links = block_links.selectExpr("leader", "a AS set_id", "b AS anchor")
        multi_block_members = self._members.where("n_blocks > 1 AND set_id != anchor")
        unmatched = materialize(
            multi_block_members.join(anchor_links, anchor_links.columns, "anti"),
            "apart",
        )
        if unmatched.isEmpty():
            return block_links.drop("leader")
        return block_links.union(
            _find_star_links(self._tiles(unmatched), self._threshold)
        ).drop("leader")

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member a block and its group's anchor, dropping single-member groups.

        The anchor is the member with the largest fraction of its shingles in the group.
        """
        groups = members.groupBy("leader").agg(
            F.expr(f"{self._n_blocks} AS n_blocks"),
            F.expr("min_by(set_id, struct(-n_shared / size, set_id)) AS anchor"),
            F.expr("count(*) AS n_members"),
        )
        groups = prepare_for_lookup(
            groups.where("n_members > 1").drop("n_members"), "groups"
        )
        group_members = lookup_join(
            members.drop("n_shared"), groups, "leader", row_id="set_id"
        )
        block = F.expr("int(pmod(xxhash64(set_id), n_blocks))")
        return materialize(group_members.withColumn("block", block), "members")

    def _tiles(self, build_members: DataFrame) -> GroupedData:
        """Build tiles that pair each build-side member with every member of its group."""
        tree_counts = build_members.groupBy("leader").agg(
            F.expr(f"{self._n_blocks} AS n_trees")
        )
        tree_counts = prepare_for_lookup(tree_counts, "trees")
        build_side = lookup_join(
            build_members, tree_counts, "leader", row_id="set_id"
        ).selectExpr(
            "leader",
            "set_id",
            "int(pmod(xxhash64(set_id), n_trees)) AS tree",
            "explode(sequence(0, n_blocks - 1)) AS block",
            "true AS is_stored",
        )
        probe_side = lookup_join(
            self._members, tree_counts, "leader", row_id="set_id"
        ).selectExpr(
            "leader", "set_id", "explode(sequence(0, n_trees - 1))", "block", "false"
        )
        assignments = build_side.union(probe_side).selectExpr(
            "*", "NOT is_stored is_probe", "false is_anchor"
        )
        return self._sets.join(assignments, "set_id").groupBy("leader", "tree", "block")


def _profiles(texts: DataFrame, order: ShingleOrder, threshold: Fraction) -> DataFrame:
    """Return each row's doc_id with the size, fingerprint and extended prefix of its set."""
    max_distance = 1 - threshold

    def build_profiles(sets: Ragged) -> pa.StructArray:
        max_diff = sets.lengths * max_distance.numerator // max_distance.denominator
        prefix = sets.where(
            sets.positions() <= sets.spread(max_diff + max_diff // _PREFIX_EXTENSION)
        )
        digests = [hashlib.blake2b(keys, digest_size=16).digest() for keys in sets]
        fields = [
            pa.array(sets.lengths),
            pa.array(digests, pa.binary()),
            prefix.to_lists(),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "prefix"])

    @F.arrow_udf("struct<size: long, fingerprint: binary, prefix: array<long>>")
    def profile_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [build_profiles(order.sets(chunk)) for chunk in iter_text_chunks(batch)]
        )

    profiles = texts.select("doc_id", profile_udf("text").alias("profile"))
    return materialize(profiles.select("doc_id", "profile.*"), "profiles")


def _with_set_ids(profiles: DataFrame) -> DataFrame:
    valid_profiles = profiles.where("size > 0 AND doc_id IS NOT NULL")
    fingerprint_stats = valid_profiles.groupBy("fingerprint").agg(
        F.expr("min(doc_id) AS lowest"), F.expr("count(*) AS n")
    )
    duplicate_sets = materialize(fingerprint_stats.where("n > 1").drop("n"), "copied")
    joined = lookup_join(
        profiles, duplicate_sets, "fingerprint", "left", row_id="doc_id"
    )
    return joined.selectExpr(
        "doc_id", "size", "prefix", "if(lowest < doc_id, lowest, doc_id) AS set_id"
    )


def _build_candidate_groups(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (leader, set_id, size, n_shared) rows such that any two similar sets share a leader.

    The extended prefixes of similar sets share more than `spare` shingles. Each set can therefore
    be pruned from its lowest-overlap groups, up to a total of half that many shingles, and a
    similar pair still shares a group. Without pruning, a long text would be shuffled once for every
    passage it quotes.
    """
    p, q = threshold.numerator, threshold.denominator

    def max_diff_sql(size: str) -> str:
        return f"(({size}) * {q - p} div {q})"

    postings = _get_shared_postings(profiles)
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(set_id) AS leader"),
        F.expr("max(set_id) AS last"),
        F.expr("min(size) smallest"),
    )
    shingle_stats = prepare_for_lookup(
        shingle_stats.where("leader < last").drop("last"), "lists"
    )
    joined = lookup_join(postings, shingle_stats, "shingle", row_id="set_id")
    # Positional filter: drop shingles too late in the prefix to be among the first matches with
    # even the smallest candidate set.
    max_overlap_sql = (
        f"size - position + {max_diff_sql('size')} div {_PREFIX_EXTENSION}"
    )
    filtered = joined.where(f"({max_overlap_sql}) * {p + q} >= {p} * (size + smallest)")
    overlaps = filtered.groupBy("set_id", "size", "leader").agg(
        F.expr("count(*) AS n_shared")
    )
    min_match_size_sql = f"size - {max_diff_sql('size')}"
    cumulative_overlaps = overlaps.selectExpr(
        "*",
        f"{max_diff_sql(min_match_size_sql)} div {_PREFIX_EXTENSION} AS spare",
        "sum(n_shared) OVER (PARTITION BY set_id, size ORDER BY n_shared, leader) AS with_weaker",
        "sum(n_shared) OVER (PARTITION BY set_id, size) AS in_all",
    )
    candidates = cumulative_overlaps.where(
        "in_all > spare AND with_weaker > spare div 2"
    )
    return materialize(candidates.select(*overlaps.columns), "candidates")


def _get_shared_postings(profiles: DataFrame) -> DataFrame:
    """Return (set_id, size, position, shingle) for prefix entries that may occur in other sets."""
    postings = profiles.where("doc_id = set_id").selectExpr(
        "set_id", "size", "posexplode(prefix) AS (position, shingle)"
    )
    # Most shingles occur in only one set. Frequent ones skip this check to avoid partition skew.
    is_frequent = F.col("shingle") >= MIN_FREQUENT_KEY
    n_sets = F.count("*").over(
        Window.partitionBy("shingle", F.when(is_frequent, F.col("set_id")))
    )
    shared = postings.withColumn("is_shared", is_frequent | (n_sets > 1)).where(
        "is_shared"
    )
    return materialize(shared.drop("is_shared"), "postings")


def _rebuild_shingle_sets(
    texts: DataFrame, order: ShingleOrder, members: DataFrame
) -> DataFrame:
    """Return each member's set_id and `shingles`, recomputed from its text."""

    @F.arrow_udf("array<long>")
    def shingle_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [order.sets(chunk).to_lists() for chunk in iter_text_chunks(batch)]
        )

    keyed_texts = texts.withColumnRenamed("doc_id", "set_id")
    member_ids = members.select("set_id")
    member_texts = lookup_join(keyed_texts, member_ids, "set_id", "semi", row_id="text")
    sets = materialize(
        member_texts.select("set_id", shingle_udf("text").alias("shingles")), "sets"
    )
    # Partition by the join key so that deduplication and the tile join share one shuffle.
    return sets.repartition("set_id").distinct()


def _join_tile(
    threshold: Fraction, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each matching pair in a tile."""
    sets = Ragged.of_lists(tile["shingles"])
    build_rows = np.flatnonzero(tile["is_stored"])
    probe_rows = np.flatnonzero(tile["is_probe"])
    left, right, overlap = find_similar_sets(sets, build_rows, probe_rows, threshold)
    return left, right, overlap / (sets.lengths[left] + sets.lengths[right] - overlap)


def _find_all_links(tiles: GroupedData, threshold: Fraction) -> DataFrame:
    def find_tile_links(tile: pa.Table) -> pa.Table:
        left, right, similarity = _join_tile(threshold, tile)
        ids = tile["set_id"].to_numpy()
        links = pa.table(
            {"set_a": ids[left], "set_b": ids[right], "similarity": similarity}
        )
        return links.filter(pa.array(ids[left] < ids[right]))

    return tiles.applyInArrow(
        find_tile_links, "set_a long, set_b long, similarity double"
    )


def _find_star_links(tiles: GroupedData, threshold: Fraction) -> DataFrame:
    """Link each set `a` to its component's root `b` within a tile, preferring the anchor as root."""

    def find_tile_star_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_anchor", "descending"), ("set_id", "ascending")])
        left, right, _ = _join_tile(threshold, tile)
        ids = tile["set_id"].to_numpy()
        root_ids = ids[find_local_roots(len(tile), left, right)]
        links = pa.table({"leader": tile["leader"], "a": ids, "b": root_ids})
        return links.filter(pa.array(ids != root_ids))

    return tiles.applyInArrow(find_tile_star_links, "leader long, a long, b long")
