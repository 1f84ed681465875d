"""Nearest neighbours by cosine, among a keyword's senses and across the whole corpus."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.functions import vectors
from sensepick.functions.kernels import cosines_within_groups, sample_features, to_lists
from sensepick.functions.packed_vectors import pack, unpack
from sensepick.operators import links
from sensepick.operators.index import Index
from sensepick.operators.ordering import SCORE_DECIMALS, score_sort_keys, top_per_group
from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize

# Small groups are packed into tiles of about this many vectors.
PACKED_TILE_ROWS = 384
# Larger groups are cut into blocks of this many vectors, and each pair of blocks is compared.
BLOCK_ROWS = 768
# Blocks travel in bands of this many, and each pair of bands is a tile.
BAND_BLOCKS = 8


def find_similar_articles(
    index: Index,
    limit: int = 5,
    min_score: float = 0.5,
    width: int = 2,
    n_lists: int = 28,
) -> DataFrame:
    """Up to `limit` closely related articles for each: `doc_id`, `neighbor_id`, `score`, `rank`.

    Each vector draws several short lists of its features by weighted min-hash. Similar vectors are
    likely to draw a list in common, and only those that do are compared. Scores are exact. About
    nine in ten neighbours at a cosine of 0.5 are found, and nearly all closer ones.

    Lists with the same lowest member are merged on ids, before any vector is fetched. Related
    articles thus travel once or twice, however many lists they share.

    Args:
        width: Features in a list. With one more, far fewer unrelated vectors meet by chance, which
            pays from some millions of articles on.
        n_lists: Lists per article. To keep the recall, triple it for each feature added to a list.
    """
    idf = _broadcast_idf(index)
    compared, copy_pairs = _split_duplicate_vectors(index.articles, [], limit, idf)
    seed = index.settings.seed

    @F.arrow_udf("array<int>")
    def draw_features(packed: pa.Array) -> pa.Array:
        return to_lists(
            sample_features(*unpack(packed, idf.value), width * n_lists, seed)
        )

    one_list = f"xxhash64(slice(drawn, i * {width} + 1, {width}))"
    lists = f"transform(sequence(0, {n_lists - 1}), i -> {one_list})"
    drawn = compared.withColumn("drawn", draw_features("packed"))
    members = drawn.selectExpr(f"explode(array_distinct({lists})) AS list", "doc_id")
    members = materialize(members, "lists")
    shared = members.groupBy("list").agg(
        F.expr("min(doc_id) AS leader"), F.expr("count(*) AS n")
    )
    led = salted_join(members, shared.where("n > 1"), "list", left_id="doc_id")
    groups = materialize(led.select("leader", "doc_id").distinct(), "groups")
    pairs = find_nearest_within_groups(
        groups, "leader", limit, min_score, idf, compared
    )
    found = pairs.groupBy("doc_id", "neighbor_id").agg(F.expr("max(score) AS score"))
    return top_per_group(
        found.union(copy_pairs), ["doc_id"], score_sort_keys("neighbor_id"), limit
    )


def find_confusable_senses(index: Index, min_score: float = 0.25) -> DataFrame:
    """The senses that a category can hardly tell from another sense of the same keyword.

    One `keyword`, `doc_id`, `neighbor_id`, `score` row for each sense whose closest fellow has a
    cosine of at least `min_score`. The result is exact.
    """
    senses = materialize(
        links.get_candidate_senses(index.articles, "vector").drop("title"), "senses"
    )
    idf = _broadcast_idf(index)
    compared, copy_pairs = _split_duplicate_vectors(senses, ["keyword"], 1, idf)
    pairs = find_nearest_within_groups(compared, "keyword", 1, min_score, idf)
    pairs = pairs.union(copy_pairs)
    return top_per_group(
        pairs, ["keyword", "doc_id"], score_sort_keys("neighbor_id"), 1
    ).drop("rank")


def find_nearest_within_groups(
    members: DataFrame,
    group: str,
    limit: int,
    min_score: float,
    idf: Broadcast,
    articles: DataFrame | None = None,
) -> DataFrame:
    """`group`, `doc_id`, `neighbor_id`, `score` rows that include each member's best `limit`.

    Members are compared by matrix products in tiles of bounded size, and only the best of a tile
    leave it. A group of any size is covered completely, by as many tasks as it needs.

    `members` is read several times. Its vectors are `packed` by the `idf`. If it has none, they are
    fetched from `articles` for the members that are not alone in their group.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    sizes = materialize(
        members.groupBy(group).agg(F.expr("count(*) AS size")).where("size > 1"),
        "sizes",
    )
    is_small = f"size <= {PACKED_TILE_ROWS // 2}"
    n_packed = (
        sizes.where(is_small).agg(F.sum("size")).first()[0] or 0
    ) // PACKED_TILE_ROWS + 1
    tiles = f"""
        if({is_small},
           array(pmod(xxhash64({group}), {n_packed})),
           transform(
               sequence(0L, (n_blocks - 1) DIV {BAND_BLOCKS}),
               other -> xxhash64({group}, least(band, other), greatest(band, other))))"""
    placed = (
        salted_join(members, sizes, group, left_id="doc_id")
        .selectExpr("*", f"ceil(size / {BLOCK_ROWS}) AS n_blocks")
        .selectExpr("*", "pmod(xxhash64(doc_id), n_blocks) AS block")
        .selectExpr("*", f"block DIV {BAND_BLOCKS} AS band")
    )
    if articles is not None:
        # Vectors take far more memory than their files suggest, so they must not be broadcast.
        placed = placed.join(
            articles.selectExpr("doc_id", "packed").hint("merge"), "doc_id"
        )
    tiled = placed.selectExpr(
        f"explode({tiles}) AS tile", group, "doc_id", "block", "packed"
    )

    def best(
        rows: np.ndarray, others: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        """Of pairs in ascending order, the best `limit` of each row."""
        order = np.lexsort((-scores.round(SCORE_DECIMALS), rows))
        kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < limit]
        return [rows[kept], others[kept], scores[kept]]

    def best_of_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id").combine_chunks()
        groups = tile[group].chunk(0)
        ids = tile["doc_id"].chunk(0)
        columns = *unpack(tile["packed"].chunk(0), idf.value), groups
        blocks = tile["block"].to_numpy()
        present = np.unique(blocks)
        is_first_band = present // BAND_BLOCKS == present[0] // BAND_BLOCKS
        across = list(
            itertools.product(present[is_first_band], present[~is_first_band])
        )
        found = []
        for pair in across or list(itertools.combinations(present, 2)) or [present]:
            chosen = np.flatnonzero(np.isin(blocks, pair))
            scores = cosines_within_groups(*(column.take(chosen) for column in columns))
            rows, others = np.nonzero(scores >= min_score)
            found.append(best(chosen[rows], chosen[others], scores[rows, others]))
        rows, others, scores = map(np.concatenate, zip(*found))
        once = np.unique(rows * len(ids) + others, return_index=True)[1]
        rows, others, scores = best(rows[once], others[once], scores[once])
        columns = [
            groups.take(rows),
            ids.take(rows),
            ids.take(others),
            scores.clip(max=1),
        ]
        return pa.table(columns, [group, "doc_id", "neighbor_id", "score"])

    schema = f"{group} {dict(members.dtypes)[group]}, doc_id bigint, neighbor_id bigint, score double"
    return tiled.groupBy("tile").applyInArrow(best_of_tile, schema)


def _broadcast_idf(index: Index) -> Broadcast:
    return index.articles.sparkSession.sparkContext.broadcast(index.idf.factors())


def _split_duplicate_vectors(
    rows: DataFrame, group: list[str], limit: int, idf: Broadcast
) -> tuple[DataFrame, DataFrame]:
    """The rows worth comparing, with their vectors `packed`, and the neighbours of the others.

    Only the first `limit + 1` copies of a vector are compared. Nothing can be closer to a later
    copy than the first ones, so those are its neighbours.
    """

    @F.arrow_udf("binary")
    def pack_vector(features: pa.Array, weights: pa.Array) -> pa.Array:
        return pack(features, weights, idf.value)

    keys = [*group, "fingerprint"]
    packed = pack_vector("vector.features", "vector.weights").alias("packed")
    marked = rows.where("vector.norm2 > 0").select(
        *group, "doc_id", packed, vectors.fingerprint().alias("fingerprint")
    )
    firsts = materialize(
        top_per_group(marked, keys, [F.col("doc_id")], limit + 1), "first-copies"
    )
    copies = firsts.join(firsts.where(f"rank > {limit}").select(*keys), keys, "semi")
    much_copied = copies.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(doc_id)) AS ids")
    )
    later = salted_join(marked, much_copied, keys, left_id="doc_id")
    pairs = later.where("doc_id > array_max(ids)").selectExpr(
        *group,
        "doc_id",
        f"explode(slice(ids, 1, {limit})) AS neighbor_id",
        "1D AS score",
    )
    return firsts.drop("fingerprint", "rank"), pairs
