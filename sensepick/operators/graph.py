"""Iterative algorithms on the link graph. See `links` for the schema of the input outlines."""

import functools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensepick.operators import links
from sensepick.operators.partitioning import salted_join, choose_shuffle_partitions
from sensepick.sources.scratch import cached, checkpoint, materialize

# Above this count, per-iteration path tables are compacted into one to keep query plans small.
_MAX_PATH_TABLES = 16


def pagerank(
    outlines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each article's `pagerank`, in-degree and out-degree.

    Duplicate links and self-links are ignored. Dangling nodes distribute their rank evenly across
    all articles. Contributions are summed before the shuffle, so even a heavily linked page
    receives only one row per task.
    """
    successors = (
        links.resolve_links(outlines.withColumn("targets", F.array_distinct("targets")))
        .where("target_doc_id != doc_id")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(target_doc_id) AS successors"),
            F.expr("count(*) AS n_out"),
        )
    )
    adjacency = materialize(successors, "successors")
    n_articles = max(outlines.count(), 1)

    # An article's rank is the uniform `base_rank` plus its damped `inflow`.
    base_rank = 1 / n_articles
    inflows = adjacency.selectExpr("doc_id", "0D AS inflow")
    # Cache the adjacency lists partitioned by source, so the join only shuffles the ranks.
    with cached(
        adjacency.repartition(choose_shuffle_partitions(adjacency), "doc_id")
    ) as graph:
        for _ in range(0 if adjacency.isEmpty() else iterations):
            ranks = inflows.selectExpr(
                "doc_id", f"{base_rank!r}D + {damping!r}D * inflow AS rank"
            )
            inflows, total_inflow = _propagate_ranks(graph, ranks)
            base_rank = (1 - damping * total_inflow) / n_articles

    targets = adjacency.selectExpr("explode(successors) AS doc_id")
    return (
        outlines.join(inflows, "doc_id", "left")
        .join(
            targets.groupBy("doc_id").agg(F.expr("count(*) AS n_in")), "doc_id", "left"
        )
        .join(adjacency, "doc_id", "left")
        .selectExpr(
            "doc_id",
            f"{base_rank!r}D + {damping!r}D * coalesce(inflow, 0D) AS pagerank",
            "coalesce(n_in, 0) AS n_in",
            "coalesce(n_out, 0) AS n_out",
        )
    )


def _propagate_ranks(adjacency: DataFrame, ranks: DataFrame) -> tuple[DataFrame, float]:
    """Return each article's summed incoming contributions (`inflow`) and the overall total."""
    # Append a zero self-contribution so that sources with no inbound links are retained.
    contribs = adjacency.join(ranks.hint("shuffle_hash"), "doc_id").selectExpr(
        "n_out",
        "rank / n_out AS share",
        "posexplode(array_append(successors, doc_id)) AS (pos, doc_id)",
    )
    inflows = contribs.groupBy("doc_id").agg(
        F.expr("sum(if(pos < n_out, share, 0D)) AS inflow")
    )
    observation = Observation()
    checkpointed = checkpoint(
        inflows.observe(observation, F.expr("sum(inflow) AS total"))
    )
    return checkpointed, observation.get["total"]


def find_nested_senses(outlines: DataFrame) -> DataFrame:
    """Find the regular articles reachable from each keyword via disambiguation pages.

    `depth` is the shortest path length. The traversal runs over titles, so pages that share a
    title form a single node.
    """
    disambig_pages = outlines.where("is_disambiguation AND title IS NOT NULL")
    articles = outlines.where("NOT is_disambiguation AND title IS NOT NULL")

    def get_edges_to(target_pages: DataFrame) -> DataFrame:
        edges = disambig_pages.selectExpr(
            "title AS source", "explode(targets) AS target"
        ).distinct()
        titles = target_pages.selectExpr("title AS target").distinct()
        return salted_join(edges, titles, "target", "semi", left_id="source")

    paths = shortest_paths_to_exits(
        get_edges_to(disambig_pages), get_edges_to(articles)
    )
    # The first hop uses only the keyword's first page; later hops use all pages with a given title.
    direct = links.get_keyword_pages(outlines).selectExpr(
        "keyword", "explode(array_distinct(targets)) AS title", "1 AS depth"
    )
    sources = direct.withColumnRenamed("title", "source")
    nested = salted_join(sources, paths, "source", left_id="keyword", right_id="target")
    reachable = _min_per_key(
        direct.union(nested.selectExpr("keyword", "target", "1 + distance")), "depth"
    )
    senses = salted_join(
        materialize(reachable, "reached"),
        articles,
        "title",
        left_id="keyword",
        right_id="doc_id",
    )
    return senses.selectExpr("keyword", "doc_id", "title", "depth")


def shortest_paths_to_exits(steps: DataFrame, exit_edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from each `source` to each reachable exit `target`.

    A path is zero or more edges from `steps` followed by one from `exit_edges`. Both inputs hold
    distinct (`source`, `target`) pairs. Each iteration prepends a jump of `stride` edges to the
    longest paths so far and materializes only the new paths. The stride doubles whenever the jump
    table would stay about as small as `steps`, as it does for chains and cycles. With this path
    doubling, a chain of n pages takes log2(n) iterations.
    """
    path_tables = [
        materialize(exit_edges.selectExpr("source", "target", "1 AS distance"), "paths")
    ]
    jumps = materialize(
        steps.where("source != target").selectExpr("source", "target via"), "leaps"
    )
    max_jumps = 2 * jumps.count()
    searched_depth = stride = 1
    while True:
        paths = functools.reduce(DataFrame.union, path_tables)
        if len(path_tables) > _MAX_PATH_TABLES:
            path_tables = [materialize(paths, "paths")]
        frontier = paths.where(
            f"distance > {searched_depth - stride}"
        ).withColumnRenamed("source", "via")
        joined = salted_join(
            jumps, frontier, "via", left_id="source", right_id="target"
        )
        extended = joined.selectExpr(
            "source", "target", f"{stride} + distance AS distance"
        )
        new_paths = _min_per_key(extended, "distance").join(
            paths, ["source", "target"], "anti"
        )
        path_tables.append(materialize(new_paths, "paths"))
        if path_tables[-1].isEmpty():
            return paths
        searched_depth += stride
        if searched_depth >= 2 * stride and _count_two_hop_paths(jumps) <= max_jumps:
            next_jumps = jumps.toDF("via", "onward")
            doubled = salted_join(
                jumps, next_jumps, "via", left_id="source", right_id="onward"
            )
            jumps = materialize(
                doubled.selectExpr("source", "onward AS via").distinct(), "leaps"
            )
            stride *= 2


def _count_two_hop_paths(edges: DataFrame) -> int:
    """Count two-hop paths by summing in-degree times out-degree over all nodes."""
    endpoints = edges.selectExpr("stack(2, source, true, via, false) AS (node, leaves)")
    counts = endpoints.groupBy("node").agg(
        F.expr("count_if(leaves) * count_if(NOT leaves) AS n")
    )
    return counts.agg(F.sum("n")).first()[0] or 0


def _min_per_key(df: DataFrame, value_col: str) -> DataFrame:
    key_cols = [name for name in df.columns if name != value_col]
    return df.groupBy(*key_cols).agg(F.expr(f"min({value_col}) AS {value_col}"))
