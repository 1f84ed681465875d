"""Title lookups, link resolution and candidate senses for ambiguous keywords.

These operators take *outlines*: one row per article with `doc_id`, `title`, `is_disambiguation`
and link `targets`. Titles are matched exactly, and null titles never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize


def build_title_lookup(outlines: DataFrame, key_col: str = "keyword") -> DataFrame:
    """Return `first_doc_id`, `n_articles` and `is_ambiguous` per title (aliased to `key_col`)."""
    return (
        outlines.where("title IS NOT NULL")
        .groupBy(F.expr(f"title AS {key_col}"))
        .agg(
            F.expr("min(doc_id) AS first_doc_id"),
            F.expr("count(*) AS n_articles"),
            F.expr("bool_or(is_disambiguation) AS is_ambiguous"),
        )
    )


def get_keyword_pages(outlines: DataFrame) -> DataFrame:
    """Return the `page_id` and `targets` of the lowest-ID disambiguation page per `keyword`.

    `n_pages` is the number of disambiguation pages with that title.
    """
    return (
        outlines.where("is_disambiguation AND title IS NOT NULL")
        .groupBy(F.expr("title AS keyword"))
        .agg(
            F.expr("min(doc_id) AS page_id"),
            F.expr("count(*) AS n_pages"),
            F.expr("min_by(targets, doc_id) AS targets"),
        )
    )


def filter_requested_keywords(df: DataFrame, asked: DataFrame | None) -> DataFrame:
    """Return the rows whose `keyword` appears in `asked`, or all rows if `asked` is None."""
    return (
        df
        if asked is None
        else df.join(asked.select("keyword").distinct(), "keyword", "semi")
    )


def get_candidate_senses(
    outlines: DataFrame, *extra_cols: str, asked: DataFrame | None = None
) -> DataFrame:
    """Return the `keyword`, `doc_id`, `title` and `extra_cols` of each candidate sense.

    Candidates are all articles whose title is linked from the keyword's disambiguation page. The
    links are materialized first so that Spark knows their size and avoids shuffling the articles
    when `asked` contains few keywords.
    """
    pages = filter_requested_keywords(get_keyword_pages(outlines), asked)
    linked_titles = pages.selectExpr(
        "keyword", "explode(array_distinct(targets)) AS title"
    )
    linked_titles = materialize(linked_titles, "listed-titles")
    articles = outlines.where("title IS NOT NULL").selectExpr(
        "doc_id", "title", *extra_cols
    )
    joined = salted_join(
        articles, linked_titles, "title", left_id="doc_id", right_id="keyword"
    )
    return joined.selectExpr("keyword", "doc_id", "title", *extra_cols)


def get_direct_titles(outlines: DataFrame) -> DataFrame:
    """Return each title with no disambiguation page as a `keyword`, with its lowest `doc_id`."""
    unambiguous_titles = build_title_lookup(outlines).where("NOT is_ambiguous")
    return unambiguous_titles.selectExpr("keyword", "first_doc_id AS doc_id")


def get_answerable_keywords(outlines: DataFrame) -> DataFrame:
    """Return each `keyword` that resolves to an article. All others use the fallback search."""
    ambiguous_keywords = get_candidate_senses(outlines).select("keyword").distinct()
    return ambiguous_keywords.union(get_direct_titles(outlines).select("keyword"))


def resolve_links(outlines: DataFrame) -> DataFrame:
    """Return each link's `doc_id`, `pos`, `target` and lowest matching `target_doc_id`, if any."""
    links = outlines.selectExpr("doc_id", "posexplode(targets) AS (pos, target)")
    joined = salted_join(
        links,
        build_title_lookup(outlines, "target"),
        "target",
        "left",
        left_id="doc_id",
    )
    return joined.selectExpr("doc_id", "pos", "target", "first_doc_id AS target_doc_id")


def title_exists(outlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Flag whether each request's keyword matches a title, and whether that title is ambiguous."""
    joined = salted_join(
        requests, build_title_lookup(outlines), "keyword", "left", left_id="query_id"
    )
    return joined.selectExpr(
        "query_id",
        "first_doc_id IS NOT NULL AS has_title",
        "coalesce(is_ambiguous, false) AS is_ambiguous",
    )


def get_keyword_links(outlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all links on the disambiguation page for each request's keyword."""
    joined = salted_join(
        requests, get_keyword_pages(outlines), "keyword", left_id="query_id"
    )
    links = joined.selectExpr(
        "query_id", "page_id", "posexplode(targets) AS (pos, target)"
    )
    return links.selectExpr("query_id", "pos", "page_id", "target")


def get_candidate_articles(outlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the existing articles that are candidate senses for each request."""
    senses = get_candidate_senses(outlines, asked=requests)
    joined = salted_join(
        requests, senses, "keyword", left_id="query_id", right_id="doc_id"
    )
    return joined.selectExpr("query_id", "doc_id", "title")


def find_dangling_links(outlines: DataFrame) -> DataFrame:
    """Return link targets that match no article title, with their inbound link counts."""
    # Flag the first link to each target within an article to avoid a distinct aggregate.
    flagged_links = outlines.selectExpr(
        "is_disambiguation", "sort_array(targets) AS sorted"
    ).selectExpr(
        "is_disambiguation",
        """inline(transform(sorted, (target, i) -> named_struct(
            'target', target, 'is_first', NOT target <=> get(sorted, i - 1))))""",
    )
    link_counts = flagged_links.groupBy("target").agg(
        F.expr("count(*) AS n_links"),
        F.expr("count_if(is_first) AS n_articles"),
        F.expr("count_if(is_first AND is_disambiguation) AS n_disambiguation"),
    )
    return link_counts.join(build_title_lookup(outlines, "target"), "target", "anti")


def disambiguation_coverage(outlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Count link targets, dangling links, candidates and requests per ambiguous keyword."""
    links = get_keyword_pages(outlines).selectExpr(
        "keyword",
        "page_id",
        "n_pages",
        "explode_outer(array_distinct(targets)) AS target",
    )
    coverage = (
        salted_join(
            links,
            build_title_lookup(outlines, "target"),
            "target",
            "left",
            left_id="keyword",
        )
        .groupBy("keyword", "page_id", "n_pages")
        .agg(
            F.expr("count(target) AS n_targets"),
            F.expr("count(target) - count(n_articles) AS n_dangling"),
            F.expr("coalesce(sum(n_articles), 0) AS n_candidates"),
        )
    )
    request_counts = requests.groupBy("keyword").agg(F.expr("count(*) AS n_requests"))
    return coverage.join(request_counts, "keyword", "left").fillna({"n_requests": 0})


def default_senses(outlines: DataFrame) -> DataFrame:
    """Return each keyword's sense that is linked from the most other regular articles."""
    inbound_counts = (
        outlines.where("NOT is_disambiguation")
        .selectExpr("explode(array_distinct(targets)) AS title")
        .groupBy("title")
        .agg(F.expr("count(*) AS n_linking"))
    )
    self_link_expr = (
        "int(NOT is_disambiguation AND array_contains(targets, title)) AS own_link"
    )
    candidates = get_candidate_senses(
        outlines.selectExpr("*", self_link_expr), "own_link"
    )
    return (
        salted_join(
            candidates, inbound_counts, "title", "left", left_id="keyword, doc_id"
        )
        .selectExpr("*", "coalesce(n_linking, 0) - own_link AS support")
        .groupBy("keyword")
        .agg(
            F.expr(
                "min_by(struct(doc_id, title, support), struct(-support, doc_id)) AS best"
            ),
            F.expr("count(*) AS n_candidates"),
        )
        .selectExpr("keyword", "best.*", "n_candidates")
    )
