"""Search log parsing and traffic reports.

A *search* is a distinct `log_id`. Log rows with the same `log_id` are exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensepick.functions import times
from sensepick.functions.submissions import keyword_and_category, squeeze_spaces
from sensepick.functions.tokens import ascii_lower
from sensepick.operators import links
from sensepick.operators.ordering import top_per_group
from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)
# Maximum number of daily keyword rows to broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def split_submissions(submissions: DataFrame) -> DataFrame:
    """Replace `user_input` with its parsed, non-null `keyword` and `category`."""
    normalized = submissions.withColumn(
        "user_input", squeeze_spaces(F.col("user_input"))
    )
    return normalized.withColumns(keyword_and_category(F.col("user_input"))).drop(
        "user_input"
    )


def searches(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated searches with `log_id`, the given columns, `keyword` and `category`."""
    return split_submissions(
        log.selectExpr("log_id", *columns, "user_input").distinct()
    )


def find_unresolved_keywords(outlines: DataFrame, log: DataFrame) -> DataFrame:
    """Return keywords routed to fallback search, with traffic and any case-insensitive match."""
    keyword_stats = (
        searches(log, "visitor_id", "submitted_at")
        .groupBy("keyword")
        .agg(
            F.expr("count_if(keyword != '') AS n_searches"),
            F.expr("count(DISTINCT visitor_id) AS n_visitors"),
            F.expr("max(submitted_at) AS last_at"),
        )
        .where("n_searches > 0")
    )
    # At most one case variant of a title equals the keyword, so keeping the first two is enough.
    titles = links.build_title_lookup(outlines, "title").withColumn(
        "folded", ascii_lower(F.col("title"))
    )
    case_variants = (
        top_per_group(titles, ["folded"], [F.col("first_doc_id")], 2)
        .groupBy("folded")
        .agg(F.expr("collect_list(struct(first_doc_id, title)) AS spellings"))
    )
    other_variants = "filter(spellings, spelling -> spelling.title != keyword)"
    return (
        keyword_stats.join(links.get_answerable_keywords(outlines), "keyword", "anti")
        .withColumn("folded", ascii_lower(F.col("keyword")))
        .join(case_variants, "folded", "left")
        .selectExpr(
            "keyword",
            "n_searches",
            "n_visitors",
            "last_at",
            f"array_min({other_variants}).first_doc_id AS case_match_doc_id",
        )
    )


def with_next_search(events: DataFrame) -> DataFrame:
    """Add `next`: the `submitted_at`, `keyword` and `category` of the visitor's next search.

    A shared proxy can account for much of the log, so partitioning by visitor alone would cause
    skew. Searches are first linked within each minute. A second window over only the first and
    last search of each minute then links across minutes.
    """
    order_cols = ("submitted_at", "log_id")
    search = F.expr("struct(submitted_at, keyword, category)")
    minute_window = Window.partitionBy("visitor_id", "minute").orderBy(*order_cols)
    boundary_window = Window.partitionBy("visitor_id", "inner_minute").orderBy(
        *order_cols
    )
    return (
        events.withColumn(
            "minute",
            times.periods_since_epoch(F.col("submitted_at"), times.MICROS_PER_MINUTE),
        )
        .withColumns(
            {
                "next": F.lead(search).over(minute_window),
                "place": F.row_number().over(minute_window),
            }
        )
        .selectExpr("*", "if(place = 1 OR next IS NULL, NULL, minute) AS inner_minute")
        .withColumn("next", F.coalesce("next", F.lead(search).over(boundary_window)))
        .drop("minute", "place", "inner_minute")
    )


def find_query_refinements(log: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Count each keyword's searches without a category and how many of them were refined.

    A search is refined if the visitor's next search, within `within_minutes`, adds a category to
    the same keyword. `top_category` is the most frequently added category.
    """
    events = searches(log.where("visitor_id IS NOT NULL"), "visitor_id", "submitted_at")
    gap_micros = "unix_micros(next.submitted_at) - unix_micros(submitted_at)"
    is_within_limit = f"{gap_micros} <= {within_minutes * times.MICROS_PER_MINUTE}"
    is_refined = f"{is_within_limit} AND next.keyword = keyword AND next.category != ''"
    return (
        with_next_search(events)
        .where("keyword != '' AND category = ''")
        .groupBy("keyword", F.expr(f"if({is_refined}, next.category, NULL) AS added"))
        .agg(F.expr("count(*) AS n"))
        .groupBy("keyword")
        .agg(
            F.expr("sum(n) AS n_bare"),
            F.expr("sum(if(added IS NULL, 0, n)) AS n_refined"),
            F.expr("min_by(added, struct(added IS NULL, -n, added)) AS top_category"),
        )
    )


def find_frequent_keywords(log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return keywords with at least `min_share` of a UTC day's searches, with visitor counts.

    Search counts are exact. Distinct visitors are estimated with a HyperLogLog sketch, for frequent
    keywords only.
    """
    dated = log.withColumn("search_date", times.utc_date(F.col("submitted_at")))
    events = materialize(
        searches(dated, "search_date", "visitor_id").drop("category"), "searches"
    )
    events = events.where("keyword != ''")
    daily_totals = materialize(
        events.groupBy("search_date").agg(F.expr("count(*) AS n_day")), "days"
    )
    counts = events.groupBy("search_date", "keyword").agg(
        F.expr("count(*) AS n_searches")
    )
    # A day has at most 1 / min_share frequent keywords, which bounds the size of both lookups.
    can_broadcast = daily_totals.count() / min_share <= MAX_BROADCAST_ROWS

    def join_lookup(
        df: DataFrame, lookup: DataFrame, keys: list[str], row_id: str
    ) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(lookup), keys)
        return salted_join(df, lookup, keys, left_id=row_id)

    frequent = join_lookup(counts, daily_totals, ["search_date"], "keyword").where(
        f"n_searches >= {min_share}D * n_day"
    )
    return (
        join_lookup(events, frequent, ["search_date", "keyword"], "log_id")
        .groupBy("search_date", "keyword", "n_day", "n_searches")
        .agg(
            F.expr("hll_sketch_estimate(hll_sketch_agg(visitor_id, 14)) AS n_visitors")
        )
    )


def estimate_score_quantiles(
    answers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the answer scores for each `route` that has scores."""
    percentiles_sql = f"array({', '.join(map(str, percentiles))})"
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        answers.where("score IS NOT NULL")
        .groupBy("route")
        .agg(
            F.expr("count(*) AS n_searches"),
            F.percentile_approx("score", quantiles).alias("scores"),
        )
        .selectExpr(
            "route",
            "n_searches",
            f"inline(arrays_zip({percentiles_sql}, scores)) AS (percentile, score)",
        )
        .selectExpr("route", "percentile", "n_searches", "score")
    )
