"""Top-k candidate pruning that avoids scoring every candidate.

A keyword can have very many questions and a large part of the corpus as candidates. This module
implements the threshold algorithm of Fagin, Lotem and Naor (2001) with joins. Pruning is lossless.

A score is the sum, over the category's features, of the category's weight times the article's
normalized weight (`share`). With `peak` as each feature's maximum share, the sum of weight times
peak is an upper bound on every score. The articles with the highest shares of any single feature
give a lower bound on the top scores. Let `ratio` be the lower bound divided by the upper bound. An
article whose shares are all below `ratio` times their peaks cannot reach the lower bound, so it can
be pruned.

A long text, such as a linking article, has many common features that contribute little. These are
skipped as long as their combined contribution stays below the lower bound, and the remaining
features must make up the difference.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.functions import vectors
from sensepick.operators.ordering import top_per_group
from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize

# Twice the tolerance within which scores are considered tied.
_SCORE_TOLERANCE = 2e-9


def shortlist_senses(
    questions: DataFrame, senses: DataFrame, limit: int, metric: str
) -> DataFrame:
    """Return `question_id`, `keyword`, `doc_id` rows covering each question's top `limit` senses."""
    postings = materialize(
        _normalize_entries(senses, "doc_id", "vector", metric), "shares"
    )
    term_keys = ["keyword", "feature"]
    term_stats = (
        top_per_group(postings, term_keys, [F.desc("share")], limit)
        .groupBy(*term_keys)
        .agg(
            F.expr("max(share) AS peak"),
            F.expr(f"max(if(rank = {limit}, share, 0D)) AS assured"),
        )
    )
    term_stats = term_stats.join(
        postings.groupBy(*term_keys).agg(F.expr("count(*) AS n_senses")), term_keys
    )
    question_terms = _normalize_entries(
        questions, "question_id", "category_vector", metric
    )
    question_window = "OVER (PARTITION BY question_id)"
    lower_bound = f"max(share * assured) {question_window}"
    threshold = (
        f"({lower_bound} - {_SCORE_TOLERANCE})"
        if metric == "cosine"
        else f"{lower_bound} * (1 - {_SCORE_TOLERANCE})"
    )
    cumulative_window = (
        "OVER (PARTITION BY question_id ORDER BY share * share / n_senses, feature)"
    )
    upper_bound = f"sum(share * peak) {cumulative_window}"
    if metric == "cosine":
        # Sense vectors have unit length, so a subset of features contributes at most its L2 norm.
        upper_bound = (
            f"least({upper_bound}, sqrt(sum(share * share) {cumulative_window}))"
        )
    skipped_bound = f"max(if(at_most < goal, at_most, 0D)) {question_window}"
    ratio = f"(goal - {skipped_bound}) / sum(if(at_most < goal, 0D, share * peak)) {question_window}"
    # Include the weight bucket (`level`) in the join key to skip low-weight postings.
    probes = (
        salted_join(question_terms, term_stats, term_keys, left_id="question_id")
        .selectExpr("*", f"{threshold} AS goal", f"{upper_bound} AS at_most")
        .selectExpr("*", f"peak * {ratio} AS needed")
        .where("at_most >= goal")
        .select("question_id", *term_keys, "peak", "needed")
        .selectExpr(
            "*",
            f"explode(sequence({_log2_bucket('needed')}, {_log2_bucket('peak')})) AS level",
        )
    )
    bucketed_postings = postings.selectExpr("*", f"{_log2_bucket('share')} AS level")
    candidates = salted_join(
        materialize(probes, "probes"),
        bucketed_postings,
        [*term_keys, "level"],
        left_id="question_id",
        right_id="doc_id",
    ).where("share >= needed")

    # Senses that share no feature with the category all score 0, and ties go to the lowest ids.
    lowest_ids = top_per_group(
        senses.select("keyword", "doc_id"), ["keyword"], [F.col("doc_id")], limit
    )
    fallbacks = salted_join(questions, lowest_ids, "keyword", left_id="question_id")
    columns = "question_id", "keyword", "doc_id"
    return candidates.select(*columns).union(fallbacks.select(*columns)).distinct()


def _normalize_entries(
    df: DataFrame, id_col: str, vector_col: str, metric: str
) -> DataFrame:
    """Explode vectors into entries, normalized so that a dot product of shares equals the score."""
    scale = f"sqrt({vector_col}.norm2)" if metric == "cosine" else f"{vector_col}.norm2"
    entries = df.select(
        id_col, "keyword", F.expr(f"{scale} AS scale"), vectors.entries(vector_col)
    )
    return entries.selectExpr(id_col, "keyword", "feature", "weight / scale AS share")


def _log2_bucket(weight_col: str) -> str:
    """Return SQL for a weight's log2 bucket, clamping very small weights into a single bucket."""
    return f"floor(log2(greatest({weight_col}, 1e-6)))"
