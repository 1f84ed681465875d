"""Search quality evaluation and ranking model training based on raters' relevance votes."""

import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.operators.index import Index
from sensepick.operators.search import Search
from sensepick.sources.scratch import materialize


def aggregate_majority_votes(votes: DataFrame) -> DataFrame:
    """Return the majority label `is_relevant` per `query_id` and `doc_id`, excluding ties."""
    return (
        votes.groupBy("query_id", "doc_id")
        .agg(F.expr("count_if(relevant) - count_if(NOT relevant) AS margin"))
        .where("margin != 0")
        .selectExpr("query_id", "doc_id", "margin > 0 AS is_relevant")
    )


def evaluate_search_quality(
    index: Index, requests: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return one row per ranking method with how often its top result is labelled relevant."""
    relevant = materialize(
        aggregate_majority_votes(votes).where("is_relevant"), "relevant"
    )
    judged = requests.join(relevant.select("query_id").distinct(), "query_id", "semi")
    search = Search(index, judged)
    results_by_method = {
        "cosine": search.winners("cosine"),
        "squared_norm": search.winners("squared_norm"),
        "within_topic": search.winners_within_topic(),
    }
    tagged = (
        df.withColumn("method", F.lit(method))
        for method, df in results_by_method.items()
    )
    predictions = functools.reduce(DataFrame.union, tagged)
    # Unlike groupBy, a global aggregate yields a row even for a method with no predictions.
    count_structs = ", ".join(
        f"struct('{method}' AS method, count_if(method = '{method}') AS n_answered,"
        f" count_if(method = '{method}' AND is_relevant) AS n_correct)"
        for method in results_by_method
    )
    return (
        predictions.join(relevant, ["query_id", "doc_id"], "left")
        .selectExpr(f"array({count_structs}) AS tallies")
        .select(
            F.inline("tallies"),
            judged.selectExpr("count(*)").scalar().alias("n_judged"),
        )
        .selectExpr(
            "method",
            "n_judged",
            "n_answered",
            "n_correct",
            "try_divide(n_correct, n_judged) AS hit_rate",
            "try_divide(n_correct, n_answered) AS answered_hit_rate",
        )
    )


def with_relevance_probability(
    pairs: DataFrame, votes: DataFrame, reg_param: float = 0.001
) -> DataFrame:
    """Add each pair's relevance `probability`, predicted from its `score` and `topic_match`.

    Fits a logistic regression on the labelled pairs, with L2 regularization `reg_param` on the two
    coefficients. The probability is null unless both classes are present.
    """
    pairs = materialize(pairs, "pairs")
    training_data = materialize(
        pairs.join(aggregate_majority_votes(votes), ["query_id", "doc_id"])
        .groupBy("score", "topic_match", F.expr("double(is_relevant) AS label"))
        .count(),
        "examples",
    )
    if training_data.select("label").distinct().count() < 2:
        return pairs.selectExpr("*", "double(NULL) AS probability")
    assembler = VectorAssembler(
        inputCols=["score", "topic_match"], outputCol="features"
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        tol=1e-14,
        maxIter=200,
    ).fit(assembler.transform(training_data))
    score_coef, match_coef = map(float, model.coefficients)
    log_odds = (
        model.intercept
        + score_coef * F.col("score")
        + match_coef * F.col("topic_match")
    )
    return pairs.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
