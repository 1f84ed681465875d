"""Scoring and ranking of a keyword's senses against a category.

A *request* is a `query_id`, `keyword`, `category` row. Popular requests repeat, so results are
computed once per *question*, a distinct keyword and category pair, and then joined back to the
requests.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.functions import vectors
from sensepick.operators import links, partitioning
from sensepick.operators.index import Index
from sensepick.operators.ordering import (
    score_sort_keys,
    first_per_group,
    rank_per_group,
    top_per_group,
)
from sensepick.operators.partitioning import (
    HotKey,
    find_hot_keys,
    key_hash_sql,
    salted_join,
)
from sensepick.operators.shortlist import shortlist_senses
from sensepick.sources.scratch import materialize

SIMILARITIES = {
    "cosine": vectors.cosine,
    "squared_norm": vectors.squared_norm_similarity,
}

# Squared-norm scores have no fixed scale, so the tie tolerance is relative to the best score.
RELATIVE_TIE_TOLERANCE = 1e-9
# Shortlisting pays off when a keyword's question, sense and pair counts exceed these thresholds.
LARGE_KEYWORD_MIN_ROWS = 200
LARGE_KEYWORD_MIN_PAIRS = 5_000_000


def get_distinct_questions(index: Index, requests: DataFrame) -> DataFrame:
    """Deduplicate requests into `question_id`, `keyword`, `category`, `category_vector` rows."""
    questions = (
        requests.where("keyword IS NOT NULL")
        .selectExpr("keyword", "coalesce(category, '') AS category")
        .distinct()
        .selectExpr("monotonically_increasing_id() AS question_id", "*")
    )
    return index.vectorize(questions, "category", "category_vector")


def join_to_requests(
    answers: DataFrame,
    requests: DataFrame,
    how: str = "inner",
    request_id: str = "query_id",
    answer_id: str | None = None,
) -> DataFrame:
    """Join per-question results back to the requests on keyword and category.

    Pass `answer_id` when a question can have very many rows. It identifies the rows within a
    question so that they can be salted too.
    """
    keyed_requests = requests.selectExpr("*", "coalesce(category, '') AS _category")
    answers = answers.withColumnRenamed("category", "_category")
    keys = ["keyword", "_category"]
    joined = salted_join(
        keyed_requests, answers, keys, how, left_id=request_id, right_id=answer_id
    )
    return joined.drop("_category", "question_id")


def prune_duplicate_senses(
    index: Index, questions: DataFrame | None = None, copies: int = 1
) -> DataFrame:
    """Return up to `copies` senses per keyword and distinct vector, with `title` and `vector`.

    Articles with identical vectors have equal scores and ties go to the lowest id, so dropping
    the rest never changes a keyword's top `copies` results, however many duplicates a page has.
    """
    # Shuffle counts and recompute the vectors afterwards: counts take about half the bytes.
    senses = index.idf.weigh(
        links.get_candidate_senses(index.articles, "counts", asked=questions)
    )
    fingerprinted = senses.withColumn("fingerprint", vectors.fingerprint()).drop(
        "vector"
    )
    pruned = top_per_group(
        fingerprinted, ["keyword", "fingerprint"], [F.col("doc_id")], copies
    )
    return index.idf.weigh(pruned).drop("counts", "fingerprint", "rank")


def score_senses(
    questions: DataFrame,
    senses: DataFrame,
    metric: str = "cosine",
    best: int | None = None,
) -> DataFrame:
    """Join each question to its keyword's senses and `score` them against the category.

    If `best` is set, keywords with very many pairs return only the senses that could rank in a
    question's top `best`.
    """
    hot_keys = find_hot_keys(["keyword"], questions, senses)
    large_keys = [key for key in hot_keys if best and _is_large_keyword(key)]
    is_large = F.expr(key_hash_sql(["keyword"])).isin([key.hash for key in large_keys])
    pairs = salted_join(
        questions.where(~is_large),
        senses.where(~is_large),
        "keyword",
        left_id="question_id",
        right_id="doc_id",
        hot=None if large_keys else hot_keys,
    )
    if large_keys:
        shortlist = shortlist_senses(
            questions.where(is_large), senses.where(is_large), best, metric
        )
        candidates = salted_join(
            materialize(shortlist, "shortlist"),
            senses,
            ["keyword", "doc_id"],
            left_id="question_id",
        )
        pairs = pairs.unionByName(
            salted_join(
                candidates, questions, ["question_id", "keyword"], left_id="doc_id"
            )
        )
    score = SIMILARITIES[metric]("vector", "category_vector")
    return pairs.withColumn("score", score).drop("vector", "category_vector")


def _is_large_keyword(hot_key: HotKey) -> bool:
    n_smaller, n_larger = sorted((hot_key.n_left, hot_key.n_right))
    return (
        n_smaller > LARGE_KEYWORD_MIN_ROWS
        and n_smaller * n_larger > LARGE_KEYWORD_MIN_PAIRS
    )


def select_best_senses(
    questions: DataFrame, senses: DataFrame, metric: str = "cosine"
) -> DataFrame:
    """Return the highest-scoring sense for each question, breaking ties by lowest `doc_id`."""
    scored = score_senses(questions, senses, metric, best=1)
    if metric == "cosine":
        return first_per_group(scored, ["question_id"], score_sort_keys())
    scored = materialize(scored, "scores")
    max_scores = scored.groupBy("question_id").agg(F.expr("max(score) AS highest"))
    tied = salted_join(scored, max_scores, "question_id", left_id="doc_id").where(
        f"highest - score <= {RELATIVE_TIE_TOLERANCE}D * highest"
    )
    return first_per_group(tied.drop("highest"), ["question_id"], [F.col("doc_id")])


class Search:
    """A batch of requests against an index. Methods share the vectorized questions and senses."""

    def __init__(self, index: Index, requests: DataFrame) -> None:
        self.index = index
        self.requests = requests.selectExpr("query_id", "keyword", "category")

    def scores(self, metric: str = "cosine") -> DataFrame:
        """Return `query_id`, `doc_id`, `title` and `score` for every request-candidate pair."""
        scored = score_senses(self._questions, self._senses, metric)
        return self._hand_out_all(scored).selectExpr(
            "query_id", "doc_id", "title", "score"
        )

    def winners(self, metric: str = "cosine") -> DataFrame:
        """Return the top candidate for each request, omitting requests with no candidates."""
        best = select_best_senses(self._questions, self._contenders, metric)
        return join_to_requests(best, self.requests).selectExpr(
            "query_id", "keyword", "doc_id", "title", "score"
        )

    def compare_metrics(self) -> DataFrame:
        """Return the top results by squared norm and by cosine, with a `differs` flag."""
        norm_best = select_best_senses(
            self._questions, self._contenders, "squared_norm"
        )
        cosine_best = select_best_senses(self._questions, self._contenders, "cosine")
        cosine_best = cosine_best.selectExpr("question_id", "doc_id AS cosine_doc_id")
        joined = norm_best.join(cosine_best, "question_id")
        return join_to_requests(joined, self.requests).selectExpr(
            "query_id",
            "doc_id",
            "title",
            "score",
            "cosine_doc_id",
            "doc_id != cosine_doc_id AS differs",
        )

    def topic_scores(self) -> DataFrame:
        """Return scores with `topic_match`: 1 if candidate and category share a topic, else 0."""
        return self._hand_out_all(self._topic_pairs()).selectExpr(
            "query_id",
            "doc_id",
            "score",
            "if(article_topic = category_topic, 1, 0) AS topic_match",
        )

    def rank_within_topic(self) -> DataFrame:
        """Return the candidates in the category's `topic`, each with its similarity `rank`."""
        same_topic = self._topic_pairs().where("article_topic = category_topic")
        ranked = rank_per_group(
            same_topic, "question_id", score_sort_keys(), self._most_senses
        )
        return self._hand_out_all(ranked).selectExpr(
            "query_id", "doc_id", "title", "article_topic AS topic", "score", "rank"
        )

    def winners_within_topic(self) -> DataFrame:
        """Return each request's top `rank_within_topic` candidate without ranking the rest."""
        questions, senses = self._with_topics(self._contenders)
        # Add the topic to the join key so that senses from other topics are never scored.
        topic_key_cols = {
            "asked": F.col("keyword"),
            "keyword": F.expr("category_topic || ' ' || keyword"),
        }
        senses = senses.withColumn("keyword", F.expr("article_topic || ' ' || keyword"))
        best = select_best_senses(questions.withColumns(topic_key_cols), senses)
        best = best.withColumn("keyword", F.col("asked"))
        return join_to_requests(best, self.requests).selectExpr(
            "query_id", "keyword", "doc_id", "title", "score"
        )

    @cached_property
    def _questions(self) -> DataFrame:
        return get_distinct_questions(self.index, self.requests)

    @cached_property
    def _senses(self) -> DataFrame:
        senses = links.get_candidate_senses(
            self.index.articles, "vector", asked=self._questions
        )
        return materialize(senses, "senses")

    @cached_property
    def _contenders(self) -> DataFrame:
        return materialize(
            prune_duplicate_senses(self.index, self._questions), "contenders"
        )

    @cached_property
    def _most_senses(self) -> int:
        return (
            self._senses.groupBy("keyword").count().agg(F.max("count")).first()[0] or 0
        )

    def _with_topics(self, senses: DataFrame) -> tuple[DataFrame, DataFrame]:
        questions = self.index.with_topic(
            self._questions, "category_topic", "category_vector"
        )
        return questions, self.index.with_topic(senses, "article_topic")

    def _topic_pairs(self) -> DataFrame:
        return score_senses(*self._with_topics(self._senses))

    def _hand_out_all(self, pairs: DataFrame) -> DataFrame:
        salt_answers = self._most_senses > partitioning.MIN_SHARD_ROWS
        return join_to_requests(
            pairs, self.requests, answer_id="doc_id" if salt_answers else None
        )


def lookup_vectors(index: Index, titles: DataFrame) -> DataFrame:
    """Return the `doc_id` and `vector` of the first article for each distinct requested `title`."""
    matches = links.build_title_lookup(index.articles, "title").join(
        titles.distinct(), "title", "semi"
    )
    doc_ids = matches.selectExpr("first_doc_id AS doc_id")
    return index.articles.join(doc_ids, "doc_id", "semi").selectExpr(
        "title", "doc_id", "vector"
    )


def disambiguate_links(index: Index) -> DataFrame:
    """Resolve each ambiguous link in a non-disambiguation article to its most similar sense.

    The source article's vector is used as the category vector. A link never resolves to its source.
    """
    senses = materialize(prune_duplicate_senses(index, copies=2), "contenders")
    source_articles = index.articles.where("NOT is_disambiguation")
    outlinks = source_articles.selectExpr(
        "doc_id", "explode(array_distinct(targets)) AS keyword"
    )
    ambiguous = salted_join(
        outlinks, senses.select("keyword"), "keyword", "semi", left_id="doc_id"
    )
    questions = ambiguous.join(source_articles, "doc_id").selectExpr(
        "monotonically_increasing_id() AS question_id",
        "doc_id AS source_id",
        "keyword",
        "vector AS category_vector",
    )
    # The top two are enough, since at most one of them is the source article.
    scored = score_senses(materialize(questions, "links"), senses, best=2)
    candidates = scored.where("doc_id != source_id")
    return first_per_group(candidates, ["question_id"], score_sort_keys()).selectExpr(
        "source_id AS doc_id",
        "keyword AS target",
        "doc_id AS sense_doc_id",
        "title AS sense_title",
        "score",
    )


def diff_answers(old: Index, new: Index, requests: DataFrame) -> DataFrame:
    """Return the requests whose top article differs between two indexes, with the `change_kind`."""

    def get_answers(index: Index, prefix: str) -> DataFrame:
        senses = materialize(prune_duplicate_senses(index), "contenders")
        return select_best_senses(
            get_distinct_questions(index, requests), senses
        ).selectExpr(
            "keyword",
            "category",
            f"doc_id AS {prefix}_doc_id",
            f"score AS {prefix}_score",
        )

    joined = get_answers(old, "old").join(
        get_answers(new, "new"), ["keyword", "category"], "full"
    )
    return join_to_requests(
        joined.where("NOT old_doc_id <=> new_doc_id"), requests
    ).selectExpr(
        "query_id",
        """CASE WHEN old_doc_id IS NULL THEN 'gained'
                WHEN new_doc_id IS NULL THEN 'lost'
                ELSE 'switched' END AS change_kind""",
        "old_doc_id",
        "old_score",
        "new_doc_id",
        "new_score",
    )
