"""The search index: parsed and weighted articles, with the models fitted on them."""

import functools
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from sensepick.functions.tokens import Tokenizer
from sensepick.operators import corpus, features
from sensepick.operators.classifier import TopicClassifier
from sensepick.operators.features import Idf
from sensepick.operators.partitioning import repartition_small_scan
from sensepick.settings import DEFAULT_SETTINGS, Settings
from sensepick.sources.scratch import materialize

PARSED_COLUMNS = ("doc_id", "title", "is_disambiguation", "targets", "counts")


@dataclass(frozen=True)
class Index:
    """The data and models needed for search, excluding the raw article text.

    Attributes:
        articles: One row per article, with `PARSED_COLUMNS` and its TF-IDF `vector`.
        idf: The IDF model fitted on the articles, also applied to new text.
        tokenizer: The tokenizer for both articles and queries.
        classifier: The topic classifier, if trained.
        topics: The classifier's (`doc_id`, `topic`) training labels, if the topics were learned.
        edits: The edit in effect for each page changed since the dump, if any.
    """

    articles: DataFrame
    idf: Idf
    tokenizer: Tokenizer
    settings: Settings = DEFAULT_SETTINGS
    classifier: TopicClassifier | None = None
    topics: DataFrame | None = None
    edits: DataFrame | None = None

    @classmethod
    def build(
        cls,
        pages: DataFrame,
        tokenizer: Tokenizer,
        settings: Settings = DEFAULT_SETTINGS,
        keep_tokens: bool = False,
    ) -> "Index":
        """Build an index from (`doc_id`, `text`) rows in one pass over the text.

        Redirects are skipped. Set `keep_tokens` to retain the `tokens` column for jobs that must
        distinguish words that hash to the same feature.
        """
        articles = corpus.drop_redirects(
            repartition_small_scan(pages.select("doc_id", "text"), "doc_id")
        )
        columns = [*PARSED_COLUMNS, "tokens"] if keep_tokens else PARSED_COLUMNS
        parsed = materialize(
            parse_articles(articles, tokenizer).selectExpr(*columns), "articles"
        )
        frequencies = materialize(features.document_frequencies(parsed), "frequencies")
        idf = Idf(frequencies, settings.min_doc_freq)
        return cls(idf.weigh(parsed), idf, tokenizer, settings)

    def trained_on(self, labels: DataFrame) -> "Index":
        """Return a copy of this index with a classifier trained on (`doc_id`, `topic`) rows."""
        # Apply IDF after the join, since counts shuffle about half as many bytes as weights.
        valid_labels = labels.where("topic IS NOT NULL").select("doc_id", "topic")
        train_df = self.idf.weigh(
            valid_labels.join(self.articles.select("doc_id", "counts"), "doc_id")
        )
        return replace(
            self, classifier=TopicClassifier.fit(train_df, self.settings.smoothing)
        )

    def vectorize(
        self, df: DataFrame, text_col: str, output_col: str = "vector"
    ) -> DataFrame:
        """Add the TF-IDF vector of `text_col`. The input is evaluated once and materialized."""
        counts_df = features.with_counts(
            corpus.with_tokens(df, self.tokenizer, text_col)
        )
        return self.idf.weigh(counts_df.drop("tokens"), output_col).drop("counts")

    def with_topic(
        self, df: DataFrame, output_col: str = "topic", vector_col: str = "vector"
    ) -> DataFrame:
        """Add the topic that the classifier predicts for each row's vector."""
        if self.classifier is None:
            raise ValueError("this index has no topic classifier; train one first")
        predictions = self.classifier.with_prediction(df, vector_col)
        return predictions.selectExpr(
            "* EXCEPT (prediction)", f"prediction.topic AS {output_col}"
        )

    def describe(self) -> DataFrame:
        """Return the entry count (`n_entries`) and checksum (`total`) of each `component`."""
        disambig_pages = self.articles.where("is_disambiguation")
        components = {
            "idf": self.idf.table().select("idf"),
            "vectors": self.articles.selectExpr("explode(vector.weights)"),
            "titles": self.articles.select("vector.norm2"),
            "links": disambig_pages.selectExpr("posexplode(targets)").select("pos"),
        }
        if self.classifier is not None:
            model = self.classifier.table()
            components["topics"] = (
                model.select("topic", "log_prior").distinct().select("log_prior")
            )
            components["topic_features"] = model.select("log_likelihood")
        summaries = (
            df.toDF("value").selectExpr(
                f"'{name}' AS component",
                "count(*) AS n_entries",
                "coalesce(sum(value), 0D) AS total",
            )
            for name, df in components.items()
        )
        return functools.reduce(DataFrame.union, summaries)


def parse_articles(articles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the outline columns, tokens and term counts parsed from each article's text."""
    return features.with_counts(
        corpus.with_tokens(corpus.with_outline(articles), tokenizer)
    )
