"""Index persistence, so downstream jobs do not need to refit the index or read the corpus."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from sensepick.functions.tokens import EnglishTokenizer, Tokenizer
from sensepick.operators.classifier import Topic, TopicClassifier
from sensepick.operators.factorization import FeatureFactors
from sensepick.operators.features import Idf
from sensepick.operators.index import Index
from sensepick.settings import Settings
from sensepick.sources import text_files
from sensepick.sources.commits import CommitFolder


class IndexStore:
    """Versioned storage for an index. Readers see the latest committed version.

    Each version contains the `articles` table (titles, links, counts and vectors, partitioned by
    `is_disambiguation`), `idf`, and optionally `likelihoods`, `topics`, `edits`, `origins` and
    `feature_factors`. Settings, stop words and classifier priors are stored in the commit metadata.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.folder = CommitFolder(spark, location)

    def exists(self) -> bool:
        return bool(self.folder.state)

    def save(
        self,
        index: Index,
        corpus: DataFrame | None = None,
        origins: DataFrame | None = None,
    ) -> None:
        """Commit the index as a new version.

        If provided, the `text` column of `corpus` is written with one article per line, and
        `origins` (the source location of each article) is written as a table.
        """
        tokenizer = index.tokenizer
        corpus_part = None
        if corpus is not None:
            corpus_part = self.folder.new_part("corpus")
            text_files.write_lines(corpus, self.folder.path(corpus_part))
        self.folder.commit(
            settings=asdict(index.settings),
            stop_words=(
                tokenizer.stop_words if type(tokenizer) is EnglishTokenizer else None
            ),
            corpus=corpus_part,
            articles=self.folder.write_table(
                index.articles, "articles", "is_disambiguation"
            ),
            idf=self.folder.write_table(index.idf.table(with_corpus_size=True), "idf"),
            edits=self._write_optional(index.edits, "edits"),
            origins=self._write_optional(origins, "origins"),
            **self._write_model(index),
        )

    def save_model(self, index: Index) -> None:
        """Commit a new version that updates only the topics and classifier."""
        self.folder.require_finished()
        self.folder.commit(**self._write_model(index))

    def save_feature_factors(self, model: FeatureFactors) -> None:
        """Commit a new version that includes the feature factors of a matrix factorization."""
        self.folder.require_finished()
        self.folder.publish("feature_factors", model.table)

    def load(self, tokenizer: Tokenizer | None = None) -> Index:
        """Load the latest committed version.

        Custom tokenizers are not persisted and must be passed in again.
        """
        self.folder.require_finished()
        state = self.folder.state
        read = self.folder.read_table
        if state["stop_words"] is not None:
            tokenizer = EnglishTokenizer(state["stop_words"])
        elif tokenizer is None:
            raise ValueError(
                "this index was built with a custom tokenizer; pass it to load()"
            )
        settings = Settings(**state["settings"])
        classifier = None
        if state["classes"] is not None:
            topics = tuple(Topic(**entry) for entry in state["classes"])
            classifier = TopicClassifier(topics, read("likelihoods"))
        idf = Idf(read("idf").selectExpr("feature", "df"), settings.min_doc_freq)
        return Index(
            read("articles"),
            idf,
            tokenizer,
            settings,
            classifier,
            read("topics"),
            read("edits"),
        )

    def load_feature_factors(self) -> FeatureFactors:
        factors_df = self.folder.read_table("feature_factors")
        if factors_df is None:
            raise FileNotFoundError(f"{self.folder.location} holds no feature factors")
        return FeatureFactors(factors_df, Settings(**self.folder.state["settings"]))

    def corpus_lines(self) -> DataFrame:
        """Read the corpus text, one `line` per article. Raises if this version has no corpus."""
        corpus_part = self.folder.state.get("corpus")
        if corpus_part is None:
            raise FileNotFoundError(f"{self.folder.location} holds no corpus text")
        return text_files.read_lines(self.folder.spark, self.folder.path(corpus_part))

    def origins(self) -> DataFrame | None:
        """Return `source_file` and `line_no` per `doc_id`, or None if this version lacks them."""
        return self.folder.read_table("origins")

    def _write_model(self, index: Index) -> dict:
        classes = likelihoods = None
        if index.classifier is not None:
            classes = [topic._asdict() for topic in index.classifier.topics]
            likelihoods = self.folder.write_table(
                index.classifier.likelihoods, "likelihoods"
            )
        topics = self._write_optional(index.topics, "topics")
        return {"classes": classes, "likelihoods": likelihoods, "topics": topics}

    def _write_optional(self, df: DataFrame | None, table_name: str) -> dict | None:
        return None if df is None else self.folder.write_table(df, table_name)
