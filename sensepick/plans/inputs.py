"""Access to the input tables and the derived datasets shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensepick.functions.tokens import EnglishTokenizer
from sensepick.operators import corpus
from sensepick.operators.index import Index
from sensepick.operators.partitioning import repartition_small_scan
from sensepick.sources import tables
from sensepick.sources.index_store import IndexStore
from sensepick.sources.scratch import materialize, new_scratch_location


class InputTables:
    """Reader for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def location(self, table: tables.TableSpec) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def read(self, table: tables.TableSpec) -> DataFrame:
        return table.read(self.spark, self.location(table))

    @cached_property
    def tokenizer(self) -> EnglishTokenizer:
        return EnglishTokenizer(
            tables.read_stop_words(self.spark, self.location(tables.STOP_WORDS))
        )

    def articles(self) -> DataFrame:
        """Read the dump, excluding redirects and pages without text."""
        return corpus.drop_redirects(self.read(tables.ARTICLES))

    def tokenized(self) -> DataFrame:
        """Return the articles with a `tokens` column."""
        articles_df = corpus.drop_redirects(
            repartition_small_scan(self.read(tables.ARTICLES), "doc_id")
        )
        return corpus.with_tokens(articles_df, self.tokenizer)

    def outlines(self) -> DataFrame:
        """Return article titles and links, materialized so the text is scanned only once."""
        parsed_df = corpus.with_outline(self.articles())
        return materialize(
            parsed_df.selectExpr("doc_id", "title", "is_disambiguation", "targets"),
            "outlines",
        )

    def index(self, keep_tokens: bool = False) -> Index:
        return Index.build(
            self.read(tables.ARTICLES), self.tokenizer, keep_tokens=keep_tokens
        )

    def trained_index(self, keep_tokens: bool = False) -> Index:
        """Build the index and train its classifier on the editor-assigned labels."""
        return self.index(keep_tokens).trained_on(self.read(tables.TOPIC_LABELS))

    def store_trained_index(self) -> str:
        """Save `trained_index` to a scratch location and return its path."""
        location = new_scratch_location(self.spark, "index")
        IndexStore(self.spark, location).save(self.trained_index())
        return location
