"""Streaming jobs that process page edits and dump files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensepick.functions import markup, vectors
from sensepick.functions.tokens import Tokenizer
from sensepick.operators import corpus, edits, features
from sensepick.operators.partitioning import salted_join
from sensepick.settings import DEFAULT_SETTINGS
from sensepick.sources.arrival_table import ArrivalTable
from sensepick.sources.batch_table import BatchPosition
from sensepick.sources.commits import CommitFolder
from sensepick.sources.index_store import IndexStore
from sensepick.sources.page_table import PageTable
from sensepick.sources.scratch import materialize
from sensepick.sources.tables import ARTICLE_EDITS, ARTICLES
from sensepick.streaming import micro_batches
from sensepick.streaming.micro_batches import AVAILABLE_NOW, TriggerConfig

OUTLINE_COLUMNS = {
    "title": "string",
    "is_disambiguation": "boolean",
    "targets": "array<string>",
}
EDIT_TOPICS_SCHEMA = """
    edit_id bigint, doc_id bigint, n_features bigint, topic int, dump_topic int,
    received_at timestamp"""


def start_title_index(
    spark: SparkSession,
    dump: str,
    edit_feed: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update article titles and links from the edit feed. See `read_title_index`."""
    table = PageTable(spark, output, OUTLINE_COLUMNS)
    table.start_from(
        corpus.with_outline(corpus.drop_redirects(ARTICLES.read_checked(spark, dump)))
    )

    def apply_edits(batch_df: DataFrame, position: BatchPosition) -> None:
        # Treat a page as deleted if it becomes a redirect or no longer has text.
        is_deleted = F.col("is_deleted") | ~markup.is_article(F.col("text"))
        changes = edits.as_changes(batch_df).withColumn("is_deleted", is_deleted)
        table.changes.add(position, corpus.with_outline(changes).drop("text"))

    stream = ARTICLE_EDITS.read_stream(spark, edit_feed, pace.files_per_batch)
    return micro_batches.start(stream, output, apply_edits, pace)


def read_title_index(spark: SparkSession, output: str) -> DataFrame:
    """Return the outline of each current article with its latest `edit_id` (null if unedited)."""
    return PageTable(spark, output, OUTLINE_COLUMNS).read()


def start_classifying_edits(
    spark: SparkSession,
    index: str,
    edit_feed: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    tokenizer: Tokenizer | None = None,
) -> StreamingQuery:
    """Predict the topic of each article revision using a saved index. See `read_edit_topics`."""
    loaded_index = IndexStore(spark, index).load(tokenizer)
    dump_topics = loaded_index.with_topic(
        loaded_index.articles, "dump_topic"
    ).selectExpr("doc_id", "dump_topic")
    dump_topics = materialize(dump_topics, "dump-topics")
    table = ArrivalTable(spark, output, EDIT_TOPICS_SCHEMA)

    def classify_edits(batch_df: DataFrame, position: BatchPosition) -> None:
        if table.has(position):
            return
        upserts = corpus.drop_redirects(batch_df.where("edit_kind != 'delete'"))
        new_edits = table.first_arrivals(upserts, "edit_id")
        classified = loaded_index.with_topic(loaded_index.vectorize(new_edits, "text"))
        classified = classified.select("*", vectors.n_features())
        table.add(
            position,
            salted_join(classified, dump_topics, "doc_id", "left", left_id="edit_id"),
        )

    stream = ARTICLE_EDITS.read_stream(spark, edit_feed, pace.files_per_batch)
    return micro_batches.start(stream, output, classify_edits, pace)


def read_edit_topics(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per classified edit, with its `topic` and the page's original `dump_topic`."""
    return ArrivalTable(spark, output, EDIT_TOPICS_SCHEMA).read().drop("received_at")


def start_fitting_idf(
    spark: SparkSession,
    dump: str,
    output: str,
    tokenizer: Tokenizer,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update document frequencies as dump files arrive. See `read_idf`.

    The counts are held in streaming aggregation state, whose size is bounded by the hash width.
    Each micro-batch publishes the complete result, so replays are idempotent.
    """
    folder = CommitFolder(spark, output)
    articles = corpus.drop_redirects(
        ARTICLES.read_stream(spark, dump, pace.files_per_batch)
    )
    doc_frequencies = features.document_frequencies(
        features.with_counts(corpus.with_tokens(articles, tokenizer))
    )

    def publish_frequencies(frequencies: DataFrame, _: BatchPosition) -> None:
        folder.publish("frequencies", frequencies)

    return micro_batches.start(
        doc_frequencies, output, publish_frequencies, pace, mode="complete"
    )


def read_idf(
    spark: SparkSession, output: str, min_doc_freq: int = DEFAULT_SETTINGS.min_doc_freq
) -> DataFrame:
    """Return `feature`, `df`, `n_articles` and `idf` for the articles processed so far."""
    folder = CommitFolder(spark, output)
    folder.require_finished()
    return features.Idf(folder.read_table("frequencies"), min_doc_freq).table()
