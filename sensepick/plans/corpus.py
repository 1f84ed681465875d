"""Corpus queries: filter, parse, number, export and validate the pages of the dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensepick.functions import urls
from sensepick.jobs import indexing
from sensepick.operators import corpus
from sensepick.plans.inputs import InputTables
from sensepick.sources import text_files
from sensepick.sources.scratch import new_scratch_location
from sensepick.sources.tables import ARTICLE_EDITS, ARTICLES


def drop_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles, excluding redirects and pages without text."""
    return InputTables(spark, data_dir).articles().select("doc_id", "text")


def disambiguation_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disambiguation pages, which list the senses of a keyword."""
    parsed_df = corpus.with_outline(InputTables(spark, data_dir).articles())
    return parsed_df.where("is_disambiguation").select("doc_id", "title", "text")


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's title from its first bold span."""
    return corpus.with_outline(InputTables(spark, data_dir).articles()).select(
        "doc_id", "title"
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's title and link targets."""
    return corpus.with_outline(InputTables(spark, data_dir).articles()).select(
        "doc_id", "title", "targets"
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into lowercase tokens, removing tags and stop words."""
    return InputTables(spark, data_dir).tokenized().select("doc_id", "tokens")


def article_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL of each article that has a title."""
    titles_df = extract_titles(spark, data_dir).where("title IS NOT NULL")
    return titles_df.withColumn("url", urls.article_url(F.col("title")))


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article a row index in the term matrix, in dump order."""
    return corpus.number_articles(InputTables(spark, data_dir).read(ARTICLES))


def sample_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles in the dump's first 600 pages as a development sample."""
    return corpus.head_sample(InputTables(spark, data_dir).read(ARTICLES))


def write_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the articles as text, one per line, and read the lines back."""
    location = new_scratch_location(spark, "corpus")
    text_files.write_lines(InputTables(spark, data_dir).articles(), location)
    return text_files.read_lines(spark, location)


def validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid pages in each dump file and report why the others were rejected."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_location(spark, "validation")
    return indexing.validate_corpus(
        spark, inputs.location(ARTICLES), output_path, inputs.tokenizer
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple articles."""
    return corpus.find_title_collisions(InputTables(spark, data_dir).articles())


def merge_article_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits into the stored corpus in daily batches and return the result."""
    inputs = InputTables(spark, data_dir)
    dump_path = inputs.location(ARTICLES)
    edits_path = inputs.location(ARTICLE_EDITS)
    return indexing.merge_article_edits(
        spark, dump_path, edits_path, new_scratch_location(spark, "pages")
    )
