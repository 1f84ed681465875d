"""From the pages of a dump to articles: filtering, parsing, numbering and validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.functions import markup
from sensepick.functions.tokens import Tokenizer
from sensepick.operators.ordering import number_rows

DUMP_ORDER = ("source_file", "file_pos")

# Classes of pages, in the order in which they are tested, and those that search cannot use.
PAGE_CLASSES = (
    "null",
    "redirect",
    "no_tokens",
    "untitled",
    "disambiguation",
    "ordinary",
)
UNUSABLE_CLASSES = ("null", "no_tokens", "untitled")


def drop_redirects(pages: DataFrame) -> DataFrame:
    """The articles: pages whose `text` is neither null nor a redirect."""
    return pages.where(markup.is_article(F.col("text")))


def with_outline(articles: DataFrame) -> DataFrame:
    """Add `title`, `is_disambiguation` and link `targets`. Unused ones are never computed."""
    text = F.col("text")
    return articles.withColumns(
        {
            "title": markup.title(text),
            "is_disambiguation": markup.is_disambiguation(text),
            "targets": markup.link_targets(text),
        }
    )


def with_tokens(rows: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add the `tokens` of each text, in order and with repeats. Null text counts as empty."""
    tokens = tokenizer(F.expr(f"coalesce({text}, '')"))
    return rows.withColumn("tokens", F.coalesce(tokens, F.array()))


def number_articles(pages: DataFrame) -> DataFrame:
    """Give each article its `row_index`: its dense 0-based position in dump order."""
    places = drop_redirects(pages).select("doc_id", *DUMP_ORDER)
    return number_rows(places, DUMP_ORDER, "row_index").select("doc_id", "row_index")


def head_sample(pages: DataFrame, size: int = 600) -> DataFrame:
    """The articles among the first `size` pages of a dump, as a corpus to develop on.

    The cut is found from the two order columns alone. It then reaches the scan as a filter, so
    the text of the rest of the dump is not read.
    """
    # Every task hands `size` rows to the final merge, so there is one task per core.
    cores = pages.sparkSession.sparkContext.defaultParallelism
    head = pages.select(*DUMP_ORDER).coalesce(cores).orderBy(*DUMP_ORDER).take(size)
    if not head:
        return pages.limit(0)
    last_file, last_pos = head[-1]
    file, pos = map(F.col, DUMP_ORDER)
    return drop_redirects(
        pages.where((file < last_file) | ((file == last_file) & (pos <= last_pos)))
    )


def classify_pages(pages: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `page_class`: the first of `PAGE_CLASSES` that fits the page."""
    text = F.col("text")
    page_class = (
        F.when(text.isNull(), "null")
        .when(markup.is_redirect(text), "redirect")
        .when(F.size(tokenizer(text)) == 0, "no_tokens")
        .when(markup.title(text).isNull(), "untitled")
        .when(markup.is_disambiguation(text), "disambiguation")
        .otherwise("ordinary")
    )
    return pages.withColumn("page_class", page_class)


def count_page_classes(classified: DataFrame) -> DataFrame:
    """Per `source_file`, the number of pages in all and in each class."""
    counts = [
        F.expr(f"count_if(page_class = '{name}') AS n_{name}") for name in PAGE_CLASSES
    ]
    return classified.groupBy("source_file").agg(F.expr("count(*) AS n_rows"), *counts)


def find_title_collisions(articles: DataFrame) -> DataFrame:
    """Titles that several articles share, where a lookup by title may fetch the wrong page.

    Texts are told apart by their SHA-256 digests, so the texts themselves are not shuffled.
    """
    return (
        with_outline(articles)
        .groupBy("title")
        .agg(
            F.expr("count(title) AS n_articles"),
            F.expr("count(DISTINCT sha2(text, 256)) AS n_texts"),
            F.expr("count_if(is_disambiguation) AS n_disambiguation"),
            F.expr("min(doc_id) AS first_doc_id"),
        )
        .where("n_articles > 1")
    )
