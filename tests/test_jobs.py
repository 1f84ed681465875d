"""Test batch job outputs and behaviour on interruption or rerun."""

import pyarrow as pa
import pytest
from pytest import approx

from sensepick import cli
from sensepick.settings import Settings
from sensepick.sources.commits import CommitFolder
from sensepick.sources.index_store import IndexStore
from sensepick.sources.tables import ARTICLES, SEARCH_REQUESTS
from tests.support import collect_sorted_rows
from tests.test_worked_example import PAGES

FAST_SETTINGS = Settings(rank=5, iterations=2)


def write_input(df, path) -> str:
    df.write.parquet(str(path))
    return str(path)


def summarize_title_vectors(index):
    n_features_expr = "bigint(size(vector.features)) AS n_features"
    return index.articles.selectExpr("doc_id", "title", n_features_expr, "vector.norm2")


def test_cli_import_train_and_answer_end_to_end(spark, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "pages.txt").write_text("\n".join(PAGES))
    request_df = spark.sql(
        "SELECT 1L AS query_id, 'recall' AS keyword, 'math' AS category"
    )
    write_input(request_df, tmp_path / "requests")
    for command in (
        "import-text --text-folder {0}/text --dump {0}/dump",
        "train --dump {0}/dump --output {0}/index --rank 1 --iterations 1"
        " --host https://example.org",
        "answer --index {0}/index --requests {0}/requests --output {0}/answers",
    ):
        cli.main(command.format(tmp_path).split())
    answer = CommitFolder(spark, tmp_path / "answers").read_table("answers").first()
    assert (answer.doc_id, answer.url) == (
        1,
        "https://example.org/wiki/Precision_and_recall",
    )


def test_cli_search_text_runs_directly_on_text_files(spark, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "B.txt").write_text(
        "#REDIRECT [[recall]]\n\nfirst by code point\n"
    )
    (tmp_path / "text" / "a.txt").write_text("\n".join(reversed(PAGES)))
    requests = [
        (1, "recall", "math"),
        (2, "General election", None),
        (3, "unknown", "math"),
    ]
    write_input(
        spark.createDataFrame(requests, SEARCH_REQUESTS.schema), tmp_path / "requests"
    )
    command = (
        "search-text --text-folder {0}/text --requests {0}/requests --output {0}/out"
    )
    cli.main(
        f"{command} --rank 1 --iterations 1 --min-parts 9".format(tmp_path).split()
    )
    answers_df = CommitFolder(spark, tmp_path / "out" / "answers").read_table("answers")
    assert collect_sorted_rows(
        answers_df.select("query_id", "route", "doc_id", "source_file", "line_no")
    ) == [
        (1, "disambiguated", 8, "a.txt", 7),
        (2, "direct", 4, "a.txt", 2),
        (3, "search", None, None, None),
    ]
    assert IndexStore(spark, tmp_path / "out" / "index").corpus_lines().count() == 10
