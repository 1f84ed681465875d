"""Tests for readers, text formats and the commit protocol."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sensepick.session import ensure_checkpoint_dir
from sensepick.sources import arrival_table, batch_table, scratch, text_files
from sensepick.sources.arrival_table import ArrivalTable
from sensepick.sources.batch_table import BatchPosition, BatchTable
from sensepick.sources.commits import CommitFolder
from sensepick.sources.tables import SEARCH_REQUESTS, SchemaError
from tests.support import get_physical_plan, collect_sorted_rows


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    files = {
        "a b+c%.txt": ["", " padded ", "same", "same", "one\u2028line", "x" * 5000, ""],
        "marked.txt": [
            "\ufefffirst",
            "lone\rreturn",
            "ends in one\r",
            "\ufeff" + "y" * 2000,
        ],
        "part/é.txt": [f"line {number}" for number in range(700)],
    }
    (tmp_path / "part").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        split_rows = collect_sorted_rows(text_files.read_dump(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines)
    ]
    assert split_rows == expected
    assert collect_sorted_rows(text_files.read_dump(spark, str(tmp_path))) == expected


def test_filtered_lines_get_sequential_ids_across_files_and_splits(
    spark, tmp_path, monkeypatch
):
    lines = [f"{'keep' if number % 3 else 'skip'} {number}" for number in range(300)]
    for start in (200, 0, 100):
        (tmp_path / f"{start:03}.txt").write_text("\n".join(lines[start : start + 100]))

    def read_numbered_lines():
        dump_df = text_files.read_dump(
            spark, tmp_path, 12, F.col("text").startswith("keep")
        )
        return dump_df.where("doc_id IS NOT NULL").select("doc_id", "text")

    expected = list(enumerate(line for line in lines if line.startswith("keep")))
    numbered_df = read_numbered_lines()
    assert collect_sorted_rows(numbered_df) == expected
    assert "hashpartitioning" not in get_physical_plan(numbered_df)
    assert sum("/lines-" in name for name in numbered_df.inputFiles()) >= 12
    monkeypatch.setattr(text_files, "MAX_BROADCAST_SPLITS", 0)
    assert collect_sorted_rows(read_numbered_lines()) == expected


def test_text_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    location = str(tmp_path / "lines")
    text_files.write_lines(spark.sql("SELECT '\ufeffmarked' AS text"), location)
    assert collect_sorted_rows(text_files.read_lines(spark, location)) == [
        ("\ufeffmarked",)
    ]


@pytest.mark.parametrize("name", ["_b.txt", ".b.txt", "part/_b.txt", "_part/b.txt"])
def test_read_dump_rejects_files_spark_would_skip(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    for path in (tmp_path / "a.txt", tmp_path / name):
        path.write_text("a page\n")
    with pytest.raises(ValueError, match="rename"):
        text_files.read_dump(spark, tmp_path)


def test_arrival_deduplication_scans_only_overlapping_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrival_table, "MERGED_PARTS", 3)

    def open_table() -> ArrivalTable:
        return ArrivalTable(spark, tmp_path, "id bigint, received_at timestamp")

    def make_batch(start: int, end: int):
        return spark.range(start, end, 1, 1).selectExpr(
            "id", "timestamp_seconds(id) received_at"
        )

    for batch_id in (*range(13), 4):
        open_table().add(
            BatchPosition("feed", batch_id),
            make_batch(10 * batch_id, 10 * batch_id + 10),
        )
    assert collect_sorted_rows(open_table().read().select("id")) == [
        (row_id,) for row_id in range(130)
    ]
    assert len(open_table().read().inputFiles()) == 3
    new_df = open_table().first_arrivals(make_batch(128, 132), "id")
    assert len(new_df.inputFiles()) == 1 and collect_sorted_rows(
        new_df.select("id")
    ) == [(130,), (131,)]
    assert collect_sorted_rows(
        open_table().first_arrivals(make_batch(-1, 5), "id").select("id")
    ) == [(-1,)]


def test_scores_csv_round_trip_is_lossless(spark, tmp_path):
    titles = [
        "",
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "cr\rlf\nboth\r\n",
        '""',
        "#x",
        "null",
        "\0",
    ]
    rows = [(i, -(2**62), title, 0.1 / 3**i) for i, title in enumerate(titles)]
    location = str(tmp_path / "scores")
    text_files.write_scores(
        spark.createDataFrame(rows, text_files.SCORES_SCHEMA), location
    )
    assert collect_sorted_rows(text_files.read_scores(spark, location)) == rows


def test_vectors_round_trip_losslessly_and_are_not_overwritten(
    spark, medium_index, tmp_path
):
    location = str(tmp_path / "vectors")
    text_files.write_vectors(medium_index.articles, location)
    expected_df = medium_index.articles.select(
        "doc_id", "vector.features", "vector.weights"
    )
    assert collect_sorted_rows(
        text_files.read_vectors(spark, location).drop("width")
    ) == collect_sorted_rows(expected_df)
    with pytest.raises(Exception, match="already exists"):
        text_files.write_lines(spark.sql("SELECT 'x' AS text"), location)


@pytest.mark.parametrize(
    "columns, problem",
    [
        ("1L AS query_id, 'k' AS keyword", "category should be string but is missing"),
        (
            "1 AS query_id, 'k' AS keyword, 'c' AS category",
            "query_id should be bigint but is int",
        ),
        (
            "bigint(NULL) AS query_id, 'k' AS keyword, 'c' AS category",
            "null in one of query_id",
        ),
    ],
)
def test_schema_validation_rejects_invalid_input(spark, columns, problem):
    with pytest.raises(SchemaError, match=problem):
        SEARCH_REQUESTS.check(spark.sql(f"SELECT {columns}"))


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = CommitFolder(spark, tmp_path)
    second_writer = CommitFolder(spark, tmp_path)
    first_writer.commit(owner="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(owner="second")
    assert CommitFolder(spark, tmp_path).state == {"owner": "first"}


def test_batch_merges_are_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MAX_PARTS", 2)

    def open_table() -> BatchTable:
        def sum_by_id(df):
            return df.groupBy("id").agg(F.sum("n").alias("n"))

        return BatchTable(spark, tmp_path, "id bigint, n bigint", sum_by_id)

    assert open_table().read().collect() == []
    for batch_id in (0, 1, 1, 2, 0, 3):
        open_table().add(
            BatchPosition("feed", batch_id),
            spark.range(batch_id + 1).selectExpr("id", "1L AS n"),
        )
    assert collect_sorted_rows(open_table().read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_and_get_path(df) -> Path:
        return Path(
            scratch.materialize(df, "numbers").inputFiles()[0].removeprefix("file:")
        )

    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    unscoped_file = materialize_and_get_path(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = materialize_and_get_path(spark.range(3))
        assert scoped_file.exists() and scoped_file.is_relative_to(checkpoint_dir)
    assert (
        unscoped_file.exists()
        and unscoped_file.is_relative_to(checkpoint_dir)
        and not scoped_file.exists()
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_spark)
