"""Plain text formats: dumps with one page per line, and article, vector and score exports.

All writers fail if the output location already exists.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensepick.settings import HASH_WIDTH
from sensepick.sources.files import Folder
from sensepick.sources.scratch import materialize

VECTORS_SCHEMA = "doc_id bigint, width int, features array<int>, weights array<double>"
SCORES_SCHEMA = "query_id bigint, doc_id bigint, title string, score double"

# Covers about 250 TB of input. Above this, lines and split offsets use a shuffle join.
MAX_BROADCAST_SPLITS = 2_000_000

# Files that Spark decompresses. Their size cannot be used to detect a stripped byte order mark
# (BOM), so it is not restored.
_COMPRESSED_SUFFIX_PATTERN = "[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_dump(
    spark: SparkSession,
    location: str,
    min_parts: int | None = None,
    numbered: Column | None = None,
) -> DataFrame:
    """Read all files under a folder into rows of `source_file`, 0-based `line_no` and `text`.

    `source_file` is relative to the folder. LF is the only line delimiter, and no other characters
    are stripped. Raises `ValueError` if the folder contains data that Spark would skip as hidden.

    Large files are read in parallel splits. Lines are numbered within each split and then offset
    by the line counts of the preceding splits, which avoids sorting or shuffling the text.

    Args:
        min_parts: Minimum number of input splits.
        numbered: A predicate on `text`. Matching lines get consecutive `doc_id` values starting
            at 0, ordered by file and line. Other lines get null.
    """
    folder = Folder(spark, location)
    if hidden_paths := folder.hidden_data():
        raise ValueError(
            f"Spark cannot read these by their names; rename them: {hidden_paths[:10]}"
        )
    lines = spark.read.text(
        str(location), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "value AS text",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "_metadata.file_size",
        "monotonically_increasing_id() AS place",
    )
    # The ID counter only increments when evaluated, so non-matching rows leave no gaps.
    is_numbered = F.lit(False) if numbered is None else numbered
    lines = lines.withColumn(
        "number", F.when(is_numbered, F.monotonically_increasing_id())
    )
    # Materialize, because a rescan could produce different splits if the executor count changes.
    with _min_scan_partitions(spark, min_parts):
        lines = materialize(lines, "lines")
    offsets = materialize(
        _compute_split_offsets(lines, folder.absolute_path.rstrip("/") + "/"), "splits"
    )
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    indexed_lines = lines.join(offsets, ["uri", "split"]).selectExpr(
        "source_file",
        "place + shift AS line_no",
        "if(has_mark AND place + shift = 0, concat('\ufeff', text), text) AS text",
        "number + id_shift AS doc_id",
    )
    return indexed_lines.drop("doc_id") if numbered is None else indexed_lines


def _compute_split_offsets(lines: DataFrame, root: str) -> DataFrame:
    """Compute each split's line number and ID offsets, and whether its file has a BOM (`has_mark`).

    Spark strips a leading byte order mark. A file with a BOM is three bytes larger than the total
    size of its lines, or two bytes larger if it has no trailing newline.
    """
    path = F.expr(
        r"url_decode(replace(regexp_replace(uri, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    )
    split_stats = lines.groupBy("uri", "split", "file_size").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("max(place) + 1 AS end_place"),
        F.expr("count(number) AS n_numbered"),
        F.expr("max(number) + 1 AS end_number"),
        F.expr("sum(octet_length(text) + 1L) AS n_bytes"),
    )
    # The unpartitioned window is no larger than the split list Spark builds to plan the scan.
    return split_stats.withColumn(
        "source_file", F.substr(path, F.lit(len(root) + 1))
    ).selectExpr(
        "uri",
        "split",
        "source_file",
        "sum(n_lines) OVER (PARTITION BY uri ORDER BY split) - end_place AS shift",
        "sum(n_numbered) OVER (ORDER BY source_file, split) - end_number AS id_shift",
        f"""file_size - sum(n_bytes) OVER (PARTITION BY uri) IN (2, 3)
            AND uri NOT RLIKE '{_COMPRESSED_SUFFIX_PATTERN}' AS has_mark""",
    )


@contextmanager
def _min_scan_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily set the minimum number of partitions for file scans that run in the block."""
    overrides = {
        "spark.sql.files.minPartitionNum": count,
        "spark.sql.files.openCostInBytes": 1,
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides if count}
    try:
        for key in original_conf:
            spark.conf.set(key, overrides[key])
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_lines(articles: DataFrame, location: str) -> None:
    """Write each `text` as one line, with every CR and LF in it replaced by a space."""
    articles.selectExpr(r"replace(replace(text, '\r', ' '), '\n', ' ')").write.text(
        location
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    return read_dump(spark, location).selectExpr("text AS line")


def write_vectors(articles: DataFrame, location: str) -> None:
    """Write each article's `vector` as a line of JSON, without loss of precision."""
    columns = "doc_id", f"{HASH_WIDTH} AS width", "vector.features", "vector.weights"
    articles.selectExpr(*columns).write.json(location)


def read_vectors(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.json(location, schema=VECTORS_SCHEMA, mode="FAILFAST")


def write_scores(scores: DataFrame, location: str) -> None:
    """Write candidate scores as CSV files with a header."""
    scores.selectExpr("query_id", "doc_id", "title", "score").write.options(
        **_CSV_OPTIONS
    ).csv(location)


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    # Candidate titles are never null, so an empty field represents an empty string.
    return reader.csv(location, schema=SCORES_SCHEMA).fillna({"title": ""})
