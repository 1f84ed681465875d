"""Test helpers for comparing results and injecting job failures."""

import contextlib
import io
import itertools
import math
import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic import dataframe as classic

from sensepick.operators.features import to_triples
from sensepick.plans import sql
from sensepick.sources.commits import CommitFolder


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_reference_query(
    data_dir: str | Path, name: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run the named SQL query in DuckDB against `data_dir`, with optional table overrides."""
    with connect_duckdb(data_dir) as connection:
        for table_name, table in table_overrides.items():
            connection.execute(f"DROP VIEW IF EXISTS {table_name}")
            connection.register(table_name, table)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write, checkpoint and `toArrow` call in the block."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    with mock.patch.multiple(
        classic.DataFrame,
        write=property(with_plan_capture(classic.DataFrame.write.fget)),
        checkpoint=with_plan_capture(classic.DataFrame.checkpoint),
        toArrow=with_plan_capture(classic.DataFrame.toArrow),
    ):
        yield plans


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the shuffle data files on disk for a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    names = (
        name
        for local_dir in local_dirs
        for _, _, files in os.walk(local_dir)
        for name in files
    )
    return {
        name for name in names if name.startswith("shuffle_") and name.endswith(".data")
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes for a local session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def to_dense_matrix(articles_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted doc IDs and a dense matrix of non-empty vectors, omitting unused features."""
    triples = to_triples(articles_df).toArrow()
    doc_ids, row_indices = np.unique(triples["doc_id"], return_inverse=True)
    features, col_indices = np.unique(triples["feature"], return_inverse=True)
    matrix = np.zeros((len(doc_ids), len(features)))
    matrix[row_indices, col_indices] = triples["weight"]
    return doc_ids, matrix


@contextlib.contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Inject a failure just before commit `number` (1-based) and assert that the block raises."""
    original_commit = CommitFolder.commit
    call_counter = itertools.count(1)

    def failing_commit(folder: CommitFolder, **changes: object) -> None:
        if next(call_counter) == number:
            raise RuntimeError("stopped by the test")
        original_commit(folder, **changes)

    with mock.patch.object(CommitFolder, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted so that floating-point noise cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(value is None, _exact_sort_key(value)) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use `rel_tol=1e-9`."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert _is_close(got, want), f"{got} != {want}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _exact_sort_key(value: object) -> object:
    return 0 if value is None or isinstance(value, (float, list)) else value


def _is_close(got: object, want: object) -> bool:
    if got == want:
        return True
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    if isinstance(got, (list, tuple)) and isinstance(want, (list, tuple)):
        return len(got) == len(want) and all(map(_is_close, got, want))
    return False
