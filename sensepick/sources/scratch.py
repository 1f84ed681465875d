"""Intermediate results, written to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from sensepick.session import ensure_checkpoint_dir
from sensepick.sources.files import Folder

_MLLIB_VECTOR_SQL_TYPE = VectorUDT.sqlType().simpleString()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, valid until its scope or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    with Folder(spark, _get_application_folder(spark)).temporary("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so multiple steps can reuse the result.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics. Structs with MLlib's vector schema are read back as MLlib
    vectors.
    """
    return _write_and_reload(rows, new_scratch_location(rows.sparkSession, label))


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete its scratch tables and shuffle files."""
    location = new_scratch_location(spark, label)
    with scratch_scope(spark), transient_shuffles(spark):
        return _write_and_reload(build_fn(), location)


def iterate_materialized(
    initial_df: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    n_iterations: int,
    label: str,
) -> DataFrame:
    """Apply `step_fn` to a DataFrame `n_iterations` times and return the materialized result.

    Each intermediate table is deleted once the next is written, which limits disk usage to two
    tables plus the shuffle files of one iteration.
    """
    spark, df = initial_df.sparkSession, initial_df
    scratch = Folder(spark, _get_application_folder(spark))
    with transient_shuffles(spark), ExitStack() as previous_stack:
        for _ in range(n_iterations):
            with ExitStack() as current_stack:
                folder = current_stack.enter_context(scratch.temporary("step"))
                materialized_df = _write_and_reload(df, f"{folder}/{label}")
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            df = step_fn(materialized_df)
        return materialize(df, label)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise, shuffle files are only removed on garbage collection and accumulate in loops.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Intended for loop state with few columns."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a loop's input for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def populate_cache(rows: DataFrame) -> None:
    """Eagerly compute a `cached` DataFrame and delete its upstream shuffle files.

    These files are as large as the data itself, and `transient_shuffles` does not clean up
    shuffles upstream of a cache. Spark regenerates them if a partition is lost.
    """
    with transient_shuffles(rows.sparkSession):
        rows.count()
    relation = (
        rows.select("*")._jdf.queryExecution().withCachedData().collectLeaves().head()
    )
    relation.cacheBuilder().cachedColumnBuffers().cleanShuffleDependencies(True)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = ensure_checkpoint_dir(spark)
    key = spark.sparkContext.applicationId, checkpoint_dir
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, checkpoint_dir).create_until_exit(
            "sensepick"
        )
    return _application_folders[key]


def _write_and_reload(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    schema = StructType([_restore_vector_type(field) for field in rows.schema])
    return rows.sparkSession.read.schema(schema).parquet(location)


def _restore_vector_type(field: StructField) -> StructField:
    is_vector = field.dataType.simpleString() == _MLLIB_VECTOR_SQL_TYPE
    return StructField(field.name, VectorUDT() if is_vector else field.dataType)
