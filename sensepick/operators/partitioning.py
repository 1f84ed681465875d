"""Load balancing utilities: salted joins for skewed keys and repartitioning for small inputs."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensepick.sources.scratch import materialize

# Shards are hash-partitioned, so several small shards per task balance better than a large one.
SHARDS_PER_TASK = 8
# Minimum number of rows per shard when splitting a key.
MIN_SHARD_ROWS = 10_000
# A hot key with more rows than this on both sides makes the join output far exceed its input.
MAX_FAN_OUT = 50
# Inputs below this size do not justify an extra counting pass.
SMALL_INPUT_BYTES = 8 << 20
# Inputs below this size are best processed by a single task.
TINY_INPUT_BYTES = 256 << 10
# A materialized table of distinct keys up to this size has at most a few million rows.
MAX_BROADCAST_BYTES = 8 << 20
# Typical maximum size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 << 20


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the DataFrame's sources, in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def choose_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count, reduced if needed to avoid tiny partitions."""
    return min(
        _get_configured_partitions(df), get_input_bytes(df) // TINY_INPUT_BYTES + 1
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few row groups across all cores before expensive per-row work.

    Large inputs already have enough row groups, and tiny inputs do not justify a shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(scan)
    if not TINY_INPUT_BYTES < input_bytes < cores * ROW_GROUP_BYTES:
        return scan
    if input_bytes > SMALL_INPUT_BYTES:
        n_nonempty_partitions = scan.select(F.spark_partition_id()).distinct().count()
        if 2 * n_nonempty_partitions > cores:
            return scan
    return scan.repartition(cores, key)


class HotKey(NamedTuple):
    """A skewed join key, with its row and shard counts on each side of the join."""

    hash: int
    n_left: int
    n_right: int
    left_shards: int
    right_shards: int


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return the SQL expression that computes `HotKey.hash`."""
    return f"xxhash64({', '.join(keys)})"


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> list[HotKey]:
    """Count rows per key on one or both sides of a join and return the hot keys.

    A key is hot if its workload exceeds two shards, so the number of hot keys is less than half
    the shard count. When both sides are given, the workload includes the key's output rows, so
    much smaller inputs can contain a hot key.
    """
    size = (
        get_input_bytes(left)
        if right is None
        else 8 * (get_input_bytes(left) + get_input_bytes(right))
    )
    if size < SMALL_INPUT_BYTES:
        return []
    key_hashes = left.selectExpr(f"{key_hash_sql(keys)} AS key", "true AS is_left")
    if right is not None:
        key_hashes = key_hashes.union(right.selectExpr(key_hash_sql(keys), "false"))
    observation = Observation()
    n_shards = SHARDS_PER_TASK * _get_configured_partitions(left)
    top_keys = (
        key_hashes.groupBy("key")
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
        .selectExpr("*", "double(n_left) * n_right + n_left + n_right AS work")
        .observe(observation, F.expr("sum(work) AS work"))
        .orderBy(F.desc("work"))
        .take(n_shards // 2)
    )
    if not top_keys:
        return []
    work_per_shard = max(MIN_SHARD_ROWS, observation.get["work"] / n_shards)
    hot_keys = []
    for key_hash, n_left, n_right, work in top_keys:
        shards = work / work_per_shard
        if shards > 2:
            # Shards with equal row counts on both sides minimize replication.
            left_shards = max(
                1, min(shards, math.sqrt(shards * n_left / max(n_right, 1)))
            )
            hot_keys.append(
                HotKey(
                    key_hash,
                    n_left,
                    n_right,
                    math.ceil(left_shards),
                    math.ceil(shards / left_shards),
                )
            )
    return hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_id: str,
    right_id: str | None = None,
    hot: Sequence[HotKey] | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys so that no task receives all rows of one.

    The result is the same as a regular join. Hot keys are detected with `find_hot_keys` unless
    `hot` is given. Their rows are sharded by a hash of the `left_id` expression, and only the
    matching rows of the other side are replicated to each shard. An inner join with `right_id`
    counts and salts both sides. A counted side is evaluated twice, so it should be cheap to
    compute or materialized.

    Adaptive query execution also splits skewed joins, but not when a side ends in an aggregate or
    when the input is small and only the output is large. Both cases are common here.
    """
    if how not in ("inner", "left", "semi", "anti") or (right_id and how != "inner"):
        raise ValueError(f"cannot salt a {how} join this way")
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = find_hot_keys(keys, left, right if right_id else None)
    if not hot:
        return left.join(right, keys, how)

    def shard_count_sql(field: str) -> str:
        map_entries = ", ".join(f"{key.hash}L, {getattr(key, field)}" for key in hot)
        # Map lookups are linear scans, so check set membership first to skip them for other keys.
        is_hot = f"{key_hash_sql(keys)} IN ({', '.join(f'{key.hash}L' for key in hot)})"
        return f"if({is_hot}, map({map_entries})[{key_hash_sql(keys)}], 1)"

    salt_cols = ["_left_salt"]
    left, right = _add_salt(
        left, right, "_left_salt", shard_count_sql("left_shards"), left_id
    )
    if right_id:
        salt_cols.append("_right_salt")
        right, left = _add_salt(
            right, left, "_right_salt", shard_count_sql("right_shards"), right_id
        )
    if any(min(key.n_left, key.n_right) > MAX_FAN_OUT for key in hot):
        # Spark sizes tasks by their input, so it would otherwise coalesce the shards or broadcast.
        n_partitions = _get_configured_partitions(left)
        left, right = (
            side.repartition(n_partitions, *keys, *salt_cols) for side in (left, right)
        )
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
) -> DataFrame:
    """Join to a narrow, materialized lookup table, avoiding a shuffle if the table is small.

    The table is broadcast if its files fit within `MAX_BROADCAST_BYTES`. Larger tables use
    `salted_join`, which distributes the rows of a hot key by the `row_id` expression.
    """
    if get_input_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(
            F.broadcast(lookup), on if isinstance(on, str) else list(on), how
        )
    return salted_join(df, lookup, on, how, left_id=row_id)


def prepare_for_lookup(aggregated: DataFrame, label: str) -> DataFrame:
    """Prepare an aggregate of materialized tables for `lookup_join`.

    The aggregate is no larger than its sources, so it is materialized only when they are too large
    to guarantee that it can be broadcast.
    """
    return (
        aggregated
        if get_input_bytes(aggregated) <= MAX_BROADCAST_BYTES
        else materialize(aggregated, label)
    )


def _get_configured_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(
    sharded: DataFrame, replicated: DataFrame, salt_col: str, shards: str, row_id: str
) -> tuple[DataFrame, DataFrame]:
    return (
        sharded.selectExpr(
            "*", f"int(pmod(xxhash64({row_id}), {shards})) AS {salt_col}"
        ),
        replicated.selectExpr("*", f"explode(sequence(0, {shards} - 1)) AS {salt_col}"),
    )
