"""Row numbering, ranking and top-N selection without sending a large table or group to one task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize

# Scores are compared at this precision so that summation order cannot affect a ranking.
SCORE_DECIMALS = 9
# Maximum group size to rank with a window function, which sorts each group in a single task.
MAX_WINDOW_ROWS = 1_000_000
# Number of low bits that monotonically_increasing_id uses for a row's position in its partition.
_POSITION_BITS = 33


def descending_sort_keys(
    value: str, tie_breaker: str, decimals: int = SCORE_DECIMALS
) -> list[Column]:
    """Return ascending sort keys for the highest rounded value first, then lowest tie-breaker."""
    # Spark's `round` goes through BigDecimal, which would dominate the cost of a sort.
    return [F.expr(f"-rint({value} * 1e{decimals})"), F.expr(tie_breaker)]


def score_sort_keys(tie_breaker: str = "doc_id") -> list[Column]:
    return descending_sort_keys("score", tie_breaker)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return each group's first row in ascending order, pre-aggregating before the shuffle."""
    payload = F.expr(
        f"struct({', '.join(name for name in df.columns if name not in group_cols)})"
    )
    first_rows = df.groupBy(*group_cols).agg(
        F.min_by(payload, F.struct(*order)).alias("first")
    )
    return first_rows.selectExpr(*group_cols, "first.*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return each group's top rows with a `rank`. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(f"rank <= {limit}")


def rank_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], max_group_size: int
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, given an upper bound on group size."""
    if max_group_size <= MAX_WINDOW_ROWS:
        window = Window.partitionBy(group_col).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(window))
    numbered = number_rows(df, [F.col(group_col), *order], "_number")
    group_offsets = numbered.groupBy(group_col).agg(F.expr("min(_number) AS _start"))
    joined = salted_join(numbered, group_offsets, group_col, left_id="_number")
    return joined.selectExpr(*df.columns, "int(_number - _start + 1) AS rank")


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a column of consecutive 0-based row numbers. `order` must not have ties.

    Rows are range-partitioned and numbered within each partition. The result is materialized so
    that a retry cannot move a row, then each partition is offset by the number of rows before it.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "ranges"
    )
    partition_id_expr = f"int(shiftright(_place, {_POSITION_BITS}))"
    partition_sizes = dict(
        indexed_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(ordered_sizes, initial=0)
    )
    position_expr = f"_place & {(1 << _POSITION_BITS) - 1}"
    row_number = F.expr(f"array({offsets})[{partition_id_expr}] + ({position_expr})")
    return indexed_df.withColumn(name, row_number).drop("_place")
