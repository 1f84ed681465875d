"""An append-only table for unbounded streams whose per-batch cost does not grow with its size."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensepick.sources.batch_table import BatchPosition
from sensepick.sources.commits import CommitFolder

# Number of parts at one level that are compacted into a single part at the next level.
MERGED_PARTS = 16
# Parts at this level (4,096 batches each) are not compacted again, bounding write amplification.
MAX_COMPACTION_LEVEL = 3


class TablePart(NamedTuple):
    """A data directory with its compaction level and `received_at` range in microseconds."""

    name: str
    level: int
    earliest: int
    latest: int


class ArrivalTable:
    """A Parquet table with a `received_at` column and exactly-once batch appends."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self._folder = CommitFolder(spark, location)
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._read(self._parts)

    def has(self, batch: BatchPosition) -> bool:
        return batch.is_within(self._positions)

    def add(self, batch: BatchPosition, df: DataFrame) -> None:
        """Append a batch unless it has already been committed."""
        if self.has(batch):
            return
        parts = self._parts + self._write(df, 0)
        for level in range(MAX_COMPACTION_LEVEL):
            level_parts = [part for part in parts if part.level == level]
            if len(level_parts) >= MERGED_PARTS:
                # Sort by time so lookups can use Parquet statistics to skip most of a large part.
                partitioned_df = self._read(level_parts).repartitionByRange(
                    "received_at"
                )
                compacted = self._write(
                    partitioned_df.sortWithinPartitions("received_at"), level + 1
                )
                parts = [part for part in parts if part.level != level] + compacted
        self._folder.commit(spans=parts, positions=self._positions | dict([batch]))

    def first_arrivals(self, df: DataFrame, key: str) -> DataFrame:
        """Return the deduplicated rows whose `key` is not already in the table.

        Duplicates share the same `received_at`, so only parts that overlap the input's time range
        are scanned. This keeps deduplication exact for arbitrarily late duplicates without holding
        every key ever seen in a state store.
        """
        min_ts, max_ts = _get_received_at_range(df)
        if min_ts is None:
            return df
        overlapping = [
            part
            for part in self._parts
            if part.earliest <= max_ts and part.latest >= min_ts
        ]
        range_sql = f"timestamp_micros({min_ts}L) AND timestamp_micros({max_ts}L)"
        existing_df = self._read(overlapping).where(f"received_at BETWEEN {range_sql}")
        # Join first so distinct() can reuse the join's shuffle, which co-locates duplicates.
        return df.join(existing_df.select(key), key, "anti").distinct()

    @property
    def _parts(self) -> list[TablePart]:
        state = self._folder.state
        if "spans" in state:
            return [TablePart(*entry) for entry in state["spans"]]
        # Legacy tables have no recorded time ranges, so treat each part's range as unbounded.
        return [
            TablePart(name, 0, -(1 << 63), 1 << 63)
            for name in state.get("parts", {}).values()
        ]

    @property
    def _positions(self) -> dict[str, int]:
        return self._folder.state.get("positions", {})

    def _read(self, parts: list[TablePart]) -> DataFrame:
        return self._folder.read_parts([part.name for part in parts], self._schema)

    def _write(self, df: DataFrame, level: int) -> list[TablePart]:
        """Write `df` as one part and return it in a list, which is empty if `df` has no rows."""
        name = self._folder.write_table(df.selectExpr(*self._schema.names), "batch")[
            "part"
        ]
        min_ts, max_ts = _get_received_at_range(
            self._folder.read_parts([name], self._schema)
        )
        return [] if min_ts is None else [TablePart(name, level, min_ts, max_ts)]


def _get_received_at_range(df: DataFrame) -> tuple[int | None, int | None]:
    return df.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
