"""A table with atomic, exactly-once batch upserts."""

import itertools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensepick.functions import times
from sensepick.sources.commits import CommitFolder

# A table is compacted when it has more parts than this.
MAX_PARTS = 32


class BatchPosition(NamedTuple):
    """A batch's offset in its source. A batch at or before the committed offset is a replay."""

    source: str
    position: int

    def is_within(self, positions: dict[str, int]) -> bool:
        return self.source in positions and self.position <= positions[self.source]


class BatchTable:
    """A merge-on-read Parquet table that stores each upserted batch as a separate part.

    An upsert writes only the new batch, and reads merge the parts. `merge` combines rows that share
    a key into one, and must give the same result regardless of how rows are grouped into parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._folder = CommitFolder(spark, location)
        self._schema = StructType.fromDDL(schema)
        self._merge = merge

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        df = self._folder.read_parts(self._parts.values(), self._schema)
        return self._merge(df) if len(self._parts) > 1 else df

    def add(self, batch: BatchPosition, df: DataFrame) -> None:
        """Upsert a batch unless it has already been committed."""
        positions = self._folder.state.get("positions", {})
        if not batch.is_within(positions):
            self._commit(
                self._write(self._merge(df)), positions=positions | dict([batch])
            )

    def add_daily(
        self,
        feed_df: DataFrame,
        row_id: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Incrementally upsert a feed, in one batch per UTC date of its `received_at` column.

        A row is new until its `row_id` is committed with a batch, so rows may arrive out of order
        and the feed may retain or drop ingested rows. Rows sharing an ID must be exact duplicates.
        Days whose ID checksum is unchanged since the last run are skipped.

        `transform` receives the new rows with that date in a `day` column. It must return the
        table's columns plus `day`, with at most one row per key and day. All pending days are
        transformed and written in a single pass, then committed individually.
        """
        dated_df = feed_df.withColumn(
            "day", times.utc_date(F.col("received_at")).cast("string")
        )
        checksum_expr = F.sum(F.xxhash64(row_id).cast("decimal(28, 0)")).cast("string")
        pending_days = {
            day: checksum
            for day, checksum in sorted(
                dated_df.groupBy("day").agg(checksum_expr).collect()
            )
            if self._days.get(day, {}).get("checksum") != checksum
        }
        if not pending_days:
            return
        id_parts = {day: self._days.get(day, {}).get("ids", []) for day in pending_days}
        ingested_ids_df = self._folder.read_parts(
            itertools.chain(*id_parts.values()), feed_df.select(row_id).schema
        )
        new_df = dated_df.where(F.col("day").isin(*pending_days)).join(
            ingested_ids_df, row_id, "anti"
        )
        updates_df = transform(new_df).selectExpr(*self._schema.names, "day")
        parts = self._folder.write_partitions(updates_df, "day")
        for day, part in self._folder.write_partitions(
            new_df.select(row_id, "day"), "day"
        ).items():
            id_parts[day] = [*id_parts[day], part]
        for day, checksum in pending_days.items():
            entry = {"checksum": checksum, "ids": id_parts[day]}
            self._commit(parts.get(day), days=self._days | {day: entry})

    def compact(self) -> None:
        """Rewrite the table as a single part so that reads can skip the merge."""
        if len(self._parts) > 1:
            self._folder.commit(parts={"compacted": self._write(self.read())})

    @property
    def _parts(self) -> dict[str, str]:
        return self._folder.state.get("parts", {})

    @property
    def _days(self) -> dict[str, dict]:
        if "positions" in self._folder.state:
            raise ValueError(
                f"{self._folder.location} does not record which ids it has taken"
            )
        return self._folder.state.get("days", {})

    def _write(self, df: DataFrame) -> str:
        return self._folder.write_table(df.selectExpr(*self._schema.names), "batch")[
            "part"
        ]

    def _commit(self, part: str | None, **progress: dict) -> None:
        new_parts = {f"batch-{len(self._parts)}": part} if part else {}
        self._folder.commit(parts=self._parts | new_parts, **progress)
        if len(self._parts) > MAX_PARTS:
            self.compact()
