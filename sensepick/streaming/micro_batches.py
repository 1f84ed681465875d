"""Run streams as numbered micro-batches for exactly-once writes to a sink table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensepick.sources.batch_table import BatchPosition
from sensepick.sources.scratch import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch. If None, all available files are read.
        interval: Trigger interval, such as "30 seconds". If None, the query processes all
            available files and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def start(
    stream: DataFrame,
    output: str,
    handle: Callable[[DataFrame, BatchPosition], None],
    pace: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle` per micro-batch. A restart may replay the last batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts but changes if the checkpoint is lost, so batch
        # IDs that restart from 0 are not mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            handle(batch_df, BatchPosition(f"stream-{query_id}", batch_id))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
