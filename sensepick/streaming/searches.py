"""Streaming jobs that process the search log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensepick.functions import times
from sensepick.functions.tokens import Tokenizer
from sensepick.operators import traffic
from sensepick.operators.routing import Router
from sensepick.sources.arrival_table import ArrivalTable
from sensepick.sources.batch_table import BatchPosition, BatchTable
from sensepick.sources.index_store import IndexStore
from sensepick.sources.scratch import materialize, transient_shuffles
from sensepick.sources.tables import SEARCH_LOG
from sensepick.streaming import micro_batches
from sensepick.streaming.micro_batches import AVAILABLE_NOW, TriggerConfig

ANSWERS_SCHEMA = """
    log_id bigint, submitted_at timestamp, keyword string, category string,
    route string, doc_id bigint, score double, url string, received_at timestamp"""
SEEN_IDS_SCHEMA = "log_id bigint, received_at timestamp"
HOURLY_COUNTS_SCHEMA = "hour_start timestamp, route string, n_searches bigint, n_late bigint, score_sum double"


def start_answering(
    spark: SparkSession,
    index: str,
    log: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    tokenizer: Tokenizer | None = None,
) -> StreamingQuery:
    """Resolve each incoming search exactly once using a saved index. See `read_answers`."""
    router = Router(IndexStore(spark, index).load(tokenizer))
    answers = ArrivalTable(spark, output, ANSWERS_SCHEMA)

    def resolve_searches(batch_df: DataFrame, position: BatchPosition) -> None:
        if not answers.has(position):
            answers.add(
                position,
                router.resolve(_deduplicate_searches(batch_df, answers), "log_id"),
            )

    stream = SEARCH_LOG.read_stream(spark, log, pace.files_per_batch)
    return micro_batches.start(stream, output, resolve_searches, pace)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per search answered so far."""
    return ArrivalTable(spark, output, ANSWERS_SCHEMA).read().drop("received_at")


def start_counting_routes(
    spark: SparkSession,
    index: str,
    log: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    tokenizer: Tokenizer | None = None,
) -> StreamingQuery:
    """Count incoming searches by UTC hour and route. See `read_route_counts`."""
    router = Router(IndexStore(spark, index).load(tokenizer))
    hourly_counts = _get_hourly_counts_table(spark, output)
    seen_ids = ArrivalTable(spark, f"{output}/seen", SEEN_IDS_SCHEMA)

    def process_batch(batch_df: DataFrame, position: BatchPosition) -> None:
        if not seen_ids.has(position):
            with transient_shuffles(spark), transient_shuffles(batch_df.sparkSession):
                count_new_searches(batch_df, position)

    def count_new_searches(batch_df: DataFrame, position: BatchPosition) -> None:
        searches = _deduplicate_searches(batch_df, seen_ids)
        delay_expr = "unix_micros(received_at) - unix_micros(submitted_at)"
        increments = router.resolve(searches, "log_id").select(
            times.utc_hour(F.col("submitted_at")).alias("hour_start"),
            "route",
            F.expr("1L AS n_searches"),
            F.expr(f"bigint({delay_expr} > {times.MICROS_PER_HOUR}) AS n_late"),
            F.expr("score AS score_sum"),
        )
        # Commit the counts before the seen IDs, so a batch replayed after a failure between the
        # two commits deduplicates to the same searches.
        hourly_counts.add(position, increments)
        seen_ids.add(position, searches)

    stream = SEARCH_LOG.read_stream(spark, log, pace.files_per_batch)
    return micro_batches.start(stream, output, process_batch, pace)


def read_route_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the search count, late search count and mean score per hour and route.

    A search is late if it was received more than an hour after it was submitted.
    """
    hourly_counts = _get_hourly_counts_table(spark, output).read()
    return hourly_counts.selectExpr(
        "* EXCEPT (score_sum)", "score_sum / n_searches AS mean_score"
    )


def _deduplicate_searches(batch_df: DataFrame, table: ArrivalTable) -> DataFrame:
    new_searches = table.first_arrivals(batch_df.drop("visitor_id"), "log_id")
    return materialize(traffic.split_submissions(new_searches), "searches")


def _get_hourly_counts_table(spark: SparkSession, output: str) -> BatchTable:
    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        sums = [
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_searches", "n_late", "score_sum")
        ]
        return partial_counts.groupBy("hour_start", "route").agg(*sums)

    return BatchTable(
        spark, f"{output}/hours", HOURLY_COUNTS_SCHEMA, merge=merge_counts
    )
