"""Format conversations for training, linking each tool result to its call.

An assistant turn embeds tool calls in its text:

    <tool_call>{"id": "a", "name": "search", "arguments": {"query": "recall"}}</tool_call>

An argument {"$result": "a"} references the result of call "a". A turn with the role "tool" contains
{"tool_call_id": "a", "content": ...} and may appear anywhere in its conversation.

Calls and results are matched with hash joins on their IDs, so no step has to collect a whole
conversation.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sensepick.llm.json_values import check_schema
from sensepick.llm.text import sanitize_text
from sensepick.llm.tool_messages import parse_turn
from sensepick.operators.ordering import rank_per_group
from sensepick.operators.partitioning import lookup_join
from sensepick.sources.scratch import materialize

_MESSAGE_TYPE = pa.struct(
    {
        "json": pa.string(),
        "digest": pa.binary(),
        "call_ids": pa.list_(pa.string()),
        "uses": pa.list_(pa.string()),
        "answers": pa.string(),
        "problems": pa.list_(pa.string()),
    }
)


def link_tool_calls(
    turns: DataFrame, schemas: Mapping[str, Mapping], max_exchanges: int = 256
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into conversations in canonical JSON.

    Returns conv_id, part, n_messages, n_calls, n_linked, `problems` and `json`, which is
    {"messages": [...]}. A turn's calls are listed in dependency order, and their results follow the
    turn in the same order. A turn and its results form an exchange, which is never split.
    Conversations with more than `max_exchanges` exchanges are split into multiple parts.

    Invalid data is never dropped. It stays at its turn and is reported in the sorted `problems`
    array as malformed_call, malformed_result, unknown_tool, invalid_arguments, circular_call,
    unresolved_reference (no matching earlier call), repeated_call_id, unanswered_call or
    unmatched_result. If several calls or results share an ID, only the first is linked.

    Rows that produce the same message at the same turn are deduplicated. Remaining ties are broken
    by message digest, and null turns sort first. Null text is treated as empty, null roles are
    preserved, and null conv_ids form a single conversation. Text is never truncated, other columns
    are ignored, and empty input returns an empty result.

    Args:
        schemas: The JSON Schema for each tool's arguments, keyed by tool name.
    """
    messages = _read_messages(turns, schemas)
    calls = messages.selectExpr(
        "chat", "place", "posexplode(call_ids) AS (step, call_id)"
    )
    links = _match_calls_to_results(calls, messages)
    matched = links.where("result IS NOT NULL").selectExpr(
        "chat", "result AS place", "call"
    )
    enriched = messages.join(matched, ["chat", "place"], "left")
    enriched = enriched.join(
        _find_link_problems(calls, messages, links), ["chat", "place"], "left"
    )
    unmatched_sql = "if(call IS NULL, concat('unmatched_result ', answers), NULL)"
    exchange_messages = enriched.selectExpr(
        "chat",
        "coalesce(call.place, place) AS place",
        "coalesce(call.step, -1) AS position",
        "json",
        "1 AS n_messages",
        "size(call_ids) AS n_calls",
        "int(call IS NOT NULL) AS n_linked",
        f"array_compact(concat(problems, nvl(of_links, array()), array({unmatched_sql}))) AS problems",
    )
    exchanges = _concat_json_by_group(exchange_messages, "chat", "place")
    max_group_size = (
        messages.groupBy("chat").count().agg(F.max("count")).first()[0] or 0
    )
    ranked = rank_per_group(exchanges, "chat", [F.col("place")], max_group_size)
    chunked = ranked.selectExpr(
        "*", "rank AS position", f"int((rank - 1) / {max_exchanges}) part"
    )
    return _concat_json_by_group(chunked, "chat", "part").select(
        "chat.conv_id",
        "part",
        "n_messages",
        "n_calls",
        "n_linked",
        "problems",
        F.concat(F.lit('{"messages":['), "json", F.lit("]}")).alias("json"),
    )


def _read_messages(turns: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Parse and deduplicate messages. The keys `chat` and `place` are structs for null-safe joins."""
    schemas = dict(schemas)
    for schema in schemas.values():
        check_schema(schema)

    @F.arrow_udf(from_arrow_type(_MESSAGE_TYPE))
    def parse_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist())
        return pa.array(
            [tuple(parse_turn(role, text, schemas)) for role, text in pairs],
            _MESSAGE_TYPE,
        )

    message = parse_batch(F.make_valid_utf8("role"), sanitize_text()).alias("message")
    parsed = turns.select("conv_id", "turn", message).selectExpr(
        "struct(conv_id) AS chat", "struct(turn, message.digest) AS place", "message.*"
    )
    return materialize(parsed.drop("digest").distinct(), "messages")


def _match_calls_to_results(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the positions of the first `call` and first `result` for each (chat, call_id)."""
    first_calls = calls.groupBy("chat", "call_id").agg(
        F.expr("min(struct(place, step)) AS call")
    )
    results = messages.where("answers IS NOT NULL").groupBy(
        "chat", F.expr("answers AS call_id")
    )
    first_results = results.agg(F.min("place").alias("result")).hint("shuffle_hash")
    return materialize(
        first_calls.join(first_results, ["chat", "call_id"], "left"), "links"
    )


def _find_link_problems(
    calls: DataFrame, messages: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per message with call-linking problems, listed in the `of_links` column."""

    def check_links(df: DataFrame, problem_sql: str) -> DataFrame:
        joined = lookup_join(df, links, ["chat", "call_id"], "left", row_id="place")
        return joined.selectExpr(
            "chat", "place", f"concat({problem_sql}, ' ', call_id) AS problem"
        )

    call_checks = check_links(
        calls,
        """CASE WHEN call != struct(place, step) THEN 'repeated_call_id'
                WHEN result IS NULL THEN 'unanswered_call' END""",
    )
    reference_checks = check_links(
        messages.selectExpr("chat", "place", "explode(uses) AS call_id"),
        "if(call.place < place, NULL, 'unresolved_reference')",
    )
    problems = call_checks.union(reference_checks).where("problem IS NOT NULL")
    return problems.groupBy("chat", "place").agg(
        F.collect_list("problem").alias("of_links")
    )


def _concat_json_by_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Concatenate each group's `json` in `position` order, summing counts and merging problems."""
    return df.groupBy(*group_cols).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(position, json))).json, ',') AS json"
        ),
        F.expr("sort_array(flatten(collect_list(problems))) AS problems"),
        *(F.sum(name).alias(name) for name in ("n_messages", "n_calls", "n_linked")),
    )
