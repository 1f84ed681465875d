"""Tests for linking tool calls to their results. All chat turns are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensepick.llm.json_values import (
    canonical,
    check_schema,
    parse_json,
    iter_violations,
)
from sensepick.llm.tool_calls import link_tool_calls
from sensepick.llm.tool_messages import sort_calls_topologically
from tests.llm.corpora import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"x": {"type": "integer", "minimum": 0}},
    "required": ["x"],
    "additionalProperties": False,
}


def make_tool_call(call_id: str, x: object = 1, name: str = "add") -> str:
    body = json.dumps({"name": name, "id": call_id, "arguments": {"x": x}}, indent=1)
    return f"<tool_call>{body}</tool_call>"


def make_tool_result(call_id: str, content: object = "ok") -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


CHATS = {
    1: [
        (0, "user", 'Add "é"\n'),
        (
            1,
            "assistant",
            f"Sure. {make_tool_call('b', {'$result': 'a'})} {make_tool_call('a', 2.0)}",
        ),
        (2, "tool", make_tool_result("b", {"z": 1, "a": None})),
        (3, "assistant", "Done."),
        (4, "tool", make_tool_result("a")),
        (4, "tool", make_tool_result("a")),
    ],
    2: [
        (
            0,
            "assistant",
            make_tool_call("a", -1) + make_tool_call("early", {"$result": "late"}),
        ),
        (1, "tool", make_tool_result("a", "first")),
        (2, "tool", make_tool_result("a", "second")),
        (
            3,
            "assistant",
            make_tool_call("a") + make_tool_call("late", {"$result": "a"}, "other"),
        ),
        (
            4,
            "assistant",
            make_tool_call("loop", {"$result": "loop"}) + "<tool_call>{broken",
        ),
        (5, "tool", "no JSON"),
        *((6, "tool", make_tool_result(call_id)) for call_id in ("early", "loop", "b")),
    ],
    3: [(2 * n, "assistant", make_tool_call(f"c{n}")) for n in range(25)]
    + [(99, "tool", make_tool_result(f"c{n}")) for n in range(25)],
    4: [(0, "user", "x" * 1_000_000), (0, "user", "a tie")],
    None: [
        (None, "assistant", make_tool_call("a")),
        (None, "tool", make_tool_result("a")),
        (1, None, None),
    ],
}


@pytest.fixture(scope="module")
def linked(spark) -> dict:
    rows = [
        (conv_id, *turn) for conv_id, turns in CHATS.items() for turn in reversed(turns)
    ]
    linked_df = link_tool_calls(
        table(spark, TURNS_SCHEMA, rows), {"add": ADD_TOOL_SCHEMA}, max_exchanges=10
    )
    return {(row.conv_id, row.part): row for row in linked_df.collect()}


def parse_messages(row) -> list[dict]:
    return json.loads(row.json)["messages"]


def test_results_follow_their_calls_in_dependency_order(linked):
    assert linked[1, 0][2:] == (
        5,
        2,
        2,
        [],
        '{"messages":[{"content":"Add \\"é\\"\\n","role":"user"},'
        '{"content":"Sure.","role":"assistant","tool_calls":['
        '{"arguments":{"x":2},"id":"a","name":"add"},'
        '{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add"}]},'
        '{"content":"ok","role":"tool","tool_call_id":"a"},'
        '{"content":{"a":null,"z":1},"role":"tool","tool_call_id":"b"},'
        '{"content":"Done.","role":"assistant"}]}',
    )
    assert all(row.json == canonical(parse_json(row.json)) for row in linked.values())


def test_reports_validation_errors_without_dropping_messages(linked):
    assert linked[2, 0].problems == [
        "circular_call loop",
        "invalid_arguments a $.x minimum",
        "malformed_call",
        "malformed_result",
        "repeated_call_id a",
        "unanswered_call late",
        "unknown_tool late",
        "unmatched_result a",
        "unmatched_result b",
        "unresolved_reference late",
    ]
    contents = [message["content"] for message in parse_messages(linked[2, 0])]
    assert "|".join(contents) == "|first|ok|second||<tool_call>{broken|ok|no JSON|ok"


def test_splits_long_conversation_at_exchange_boundaries(linked):
    parts = [linked[3, part] for part in range(3)]
    assert [part.n_linked for part in parts] == [10, 10, 5]
    messages = [message for part in parts for message in parse_messages(part)]
    assert [message["tool_call_id"] for message in messages[1::2]] == [
        f"c{n}" for n in range(25)
    ]


def test_handles_nulls_tied_turns_and_long_texts(linked):
    assert sorted(
        len(message["content"]) for message in parse_messages(linked[4, 0])
    ) == [5, 1_000_000]
    assert (linked[None, 0].n_linked, linked[None, 0].problems) == (1, [])
    assert parse_messages(linked[None, 0])[-1] == {"content": "", "role": None}


def test_empty_input_returns_no_conversations(spark):
    assert link_tool_calls(table(spark, TURNS_SCHEMA, []), {}).collect() == []


@given(st.lists(st.sets(st.integers(0, 7), max_size=2), min_size=8, max_size=8))
def test_topological_sort_orders_calls_unless_blocked_by_cycle(dependencies):
    calls = [
        {
            "id": str(call_id),
            "arguments": [{"$result": str(dep_id)} for dep_id in dep_ids],
        }
        for call_id, dep_ids in enumerate(dependencies)
    ]
    ordered, blocked = (
        [int(call["id"]) for call in group] for group in sort_calls_topologically(calls)
    )
    assert sorted(ordered + blocked) == list(range(8))
    assert all(
        dependencies[call_id] <= set(ordered[:i]) for i, call_id in enumerate(ordered)
    )
    assert all(dependencies[call_id] & set(blocked) for call_id in blocked)


@pytest.mark.parametrize(
    "value, schema, wanted",
    [
        ({"x": True, "y": 1}, ADD_TOOL_SCHEMA, ["$.x type", "$.y not allowed"]),
        ({}, ADD_TOOL_SCHEMA, ["$.x required"]),
        (["ab", "c", None], {"items": {"minLength": 2}}, ["$[1] minLength"]),
        ([1, 2, 3], {"maxItems": 2}, ["$ maxItems"]),
        (True, {"enum": [1, "true"]}, ["$ enum"]),
        (
            1.5,
            {"anyOf": [{"type": "integer"}, {"type": ["string", "null"]}]},
            ["$ anyOf"],
        ),
        ("a1", {"type": "string", "pattern": "[0-9]$"}, []),
    ],
)
def test_schema_violations(value, schema, wanted):
    check_schema(schema)
    assert list(iter_violations(value, schema)) == wanted


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '"\\ud800"', "[" * 99 + "]" * 99, "[" * 50_000], ids=len
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"x": {"oneOf": []}}})
