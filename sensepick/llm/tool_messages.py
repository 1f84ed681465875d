"""Reading one turn of a chat inside a task: its tool calls, in dependency order, or its result."""

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Mapping
from typing import Any, NamedTuple

from sensepick.llm.json_values import (
    canonical,
    parse_json,
    iter_references,
    iter_violations,
)

CALL_OPENS = "<tool_call>"
CALL_CLOSES = "</tool_call>"


class Message(NamedTuple):
    """A turn as canonical JSON, with what is needed to link it.

    Attributes:
        digest: Identifies the JSON.
        call_ids: The calls that it makes, each after those whose results it uses.
        uses: The calls of other turns whose results its arguments use.
        answers: The call whose result it is.
        problems: What is wrong with the turn taken alone.
    """

    json: str
    digest: bytes
    call_ids: list[str]
    uses: list[str]
    answers: str | None
    problems: list[str]


def parse_turn(role: str | None, text: str, schemas: Mapping[str, Mapping]) -> Message:
    body: dict[str, Any] = {"role": role, "content": text}
    calls, problems = [], []
    if role == "tool":
        result = _parse_json_object(text)
        if isinstance(result.get("tool_call_id"), str):
            body = {"content": None, **result, "role": role}
        else:
            problems.append("malformed_result")
    elif role == "assistant" and CALL_OPENS in text:
        body["content"], calls, problems = _extract_tool_calls(text)
        calls, stuck = sort_calls_topologically(calls)
        problems += [f"circular_call {call['id']}" for call in stuck]
        calls += stuck
        problems += [
            problem for call in calls for problem in _validate_arguments(call, schemas)
        ]
        if calls:
            body["tool_calls"] = calls
    call_ids = [call["id"] for call in calls]
    used = {used for call in calls for used in iter_references(call["arguments"])}
    written = canonical(body)
    digest = hashlib.blake2b(written.encode(), digest_size=16).digest()
    uses = sorted(used - set(call_ids))
    return Message(written, digest, call_ids, uses, body.get("tool_call_id"), problems)


def sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """The calls in topological order, else as written; and those that wait on a cycle."""
    first_with_id = {
        call["id"]: number for number, call in reversed(list(enumerate(calls)))
    }
    waiting, users = [], defaultdict(list)
    for number, call in enumerate(calls):
        needed = first_with_id.keys() & iter_references(call["arguments"])
        waiting.append(len(needed))
        for call_id in needed:
            users[first_with_id[call_id]].append(number)
    ready = [number for number, count in enumerate(waiting) if not count]
    ordered = []
    while ready:
        number = heapq.heappop(ready)
        ordered.append(calls[number])
        for user in users[number]:
            waiting[user] -= 1
            if not waiting[user]:
                heapq.heappush(ready, user)
    return ordered, [call for call, count in zip(calls, waiting) if count]


def _extract_tool_calls(text: str) -> tuple[str, list[dict], list[str]]:
    """The prose, the calls, and a problem for each block that is no call and stays in the prose."""
    first, *blocks = text.split(CALL_OPENS)
    prose, calls, problems = [first], [], []
    for block in blocks:
        inside, closed, after = block.partition(CALL_CLOSES)
        call = _parse_json_object(inside) if closed else {}
        if isinstance(call.get("id"), str) and isinstance(call.get("name"), str):
            calls.append(
                {
                    "id": call["id"],
                    "name": call["name"],
                    "arguments": _parse_arguments(call),
                }
            )
            prose.append(after)
        else:
            problems.append("malformed_call")
            prose.append(CALL_OPENS + block)
    return "".join(prose).strip(), calls, problems


def _parse_arguments(call: dict) -> Any:
    """A call's arguments. Many logs write them as a string of JSON."""
    arguments = call.get("arguments", {})
    try:
        return parse_json(arguments) if isinstance(arguments, str) else arguments
    except ValueError:
        return arguments


def _validate_arguments(call: dict, schemas: Mapping[str, Mapping]) -> list[str]:
    if call["name"] not in schemas:
        return [f"unknown_tool {call['id']}"]
    found = iter_violations(call["arguments"], schemas[call["name"]])
    return [f"invalid_arguments {call['id']} {violation}" for violation in found]


def _parse_json_object(text: str) -> dict:
    """The JSON object in a text, or an empty one if it holds anything else."""
    try:
        value = parse_json(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}
