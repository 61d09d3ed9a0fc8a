"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from coverlake.llm.json_schema import find_violations
from coverlake.llm.tables import SCHEMAS
from coverlake.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls, serialise_chats
from coverlake.operators.skew import MIN_ROWS_SETTING
from tests.llm.corpus import make_df
from tests.support import NO_COALESCE_CONF, settings

CONVERSATION_SCHEMA = {
    **SCHEMAS["conversations"],
    "tool_calls": TOOL_CALLS_TYPE,
    "tool_call_id": "string",
}
TOOLS = {"add": {"type": "object", "properties": {"a": {"type": "number"}}}}


def call(call_id, *depends_on, tool="add", arguments="{}"):
    return {
        "id": call_id,
        "name": tool,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def tool_call_row(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, calls


def tool_result_row(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def formatted(spark, rows, **options):
    records_df = serialise_chats(
        link_tool_calls(make_df(spark, CONVERSATION_SCHEMA, rows), TOOLS), **options
    )
    return records_df.orderBy("conv_id", "part").collect()


def test_results_follow_calls_in_dependency_order(spark):
    non_canonical_json = '{ "z": [1.50, {"y": null, "x": "\\u00e9"}],\n "a": 2 }'
    first_call = call("first", arguments=non_canonical_json)
    (record,) = formatted(
        spark,
        [
            (1, 0, "user", 'Add "it"\n'),
            tool_result_row(1, 1, "last", "3"),
            tool_call_row(
                1, 2, call("last", "mid", "first"), call("mid", "first"), first_call
            ),
            tool_result_row(1, 3, "mid", "2"),
            (1, 4, "assistant", "Done"),
            tool_result_row(1, 5, "first", "1"),
        ],
    )
    calls = [
        {"id": "first", "name": "add", "arguments": json.loads(non_canonical_json)},
        {"id": "mid", "name": "add", "arguments": {}, "depends_on": ["first"]},
        {"id": "last", "name": "add", "arguments": {}, "depends_on": ["first", "mid"]},
    ]
    results = zip(["first", "mid", "last"], "123")
    messages = [
        {"role": "user", "content": 'Add "it"\n'},
        {"role": "assistant", "tool_calls": calls},
        *(
            {"role": "tool", "name": "add", "tool_call_id": call_id, "content": text}
            for call_id, text in results
        ),
        {"role": "assistant", "content": "Done"},
    ]
    canonical_options = dict(sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert record.json == json.dumps({"messages": messages}, **canonical_options)
    assert (record.n_messages, record.n_calls, record.problems, record.is_valid) == (
        6,
        3,
        [],
        True,
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    def calls_with_results(conv_id, *calls):
        return [
            tool_call_row(conv_id, 0, *calls),
            *(tool_result_row(conv_id, 1, c["id"]) for c in calls),
        ]

    error_cases = {
        "no result": [tool_call_row(0, 0, call("a"))],
        "result without call": [tool_result_row(1, 0, "a")],
        "repeated result": [
            *calls_with_results(2, call("a")),
            tool_result_row(2, 2, "a"),
        ],
        "repeated call": [
            *calls_with_results(3, call("a")),
            tool_call_row(3, 2, call("a")),
        ],
        "unknown dependency": calls_with_results(4, call("a", "b")),
        "dependency called later": [
            *calls_with_results(5, call("a", "b")),
            tool_call_row(5, 2, call("b")),
            tool_result_row(5, 3, "b"),
        ],
        "dependency cycle": calls_with_results(
            6, call("a", "b"), call("b", "a"), call("c")
        ),
        "unknown tool": calls_with_results(7, call("a", tool=None)),
        "malformed arguments": calls_with_results(8, call("a", arguments="{oops")),
        "add.a: type": calls_with_results(9, call("a", arguments='{"a": "1"}')),
        "no identifier": [tool_call_row(10, 0, call(None))],
    }
    records = formatted(spark, [row for rows in error_cases.values() for row in rows])
    assert [record.problems for record in records] == [[error] for error in error_cases]
    conversations = [json.loads(record.json)["messages"] for record in records]
    assert list(map(len, conversations)) == list(map(len, error_cases.values()))
    assert [c["id"] for c in conversations[6][0]["tool_calls"]] == ["c", "a", "b"]
    assert conversations[8][0]["tool_calls"][0]["arguments"] == "{oops"


def test_handles_nulls_duplicates_ties_and_empty_input(spark):
    rows = [
        (None,),
        (None, 1, "user", ""),
        (None, 1, "user", ""),
        tool_call_row(None, 2, None),
    ]
    rows += [(1, 0, "user", "long " * 100_000), (1, 0, "user", "tied")]
    null_id_record, tied_record = formatted(spark, rows)
    assert (
        null_id_record.json
        == '{"messages":[{},{"content":"","role":"user"},{"role":"assistant"}]}'
    )
    assert tied_record.n_messages == 2 and formatted(spark, rows[::-1]) == [
        null_id_record,
        tied_record,
    ]
    assert formatted(spark, []) == []


def test_skewed_conversation_is_split_into_ordered_parts(spark):
    rows = [tool_call_row(1, n, call(str(n))) for n in range(300)]
    rows += [tool_result_row(1, 1000 - n, str(n), str(n)) for n in range(300)]
    with settings(spark, NO_COALESCE_CONF | {MIN_ROWS_SETTING: "20"}):
        parts = formatted(spark, rows, messages_per_part=250)
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert [part.n_messages for part in parts] == [250, 250, 100]
    assert [message["content"] for message in messages[1::2]] == list(
        map(str, range(300))
    )


ARGUMENTS_SCHEMA = {
    "type": "object",
    "required": ["n"],
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "unit": {"enum": ["m", 1, None]},
        "code": {"type": ["string", "null"], "pattern": "^[A-Z]+$", "maxLength": 2},
        "at": {
            "type": "array",
            "minItems": 1,
            "items": {"type": "object", "required": ["x"]},
        },
    },
}
VALIDATION_CASES = {
    '{"n": 1, "unit": "m", "code": null, "at": [{"x": 0}]}': [],
    '{"n": 9.0, "unit": null, "code": "AB"}': [],
    "[]": ["$: type"],
    "null": ["$: type"],
    '{"m": 1}': ["$.n: required", "$: additionalProperties"],
    '{"n": null}': ["$.n: type"],
    '{"n": "99"}': ["$.n: type"],
    '{"n": true}': ["$.n: type"],
    '{"n": 0.5}': ["$.n: type", "$.n: minimum"],
    '{"n": 1e3, "unit": "1"}': ["$.n: maximum", "$.unit: enum"],
    '{"n": 1, "code": "abc"}': ["$.code: pattern", "$.code: maxLength"],
    '{"n": 1, "at": []}': ["$.at: minItems"],
    '{"n": 1, "at": [{}, 2, {}]}': ["$.at[].x: required", "$.at[]: type"],
}


def test_validates_values_against_json_schema(spark):
    values_df = make_df(spark, {"text": "string"}, zip(VALIDATION_CASES))
    violations_df = values_df.select(
        "text", find_violations(F.parse_json("text"), ARGUMENTS_SCHEMA)
    )
    assert dict(violations_df.collect()) == VALIDATION_CASES
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})
