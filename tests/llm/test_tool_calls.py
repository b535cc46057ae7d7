"""Tests for linking, ordering, validating and serializing tool calls. All chats and tools are synthetic."""

import json
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.json_values import canonical, parse, iter_violations
from tallymill.llm.tool_calls import (
    link_tool_calls,
    topological_sort,
    build_transcripts,
)
from tests.llm.support import table
from tests.support import assert_rows, rows_of

MESSAGE_SCHEMA = """
    conv_id long, turn long, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>,
    tool_call_id string
"""
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "maximum": 7},
        "units": {
            "type": "array",
            "items": {"anyOf": [{"enum": ["C", 1]}, {"type": "null"}]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = [
    ("weather", json.dumps(WEATHER_SCHEMA)),
    ("any", "{}"),
    ("any", "{}"),
    ("bad", "[1"),
    (None, None),
]


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(turn, *calls):
    return turn, "assistant", None, list(calls), None


def result(turn, call_id, text="done"):
    return turn, "tool", text, None, call_id


CHATS = {
    "whole": [
        result(2, "a", 'sunny "é"\n'),
        make_tool_call_message(
            1,
            call(
                "a", name="weather", arguments='{ "days": 2.0, "city": "K\\u00f6ln" }'
            ),
        ),
        *[(0, "user", "Weather?", None, None)] * 2,
        (3, None, None, [], None),
    ],
    "ordered": [
        make_tool_call_message(0, call("c", "b"), call("x"), call("b", "a"), call("a")),
        *(result(1, call_id) for call_id in "abcx"),
    ],
    "reused": [
        make_tool_call_message(0, call("a")),
        make_tool_call_message(1, call("a")),
        result(2, "a", "second"),
        result(3, "a", "late"),
    ],
    "cycle": [
        make_tool_call_message(0, call("a", "b"), call("b", "a"), call("c")),
        *(result(1, call_id) for call_id in "abc"),
    ],
    "unmet": [
        make_tool_call_message(0, call("a", "b", "z")),
        make_tool_call_message(1, call("b", "a")),
        result(2, "a"),
        result(2, "b"),
    ],
    "null ids": [make_tool_call_message(0, call(None), None), result(1, None)],
    "arguments": [
        make_tool_call_message(
            0,
            call("a", arguments="{"),
            call("b", name="x"),
            call("c", name="bad"),
            call("d", name="weather"),
        ),
        *(result(0, call_id, None) for call_id in "abcd"),
    ],
    "long": [(0, "user", "x" * 2_000_000, None, None)],
}


def linked(spark, rows):
    return link_tool_calls(
        table(spark, rows, MESSAGE_SCHEMA),
        table(spark, TOOLS, "name string, parameters string"),
    )


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (conv_id, *message)
        for conv_id, messages in enumerate(CHATS.values())
        for message in messages
    ]
    return dict(
        zip(
            CHATS,
            build_transcripts(linked(spark, rows)).orderBy("conv_id").collect(),
            strict=True,
        )
    )


def test_serializes_chat_as_canonical_json(chats):
    assert chats["whole"].json == (
        '{"messages":[{"content":"Weather?","role":"user"},{"content":null,"role":"assistant","tool_calls":'
        '[{"arguments":{"city":"Köln","days":2},"id":"a","name":"weather"}]},'
        '{"content":"sunny \\"é\\"\\n","role":"tool","tool_call_id":"a"},{"content":null,"role":null}]}'
    )
    assert chats["whole"][1:-1] == (0, 4, 1, 1, [])
    assert json.loads(chats["long"].json)["messages"][0]["content"] == "x" * 2_000_000


def test_sorts_calls_and_results_in_dependency_order(chats):
    call_message, *results = json.loads(chats["ordered"].json)["messages"]
    assert (
        [tool_call["id"] for tool_call in call_message["tool_calls"]]
        == [message["tool_call_id"] for message in results]
        == list("xabc")
    )


def test_links_result_to_latest_call_with_same_id(chats):
    assert [
        message["content"] for message in json.loads(chats["reused"].json)["messages"]
    ] == [None, None, "second", "late"]


@pytest.mark.parametrize(
    ("name", "problems"),
    [
        ("ordered", []),
        ("reused", ['missing_result "a"', 'orphan_result "a"']),
        ("cycle", ['dependency_cycle "a"', 'dependency_cycle "b"']),
        ("unmet", ['unmet_dependency "b"', 'unmet_dependency "z"']),
        (
            "null ids",
            [
                "missing_result null",
                "malformed_arguments null",
                "missing_result null",
                "orphan_result null",
            ],
        ),
        (
            "arguments",
            ['malformed_arguments "a"', 'unknown_tool "b"', 'broken_schema "c"']
            + ['invalid_arguments "d" $.city: required'],
        ),
    ],
)
def test_reports_problems_without_dropping_messages(chats, name, problems):
    assert chats[name].problems == problems
    assert (
        chats[name].n_messages
        == len(json.loads(chats[name].json)["messages"])
        == len(CHATS[name])
    )


def test_splits_long_conversations_and_isolates_messages_with_null_keys(spark):
    rows = [(1, turn // 2, "user", str(turn), None, None) for turn in range(10)] + [
        (1, None, "user", "?", None, None)
    ]
    transcripts_df = build_transcripts(
        linked(
            spark,
            [
                *rows,
                (None, *make_tool_call_message(0, call("a"))),
                (None, *result(1, "a")),
            ],
        ),
        2,
    )
    expected = [
        (1, 0, 4, 0),
        (1, 1, 4, 0),
        (1, 2, 2, 0),
        (1, None, 1, 0),
        (None, 0, 1, 0),
        (None, 0, 1, 0),
    ]
    actual = rows_of(
        transcripts_df.select("conv_id", "part", "n_messages", "n_results", "json")
    )
    assert_rows([row[:4] for row in actual], expected)
    [first_part] = [
        json.loads(row[4])["messages"] for row in actual if row[:2] == (1, 0)
    ]
    assert [message["content"] for message in first_part] == list("0123")


def test_links_reused_id_in_turn_order_across_long_conversation(spark):
    rng = random.Random(0)
    events = [
        (turn, rng.random() < 0.5)
        for turn in sorted(rng.sample(range(-50_000, 150_000), 400))
    ]
    events.insert(0, (None, True))
    rows = [
        (
            1,
            *(
                make_tool_call_message(turn, call("a"))
                if is_call
                else result(turn, "a", str(turn))
            ),
        )
        for turn, is_call in events
    ]
    exchanges = rows_of(
        linked(spark, rows + rows[::3]).select("turn", "n_results", "json")
    )

    expected = {
        turn: str(next_turn)
        for (turn, is_call), (next_turn, next_is_call) in pairwise(events)
        if is_call and not next_is_call
    }
    assert {
        turn: json.loads(text)[1]["content"]
        for turn, n_results, text in exchanges
        if n_results
    } == expected
    assert len(exchanges) + len(expected) == len(events)


def test_empty_input_produces_no_transcripts(spark):
    assert build_transcripts(linked(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 5), max_size=2), min_size=6, max_size=6))
def test_topological_sort_picks_first_ready_call(dependencies):
    expected = []
    while ready := [
        index
        for index in range(6)
        if index not in expected and dependencies[index] <= set(expected)
    ]:
        expected.append(ready[0])
    assert topological_sort(dependencies) == expected


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "Oslo", "days": 7.0, "units": ["C", null, 1]}', []),
        (
            '{"city": "", "days": true}',
            ["$.city: minLength", "$.city: pattern", "$.days: type"],
        ),
        (
            '{"days": 8, "units": [true]}',
            ["$.city: required", "$.days: maximum", "$.units[0]: anyOf"],
        ),
        ('{"city": "Oslo", "z": 1}', ["$.z: not allowed"]),
        ("[]", ["$: type"]),
    ],
)
def test_reports_schema_violations(arguments, expected):
    assert list(iter_violations(parse(arguments), WEATHER_SCHEMA)) == expected


TREE_SCHEMA = {
    "$ref": "#/$defs/a~1node",
    "$defs": {
        "a/node": {
            "properties": {
                "size": {"type": "integer"},
                "below": {"items": {"$ref": "#"}},
            }
        }
    },
}


@pytest.mark.parametrize(
    ("schema", "sound", "faulty", "violation"),
    [
        (
            TREE_SCHEMA,
            {"below": [{"size": 1}]},
            {"below": [{"below": [{"size": "1"}]}]},
            "$.below[0].below[0].size: type",
        ),
        (
            {"anyOf": [{"$ref": "#/$defs/no"}], "$defs": {"no": {"const": False}}},
            False,
            0,
            "$: anyOf",
        ),
        ({"not": {"type": "null"}}, 0, None, "$: not"),
        (
            {
                "if": {"type": "string"},
                "then": {"minLength": 2},
                "else": {"minimum": 2},
            },
            "ab",
            1,
            "$: minimum",
        ),
        ({"multipleOf": 0.01}, 19.99, 0.005, "$: multipleOf"),
        (
            {"uniqueItems": True},
            [1, True, "1"],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "$: uniqueItems",
        ),
        ({"contains": {"const": 2}}, [1, 2], [], "$: contains"),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", "b"],
            "$[1]: not allowed",
        ),
        (
            {"patternProperties": {"^x-": {}}, "additionalProperties": False},
            {"x-a": 1},
            {"a": 1},
            "$.a: not allowed",
        ),
        ({"propertyNames": {"maxLength": 1}}, {"a": 1}, {"ab": 1}, "$: propertyNames"),
        (
            {"dependentRequired": {"from": ["to"]}},
            {"to": 1},
            {"from": 1},
            "$: dependentRequired",
        ),
        ({"minProperties": 1}, [], {}, "$: minProperties"),
    ],
)
def test_validates_refs_and_other_schema_keywords(schema, sound, faulty, violation):
    assert (
        list(iter_violations(sound, schema)),
        list(iter_violations(faulty, schema)),
    ) == ([], [violation])


def test_flags_calls_with_invalid_or_unsupported_schema(spark):
    schemas = [
        {"$ref": "#"},
        {"$ref": "#/absent"},
        {"$ref": "other.json#/a"},
        {"unevaluatedProperties": False},
        [],
    ]
    tools = [(f"t{index}", json.dumps(schema)) for index, schema in enumerate(schemas)]
    rows = [
        make_tool_call_message(0, *(call(name, name=name) for name, _ in tools)),
        *(result(1, name) for name, _ in tools),
    ]
    messages_df = table(spark, [(1, *row) for row in rows], MESSAGE_SCHEMA)
    [exchange] = link_tool_calls(
        messages_df, table(spark, tools, "name string, parameters string")
    ).collect()
    assert exchange.problems == [f'broken_schema "{name}"' for name, _ in tools]


def test_canonical_numbers_and_key_order():
    text = '{"\\ufb33": 0, "😀": [1E30, 4.50, 2e-3, 1e-7, 0.000001, -0.0, 1e20, 12345678901234567891]}'
    expected = '{"😀":[1e+30,4.5,0.002,1e-7,0.000001,0,100000000000000000000,12345678901234567891],"דּ":0}'
    assert canonical(parse(text)) == expected


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 5000 + "]" * 5000],
    ids=range(5),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)
