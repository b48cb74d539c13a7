"""Tests for tool call linking. All conversations are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from matchmart.llm.tool_arguments import (
    canonical,
    check_schema,
    parse_strict_json,
    iter_violations,
)
from matchmart.llm.tool_calls import link_tool_calls, build_transcripts
from tests.comparing import to_dicts, to_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 3,
        },
        "mode": {"enum": ["exact", 1]},
        "note": {"anyOf": [{"type": "null"}, {"type": "string", "pattern": "^n"}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def call(call_id, *dependency_ids, name="add", arguments=None):
    return (
        call_id,
        name,
        arguments
        or json.dumps({"terms": [{"$result": dep} for dep in dependency_ids]}),
    )


def make_tool_call_turn(turn, *calls, conversation=1):
    return conversation, turn, "assistant", None, list(calls), None


def result(turn, call_id, text="3", conversation=1):
    return conversation, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows, **options):
    return link_tool_calls(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2)),
        {"add": ADD_TOOL_SCHEMA},
        **options,
    )


def test_canonicalizes_equivalent_json_values():
    assert (
        canonical(
            parse_strict_json(' {"b": [1.0, 1e2, 0.50, -0.0], "a": "\\u00e9\\n"} ')
        )
        == '{"a":"é\\n","b":[1,100,0.5,0]}'
    )


@pytest.mark.parametrize(
    "text", ['{"a": 1, "a": 2}', "NaN", "1e999", "{} x", "{'a': 1}"]
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ({"terms": [1, {"$result": "x"}], "mode": 1, "note": None}, []),
        ([], ["$: type"]),
        (
            {"other": 1, "mode": True},
            ["$.terms: required", "$.mode: enum", "$.other: not allowed"],
        ),
        (
            {"terms": [True, -1, 2, 3]},
            ["$.terms: maxItems", "$.terms[0]: type", "$.terms[1]: minimum"],
        ),
        ({"terms": [], "note": "x"}, ["$.note: anyOf"]),
    ],
)
def test_violations_report_path_and_rule(value, expected):
    assert list(iter_violations(value, ADD_TOOL_SCHEMA)) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        check_schema({"properties": {"n": {"multipleOf": 2}}})


def test_resolves_shared_and_recursive_schema_refs():
    share_schema = {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]}
    properties = {
        "share": {"$ref": "#/$defs/share"},
        "rest": {"anyOf": [{"type": "null"}, {"$ref": "#/$defs/share"}]},
        "parts": {"items": {"$ref": "#"}, "uniqueItems": True},
    }
    tree_schema = {"$defs": {"share": share_schema}, "properties": properties}
    check_schema(tree_schema)
    assert (
        list(
            iter_violations(
                {"share": 0.5, "rest": None, "parts": [{"rest": 0.1}, {}]}, tree_schema
            )
        )
        == []
    )
    assert list(
        iter_violations(
            {"share": 0, "parts": [{"share": 1, "rest": 2}, {}, {}]}, tree_schema
        )
    ) == [
        "$.parts: uniqueItems",
        "$.parts[0].rest: anyOf",
        "$.parts[0].share: exclusiveMaximum",
        "$.share: exclusiveMinimum",
    ]


def test_rejects_unresolved_schema_ref():
    with pytest.raises(ValueError, match="nowhere"):
        check_schema({"items": {"$ref": "#/$defs/nowhere"}})


def test_links_orders_and_validates_events(spark):
    long_text = generate_text(1, 40_000)
    question = (1, 0, "user", "Sum?", None, None)
    valid_rows = [
        question,
        result(1, "a"),
        make_tool_call_turn(2, call("b", "a"), call("a")),
        result(3, "b"),
    ]
    invalid_rows = [
        make_tool_call_turn(
            0,
            call("a", arguments="{"),
            call(None),
            call("c", "nobody", name="sub"),
            conversation=2,
        ),
        make_tool_call_turn(
            1,
            call("a"),
            call("x", "y"),
            call("y", "x"),
            call("s", arguments='"\\ud800"'),
            conversation=2,
        ),
        *(
            result(turn, call_id, conversation=2)
            for turn, call_id in enumerate(["a", "a", "z", None, "x", "y"], 2)
        ),
    ]
    null_key_rows = [
        (None, None, None, None, None, None),
        (None, 5, "user", long_text, [], None),
    ]
    events_df = run_link_tool_calls(
        spark, [*valid_rows, *valid_rows, *invalid_rows, *null_key_rows]
    )
    rows = to_dicts(events_df.orderBy("position"))

    def select_events(conv_id, *columns):
        return [
            tuple(row[name] for name in columns)
            for row in rows
            if row["conv_id"] == conv_id
        ]

    assert select_events(1, "position", "kind", "call_id", "name", "problems") == [
        (0, "message", None, None, []),
        (1, "call", "a", "add", []),
        (2, "result", "a", "add", []),
        (3, "call", "b", "add", []),
        (4, "result", "b", "add", []),
    ]
    assert select_events(2, "call_id", "problems") == [
        ("a", ["malformed_arguments"]),
        (None, ["missing_id"]),
        ("c", ["unanswered", "unknown_reference", "unknown_tool"]),
        ("a", ["duplicate_id"]),
        ("x", ["cyclic_reference"]),
        ("y", ["cyclic_reference"]),
        ("s", ["unanswered", "malformed_arguments"]),
        *[
            ("a", []),
            ("a", ["duplicate_id"]),
            ("z", ["orphan"]),
            (None, ["missing_id"]),
            ("x", []),
            ("y", []),
        ],
    ]
    assert [json.loads(line)["content"] for (line,) in select_events(None, "json")] == [
        long_text,
        None,
    ]
    assert to_tuples(
        build_transcripts(events_df, 3)
        .filter("conv_id = 1 AND part = 1")
        .select("json")
    ) == [
        (
            '[{"arguments":{"terms":[{"$result":"a"}]},"id":"b","name":"add","type":"tool_call"},'
            '{"content":"3","id":"b","type":"tool_result"}]',
        )
    ]


def test_splitting_skewed_conversation_preserves_topological_order(spark, strained):
    rng = Random(1)
    dependencies = {
        f"c{n}": [f"c{dep}" for dep in rng.sample(range(n // 12 * 12), min(n // 12, 2))]
        for n in range(48)
    }
    rows = [
        make_tool_call_turn(rng.randrange(60), call(call_id, *dependency_ids))
        for call_id, dependency_ids in dependencies.items()
    ]
    rows += [result(rng.randrange(60), call_id) for call_id in dependencies]
    positions, split_positions = (
        {
            row[:2]: row[2]
            for row in to_tuples(events_df.select("kind", "call_id", "position"))
        }
        for events_df in (
            run_link_tool_calls(spark, rows),
            run_link_tool_calls(strained, rows, block_turns=10),
        )
    )
    assert positions == split_positions
    assert sorted(positions.values()) == list(range(len(rows)))
    for call_id, dependency_ids in dependencies.items():
        assert all(
            positions["result", dep] < positions["call", call_id]
            for dep in dependency_ids
        )
        assert positions["call", call_id] < positions["result", call_id]


def test_empty_input_returns_no_events(spark):
    assert to_tuples(run_link_tool_calls(spark, [])) == []
