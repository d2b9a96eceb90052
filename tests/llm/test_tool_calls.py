"""Tests for tool call/result matching, dependency ordering and validation on synthetic chats."""

import graphlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from funnelmill.llm.json_schema import violations
from funnelmill.llm.tool_calls import CALLS_SCHEMA, format_chats, build_transcripts
from funnelmill.operators.frames import create_local_df
from funnelmill.storage.scratch import pin
from tests.llm.corpus import with_conflicting_columns
from tests.measuring import get_physical_plan

SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, None]},
        "at": {"type": "array", "maxItems": 2, "items": {"type": ["number", "null"]}},
        "a.b": {"required": ["on"], "additionalProperties": {"type": "boolean"}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": SCHEMA, "any": {}}


def text_turn(conv_id, turn, text, role="user") -> tuple:
    return conv_id, turn, role, text, None, None


def call(call_id, *dependencies, name="any", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def tool_call_turn(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text="ok") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def formatted(spark, rows):
    columns = (
        f"conv_id long, turn long, role string, text string, tool_calls {CALLS_SCHEMA}"
    )
    messages = create_local_df(spark, rows, f"{columns}, tool_call_id string")
    return format_chats(with_conflicting_columns(messages), TOOLS)


def random_dependencies() -> dict[str, list[str]]:
    rng = random.Random(3)
    ids = [f"c{i}" for i in range(30)]
    dependencies = [
        (call_id, rng.sample(ids[:n], min(n, n % 3))) for n, call_id in enumerate(ids)
    ]
    return dict(rng.sample(dependencies, len(dependencies)))


NON_CANONICAL_JSON = ' {"z": [1.0, {"b": null, "a": "é\\n"}], "a" : true} '
CHATS = [
    result(1, 2, "b", "second"),
    result(1, 3, "a", "first"),
    text_turn(1, 4, "Done", "assistant"),
    tool_call_turn(1, 1, call("b", "a"), call("a", arguments=NON_CANONICAL_JSON)),
    text_turn(1, 0, 'Say "hi"'),
    tool_call_turn(
        2, 0, call("x", "y"), call("y", "x"), call("z", "x"), call("a"), call("s", "s")
    ),
    *(result(2, 1, call_id) for call_id in "xyzas"),
    tool_call_turn(
        3, 0, call("early", "late"), call("lost"), call("twice"), call("nowhere", "a")
    ),
    tool_call_turn(3, 2, call("late", "early"), call("twice")),
    *(result(3, 3, call_id) for call_id in ("early", "late", "twice", "nowhere")),
    result(3, 4, "late", "again"),
    result(3, 5, "a"),
    tool_call_turn(
        4,
        0,
        call("1", name="other"),
        call("2", arguments="{oops"),
        call("3", name="weather", arguments=None),
    ),
    *(result(4, 1, call_id) for call_id in "123"),
    tool_call_turn(
        5, 0, *(call(call_id, *deps) for call_id, deps in random_dependencies().items())
    ),
    *[text_turn(None, 1, "x" * 300_000)] * 3,
    text_turn(None, 1, None),
    text_turn(None, None, "", None),
    tool_call_turn(None, 2, None, call(None, None, name=None)),
    tool_call_turn(None, 3),
    result(None, 4, None, None),
]


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    rows_by_conv_id = {}
    for row in formatted(spark, CHATS).orderBy("position").collect():
        assert row.position == len(rows_by_conv_id.setdefault(row.conv_id, []))
        rows_by_conv_id[row.conv_id].append(row)
    return rows_by_conv_id


def test_formats_chat_as_canonical_json_in_replay_order(chats):
    assert [row.json for row in chats[1]] == [
        '{"content":"Say \\"hi\\"","role":"user"}',
        '{"role":"assistant","tool_call":'
        '{"arguments":{"a":true,"z":[1,{"a":"é\\n","b":null}]},"id":"a","name":"any"}}',
        '{"content":"first","role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"any"}}',
        '{"content":"second","role":"tool","tool_call_id":"b"}',
        '{"content":"Done","role":"assistant"}',
    ]
    assert not any(row.problems for row in chats[1])


def test_calls_in_or_downstream_of_cycle_are_flagged_and_sorted_last(chats):
    calls = [(row.call_id, row.problems) for row in chats[2] if row.kind == "call"]
    assert calls == [
        ("a", []),
        *((call_id, ["cyclic_dependency"]) for call_id in "xyzs"),
    ]


def test_flags_invalid_references_and_scopes_call_ids_to_conversation(chats):
    assert [(row.kind, row.call_id, *row.problems) for row in chats[3]] == [
        ("call", "early", "unmet_dependency"),
        ("result", "early"),
        ("call", "lost", "missing_result"),
        ("call", "twice", "repeated_call_id"),
        ("result", "twice"),
        ("call", "nowhere", "unmet_dependency"),
        ("result", "nowhere"),
        ("call", "late"),
        ("result", "late", "repeated_result"),
        ("result", "late", "repeated_result"),
        ("call", "twice", "repeated_call_id"),
        ("result", "a", "orphan_result"),
    ]


def test_flags_invalid_calls_and_preserves_raw_arguments(chats):
    calls = chats[4][::2]
    expected = [["unknown_tool"], ["malformed_arguments"], ["$.city: required"]]
    assert [row.problems for row in calls] == expected
    assert json.loads(calls[1].json)["tool_call"]["raw_arguments"] == "{oops"


def test_call_order_matches_reference_topological_sort(chats):
    dependencies, expected = random_dependencies(), []
    sorter = graphlib.TopologicalSorter(dependencies)
    sorter.prepare()
    while ready := sorter.get_ready():
        expected += sorted(ready, key=list(dependencies).index)
        sorter.done(*ready)
    assert [row.call_id for row in chats[5]] == expected


def test_assigns_positions_to_nulls_ties_and_duplicates(chats):
    rows = chats[None]
    assert [row.turn for row in rows] == [None, 1, 1, 2, 2, 3, 4]
    assert (rows[0].json, rows[0].problems) == ('{"content":""}', ["missing_role"])
    tied = {(len(json.loads(row.json)["content"]), row.copies) for row in rows[1:3]}
    assert tied == {(300_000, 3), (0, 1)}
    assert rows[3].problems == rows[4].problems == ["unknown_tool", "missing_result"]
    assert rows[6].problems == ["orphan_result"]


def test_large_conversation_keeps_order_across_slices_and_transcript_parts(
    slicing_spark,
):
    rows = [tool_call_turn(1, turn, call(str(turn))) for turn in range(300)]
    chat = formatted(
        slicing_spark, rows + [result(1, 999, str(turn)) for turn in range(299)]
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_physical_plan(chat))
    parts = build_transcripts(pin(chat), part_rows=250).orderBy("part").collect()
    entries = [entry for part in parts for entry in json.loads(part.json)]
    assert [part.is_valid for part in parts] == [True, True, False]
    assert [entry["tool_call"]["id"] for entry in entries[::2]] == list(
        map(str, range(300))
    )
    assert [entry["tool_call_id"] for entry in entries[1::2]] == list(
        map(str, range(299))
    )


def test_empty_input_without_tool_columns_returns_no_rows(spark):
    messages = create_local_df(
        spark, [], "conv_id long, turn long, role string, text string"
    )
    assert format_chats(messages, {}).collect() == []


def test_enforces_all_supported_schema_keywords(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": null, "at": [1.5, null], "a.b": {"on": true}}': [],
        "[]": ["$: type"],
        '{"city": null}': ["$.city: type"],
        '{"city": "o"}': ["$.city: pattern", "$.city: minLength"],
        '{"city": "Bergen", "days": 0}': ["$.city: maxLength", "$.days: minimum"],
        '{"city": "Oslo", "days": 7.5}': ["$.days: type", "$.days: maximum"],
        '{"city": "Oslo", "days": "3", "unit": "1"}': ["$.days: type", "$.unit: enum"],
        '{"city": "Oslo", "at": [1, true, 3]}': ["$.at: maxItems", "$.at.1: type"],
        '{"city": "Oslo", "a.b": {"off": 0}}': [
            "$.a.b.on: required",
            "$.a.b.off: type",
        ],
        '{"City": "Oslo"}': ["$.city: required", "$.City: additionalProperties"],
    }
    texts = create_local_df(spark, [(text,) for text in cases], "text string")
    actual_df = texts.select(
        "text", violations(F.parse_json("text"), SCHEMA, F.lit("$"))
    )
    assert dict(actual_df.collect()) == cases
    with pytest.raises(ValueError, match="patternProperties"):
        violations(F.parse_json("text"), {"patternProperties": {}}, F.lit("$"))
