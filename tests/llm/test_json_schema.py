"""Tests for validation against composed JSON schemas, as emitted by code generators."""

import pytest
from pyspark.sql import functions as F

from funnelmill.llm.json_schema import violations
from funnelmill.operators.frames import create_local_df

SCHEMA = {
    "$defs": {
        "share": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 1},
        "a/b": {"properties": {"low": {"$ref": "#/$defs/share"}}, "required": ["low"]},
    },
    "properties": {
        "share": {"$ref": "#/$defs/share", "maximum": 0.5},
        "range": {
            "anyOf": [{"$ref": "#/$defs/a~1b", "type": "object"}, {"type": "null"}]
        },
        "count": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 2}]},
        "name": {
            "allOf": [{"minLength": 2}, {"pattern": "^a"}],
            "not": {"const": "all"},
        },
        "mode": {"const": {"a": 1, "b": None}},
        "tags": {"uniqueItems": True, "items": True},
        "retired": False,
        "$ref": {"type": "string"},
    },
}
CASES = {
    "{}": [],
    '{"share": 0.5, "range": null, "count": 1, "name": "ab", "tags": [], "$ref": "#"}': [],
    '{"range": {"low": 0.1}, "count": 2.5, "mode": {"b": null, "a": 1.0}}': [],
    '{"tags": [1, "1", true, null, [1]]}': [],
    '{"share": 0}': ["$.share: exclusiveMinimum"],
    '{"share": 1}': ["$.share: exclusiveMaximum", "$.share: maximum"],
    '{"share": "half"}': ["$.share: type"],
    '{"range": {"low": 2}}': ["$.range: anyOf"],
    '{"range": 7}': ["$.range: anyOf"],
    '{"count": 3}': ["$.count: oneOf"],
    '{"count": 1.5}': ["$.count: oneOf"],
    '{"name": "b"}': ["$.name: minLength", "$.name: pattern"],
    '{"name": "all"}': ["$.name: not"],
    '{"mode": {"a": 1}}': ["$.mode: const"],
    '{"tags": [{"a": 1, "b": 2}, {"b": 2, "a": 1}]}': ["$.tags: uniqueItems"],
    '{"tags": [null, null]}': ["$.tags: uniqueItems"],
    '{"retired": null}': ["$.retired: not"],
    '{"$ref": 1}': ["$.$ref: type"],
}


def test_composed_schemas_report_violations_with_json_paths(spark):
    json_df = create_local_df(spark, [(text,) for text in CASES], "json string")
    result_df = json_df.select(
        "json", violations(F.parse_json("json"), SCHEMA, F.lit("$"))
    )
    assert dict(result_df.collect()) == CASES


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"items": {"$ref": "#"}}, "contains itself"),
        ({"$ref": "#/$defs/absent"}, "names no definition"),
        ({"$ref": "other.json#/$defs/a", "$defs": {"a": {}}}, "names no definition"),
        ({"anyOf": [{"multipleOf": 2}]}, "multipleOf"),
    ],
)
def test_unsupported_schema_raises(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        violations(F.col("value"), schema, F.lit("$"))
