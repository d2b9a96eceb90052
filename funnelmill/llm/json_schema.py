"""JSON Schema validation using native Spark expressions."""

import json
from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    "$ref",
    "$defs",
    "definitions",
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "type",
    "enum",
    "const",
    "minimum",
    "maximum",
    "exclusiveMinimum",
    "exclusiveMaximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    "minItems",
    "maxItems",
    "uniqueItems",
    "properties",
    "required",
    "additionalProperties",
}

# The first character of serialized JSON identifies its type; anything else is a number.
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# The Spark SQL type used to read each JSON type.
_SPARK_TYPES = {
    "number": "double",
    "string": "string",
    "array": "array<variant>",
    "object": "map<string, variant>",
}


class _Scope(NamedTuple):
    """The root schema and the `$ref` pointers followed to reach the current subschema."""

    root: Mapping
    followed: tuple[str, ...] = ()

    def follow(self, pointer: str) -> tuple[Mapping | bool, "_Scope"]:
        if pointer in self.followed:
            raise ValueError(f"the schema {pointer} contains itself")
        document, *segments = unquote(pointer).split("/")
        target = self.root if document == "#" else None
        for segment in segments:
            name = segment.replace("~1", "/").replace("~0", "~")
            target = target.get(name) if isinstance(target, Mapping) else None
        if target is None:
            raise ValueError(f"{pointer} names no definition of this schema")
        return target, _Scope(self.root, (*self.followed, pointer))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _typed_views(value: Column) -> Column:
    """Return a struct of the variant, its JSON type (`kind`) and one field per `_SPARK_TYPES` entry.

    Each typed field is null unless the value has that JSON type.
    """
    type_map = F.create_map(
        *(F.lit(part) for entry in _TYPES.items() for part in entry)
    )

    def build_views(json_type: Column) -> Column:
        typed_cols = (
            F.when(json_type == name, F.try_variant_get(value, "$", spark_type)).alias(
                name
            )
            for name, spark_type in _SPARK_TYPES.items()
        )
        return F.struct(value.alias("value"), json_type.alias("kind"), *typed_cols)

    return _bind_once(
        F.coalesce(type_map[F.substring(F.to_json(value), 1, 1)], F.lit("number")),
        build_views,
    )


def violations(value: Column, schema: Mapping, path: Column) -> Column:
    """Validate a variant against a JSON Schema and return an array of 'path: keyword' violations.

    A SQL null is treated as a missing value and has no violations. Unsupported keywords raise
    `ValueError`, since ignoring them would let invalid values pass. So does an external or
    recursive `$ref`, which a fixed-depth expression cannot validate.
    """
    return _validate_value(value, schema, _Scope(schema), path)


def _validate_value(
    value: Column, schema: Mapping | bool, scope: _Scope, path: Column
) -> Column:
    return _bind_once(
        _bind_once(value, _typed_views),
        lambda views: _collect_violations(views, schema, scope, path),
    )


def _collect_violations(
    views: Column, schema: Mapping | bool, scope: _Scope, path: Column
) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    value, json_type, number, text, items, fields = (
        views[n] for n in ("value", "kind", *_SPARK_TYPES)
    )
    errors = []

    def child_path(segment: Column | str) -> Column:
        return F.concat(path, F.lit("."), F.lit(segment))

    def add_check(keyword: str, is_invalid: Column, error_path: Column = path) -> None:
        errors.append(
            F.when(is_invalid, F.array(F.concat(error_path, F.lit(f": {keyword}"))))
        )

    def count_matches(subschemas: list) -> Column:
        matches = (
            F.size(_collect_violations(views, subschema, scope, path)) == 0
            for subschema in subschemas
        )
        return sum((is_match.cast("int") for is_match in matches), F.lit(0))

    def equals_any(choices: list) -> Column:
        serialized = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice)))) for choice in choices
        ]
        return F.to_json(value).isin(serialized)

    if "$ref" in schema:
        errors.append(_collect_violations(views, *scope.follow(schema["$ref"]), path))
    errors += [
        _collect_violations(views, subschema, scope, path)
        for subschema in schema.get("allOf", ())
    ]
    if "anyOf" in schema:
        add_check("anyOf", count_matches(schema["anyOf"]) == 0)
    if "oneOf" in schema:
        add_check("oneOf", count_matches(schema["oneOf"]) != 1)
    if "not" in schema:
        add_check("not", count_matches([schema["not"]]) == 1)

    if "type" in schema:
        names = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        is_integer = (
            F.lit("integer" in names)
            & (json_type == "number")
            & (number == F.rint(number))
        )
        add_check("type", ~(json_type.isin(names) | is_integer))
    if "enum" in schema:
        add_check("enum", ~equals_any(schema["enum"]))
    if "const" in schema:
        add_check("const", ~equals_any([schema["const"]]))
    if "pattern" in schema:
        add_check("pattern", ~text.rlike(schema["pattern"]))
    for measure, min_keyword, max_keyword in (
        (number, "minimum", "maximum"),
        (F.length(text), "minLength", "maxLength"),
        (F.array_size(items), "minItems", "maxItems"),
    ):
        if min_keyword in schema:
            add_check(min_keyword, measure < schema[min_keyword])
        if max_keyword in schema:
            add_check(max_keyword, measure > schema[max_keyword])
    if "exclusiveMinimum" in schema:
        add_check("exclusiveMinimum", number <= schema["exclusiveMinimum"])
    if "exclusiveMaximum" in schema:
        add_check("exclusiveMaximum", number >= schema["exclusiveMaximum"])

    if schema.get("uniqueItems"):
        distinct_items = F.array_distinct(
            F.transform(items, lambda item: F.to_json(item))
        )
        add_check("uniqueItems", F.array_size(distinct_items) < F.array_size(items))
    if "items" in schema:
        item_errors = F.transform(
            items,
            lambda item, i: _validate_value(
                item, schema["items"], scope, child_path(i)
            ),
        )
        errors.append(F.flatten(item_errors))
    for name in schema.get("required", ()):
        add_check("required", ~F.map_contains_key(fields, name), child_path(name))
    properties = schema.get("properties", {})
    errors += [
        _validate_value(fields[name], prop, scope, child_path(name))
        for name, prop in properties.items()
    ]
    if (additional_schema := schema.get("additionalProperties", True)) is not True:

        def validate_additional_property(name: Column) -> Column:
            if additional_schema is False:
                return F.array(
                    F.concat(child_path(name), F.lit(": additionalProperties"))
                )
            return _validate_value(
                fields[name], additional_schema, scope, child_path(name)
            )

        names = F.filter(F.map_keys(fields), lambda name: ~name.isin(list(properties)))
        errors.append(F.flatten(F.transform(names, validate_additional_property)))

    empty_array = F.array().cast("array<string>")
    return F.when(value.isNull(), empty_array).otherwise(
        F.concat(
            empty_array, *(F.coalesce(error_col, empty_array) for error_col in errors)
        )
    )
