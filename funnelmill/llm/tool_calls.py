"""Format and validate tool-calling conversations using only built-in DataFrame functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.frames import materialize, with_row_ids
from funnelmill.llm.json_schema import violations
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.operators.ordered import OrderedGroups, position

CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

MESSAGE = "message"
CALL = "call"
RESULT = "result"

_CALL_KEY = ["conv_id", "call_id"]


def _active_flag_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def _sorted_struct(**fields: Column) -> Column:
    return F.struct(*(fields[name].alias(name) for name in sorted(fields)))


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize fields to JSON with sorted keys, no whitespace and no null fields."""
    return F.to_json(_sorted_struct(**fields), {"ignoreNullFields": "true"})


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls by dependency using Kahn's algorithm.

    Returns a struct of the `ordered` calls and the `stuck` calls, which are blocked by a cycle.
    Each iteration appends the calls with no pending dependencies, preserving their input order.
    """

    def schedule_ready_calls(state: Column, _: Column) -> Column:
        pending = state["stuck"]

        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(call["depends_on"], pending["id"]).eqNullSafe(True)

        ordered = F.concat(
            state["ordered"], F.filter(pending, lambda call: ~is_blocked(call))
        )
        new_state = F.struct(
            ordered.alias("ordered"), F.filter(pending, is_blocked).alias("stuck")
        )
        return F.when(F.size(pending) > 0, new_state).otherwise(state)

    initial_state = F.struct(
        F.slice(calls, 1, 0).alias("ordered"), calls.alias("stuck")
    )
    return F.aggregate(calls, initial_state, schedule_ready_calls)


def _call_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    sorted_calls = F.concat("schedule.ordered", "schedule.stuck")
    calls = (
        messages.filter(F.size("tool_calls") > 0)
        .withColumn("schedule", _topological_sort(F.col("tool_calls")))
        .select("*", F.posexplode(sorted_calls).alias("step", "call"))
        .withColumn(
            "parsed", F.try_parse_json(F.coalesce("call.arguments", F.lit("{}")))
        )
    )
    name = F.col("call.name")
    parsed = F.col("parsed")
    deps = F.array_compact("call.depends_on")
    errors = F.array().cast("array<string>")
    for tool, schema in tools.items():
        errors = F.when(name == tool, violations(parsed, schema, F.lit("$"))).otherwise(
            errors
        )
    flags = _active_flag_names(
        unknown_tool=~name.isin(list(tools)).eqNullSafe(True),
        malformed_arguments=parsed.isNull(),
        cyclic_dependency=F.col("step") >= F.size("schedule.ordered"),
    )
    body = _sorted_struct(
        id=F.col("call.id"),
        name=name,
        arguments=parsed,
        raw_arguments=F.when(parsed.isNull(), F.col("call.arguments")),
        depends_on=F.when(F.size(deps) > 0, F.array_sort(F.array_distinct(deps))),
    )
    return calls.select(
        "conv_id",
        F.struct("turn", "message", "step").alias("place"),
        F.lit(CALL).alias("kind"),
        F.col("call.id").alias("call_id"),
        _to_canonical_json(role=F.col("role"), tool_call=body).alias("json"),
        F.concat(flags, errors).alias("problems"),
        F.array_except(deps, F.col("tool_calls.id")).alias("needs_earlier"),
        "copies",
    )


def _text_events(messages: DataFrame) -> DataFrame:
    is_result = F.col("role").eqNullSafe("tool") | F.col("tool_call_id").isNotNull()
    has_only_calls = (F.size("tool_calls") > 0).eqNullSafe(True) & F.col(
        "text"
    ).isNull()
    content = F.coalesce("text", F.lit(""))
    json = _to_canonical_json(
        role=F.col("role"), content=content, tool_call_id=F.col("tool_call_id")
    )
    return messages.filter(is_result | ~has_only_calls).select(
        "conv_id",
        F.struct("turn", "message", F.lit(-1).alias("step")).alias("place"),
        F.when(is_result, RESULT).otherwise(MESSAGE).alias("kind"),
        F.col("tool_call_id").alias("call_id"),
        json.alias("json"),
        _active_flag_names(missing_role=F.col("role").isNull()).alias("problems"),
        "copies",
    )


def _hash_join(df: DataFrame, lookup: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left join to a lookup table with one row per key, matching null conversation IDs too."""
    return skew_join(
        df, lookup.hint("shuffle_hash"), join_keys, "left", nulls_match=True
    )


def _link_calls_to_results(events: DataFrame) -> DataFrame:
    """Match results to calls, add the `anchor` sort key and flag invalid references."""
    is_call = F.col("kind") == CALL
    is_result = F.col("kind") == RESULT
    call_stats = (
        events.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(
            F.count_if(is_call).alias("calls"),
            F.count_if(is_result).alias("results"),
            F.min(F.when(is_call, F.col("place"))).alias("called_at"),
        )
    )
    deps = events.select(
        "conv_id", "place", F.explode("needs_earlier").alias("call_id")
    )
    unmet_deps = (
        _hash_join(deps, call_stats, _CALL_KEY)
        .filter("called_at IS NULL OR called_at > place")
        .select("conv_id", "place", F.lit(True).alias("is_unmet"))
        .distinct()
    )
    joined = _hash_join(
        _hash_join(events, call_stats, _CALL_KEY), unmet_deps, ["conv_id", "place"]
    )
    flags = _active_flag_names(
        unmet_dependency=F.col("is_unmet"),
        repeated_call_id=is_call & (F.col("calls") > 1),
        missing_result=is_call & (F.coalesce("results", F.lit(0)) == 0),
        repeated_result=is_result & (F.col("results") > 1),
        orphan_result=is_result & F.col("called_at").isNull(),
    )
    sort_key = F.coalesce(F.when(is_result, F.col("called_at")), "place")
    return joined.withColumns(
        {"problems": F.concat("problems", flags), "anchor": sort_key}
    )


def format_chats(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row of canonical JSON per message, tool call and result, in replayable order.

    Messages are ordered by turn. Each message is followed by its calls in dependency order, and
    each result follows its call regardless of where it was logged. JSON keys are sorted
    recursively. Conversations can be any size because they are never collected into a single task.

    Each row has `conv_id`, a contiguous zero-based `position`, its original `turn`, `kind`,
    `call_id`, `json`, `copies` and `problems`. Invalid rows are flagged, never dropped. `problems`
    lists schema violations as 'path: keyword', plus any of `unknown_tool`, `malformed_arguments`,
    `cyclic_dependency`, `unmet_dependency`, `repeated_call_id`, `missing_result`,
    `repeated_result`, `orphan_result` and `missing_role`.

    Rows are deduplicated and counted in `copies`. Rows with a null `conv_id` form one conversation,
    null turns sort first, and ties between turns are broken by hash. Null text is treated as empty,
    or omitted if the message has tool calls. Null arguments become an empty object, and null call
    IDs never match. Other columns are ignored. Empty input produces empty output.

    Args:
        messages: A DataFrame with `conv_id`, `turn`, `role` and `text`, and optionally `tool_calls`
            (of type `CALLS_SCHEMA`) and `tool_call_id` (for results). Call IDs only need to be
            unique within a conversation.
        tools: A mapping from tool name to the JSON Schema of its arguments.
    """
    optional = {"tool_calls": CALLS_SCHEMA, "tool_call_id": "string"}
    missing = {
        name: F.lit(None).cast(optional[name])
        for name in optional.keys() - messages.columns
    }
    content_cols = ["role", "text", *optional]
    deduped = materialize(
        messages.withColumns(missing)
        .groupBy("conv_id", "turn", *content_cols)
        .agg(F.count("*").alias("copies"))
        .withColumn("message", F.xxhash64(*content_cols))
    )
    events = with_row_ids(
        union_by_name([_text_events(deduped), _call_events(deduped, tools)]), "event"
    )

    # Link and number events without their JSON payload so that it is shuffled only once.
    metadata = events.drop("json")
    is_message = F.col("kind") == MESSAGE
    columns = [
        "event",
        "conv_id",
        "anchor",
        "place",
        "kind",
        "call_id",
        "copies",
        "problems",
    ]
    keyed_events = union_by_name(
        [
            metadata.filter(is_message)
            .withColumn("anchor", F.col("place"))
            .select(*columns),
            _link_calls_to_results(metadata.filter(~is_message)).select(*columns),
        ]
    )
    ordered = OrderedGroups(events, "conv_id").scan(
        keyed_events, ["anchor", "kind", "place"], {"number": position()}
    )
    return ordered.join(events.select("event", "json"), "event").selectExpr(
        "conv_id",
        "number - 1 AS position",
        "place.turn",
        "kind",
        "call_id",
        "json",
        "copies",
        "problems",
    )


def build_transcripts(formatted: DataFrame, part_rows: int = 1024) -> DataFrame:
    """Aggregate each conversation into numbered JSON arrays of at most `part_rows` entries.

    Returns `conv_id`, `part`, `json` and `is_valid`, which is false if any entry in the part has
    `problems`.
    """
    entries = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return formatted.groupBy(
        "conv_id", F.expr(f"position div {part_rows}").alias("part")
    ).agg(
        F.concat(F.lit("["), F.array_join(entries, ","), F.lit("]")).alias("json"),
        F.bool_and(F.size("problems") == 0).alias("is_valid"),
    )
