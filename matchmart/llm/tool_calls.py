"""Format chat logs with tool use for training: link, order, validate and serialise events.

A log has one row per message: conv_id, turn, role, text, tool_calls (a list of id, name and arguments as JSON text)
and tool_call_id. A message with the role "tool" or a tool_call_id is the result of the call with that id in its
conversation. Arguments may reference another call's result as {"$result": "<call id>"}.

All processing is done at event level, so it tolerates any skew in conversation size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.call_order import POSITION_TYPE, schedule_calls
from matchmart.llm.runtime import Materializer, lookup_join, prepare_session, scratch
from matchmart.llm.tool_arguments import (
    Schema,
    canonical,
    check_schema,
    parse_strict_json,
    iter_references,
    iter_violations,
)
from matchmart.operators.timeline import Timeline

_MAX_TURN = 2**63 - 1
_CALL_KEY = ["conversation", "call_id"]
# Sort columns for the original log order. The content digest breaks ties between events with the same turn and slot.
_LOG_ORDER_COLUMNS = ("logged_turn", "slot", "digest")
_EVENT_TYPE = "struct<kind: string, call_id: string, name: string, content: string>"


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema], block_turns: int = 4096
) -> DataFrame:
    """Link tool calls to their results and return one row per event.

    The output columns are conv_id, position, turn, kind (message, call, result), call_id, name, problems and json.

    `tool_schemas` maps each tool to its JSON Schema. Positions are zero-based and preserve log order, except that a
    result follows its call, and a call follows the results it references. `name` is the tool name, which a result
    inherits from its call, and `json` is the event in canonical form. Invalid events are kept and flagged in `problems`:

    - calls: missing_id, duplicate_id, unanswered, unknown_tool, malformed_arguments, "<path>: <keyword>" for each
      schema violation, unknown_reference, and cyclic_reference (the call then keeps its logged position);
    - results: missing_id, duplicate_id, and orphan if no call has a matching id.

    When events share an id, the first call is linked to the first result. Duplicate rows are removed, null conv_ids
    form one conversation, null turns sort last, and null texts and roles stay null. Messages in the same turn are
    ordered by content hash. Other columns are ignored, and an empty log returns no rows.
    """
    for schema in tool_schemas.values():
        check_schema(schema)
    with scratch(prepare_session(messages.sparkSession)) as materialize:
        events = materialize(
            _serialise_events(_explode_events(messages), dict(tool_schemas))
        )
        links = _resolve_link_order(
            materialize(_join_calls_to_results(events)), materialize, block_turns
        )
        events_with_id = lookup_join(
            events.filter("call_id IS NOT NULL"), links, _CALL_KEY, _LOG_ORDER_COLUMNS
        )
        linked_events = events_with_id.unionByName(
            events.filter("call_id IS NULL"), allowMissingColumns=True
        )
        timeline = Timeline.of(
            _judged(linked_events), ["conversation"], ["place", *_LOG_ORDER_COLUMNS]
        )
    numbered_events = timeline.totals(position=F.lit(1)).rows
    return numbered_events.select(
        "conv_id", "position", "turn", "kind", "call_id", "name", "problems", "json"
    )


def build_transcripts(events: DataFrame, events_per_part: int = 1024) -> DataFrame:
    """Aggregate linked events into canonical JSON arrays, splitting long conversations into parts.

    The output columns are conv_id, part, json and n_problems.
    """
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", F.expr(f"position div {events_per_part}").alias("part")
    ).agg(
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
        F.sum(F.size("problems")).alias("n_problems"),
    )


def _explode_events(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and explode them into events.

    Slot 0 holds the text or result, and later slots hold the calls. Messages that contain only calls have no slot 0.
    """
    columns = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    is_result = F.col("role").eqNullSafe("tool") | F.col("tool_call_id").isNotNull()

    def to_event(*fields: Column) -> Column:
        return F.struct(
            *(F.make_valid_utf8(field.cast("string")) for field in fields)
        ).cast(_EVENT_TYPE)

    body = to_event(
        F.when(is_result, "result").otherwise("message"),
        F.col("tool_call_id"),
        F.lit(None),
        F.col("text"),
    )
    calls = F.transform(
        "tool_calls",
        lambda call: to_event(
            F.lit("call"), call["id"], call["name"], call["arguments"]
        ),
    )
    rows = messages.select(*columns).distinct()
    rows = rows.select(
        "conv_id",
        "turn",
        F.make_valid_utf8("role").alias("role"),
        F.to_json(F.array("conv_id")).alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("logged_turn"),
        F.xxhash64(F.to_json(F.struct(*columns))).alias("digest"),
        F.coalesce(F.size("tool_calls") > 0, F.lit(False)).alias("calls"),
        F.posexplode(F.concat(F.array(body), F.coalesce(calls, F.array()))).alias(
            "slot", "event"
        ),
    )
    rows = rows.filter(
        "NOT (calls AND event.kind = 'message' AND coalesce(event.content, '') = '')"
    )
    return rows.select(
        "conv_id", "turn", "conversation", *_LOG_ORDER_COLUMNS, "role", "event.*"
    )


def _serialise_events(events: DataFrame, tool_schemas: dict[str, Schema]) -> DataFrame:
    """Replace each event's role and content with its canonical JSON, validation errors and referenced call ids."""
    output_types = {
        "json": pa.string(),
        "faults": pa.list_(pa.string()),
        "needs": pa.list_(pa.string()),
    }

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = (
                batch[name].to_pylist()
                for name in ("kind", "role", "call_id", "name", "content")
            )
            output_columns = zip(
                *(
                    _serialise_and_validate_event(*event, tool_schemas)
                    for event in zip(*fields)
                )
            )
            batch = batch.drop_columns(["role", "content"])
            for (name, arrow_type), values in zip(output_types.items(), output_columns):
                batch = batch.append_column(name, pa.array(values, arrow_type))
            yield batch

    base_ddl = events.drop("role", "content").schema.toNullable().toDDL()
    return events.mapInArrow(
        serialise_batches,
        f"{base_ddl}, json string, faults array<string>, needs array<string>",
    )


def _serialise_and_validate_event(
    kind: str,
    role: str | None,
    call_id: str | None,
    name: str | None,
    content: str | None,
    tool_schemas: dict[str, Schema],
) -> tuple[str, list[str], list[str]]:
    if kind == "message":
        return canonical({"type": "message", "role": role, "content": content}), [], []
    if kind == "result":
        return (
            canonical({"type": "tool_result", "id": call_id, "content": content}),
            [],
            [],
        )
    call = {"type": "tool_call", "id": call_id, "name": name}
    errors = [] if name in tool_schemas else ["unknown_tool"]
    try:
        arguments = parse_strict_json(content or "{}")
        # The UTF-8 round trip rejects lone surrogates, which JSON escapes can produce.
        line = canonical(call | {"arguments": arguments}).encode().decode()
        return (
            line,
            [*errors, *iter_violations(arguments, tool_schemas.get(name, True))],
            sorted(set(iter_references(arguments))),
        )
    except (ValueError, RecursionError):
        return (
            canonical(call | {"unparsed_arguments": content}),
            [*errors, "malformed_arguments"],
            [],
        )


def _join_calls_to_results(events: DataFrame) -> DataFrame:
    """Hash-join each id's first call to its first result. Both sides are pre-aggregated to avoid hot keys."""
    events_with_id = events.filter("call_id IS NOT NULL")
    log_order = F.struct(*_LOG_ORDER_COLUMNS)
    first_call = F.min(
        F.struct(log_order.alias("first_call"), F.col("name").alias("tool"), "needs")
    ).alias("call")
    calls = (
        events_with_id.filter("kind = 'call'")
        .groupBy(*_CALL_KEY)
        .agg(first_call)
        .select(*_CALL_KEY, "call.*")
    )
    results = (
        events_with_id.filter("kind = 'result'")
        .groupBy(*_CALL_KEY)
        .agg(F.min(log_order).alias("first_result"))
    )
    return calls.join(results.hint("shuffle_hash"), _CALL_KEY, "full")


def _build_sort_key(turn: Column | str, depth: int) -> Column:
    return F.struct(turn, F.lit(depth)).cast(POSITION_TYPE)


def _resolve_link_order(
    links: DataFrame, materialize: Materializer, block_turns: int
) -> DataFrame:
    """Compute the call and result positions of each link, and flag dangling and cyclic references."""
    call_turn = F.col("first_call.logged_turn")
    result_turn = F.col("first_result.logged_turn")
    default_result_pos = F.greatest(
        _build_sort_key(call_turn, 1), _build_sort_key(result_turn, 0)
    )
    calls = links.filter("first_call IS NOT NULL")
    references = calls.select(
        *_CALL_KEY,
        call_turn.alias("turn"),
        result_turn.alias("result_turn"),
        F.explode("needs").alias("needed"),
    )
    targets = calls.select(
        "conversation",
        F.col("call_id").alias("needed"),
        (F.size("needs") == 0).alias("is_free"),
        default_result_pos["turn"].alias("done_turn"),
        default_result_pos["depth"].alias("done_depth"),
    )
    dependencies = materialize(
        lookup_join(
            references, targets, ["conversation", "needed"], ["call_id"], "left"
        )
    )
    # A dangling reference doesn't block its call: it counts as ready just before the call's own turn.
    ready_pos = F.when(F.col("is_free").isNull(), _build_sort_key("turn", -1))
    ready_pos = ready_pos.when(
        F.col("is_free"), F.struct("done_turn", "done_depth").cast(POSITION_TYPE)
    )
    positions = schedule_calls(
        dependencies.select(*references.columns, ready_pos.alias("ready")),
        materialize,
        block_turns,
    )
    dependent_calls = dependencies.groupBy(*_CALL_KEY).agg(
        F.bool_or(F.col("is_free").isNull()).alias("dangles")
    )
    scheduled_links = links.join(
        dependent_calls.join(positions, _CALL_KEY, "left"), _CALL_KEY, "left"
    )
    call_pos = F.coalesce("place", _build_sort_key(call_turn, 0))
    result_pos = F.coalesce("done", default_result_pos)
    return materialize(
        scheduled_links.select(
            *_CALL_KEY,
            "tool",
            "dangles",
            (F.col("dangles").isNotNull() & F.col("place").isNull()).alias("is_cyclic"),
            F.col("first_call.digest").alias("call_digest"),
            F.col("first_call.slot").alias("call_slot"),
            F.col("first_result.digest").alias("result_digest"),
            *(call_pos[field].alias(f"call_{field}") for field in ("turn", "depth")),
            *(
                result_pos[field].alias(f"result_{field}")
                for field in ("turn", "depth")
            ),
        )
    )


def _judged(linked_events: DataFrame) -> DataFrame:
    """Derive each event's sort key, tool name and validation problems from its joined link."""
    is_call = F.expr("kind = 'call' AND digest <=> call_digest AND slot <=> call_slot")
    is_result = F.expr("kind = 'result' AND digest <=> result_digest")
    sort_key = (
        F.when(is_call, F.struct("call_turn", "call_depth").cast(POSITION_TYPE))
        .when(is_result, F.struct("result_turn", "result_depth").cast(POSITION_TYPE))
        .otherwise(_build_sort_key("logged_turn", 0))
    )
    conditions = {
        "missing_id": F.expr("kind != 'message' AND call_id IS NULL"),
        "duplicate_id": F.col("call_id").isNotNull() & ~is_call & ~is_result,
        "unanswered": is_call & F.col("result_digest").isNull(),
        "orphan": is_result & F.col("call_digest").isNull(),
        "unknown_reference": is_call & F.col("dangles"),
        "cyclic_reference": is_call & F.col("is_cyclic"),
    }
    link_problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return linked_events.select(
        *(
            "conv_id",
            "turn",
            "kind",
            "call_id",
            "json",
            "conversation",
            *_LOG_ORDER_COLUMNS,
        ),
        sort_key.alias("place"),
        F.when(F.col("kind") == "result", F.col("tool"))
        .otherwise(F.col("name"))
        .alias("name"),
        F.concat(link_problems, "faults").alias("problems"),
    )
