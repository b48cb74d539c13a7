"""Topological sort of tool calls that depend on each other's results.

A position in a conversation is (turn, depth). Each event starts at its logged turn with depth 0, and moves only
when a dependency requires it: to one level deeper than its latest dependency.

Kahn's algorithm runs on blocks of consecutive turns, so a dependency chain of any length within a block resolves in
one pass, and no task has to hold a whole conversation. Between passes, a join propagates positions across blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.runtime import Materializer, lookup_join

POSITION_TYPE = "struct<turn: long, depth: long>"

_POSITION_ARROW_TYPE = pa.struct([("turn", pa.int64()), ("depth", pa.int64())])
_SCHEDULED_SCHEMA = pa.schema(
    [
        ("conversation", pa.string()),
        ("call_id", pa.string()),
        ("place", _POSITION_ARROW_TYPE),
        ("done", _POSITION_ARROW_TYPE),
    ]
)


def schedule_calls(
    dependencies: DataFrame, materialize: Materializer, turns_per_block: int
) -> DataFrame:
    """Schedule every call that is neither part of a cycle nor downstream of one.

    `dependencies` has one row per dependency: conversation, call_id, turn, result_turn (null without a result), the
    upstream call (`needed`) and its result position (`ready`, null if the upstream call has dependencies itself).

    Returns conversation, call_id, the call's position (`place`) and its result position (`done`).
    """

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        scheduled = (
            call
            for _, block in groupby(rows, itemgetter("conversation", "block"))
            for call in _schedule_block(block)
        )
        for calls in batched(scheduled, 10_000):
            yield pa.RecordBatch.from_pylist(list(calls), _SCHEDULED_SCHEMA)

    schema = f"conversation string, call_id string, place {POSITION_TYPE}, done {POSITION_TYPE}"
    pending = materialize(
        dependencies.withColumn("block", F.expr(f"turn div {turns_per_block}"))
    )
    pass_results = []
    while True:
        blocks = pending.repartition("conversation", "block").sortWithinPartitions(
            "conversation", "block"
        )
        pass_results.append(materialize(blocks.mapInArrow(schedule_partition, schema)))
        unscheduled = materialize(
            pending.join(pass_results[-1], ["conversation", "call_id"], "anti")
        )
        newly_resolved = pass_results[-1].selectExpr(
            "conversation", "call_id AS needed", "done"
        )
        updated = materialize(
            lookup_join(
                unscheduled,
                newly_resolved,
                ["conversation", "needed"],
                ["call_id"],
                "left",
            )
        )
        if updated.filter("done IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, pass_results)
        pending = updated.withColumn("ready", F.coalesce("ready", "done")).drop("done")


def _schedule_block(dependencies: Iterable[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """Schedule the calls in one block whose dependencies are already resolved or resolve within the block."""
    calls, positions = {}, {}
    in_degree: defaultdict[str, int] = defaultdict(int)
    dependants = defaultdict(list)

    def schedule_after(call_id: str, turn: int, depth: int) -> None:
        positions[call_id] = max(positions[call_id], (turn, depth + 1))

    for dependency in dependencies:
        calls[dependency["call_id"]] = dependency
        positions.setdefault(dependency["call_id"], (dependency["turn"], 0))
        if dependency["ready"]:
            schedule_after(dependency["call_id"], **dependency["ready"])
        else:
            in_degree[dependency["call_id"]] += 1
            dependants[dependency["needed"]].append(dependency["call_id"])

    ready_call_ids = [call_id for call_id in calls if not in_degree[call_id]]
    while ready_call_ids:
        call = calls[ready_call_ids.pop()]
        turn, depth = position = positions[call["call_id"]]
        result_position = max(
            (turn, depth + 1),
            (turn if call["result_turn"] is None else call["result_turn"], 0),
        )
        yield {
            "conversation": call["conversation"],
            "call_id": call["call_id"],
            "place": position,
            "done": result_position,
        }
        for dependant in dependants[call["call_id"]]:
            schedule_after(dependant, *result_position)
            in_degree[dependant] -= 1
            if not in_degree[dependant]:
                ready_call_ids.append(dependant)
