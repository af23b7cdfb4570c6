"""Repair the order of roles in conversations at least cost, and render them for training.

A legal conversation may open with one system turn and then alternates user
and assistant, user first. A message can start a turn of its own role, be
merged into the turn before, be relabelled, or have an empty turn put before
it. Dynamic programming over the legal states picks the cheapest repair of the
whole conversation; equal costs go to the state first in `ROLES`.

Very long conversations are cut into runs of bounded size. The cost of a run
from each state to each other is a small table, and these tables chain like
the messages themselves, so the repair is still the cheapest for the whole.

Messages go in order of `turn`, then role and text; null turns come first. A
null or unknown role must be relabelled. Null texts are empty. Repeated rows
are separate messages. Rows with a null `conv_id` form one conversation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.session import staged

ROLES = ("system", "user", "assistant")
START = len(ROLES)
FOLLOWERS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL = 1, 2, 3
RUN_ROWS = 20_000

_IMPOSSIBLE = 1 << 60
_MESSAGE_SCHEMA = "conv_id {id}, place long, turn long, role string, repaired_role string, action string, rendered string"


def _steps() -> dict[int | None, list[tuple[int, int, int, str]]]:
    """For each given role: (cost, state before, state after, action) of every way to take a message."""
    steps = {}
    for given in (*range(len(ROLES)), None):
        found = []
        for before, followers in FOLLOWERS.items():
            ways = [(0, after, "keep") for after in followers]
            ways += [(INSERT, after, "insert") for middle in followers for after in FOLLOWERS[middle] if middle != 0]
            ways += [(MERGE, before, "merge")] if before != START else []
            for cost, after, action in ways:
                same = given == after
                found.append((cost + (0 if same else RELABEL), before, after, action if same else action + "+relabel"))
        steps[given] = sorted(found)
    return steps


_STEPS = _steps()


def advance(costs: list[int], role: str | None) -> tuple[list[int], list[tuple[int, str]]]:
    """Cheapest cost of each state after one more message, with the state before and the action that gave it."""
    after_costs, came = [_IMPOSSIBLE] * (START + 1), [(START, "")] * (START + 1)
    for cost, before, after, action in _STEPS[ROLES.index(role) if role in ROLES else None]:
        if costs[before] + cost < after_costs[after]:
            after_costs[after], came[after] = costs[before] + cost, (before, action)
    return after_costs, came


def _only(state: int) -> list[int]:
    return [0 if i == state else _IMPOSSIBLE for i in range(START + 1)]


def repair(roles: list[str | None], entry: int = START, leave: int | None = None) -> list[tuple[int, int, str]]:
    """(state before, state after, action) of each message on the cheapest way from `entry`, to `leave` if given."""
    costs, trail = _only(entry), []
    for role in roles:
        costs, came = advance(costs, role)
        trail.append(came)
    state = costs.index(min(costs)) if leave is None else leave
    path = []
    for came in reversed(trail):
        before, action = came[state]
        path.append((before, state, action))
        state = before
    return path[::-1]


def _opening(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


_CLOSING = "<|im_end|>\n"


def render(before: int, after: int, action: str, text: str | None, last: bool) -> str:
    """A message's part of the rendered conversation; the parts in order make up the whole."""
    body = (text or "").replace("<|", "< |")
    if action.startswith("merge"):
        start = "\n\n"
    else:
        start = ("" if before == START else _CLOSING) + _opening(after)
        if action.startswith("insert"):
            middle = next(role for role in FOLLOWERS[before] if role and after in FOLLOWERS[role])
            start = ("" if before == START else _CLOSING) + _opening(middle) + _CLOSING + _opening(after)
    return start + body + (_CLOSING if last else "")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each run; a run's rows follow each other, over the ends of batches too."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in itertools.groupby(rows, key=lambda row: (row["conv_id"], row["run"])):
        yield [*group]


def _with_first(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of the conversations' ids, and all batches; null where there are none."""
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (first.schema.field("conv_id").type, itertools.chain([first], batches))


def _cost_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run, the cost from each state to each state."""
    kind, batches = _with_first(batches)
    schema = pa.schema([("conv_id", kind), ("run", pa.int64()), ("costs", pa.list_(pa.int64()))])
    for run in _runs(batches):
        table = []
        for entry in range(START + 1):
            costs = _only(entry)
            for row in run:
                costs, _ = advance(costs, row["role"])
            table += costs
        yield pa.RecordBatch.from_pylist([{"conv_id": run[0]["conv_id"], "run": run[0]["run"], "costs": table}], schema)


def _chain(table: pa.Table) -> pa.Table:
    """States in which the cheapest way through a conversation enters and leaves each of its runs."""
    rows = table.sort_by("run").to_pylist()
    costs, trail = _only(START), []
    for row in rows:
        ways = [[(costs[a] + row["costs"][a * (START + 1) + b], a) for a in range(START + 1)] for b in range(START + 1)]
        best = [min(way) for way in ways]
        costs = [cost for cost, _ in best]
        trail.append([before for _, before in best])
    state = costs.index(min(costs))
    for row, came in zip(reversed(rows), reversed(trail)):
        row["leave"], row["entry"] = state, came[state]
        state = came[state]
    kinds = pa.schema([table.schema.field("conv_id"), ("run", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32())])
    return pa.Table.from_pylist([{name: row[name] for name in kinds.names} for row in rows], schema=kinds)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_kind, batches = _with_first(batches)
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    for run in _runs(batches):
        entry = run[0]["entry"]
        path = repair([row["role"] for row in run], START if entry is None else entry, run[0]["leave"])
        rendered = [
            (row["place"], row["turn"], row["role"], ROLES[after], action, render(before, after, action, row["text"], row["place"] == row["last"]))
            for row, (before, after, action) in zip(run, path)
        ]
        ids = pa.array([row["conv_id"] for row in run], id_kind)
        columns = [ids, *(pa.array(column, kind) for column, kind in zip(zip(*rendered), kinds))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "turn", "role", "repaired_role", "action", "rendered"])


def format_conversations(messages: DataFrame) -> DataFrame:
    """Every message with its repaired role, the action taken, and its part of the rendered conversation.

    The parts of a conversation in order of `place` are its training text.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text"]
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = staged(ordered, "messages").withColumn("run", F.floor(F.col("place") / RUN_ROWS))
    together = ["conv_id", "run"]
    sizes = placed.groupBy(*together).agg(F.max("place").alias("run_last"))
    whole = Window.partitionBy("conv_id")
    runs = staged(sizes.withColumns({"last": F.max("run_last").over(whole), "runs": F.count("*").over(whole)}), "runs")
    runs = runs.select(F.col("conv_id").alias("c"), F.col("run").alias("r"), "last", "runs")
    known = placed.join(runs, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("run") == F.col("r"))).drop("c", "r")
    long_runs = known.where("runs > 1").select("conv_id", "run", "place", "role")
    tables = long_runs.repartition(*together).sortWithinPartitions(*together, "place").mapInArrow(
        _cost_tables, f"conv_id {kind}, run long, costs array<long>"
    )
    states = tables.groupBy("conv_id").applyInArrow(_chain, f"conv_id {kind}, run long, entry int, leave int")
    states = states.withColumnsRenamed({"conv_id": "c", "run": "r"})
    planned = known.join(states, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("run") == F.col("r")), "left").drop("c", "r", "runs")
    grouped = planned.repartition(*together).sortWithinPartitions(*together, "place")
    return grouped.mapInArrow(_repaired, _MESSAGE_SCHEMA.format(id=kind))
