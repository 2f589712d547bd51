"""Repairing the roles of conversations and rendering them for training.

A legal conversation is an optional system turn, then user and assistant in
turn, the user first. Each turn may be kept, merged with the one before,
relabelled, or preceded by an empty turn; dynamic programming over the states of
this automaton finds the cheapest repair.

Costs between states add up along a conversation in any grouping, so one that is
spread over several tasks is repaired in two steps: each part reports what it
costs from every state to every other, then the cheapest chain of states is
handed back to the parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.store import stored

#: States are the role of the last turn; 0 is the start, and the number of an unknown role.
ROLES = ("", "system", "user", "assistant")
OTHER_NAMES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant"}
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
KEEP, MERGE, INSERT, RELABEL = range(4)
COST = {KEEP: 0, MERGE: 2, INSERT: 3, RELABEL: 5}
#: Any label suits a turn whose role is unknown.
UNKNOWN_COST = 1
NEVER = 1 << 40


def _moves(role: int) -> list[tuple[int, int, int, int]]:
    """Cheapest way from each state to each other over a turn: (from, to, cost, action)."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for state in range(4):
        options = [(t, COST[KEEP], KEEP) for t in NEXT[state] if t == role]
        options += [(t, COST[RELABEL] if role else UNKNOWN_COST, RELABEL) for t in NEXT[state] if t != role]
        options += [(role, COST[INSERT], INSERT) for empty in NEXT[state] if role in NEXT[empty]]
        if state and state == role:
            options.append((state, COST[MERGE], MERGE))
        for to, cost, action in options:
            best[state, to] = min(best.get((state, to), (NEVER, 0)), (cost, action))
    return [(a, b, *way) for (a, b), way in sorted(best.items())]


MOVES = [_moves(role) for role in range(4)]


def repair(roles: list[int], start: int = 0, end: int | None = None) -> tuple[int, list[tuple[int, int, int]]]:
    """Least cost of making turns legal, and per turn the state before, the new role and the action.

    ``end`` fixes the last state; else any will do. Ties go to the smaller state.
    """
    costs, back = [NEVER] * 4, []
    costs[start] = 0
    for role in roles:
        new, came = [NEVER] * 4, [(0, 0)] * 4
        for a, b, cost, action in MOVES[role]:
            if costs[a] + cost < new[b]:
                new[b], came[b] = costs[a] + cost, (a, action)
        costs = new
        back.append(came)
    state = min(range(4), key=costs.__getitem__) if end is None else end
    total, steps = costs[state], []
    for came in reversed(back):
        before, action = came[state]
        steps.append((before, state, action))
        state = before
    return total, steps[::-1]


def transfer(roles: list[int]) -> list[int]:
    """Least cost of turns from every state to every other, row by row."""
    out = []
    for start in range(4):
        costs = [NEVER] * 4
        costs[start] = 0
        for role in roles:
            new = [NEVER] * 4
            for a, b, cost, _ in MOVES[role]:
                new[b] = min(new[b], costs[a] + cost)
            costs = new
        out += costs
    return out


def chain(parts: list[list[int]]) -> list[tuple[int, int]]:
    """States at both ends of each part on the cheapest way through all."""
    costs, back = [0, NEVER, NEVER, NEVER], []
    for part in parts:
        ways = [min((costs[a] + part[4 * a + b], a) for a in range(4)) for b in range(4)]
        costs = [cost for cost, _ in ways]
        back.append([a for _, a in ways])
    state, out = min(range(4), key=costs.__getitem__), []
    for came in reversed(back):
        out.append((came[state], state))
        state = came[state]
    return out[::-1]


def render(steps: list[tuple[int, int, int]], texts: list[str | None], last: bool = True) -> str:
    """Repaired turns between markers; markers within texts are broken up by a space.

    A turn is closed when the next one opens, so the parts of a conversation can
    be joined as they are.
    """
    out = []
    for (before, role, action), text in zip(steps, texts):
        safe = (text or "").replace("<|", "< |")
        if action == MERGE:
            out.append(f"\n{safe}")
            continue
        if before:
            out.append("<|im_end|>\n")
        if action == INSERT:
            empty = next(e for e in NEXT[before] if role in NEXT[e])
            out.append(f"<|im_start|>{ROLES[empty]}\n<|im_end|>\n")
        out.append(f"<|im_start|>{ROLES[role]}\n{safe}")
    return "".join(out) + ("<|im_end|>\n" if last and steps else "")


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Consecutive rows with equal first columns, also across batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, run in groupby(rows, key=lambda row: row[:keys]):
        yield key, [row[keys:] for row in run]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size >= 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def role_number(role: F.Column) -> F.Column:
    name = F.lower(F.trim(role))
    known = F.create_map(*[F.lit(x) for i, r in enumerate(ROLES) if i for x in (r, i)], *[F.lit(x) for k, v in OTHER_NAMES.items() for x in (k, ROLES.index(v))])
    return F.coalesce(F.try_element_at(known, F.coalesce(name, F.lit(""))), F.lit(0))


def format_chats(turns: DataFrame, most_turns: int = 10_000) -> DataFrame:
    """Repair and render conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in the
    order of ``turn``, null first; repeated rows count once, and other turns of the
    same number follow each other in a fixed order. Returns ``conv_id``, ``part``,
    ``rendered``, ``turns``, ``merged``, ``inserted``, ``relabelled`` and ``cost``. A
    conversation of up to ``most_turns`` turns is one row with part 0. A longer one
    may be dealt to several tasks: then its texts, joined by part, are the whole.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select("conv_id", "turn", role_number(F.col("role")).alias("role"), "text").distinct()
    rows = rows.withColumn("tie", F.xxhash64("role", "text"))
    long = turns.groupBy("conv_id").count().filter(F.col("count") > most_turns).select(F.col("conv_id").alias("_long"), F.lit(True).alias("_split"))
    rows = rows.join(long, F.col("conv_id").eqNullSafe(F.col("_long")), "left")
    # Without a place of their own, the turns of a conversation stay in one range.
    place = [F.when(F.col("_split"), F.col(c)) for c in ("turn", "tie")]
    dealt = stored(
        rows.repartitionByRange(parts, "conv_id", *place)
        .drop("_long", "_split")
        .withColumn("part", F.spark_partition_id()),
        "chats",
    )
    spread = (
        dealt.groupBy("conv_id").agg(F.min("part").alias("_first"), F.max("part").alias("_last")).filter("_first < _last")
    )
    cost_schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("costs", pa.list_(pa.int64()))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((*key, transfer([r for (r,) in run])) for key, run in _runs(batches, 2)), cost_schema)

    def in_order(table: DataFrame) -> DataFrame:
        return table.repartition(parts, "conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "tie")

    # A conversation is spread only where two ranges meet: fewer rows than twice the tasks.
    same = dealt["conv_id"].eqNullSafe(spread["conv_id"])
    weighed = in_order(dealt.join(F.broadcast(spread), same, "left_semi")).select("conv_id", "part", "role")
    chains: dict = {}
    for row in weighed.mapInArrow(weigh, "conv_id long, part int, costs array<long>").collect():
        chains.setdefault(row.conv_id, []).append((row.part, row.costs))
    ends = {}
    for conv_id, found in chains.items():
        found.sort()
        for n, ((part, _), states) in enumerate(zip(found, chain([costs for _, costs in found]))):
            ends[conv_id, part] = (n, *states, n == len(found) - 1)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int32()), ("rendered", pa.string())]
        + [(n, pa.int64()) for n in ("turns", "merged", "inserted", "relabelled", "cost")]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for key, run in _runs(batches, 2):
                number, start, end, last = ends.get(key, (0, 0, None, True))
                cost, steps = repair([role for role, _ in run], start, end)
                actions = [action for _, _, action in steps]
                counts = (actions.count(a) for a in (MERGE, INSERT, RELABEL))
                yield key[0], number, render(steps, [text for _, text in run], last), len(run), *counts, cost

        return _batches(repaired(), schema)

    return in_order(dealt).select("conv_id", "part", "role", "text").mapInArrow(
        write,
        "conv_id long, part int, rendered string, turns long, merged long, inserted long, relabelled long, cost long",
    )
