"""Chat transcripts with repaired roles, rendered for training.

A legal conversation is an optional system turn, then user and assistant in turn.
Where roles break that, the cheapest repair is found by dynamic programming over an
automaton whose state is the role of the last turn written: a turn can be merged into
the one before, take another role, or be preceded by an empty turn.

A long conversation is cut into blocks of turns. Each block is first reduced to the
cost of getting from every state to every other; chaining those small tables tells
every block the states it begins and ends in, and blocks are then rendered on their
own. So no task ever holds a whole conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn
# Roles that may follow each state.
_NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
_STATES = (0, 1, 2, START)


@dataclass(frozen=True)
class RepairOptions:
    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    block_turns: int = 512


def _moves(options: RepairOptions) -> dict[tuple[int, int], tuple[float, str, int]]:
    """For each (state, role to write): the cost, and the merge or inserted role that it takes."""
    moves = {}
    for state in _STATES:
        for role in range(3):
            if role in _NEXT[state]:
                moves[state, role] = (0.0, "", -1)
            elif role == state:
                moves[state, role] = (options.merge, "merge", -1)
            else:
                between = [x for x in _NEXT[state] if x != 0 and role in _NEXT[x]]
                if between:
                    moves[state, role] = (options.insert, "insert", between[0])
    return moves


def _walk(roles: list[int], entry: int, options: RepairOptions) -> tuple[dict[int, float], list[dict[int, tuple[int, int]]]]:
    """Least cost of each state after ``roles``, and for every turn the way there."""
    moves, costs, ways = _moves(options), {entry: 0.0}, []
    for observed in roles:
        after: dict[int, float] = {}
        way: dict[int, tuple[int, int]] = {}
        for state in sorted(costs):
            for role in range(3):
                if (state, role) in moves:
                    cost = costs[state] + moves[state, role][0] + options.relabel * (role != observed)
                    if cost < after.get(role, np.inf):
                        after[role], way[role] = cost, (state, role)
        costs = after
        ways.append(way)
    return costs, ways


def repair(roles: list[int], entry: int, leave: int, options: RepairOptions) -> list[tuple[int, str, int]]:
    """For each turn the role to write, and the merge or inserted role before it."""
    moves, (_, ways), state, out = _moves(options), _walk(roles, entry, options), leave, []
    for way in reversed(ways):
        before, role = way[state]
        out.append((role, *moves[before, role][1:]))
        state = before
    return out[::-1]


def _opened(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


def _rendered(turns: list[dict], entry: int, leave: int, last: bool, options: RepairOptions) -> tuple[str, int]:
    """The block's text, and how many of its turns were changed."""
    parts, changed = [], 0
    close = "<|im_end|>\n"
    state = entry
    for turn, (role, kind, between) in zip(turns, repair([t["role"] for t in turns], entry, leave, options), strict=True):
        text = (turn["text"] or "").replace("<|", "<\\|")  # markers in a text stay text
        changed += bool(kind) or role != turn["role"]
        if kind == "merge":
            parts.append("\n" + text)
        else:
            parts.append(close if state != START else "")
            parts.append(_opened(between) + close if kind == "insert" else "")
            parts.append(_opened(role) + text)
        state = role
    return "".join(parts) + (close if last else ""), changed


def _blocks(conversations: DataFrame, options: RepairOptions) -> DataFrame:
    """The turns of each conversation in order, about ``block_turns`` to a block.

    Turn numbers may have gaps or be missing, so blocks go by how many turns come before.
    That is counted for ranges of turn numbers; only ranges after the first block, which
    few conversations have, are looked up again.
    """
    number = F.col("turn").cast("long")
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim(F.col("role").cast("string")))) - 1
    turn = F.struct(number.alias("turn"), F.coalesce(role, F.lit(-1)).cast("int").alias("role"), F.col("text").cast("string").alias("text"))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(number / options.block_turns).alias("range"),
        turn.alias("t"),
    )
    earlier = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("range")).rowsBetween(Window.unboundedPreceding, -1)
    later = (
        turns.groupBy("conv_id", "range")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("conv_id", "range", F.floor(F.sum("n").over(earlier) / options.block_turns).alias("block"))
        .filter("block > 0")
    )
    t, b = turns.alias("t"), later.alias("b")
    return (
        t.join(b, F.expr("t.conv_id <=> b.conv_id and t.range = b.range"), "left")
        .select("t.conv_id", F.coalesce("b.block", F.lit(0)).alias("block"), "t.t")
        .groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )


def rendered_chats(conversations: DataFrame, options: RepairOptions = RepairOptions()) -> DataFrame:
    """``conv_id``, ``part``, ``text``, ``n_turns`` and ``n_repaired``.

    The texts of a conversation's parts, joined by ``part``, are its rendering. One of
    up to ``block_turns`` turns has the one part 0, whatever its turn numbers; a longer
    one has a part for about every ``block_turns`` turns. Turns go by ``turn``, NULL first, then
    by role and text where ``turn`` repeats. A turn with an unknown or no role takes the role that
    costs least; a NULL text is empty. Rows without ``conv_id`` are one conversation.
    Other columns are ignored.
    """
    blocks = _blocks(conversations, options)

    def costs(batches):
        for batch in batches:
            out = []
            for turns in batch.column(2).to_pylist():
                table = np.full((4, 4), np.inf)
                for entry in _STATES:
                    for state, cost in _walk([t["role"] for t in turns], entry, options)[0].items():
                        table[entry, state] = cost
                out.append(table.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.float64()))], names=["conv_id", "block", "costs"]
            )

    def chain(batches):
        for batch in batches:
            rows = []
            for conv_id, tables in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                best, ways = np.where(np.arange(4) == START, 0.0, np.inf), []
                for table in tables:
                    ahead = best[:, None] + np.reshape(table["costs"], (4, 4))
                    ways.append(ahead.argmin(0))
                    best = ahead.min(0)
                leave, found = int(best.argmin()), []
                for part in range(len(tables) - 1, -1, -1):
                    entry = int(ways[part][leave])
                    found.append((conv_id, tables[part]["block"], part, entry, leave, part == len(tables) - 1))
                    leave = entry
                rows += found
            names = ["conv_id", "block", "part", "entry", "leave", "last"]
            kinds = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.bool_()]
            columns = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    roles_only = blocks.select("conv_id", "block", F.transform("turns", lambda t: F.struct(t["role"].alias("role"))).alias("turns"))
    tables = roles_only.mapInArrow(costs, "conv_id long, block long, costs array<double>")
    plan = (
        tables.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("tables"))
        .mapInArrow(chain, "conv_id long, block long, part long, entry int, leave int, last boolean")
    )

    def render(batches):
        for batch in batches:
            out = [
                _rendered(r["turns"], r["entry"], r["leave"], r["last"], options)
                for r in batch.select(["turns", "entry", "leave", "last"]).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([t for t, _ in out], pa.string()),
                    pa.compute.cast(pa.compute.list_value_length(batch.column(2)), pa.int64()),
                    pa.array([n for _, n in out], pa.int64()),
                ],
                names=["conv_id", "part", "text", "n_turns", "n_repaired"],
            )

    b, p = blocks.alias("b"), plan.alias("p")
    return (
        b.join(p, F.expr("b.conv_id <=> p.conv_id and b.block = p.block"))
        .select("b.conv_id", "part", "turns", "entry", "leave", "last")
        .mapInArrow(render, "conv_id long, part long, text string, n_turns long, n_repaired long")
    )
