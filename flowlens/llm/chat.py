"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation is a walk through a small automaton: perhaps a system
turn, then user and assistant turns that alternate and begin with the user.
Every turn may be merged into the turn before it, given
another role, or preceded by an empty turn, each at a cost. Dynamic
programming finds the cheapest repair.

The costs of a stretch of turns form a matrix from the state before it to the
state after it, and matrices of neighbouring stretches combine. Conversations
of any length are thus repaired in stretches that different tasks hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import checkpointed

# What the last turn was.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
NEXT = {BEGIN: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 3.0, 2.0


def steps(role: str | None) -> list[tuple[int, int, float, str, tuple[int, ...]]]:
    """All (state before, state after, cost, action, empty turns put before) for a turn."""
    found = []
    own = ROLES.index(role) if role in ROLES[1:] else None
    for before in range(4):
        if before != BEGIN:
            found.append((before, before, MERGE + (RELABEL if own != before else 0), "merge", ()))
        paths = [(before, ())] + [(a, (a,)) for a in NEXT[before] if a != SYSTEM]
        for at, empty in paths:
            for after in NEXT[at]:
                relabel = after != own
                cost = INSERT * len(empty) + RELABEL * relabel
                found.append((before, after, cost, "relabel" if relabel else "keep", empty))
    return found


STEPS = {role: steps(role) for role in (*ROLES[1:], None)}


def matrix(role: str | None) -> np.ndarray:
    """The least cost of one turn between each two states."""
    costs = np.full((4, 4), np.inf)
    for before, after, cost, _, _ in STEPS[role]:
        costs[before, after] = min(costs[before, after], cost)
    return costs


MATRICES = {role: matrix(role) for role in STEPS}
# A lone system turn needs an empty user turn behind it.
ENDING = np.array([0.0, INSERT, 0.0, 0.0])
MISSING_END = {SYSTEM: (USER,)}


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The least costs through two stretches, one after the other."""
    return (first[:, :, None] + second[None, :, :]).min(axis=1)


def stretch_costs(rows: pa.Table) -> pa.Table:
    """The cost matrix of one stretch of a conversation."""
    costs = None
    for role in rows.sort_by("number")["role"].to_pylist():
        costs = MATRICES[role] if costs is None else combine(costs, MATRICES[role])
    return rows.slice(0, 1).select(["conv", "stretch"]).append_column("costs", pa.array([costs.ravel().tolist()]))


def meeting_states(rows: pa.Table) -> pa.Table:
    """The states in which the cheapest repair enters and leaves each stretch."""
    rows = rows.sort_by("stretch")
    matrices = [np.array(m).reshape(4, 4) for m in rows["costs"].to_pylist()]
    reached = [np.array([0.0, np.inf, np.inf, np.inf])]
    for costs in matrices:
        reached.append((reached[-1][:, None] + costs).min(axis=0))
    state = int((reached[-1] + ENDING).argmin())
    states = [state]
    for costs, before in zip(reversed(matrices), reversed(reached[:-1])):
        state = int((before + costs[:, state]).argmin())
        states.append(state)
    states.reverse()
    return (
        rows.select(["conv", "stretch"])
        .append_column("enter", pa.array(states[:-1], pa.int32()))
        .append_column("leave", pa.array(states[1:], pa.int32()))
        .append_column("last", pa.array([i == len(matrices) - 1 for i in range(len(matrices))]))
    )


def cheapest(roles: list[str | None], enter: int, leave: int | None) -> tuple[list[tuple], int]:
    """One step per turn, cheapest in sum, and the state after the last turn."""
    reached, back = {enter: 0.0}, []
    for role in roles:
        now: dict[int, float] = {}
        choice: dict[int, tuple] = {}
        for step in STEPS[role]:
            cost = reached.get(step[0], np.inf) + step[2]
            if cost < now.get(step[1], np.inf):
                now[step[1]], choice[step[1]] = cost, step
        reached = now
        back.append(choice)
    end = leave if leave is not None else min(reached, key=lambda s: reached[s] + ENDING[s])
    state, chosen = end, []
    for choice in reversed(back):
        chosen.append(choice[state])
        state = choice[state][0]
    return chosen[::-1], end


def render(role: int, text: str) -> str:
    """A turn under its role's mark; marks inside the text are broken up."""
    return f"<|{ROLES[role]}|>\n{text.replace('<|', '< |')}\n"


def repaired(roles: list[str | None], texts: list[str], enter: int, leave: int | None, last: bool) -> tuple:
    """Counts of merges, relabels and insertions, the cost, and the rendered turns."""
    chosen, end = cheapest(roles, enter, leave)
    out, merges, relabels, inserts = [], 0, 0, 0
    for (before, after, _, action, empty), role, text in zip(chosen, roles, texts):
        out += [render(state, "") for state in empty]
        inserts += len(empty)
        merges += action == "merge"
        relabels += ROLES[after] != role
        out.append(text.replace("<|", "< |") + "\n" if action == "merge" else render(after, text))
    if last:
        missing = MISSING_END.get(end, ())
        out += [render(state, "") for state in missing]
        inserts += len(missing)
    return merges, relabels, inserts, MERGE * merges + RELABEL * relabels + INSERT * inserts, "".join(out)


def repair_stretches(rows: pa.Table) -> pa.Table:
    """Repair all conversations, or parts of one, that lie in a stretch."""
    rows = rows.sort_by("number")
    found: dict[object, list[tuple]] = {}
    names = ("conv", "role", "text", "enter", "leave", "last", "stretch")
    for conv, *turn in zip(*(rows[c].to_pylist() for c in names)):
        found.setdefault(conv, []).append(turn)
    results = []
    for conv, turns in found.items():
        roles, texts, enter, leave, last, stretch = zip(*turns)
        whole = enter[0] is None
        results.append(
            (conv, stretch[0], len(turns))
            + repaired(list(roles), list(texts), BEGIN if whole else enter[0], leave[0], whole or last[0])
        )
    names = ("conv", "stretch", "n_turns", "n_merged", "n_relabelled", "n_inserted", "cost", "rendered")
    kinds = (rows.schema.field("conv").type, pa.int32(), *[pa.int64()] * 4, pa.float64(), pa.string())
    return pa.table({n: pa.array(list(x), k) for n, k, x in zip(names, kinds, zip(*results))})


def repair_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair and render every conversation.

    Returns the conversation column, ``part``, ``n_turns`` given,
    ``n_merged``, ``n_relabelled``, ``n_inserted``, their ``cost`` and the
    ``rendered`` text. A conversation has one row; only one that is longer
    than a task's share has several, whose texts follow each other by
    ``part``.

    Turns are ordered by number, those without one first, then by role and
    text. A missing text counts as empty. A missing or unknown role has to be
    replaced or merged. Repeated turns are turns like others.
    """
    kind = turns.schema[conversation_column].dataType.simpleString()
    role = F.lower(F.trim(turns[role_column]))
    ordered = (
        turns.select(
            turns[conversation_column].alias("conv"),
            turns[turn_column].alias("turn"),
            F.when(role.isin(*ROLES[1:]), role).alias("role"),
            F.coalesce(turns[text_column], F.lit("")).alias("text"),
        )
        .repartitionByRange("conv", "turn", "role", "text")
        .sortWithinPartitions("conv", "turn", "role", "text")
    )
    stored = checkpointed(
        ordered.select(
            "conv",
            "role",
            "text",
            F.spark_partition_id().alias("stretch"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    spread = stored.groupBy("conv").agg(F.min("stretch").alias("first"), F.max("stretch").alias("final"))
    spread = spread.select(F.col("conv").alias("long"), "first", "final")
    divided = stored.join(spread.where("first < final"), F.col("conv").eqNullSafe(F.col("long")), "left_semi")
    states = (
        divided.groupBy("conv", "stretch")
        .applyInArrow(stretch_costs, f"conv {kind}, stretch int, costs array<double>")
        .groupBy("conv")
        .applyInArrow(meeting_states, f"conv {kind}, stretch int, enter int, leave int, last boolean")
        .select(F.col("conv").alias("long"), F.col("stretch").alias("at"), "enter", "leave", "last")
    )
    same = F.col("conv").eqNullSafe(F.col("long")) & (F.col("stretch") == F.col("at"))
    result = (
        stored.join(states, same, "left")
        .drop("long", "at")
        .groupBy("stretch")
        .applyInArrow(
            repair_stretches,
            f"conv {kind}, stretch int, n_turns long, n_merged long, n_relabelled long, n_inserted long, "
            "cost double, rendered string",
        )
    )
    placed = result.join(spread, F.col("conv").eqNullSafe(F.col("long")))
    return placed.select(
        F.col("conv").alias(conversation_column),
        (F.col("stretch") - F.col("first")).alias("part"),
        "n_turns",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "cost",
        "rendered",
    )
