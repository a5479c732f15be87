"""Repair the order of roles in conversations at the least cost, then render them for chat training.

A legal conversation has at most one system turn, first, then user and assistant in turn, and ends with the
assistant. A turn may be merged into the one before, get another role, or follow an empty turn that
is put in. The cheapest choices are a shortest path through the states of this rule. Costs of a stretch
of turns form a small matrix from entry to exit state, so a long conversation is handled in stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import stored

ROLES = ("system", "user", "assistant")
START = 3  # states are the role of the last turn (0 to 2), or START before the first
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
NEVER = np.inf


@lru_cache(maxsize=8)
def choices(role: int) -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, ...]]]:
    """Cost of each step from state to state with a turn of this role (-1: unknown), and how to take it.

    A step is what to do with the turn, after the roles of empty turns to put in before it.
    """
    cost, how = np.full((4, 4), NEVER), {}

    def offer(a: int, b: int, price: float, step: tuple[str, ...]) -> None:
        if price < cost[a, b]:
            cost[a, b], how[a, b] = price, step
    for a in range(4):
        for b in range(3):
            named = 0.0 if b == role else RELABEL
            own = "keep" if b == role else "relabel"
            if b in NEXT[a]:
                offer(a, b, named, (own,))
            if a == b:
                offer(a, b, named + MERGE, ("merge",))
            for x in NEXT[a]:
                if b in NEXT[x]:
                    offer(a, b, named + INSERT, (ROLES[x], own))
    return cost, how


# what the end of a conversation costs in each state: an empty answer is put in after a user turn
END = np.array([2 * INSERT, INSERT, 0.0, 0.0])


def stretch_cost(roles: list[int]) -> np.ndarray:
    """Least costs from each entry to each exit state over some turns."""
    total = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for role in roles:
        total = (total[:, :, None] + choices(role)[0][None]).min(axis=1)
    return total


def best_path(entry: int, costs: list[np.ndarray], end: np.ndarray) -> list[int]:
    """The states after each step on the cheapest path; of equal ones the first in state order."""
    ahead = [end]
    for cost in reversed(costs):
        ahead.append((cost + ahead[-1][None]).min(axis=1))
    path, state = [], entry
    for cost, rest in zip(costs, reversed(ahead[:-1])):
        state = int(np.argmin(cost[state] + rest))
        path.append(state)
    return path


def rendered(roles: list[int], texts: list[str | None], states: list[int], entry: int, last: bool):
    """(repaired role, action, rendered piece) of each turn. The pieces in order are the conversation."""
    begin, end = "<|im_start|>{}\n", "<|im_end|>\n"
    before = entry
    for i, (role, text, state) in enumerate(zip(roles, texts, states)):
        *empty, own = choices(role)[1][before, state]
        piece = "" if before == START or own == "merge" else end
        piece += "".join(begin.format(x) + end for x in empty)
        piece += ("\n" if own == "merge" else begin.format(ROLES[state])) + (text or "")
        if last and i == len(roles) - 1:
            missing = {0: ("user", "assistant"), 1: ("assistant",)}.get(state, ())
            piece += end + "".join(begin.format(x) + end for x in missing)
        yield ROLES[state], " ".join([*(f"insert {x}" for x in empty), own]), piece
        before = state


def _stretches(table: pa.Table) -> Iterator[tuple[int, int, int, list[int]]]:
    """(conversation, first row, end row, roles) for each run of rows of one conversation."""
    ids, roles = table["conv"].to_pylist(), table["role"].to_pylist()
    start = 0
    for i in range(1, len(ids) + 1):
        if i == len(ids) or ids[i] != ids[start]:
            yield ids[start], start, i, [ROLES.index(r) if r in ROLES else -1 for r in roles[start:i]]
            start = i


def repaired_turns(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", segments: int | None = None) -> DataFrame:
    """One row per turn: conv_id, turn, role, action and rendered.

    The `rendered` pieces of a conversation, in the order of turn and place, are its text. Roles are
    compared in lower case without spaces around; unknown and null ones are relabelled. Null texts are
    empty. Turn markers within a text get spaces (`<| im_end |>`), so that no text can pose as a turn. Turns of equal number stand in order of role and text; repeated rows are turns of their own.
    Turns without a conversation id form one conversation; an empty table gives an empty result.

    The turns are sorted into `segments` parts of about equal size (by default the session's shuffle
    partitions), wherever conversations end. Of each part only the costs of its first and last conversation
    reach the driver, which picks the states at the seams.
    """
    spark = turns.sparkSession
    parts = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select(F.col(conversation).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.lower(F.trim(role)).alias("role"),
                        F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>").alias("text"))
    order = [F.col("conv").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]
    rows = stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("segment"), F.monotonically_increasing_id().alias("place"), "*"), "turns")

    def seams(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        runs = list(_stretches(table))
        ends = [runs[0], runs[-1]] if len(runs) > 1 else runs
        return pa.table({"segment": pa.array([table["segment"][0].as_py()] * len(ends), pa.int32()),
                         "conv": pa.array([r[0] for r in ends], pa.int64()),
                         "cost": pa.array([stretch_cost(r[3]).ravel().tolist() for r in ends], pa.list_(pa.float64()))})

    costs = (rows.select("segment", "place", "conv", "role").groupBy("segment")
             .applyInArrow(seams, "segment int, conv long, cost array<double>").collect())
    by_conversation: dict[int | None, list] = {}
    for r in sorted(costs, key=lambda r: r.segment):
        by_conversation.setdefault(r.conv, []).append(r)
    at_seams = {}  # (segment, conversation) -> entry state, exit state or None at the conversation's end
    for conv, stretches in by_conversation.items():
        path = best_path(START, [np.array(r.cost).reshape(4, 4) for r in stretches], END)
        for i, r in enumerate(stretches):
            at_seams[r.segment, conv] = (path[i - 1] if i else START, path[i] if i + 1 < len(stretches) else None)

    def repair(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        segment, texts, out = table["segment"][0].as_py(), table["text"].to_pylist(), []
        for conv, first, end, roles in _stretches(table):
            entry, leave = at_seams.get((segment, conv), (START, None))
            goal = END if leave is None else np.where(np.arange(4) == leave, 0.0, NEVER)
            states = best_path(entry, [choices(r)[0] for r in roles], goal)
            out += rendered(roles, texts[first:end], states, entry, leave is None)
        names = ["role", "action", "rendered"]
        return pa.table({"conv_id": table["conv"], "turn": table["turn"], "place": table["place"],
                         **{n: pa.array([x[i] for x in out], pa.string()) for i, n in enumerate(names)}})

    return rows.groupBy("segment").applyInArrow(
        repair, "conv_id long, turn long, place long, role string, action string, rendered string")
