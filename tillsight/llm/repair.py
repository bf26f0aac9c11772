"""Repair of damaged conversations: the cheapest edits that make the turns a proper dialogue.

A proper conversation is empty, or has an optional system turn and then user and assistant turns in pairs. A
row can be kept, deleted or given the role of user or assistant, and empty turns can be inserted. Blank and
repeated rows must be deleted; a row whose text breaks off costs a little wherever it stays.

The edits are searched by iterative-deepening A*: a depth-first search tries edits in alphabetical order under a
bound on the whole cost, which rises by one until a path is found. That first path is the answer, and of all
equally cheap ones it comes first in the alphabet. What is left to pay is estimated by the cheapest repair
of the remaining rows that may end anywhere, so few bounds are tried. A state that once failed with a budget is
never entered again with the same or less, so each bound takes time in proportion to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import fold_groups, map_slices

SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
TRUNCATED_COST = 1
# Faults of a row; the first that holds counts.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
# What a conversation's roles may continue with: {state: {role initial: next state}}.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
GRAMMAR = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
COMPLETE = (START, AFTER_ASSISTANT)
# The role an inserted or renamed turn has in each state.
NEEDED = ("user", "user", "assistant", "user")


def edits(row: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done in ``state`` before ``row``, in alphabetical order.

    ``row`` is the role's initial and the fault; None behind the last row."""
    needed = GRAMMAR[state][NEEDED[state][0]]
    if row:
        yield DELETE, COST[DELETE], state
    yield INSERT, COST[INSERT], needed
    if row and row[1] not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if row[1] == TRUNCATED else 0
        if row[0] in GRAMMAR[state]:
            yield KEEP, COST[KEEP] + extra, GRAMMAR[state][row[0]]
        yield RENAME, COST[RENAME] + extra, needed


def least_costs(rows: list[str]) -> list[list[int]]:
    """For each number of rows done and each state, the cheapest repair of the rest that may end anywhere."""
    costs = [[0] * len(GRAMMAR)]
    for row in reversed(rows):
        after = costs[-1]
        best = [min(cost + after[to] for edit, cost, to in edits(row, state) if edit != INSERT)
                for state in range(len(GRAMMAR))]
        for _ in range(2):  # more than two insertions in a row lead back to the same state
            best = [min(best[state], COST[INSERT] + best[GRAMMAR[state][NEEDED[state][0]]]) for state in range(len(GRAMMAR))]
        costs.append(best)
    return costs[::-1]


def cheapest_edits(rows: list[str]) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair of ``rows`` (role initial and fault each); of several, the first in
    the alphabet."""
    least = least_costs(rows)
    failed: dict[tuple[int, int], int] = {}  # the largest budget that was not enough from (row, state)
    bound = least[0][START]
    while True:
        path, trail = [], [(0, START, 0, edits(rows[0] if rows else None, START))]
        while trail:
            at, state, spent, choices = trail[-1]
            if at == len(rows) and state in COMPLETE:
                return spent, "".join(path)
            for edit, cost, to in choices:
                following, total = at + (edit != INSERT), spent + cost
                if total + least[following][to] <= bound and failed.get((following, to), -1) < bound - total:
                    path.append(edit)
                    trail.append((following, to, total, edits(rows[following] if following < len(rows) else None, to)))
                    break
            else:
                failed[at, state] = max(failed.get((at, state), -1), bound - spent)
                trail.pop()
                if path:
                    path.pop()
        bound += 1


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with each row's ``place`` in its conversation, from 1, and its
    ``fault``. Rows follow their ``turn``, nulls first; rows of one turn follow their role and text. Null roles and
    texts are empty."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = (
        F.when(trimmed == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return filled.withColumn("place", F.row_number().over(in_order)).withColumn("fault", fault)


class _Conversation:
    """The roles and faults of one conversation: two characters a row."""

    def __init__(self):
        self.rows: list[str] = []

    def add(self, row: str) -> None:
        self.rows.append(row)

    def result(self) -> tuple:
        roles = "".join(row[0] for row in self.rows)
        illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        faults = [sum(row[1] == fault for row in self.rows) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        return (*faults, illegal, *cheapest_edits(self.rows))


def repair_plans(rows: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation in ``rows``, the
    result of :func:`with_faults`.

    ``gaps`` counts the missing turn numbers between the first and the last, ``illegal`` the neighbouring rows whose
    roles cannot follow each other. ``audit`` holds the edits' letters in order: D for delete, I for insert, K for
    keep, R for rename. A task holds two characters for each row of one conversation."""
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    initial = F.when(F.col("role") == "", "-").otherwise(F.left("role", F.lit(1)))
    coded = rows.withColumn("row", F.concat(initial, "fault"))
    plans = fold_groups(coded, "conv_id", "place", ["row"], _Conversation, dict.fromkeys(counts, "long") | {"audit": "string"})
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy(F.col("conv_id").alias("_conv")).agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
    return plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", *counts, "audit")


def planned_turns(plans: DataFrame) -> DataFrame:
    """(conv_id, at, place, needed) for every turn of the repaired conversations: its number from 1, the place of its
    row, null for an inserted turn, and the role it gets, null where it keeps its own."""
    source = plans.select("conv_id", "audit")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for i, audit in enumerate(batch.column(1).to_pylist()):
            place, at = 0, 0
            system = (len(audit) - audit.count(DELETE)) % 2  # the other turns are pairs
            for edit in audit:
                place += edit != INSERT
                at += edit != DELETE
                if edit != DELETE:
                    needed = None if edit == KEEP else "assistant" if (at - system) % 2 == 0 else "user"
                    found.append((i, at, None if edit == INSERT else place, needed))
        index, *columns = zip(*found) if found else [()] * 4
        made = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
        owners = batch.column(0).take(pa.array(index, pa.int64()))
        return pa.record_batch([owners, *made], ["conv_id", "at", "place", "needed"])

    id_type = source.schema["conv_id"].dataType.simpleString()
    return map_slices(source, run, f"conv_id {id_type}, at long, place long, needed string")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, at, role, text) of the repaired conversations: ``rows`` from :func:`with_faults` as ``plans`` from
    :func:`repair_plans` say."""
    planned = planned_turns(plans).withColumnsRenamed({"conv_id": "_conv", "place": "_place"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    return planned.join(rows, same, "left").select(
        F.col("_conv").alias("conv_id"), "at", F.coalesce("needed", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
