"""Conversation repair against a search that tries every sequence of edits. All turns are made up."""

import heapq
import itertools
import re

from tillsight.llm import repair

PROPER = re.compile(r"(s?(ua)+)?")


def by_trying_all(rows):
    """(cost, edits) by working through all edit sequences in order of cost, then of the alphabet."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, done, at, roles = heapq.heappop(waiting)
        if at == len(rows) and PROPER.fullmatch(roles):
            return cost, done
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(waiting, (cost + 3, done + "D", at + 1, roles))
            if fault not in "bd":
                extra = fault == "t"
                heapq.heappush(waiting, (cost + extra, done + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(waiting, (cost + 2 + extra, done + "R", at + 1, roles + new))
        for new in "ua":
            if len(roles) <= len(rows) + 2:
                heapq.heappush(waiting, (cost + 2, done + "I", at, roles + new))


def test_cheapest_edits_match_trying_all():
    kinds = ["u-", "a-", "s-", "x-", "ut", "ab", "ud"]
    for size in range(4):
        for rows in itertools.product(kinds, repeat=size):
            assert repair.cheapest_edits(list(rows)) == by_trying_all(rows), rows


def test_a_long_conversation_takes_time_in_proportion():
    rows = ["s-", *["u-", "ut", "a-", "ab", "a-"] * 20_000]
    cost, edits = repair.cheapest_edits(rows)
    assert cost == repair.least_costs(rows)[0][0] and edits.count("D") >= 20_000


def test_faults_plans_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "assistant", "Well"),
        (1, 5, "assistant", " \t"), (2, None, "user", "Why?"), (None, 1, None, None), (None, 2, "assistant", "So. "),
        (3, 7, "assistant", None),
    ]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id int, turn int, role string, text string, place int")
    rows = repair.with_faults(df)
    plans = {r.conv_id: tuple(r)[1:] for r in repair.repair_plans(rows).collect()}
    assert plans == {
        1: (2, 1, 1, 1, 0, 7, "KKKDD"),
        2: (0, 0, 0, 0, 0, 2, "KI"),
        None: (0, 1, 0, 0, 1, 5, "DIK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
    }
    made = repair.repaired_turns(rows, repair.repair_plans(rows)).collect()
    assert sorted(map(tuple, made), key=str) == sorted([
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Well"),
        (2, 1, "user", "Why?"), (2, 2, "assistant", ""), (None, 1, "user", ""), (None, 2, "assistant", "So. "),
    ], key=str)


def test_no_turns_give_no_plans(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rows = repair.with_faults(empty)
    assert repair.repair_plans(rows).count() == 0
    assert repair.repaired_turns(rows, repair.repair_plans(rows)).count() == 0
