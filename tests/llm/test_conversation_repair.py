"""Repaired conversations against a search that tries edits of rising cost."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from profileflow.llm import conversation_repair
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place string"
# Made up for the test, as are the damaged conversations below.
ROLES = ["user", "assistant", "system", "tool", "", "unknown"]
TEXTS = ["Yes.", "no", " \t", "What?\n", "été!", "Yes.", "x. y"]


def _conversations():
    pick = random.Random(5)
    made = {c: [(pick.choice([None, *range(4), 9]), pick.choice(ROLES[:2 + c % 5]), pick.choice(TEXTS))
                for _ in range(pick.randrange(6))] for c in range(300)}
    made[500] = [(i, ROLES[i % 2], f"turn {i}.") for i in range(20)]
    return made


def _frame(spark, conversations):
    return spark.createDataFrame([(c, *t, "own", "own") for c, turns in conversations.items() for t in turns], SCHEMA)


@pytest.mark.parametrize("most", [1, 20_000])
def test_equals_search(spark, monkeypatch, most):
    monkeypatch.setattr(conversation_repair, "TURNS_AT_ONCE", most)
    monkeypatch.setattr(conversation_repair, "BYTES_AT_ONCE", most)
    monkeypatch.setattr("profileflow.llm.batches.ROWS_A_BATCH", 1 if most == 1 else 1000)
    conversations = _conversations()
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_repair.repair_report(_frame(spark, conversations), everyone)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {c: plain.repaired(t) for c, t in conversations.items()}


def test_edits_give_whole_conversations(spark):
    rows = defaultdict(list)
    for r in conversation_repair.repair(_frame(spark, _conversations())).orderBy("conv_id", "place").collect():
        rows[r.conv_id].append(r)
    assert {c: "".join(r.edit for r in edits) for c, edits in rows.items()} == {
        c: plain.repaired(t)[-2] for c, t in _conversations().items() if t}
    assert [r.text for r in rows[500]] == [f"turn {i}." for i in range(20)]


def test_long_conversations_nulls_and_empty_tables(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} " + "x" * 2000 + ".") for i in range(30_000)]
    turns = spark.createDataFrame(rows + [(2, None, None, None), (None, 1, "user", "Lost.")], SCHEMA.rsplit(", ", 2)[0])
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    assert set(got) == {1, 2} and got[1].audit == "K" * 30_000 and got[1].cost == 0
    assert (got[2].blank, got[2].audit) == (1, "D")
    assert conversation_repair.repair_report(turns.where("false")).count() == 0
