"""Tries of conversations against a plain count of every beginning."""

from __future__ import annotations

import random

import pytest

from profileflow.llm import prefix_tries
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, depth string, edge string"


def _rows(conversations):
    return [(c, i, *t, "own", "own") for c, turns in conversations.items() for i, t in enumerate(turns)]


# Made up for the test: few different turns, so that beginnings are shared; some long, some repeated.
def _conversations(seed):
    pick = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "été 日本"), ("user", "x" * 5000)]
    made = {c * 3 - 20: [pick.choice(turns[:1 + c % 5]) for _ in range(pick.randrange(6))] for c in range(120)}
    made[1000] = made[1001] = [turns[k % 2] for k in range(300)]
    return made


@pytest.mark.parametrize("most", [1, 40, 200_000])
def test_equals_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(prefix_tries, "SHARD_TURNS", most)
    conversations = _conversations(most)
    rows = _rows(conversations)
    random.Random(0).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    # One row to a batch at most, so that shards end anywhere.
    monkeypatch.setattr("profileflow.llm.batches.ROWS_A_BATCH", 1 if most == 1 else 1000)
    got = prefix_tries.prefix_nodes(spark.createDataFrame(rows, SCHEMA), everyone)
    assert {tuple(r) for r in got.collect()} == plain.prefix_nodes(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 2, "user", "a"), (1, 2, "user", "a"), (2, 5, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = plain.prefix_nodes({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]})
    assert {tuple(r) for r in prefix_tries.prefix_nodes(turns).collect()} == want
    assert prefix_tries.prefix_nodes(turns.where("false")).count() == 0
