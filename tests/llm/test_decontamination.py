"""Leaked benchmark passages against a comparison of every place with every run."""

from __future__ import annotations

import pytest

from profileflow.llm import decontamination
from tests.llm import plain

# Made up for the test: twelve-word and shorter questions, and documents around them.
LONG = "What is the capital of the third largest island in the sea?"
ITEMS = [("7", LONG), ("7", LONG), ("10", "Été: 日本, 42!"), ("b", "the third largest island in the sea what is the capital"),
         ("none", None), ("blank", " ?! ")]
TEXTS = [
    None, "", "...", "what is the capital", LONG, LONG.upper(), f"{LONG} {LONG}", f"so: {LONG.replace(' ', '--')} yes",
    "what is the capital of the third largest island in", "hat is the capital of the third largest island in the sea",
    "Été 日本 42", "été 日本 42", "xÉté 日本 42", "Été 日本 42x 42 Été 日本 42", f"{LONG} between. {LONG} Été 日本 42 ",
    "A" * 50_000 + " " + LONG, "a " * 20_000 + LONG + " b" * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", "own", "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, hit string, items string, spans string")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id string, text string")


def test_equals_brute_force(docs, items, monkeypatch):
    want = {i: plain.leaks(t, ITEMS) for i, t in enumerate(TEXTS)}
    for size in (decontamination.AUTOMATON_CHARS, 100):
        monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", size)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(docs, items).collect()}
        assert got == want


def test_spans_lie_in_the_original_text(docs, items):
    found = {r.doc_id: [TEXTS[r.doc_id][s.start:s.end] for s in r.spans]
             for r in decontamination.find_leaks(docs, items).collect()}
    assert found[4] == [LONG[:-1]] and found[5] == [LONG[:-1].upper()] and found[10] == ["Été 日本 42"]
    assert found[14] == [LONG[:-1], f"{LONG} Été 日本 42"] and found[0] == found[3] == []


def test_empty_tables_and_repeated_rows(docs, items):
    assert decontamination.find_leaks(docs.where("false"), items).count() == 0
    clean = decontamination.find_leaks(docs.union(docs), items.where("false"))
    assert clean.count() == 2 * len(TEXTS) and clean.where("n_hit > 0").isEmpty()
