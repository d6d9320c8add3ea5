"""Benchmark decontamination: find test questions and answers inside documents.

Texts and benchmark items are normalised alike: A-Z in lower case, and everything
between words as one blank. Runs of ten item words go into one Aho-Corasick automaton,
which reads each document once, however many runs there are. What it finds is mapped
back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once, returning_memory
from profileflow.session import stored
from profileflow.sources.tables import read_table

#: Words of an item that must stand together in a document; shorter items count whole.
RUN_WORDS = 10
#: Characters of all runs in one automaton, which takes about 50 bytes for each.
AUTOMATON_CHARS = 2_000_000
#: Letters and digits of any script.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: For each byte of UTF-8 text: a blank between words, else the byte in lower case.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

Run = tuple[bytes, int, str | None]


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode().translate(PLAIN).split()


def _line(some: list[bytes]) -> bytes:
    return b" " + b" ".join(some) + b" "


def item_runs(item_id: str | None, text: str | None) -> list[Run]:
    """Every run of an item that counts as a leak: (normalised text, words, item id)."""
    item = words(text)
    size = min(RUN_WORDS, len(item))
    return [(_line(item[i:i + size]), size, item_id) for i in range(len(item) - size + 1)] if item else []


def _blocks(items: DataFrame) -> Iterator[tuple[Run, ...]]:
    """All runs, in portions that one automaton can hold. Items arrive partition by partition."""
    held, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        for run in item_runs(item_id, text):
            held.append(run)
            size += len(run[0])
            if size > AUTOMATON_CHARS:
                yield tuple(held)
                held, size = [], 0
    if held:
        yield tuple(held)


@lru_cache(maxsize=1)
def automaton(runs: tuple[Run, ...]) -> ahocorasick.Automaton:
    """The automaton of one block of runs, made once per worker. Bytes stand for characters."""
    found: dict[bytes, tuple[int, set]] = {}
    for line, size, item_id in runs:
        found.setdefault(line, (size, set()))[1].add(item_id)
    made = ahocorasick.Automaton()
    for line, what in found.items():
        made.add_word(line.decode("latin-1"), what)
    made.make_automaton()
    return made


def leaks(text: str, made: ahocorasick.Automaton) -> tuple[int, np.ndarray, set]:
    """Words of a text, the places of those inside any run, and the items they come from."""
    line = _line(words(text))
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    n, items = len(blanks) - 1 if len(line) > 2 else 0, set()
    edges = np.zeros(n + 1, np.int64)
    for end, (size, ids) in made.iter(line.decode("latin-1")) if len(made) else ():
        last = np.searchsorted(blanks, end)
        edges[last - size] += 1
        edges[last] -= 1
        items |= ids
    return n, np.flatnonzero(np.cumsum(edges[:n]) > 0), items


def spans(text: str, hit: list[int]) -> list[dict]:
    """Where neighbouring hit words lie in the original text, in code points."""
    places = [m.span() for m in WORD.finditer(text)] if hit else []
    ends = [i for i in range(len(hit)) if i + 1 == len(hit) or hit[i + 1] > hit[i] + 1]
    return [{"start": places[hit[a]][0], "end": places[hit[b]][1]}
            for a, b in zip([0, *(e + 1 for e in ends)], ends)]


FIELDS = {"doc_id": pa.int64(), "text": pa.string(), "n_words": pa.int64(), "hit": pa.list_(pa.int64()),
          "items": pa.list_(pa.string()), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))}
SCHEMA = ("doc_id long, text string, n_words long, hit array<long>, items array<string>, "
          "spans array<struct<start:long,end:long>>")


def _scan(docs: DataFrame, runs: tuple[Run, ...], more: bool) -> DataFrame:
    """``docs`` with the leaks of one block of runs added; texts travel on if ``more`` blocks follow."""
    def run(batches):
        made = automaton(runs)
        for batch in batches:
            rows = []
            for doc_id, text, hit, items in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "hit", "items"))):
                n, new, ids = leaks(text, made)
                hit = sorted({*hit, *new.tolist()})
                items = sorted({*items, *ids}, key=lambda i: (i is not None, i))
                rows.append((doc_id, text if more else None, n, hit, items, spans(text, hit)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), FIELDS.values())], list(FIELDS))

    return docs.mapInArrow(returning_memory(run), SCHEMA)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, items and spans.

    ``items`` has the columns item_id and text. ``n_hit`` counts the document's words
    inside a run of an item, ``items`` lists the ids of those items in ascending order
    as text, and ``spans`` the start and end of each leaked passage. NULL and empty texts
    have no words and leak nothing; rows that repeat an item change nothing; an item
    without an id is listed as NULL. A benchmark beyond ``AUTOMATON_CHARS`` is read
    block by block, with one pass over the documents for each.
    """
    found = few_at_once(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.array().cast("array<long>").alias("hit"), F.array().cast("array<string>").alias("items"))
    block: tuple[Run, ...] = ()
    for following in _blocks(items):
        if block:
            found = stored(_scan(found, block, more=True), "leaks")
        block = following
    return _scan(found, block, more=False).select(
        "doc_id", "n_words", F.size("hit").cast("bigint").alias("n_hit"), "items", "spans")


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
