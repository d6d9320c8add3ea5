"""Repair of damaged conversations: the cheapest edits that make roles alternate again.

A whole conversation is an optional system turn, then user and assistant in turns, or
nothing. Turns can be kept, given another role, deleted, or put in between. From the
last turn backwards, each task finds what every state costs to finish. Among the
cheapest ways, the one whose letters come first is found by prefix doubling: nodes on
cheapest ways are ranked by the first letter, then by the first 2, 4, 8 and so on, each
rank made of two ranks of half the length.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once, returning_memory

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs; a turn that breaks off costs ``BROKEN`` more unless deleted.
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
BROKEN = 3
#: Nothing kept yet; the same, but a system turn must come; after a system turn; and so on.
EMPTY, LEADING, SYSTEM, USER, ASSISTANT = STATES = range(5)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LEGAL = ("su", "ua", "au")
#: White space at the end of a text, which its last character comes before.
SPACE = "\x20\t\n\x0b\x0c\r"
#: Turns and bytes of text that are repaired together; longer conversations go to a file.
TURNS_AT_ONCE, BYTES_AT_ONCE = 20_000, 16 << 20

Costs = tuple[float, ...]


@lru_cache(maxsize=None)
def step(after: Costs | None, turn: tuple[str, bool, bool] | None) -> tuple[Costs, str, tuple[int, ...]]:
    """Costs before a turn, from those after it; with each state's first edit and where it leads.

    ``turn`` tells the initial of its role, whether it must go, and whether it breaks off;
    there is none at the end. States after the turn are numbered on from those before it.
    """
    arcs: dict[int, list] = {q: [] for q in STATES}
    if turn is None:
        before = [0 if q in (EMPTY, ASSISTANT) else inf for q in STATES]
    else:
        initial, gone, broken = turn
        late = BROKEN if broken else 0
        for q in STATES:
            arcs[q].append((DELETE, COST[DELETE] + after[q], len(STATES) + q))
        if not gone:
            if initial == "s":
                arcs[LEADING].append((KEEP, late + after[SYSTEM], len(STATES) + SYSTEM))
            for q, to in FOLLOWING.items():
                if initial == ROLES[to][0]:
                    arcs[q].append((KEEP, late + after[to], len(STATES) + to))
                arcs[q].append((REROLE, COST[REROLE] + late + after[to], len(STATES) + to))
        before = [min(cost for _, cost, _ in arcs[q]) for q in STATES]
    for q in (USER, ASSISTANT, EMPTY, SYSTEM):
        before[q] = min(before[q], COST[INSERT] + before[FOLLOWING[q]])
    for q, to in FOLLOWING.items():
        arcs[q].append((INSERT, COST[INSERT] + before[to], to))
    # At most one cheapest edit of each letter leads on from a state.
    best = [min((a for a in arcs[q] if a[1] == before[q] < inf), default=("-", 0, q)) for q in STATES]
    return tuple(before), "".join(b[0] for b in best), tuple(b[2] for b in best)


def audits(turns: list[tuple[str, bool, bool]], sizes: list[int]) -> list[tuple[int, str, list[int]]]:
    """Cost, edits and the state after each edit, for conversations of so many ``turns`` each."""
    found, totals, starts, end = [], [], [], len(turns)
    for size in reversed(sizes):
        costs, *move = step(None, None)
        moves, base = [move], 0
        for turn in reversed(turns[end - size:end]):
            costs, *move = step(costs, turn)
            moves.append(move)
            least = min(costs)
            costs, base = tuple(c - least for c in costs), base + least
        end -= size
        found.extend(moves)
        totals.append((base + costs[EMPTY], base + costs[LEADING]))
    found.reverse()
    totals.reverse()
    letters = np.frombuffer("".join(m[0] for m in found).encode(), np.uint8)
    own = np.arange(len(found))[:, None] * len(STATES)
    leads = (np.array([m[1] for m in found]) + own).ravel()

    rank, ahead = np.where(letters == ord("-"), 0, letters).astype(np.int64), leads
    while True:
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        further = ahead[ahead]
        if (further == ahead).all():
            break
        ahead = further
    starts = np.cumsum([0, *(s + 1 for s in sizes)]) * len(STATES)
    out, letters, leads = [], letters.tobytes().decode(), leads.tolist()
    for at, (plain, leading) in zip(starts.tolist(), totals):
        node = at + min((plain, rank[at + EMPTY], EMPTY), (leading, rank[at + LEADING], LEADING))[2]
        edits, states = [], []
        while letters[node] != "-":
            edits.append(letters[node])
            node = leads[node]
            states.append(node % len(STATES))
        out.append((int(min(plain, leading)), "".join(edits), states))
    return out


class Block:
    """Whole conversations in order; their texts wait in a temporary file once they are many."""

    def __init__(self):
        self.keys, self.held, self.file, self.rows, self.size = [], [], None, 0, 0

    def add(self, batch: pa.RecordBatch) -> None:
        self.keys.append(batch.select(["conv_id", "turn", "initial", "last", "digest"]))
        self.rows += batch.num_rows
        self.size += batch.nbytes
        texts = batch.select(["role", "text"])
        if self.file is None and self.size > 4 * BYTES_AT_ONCE:
            self.file = tempfile.TemporaryFile()
            self.writer = pa.ipc.new_stream(self.file, texts.schema)
            for some in self.held:
                self.writer.write_batch(some)
            self.held = []
        if self.file is None:
            self.held.append(texts)
        else:
            self.writer.write_batch(texts)

    def turns(self) -> Iterator[tuple[str, str]]:
        """Role and text of each turn."""
        if self.file is not None:
            self.writer.close()
            self.file.seek(0)
        for batch in self.held if self.file is None else pa.ipc.open_stream(self.file):
            yield from zip(batch["role"].to_pylist(), batch["text"].to_pylist())


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Batches regrouped so that no conversation is in two blocks."""
    block, last = Block(), None
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        if len(ids) == 0:
            continue
        if block.rows > TURNS_AT_ONCE or block.size > BYTES_AT_ONCE:
            cuts = np.flatnonzero(np.diff(ids, prepend=last))
            if len(cuts):
                if cuts[0]:
                    block.add(batch.slice(0, int(cuts[0])))
                yield block
                block, batch = Block(), batch.slice(int(cuts[0]))
        block.add(batch)
        last = ids[-1]
    if block.rows:
        yield block


def _faults(keys: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where conversations begin, and which turns are blank, repeat an earlier one, or break off."""
    ids = keys["conv_id"].to_numpy()
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))
    codes = keys["digest"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated = np.ones(len(ids), bool)
    repeated[np.unique(number * (codes.max() + 1) + codes, return_index=True)[1]] = False
    blank = pc.equal(keys["last"], "").to_numpy()
    ended = pc.is_in(keys["last"], pa.array([".", "!", "?"])).to_numpy()
    return first, blank, repeated & ~blank, ~(ended | blank | repeated)


def _gaps(turns: list[int | None]) -> int:
    """Numbers missing between the smallest and the largest."""
    known = {t for t in turns if t is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def repaired(block: Block) -> Iterator[tuple[dict, Iterator[tuple[str, str | None, str | None]]]]:
    """For each conversation its figures, and its edits with the role and text they leave."""
    keys = pa.Table.from_batches(block.keys)
    first, *faults = _faults(keys)
    sizes = np.diff(np.append(first, keys.num_rows)).tolist()
    blank, repeated, broken = (f.tolist() for f in faults)
    initials, numbers = keys["initial"].to_pylist(), keys["turn"].to_pylist()
    plans = audits([(i, b or r, t) for i, b, r, t in zip(initials, blank, repeated, broken)], sizes)
    turns = block.turns()
    for at, size, (cost, edits, states) in zip(first.tolist(), sizes, plans):
        part = slice(at, at + size)
        pairs = zip(initials[part], initials[part][1:])

        def lines():
            for edit, state in zip(edits, states):
                role, text = (None, "") if edit == INSERT else next(turns)
                if edit == DELETE:
                    yield edit, None, None
                else:
                    yield edit, role if edit == KEEP else ROLES[state], text

        yield {"conv_id": keys["conv_id"][at].as_py(), "gaps": _gaps(numbers[part]), "blank": sum(blank[part]),
               "duplicate": sum(repeated[part]), "truncated": sum(broken[part]),
               "illegal": sum(a + b not in LEGAL for a, b in pairs), "cost": cost, "audit": edits}, lines()


def _by_conversation(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = few_at_once(turns).where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"), text.alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .withColumns({"initial": F.substring("role", 1, 1),
                          "last": F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)),
                          "digest": F.md5(F.concat_ws(":", F.length("role"), "role", "text"))}))


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair conversations: conv_id, place, edit, role and text.

    ``turns`` has the columns conv_id, turn, role and text. Turns follow by number, NULL
    first, and equal numbers by role and text. Edits are K (kept), R (role changed), I (an
    empty turn put in) and D (deleted, without role and text), numbered from 0. Turns with
    only white space and turns that repeat an earlier one are always deleted. NULL roles
    and texts count as empty ones; turns without a conv_id are left out.
    """
    def run(batches):
        for block in blocks(batches):
            held, size = [], 0
            for figures, lines in repaired(block):
                for place, (edit, role, text) in enumerate(lines):
                    held.append({"conv_id": figures["conv_id"], "place": place, "edit": edit, "role": role,
                                 "text": text})
                    size += len(text or "")
                    if len(held) == 1000 or size > BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(held, EDITS)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, EDITS)

    return _by_conversation(turns).mapInArrow(
        returning_memory(run), "conv_id long, place long, edit string, role string, text string")


EDITS = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "role": pa.string(),
                   "text": pa.string()})
FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = pa.schema({"conv_id": pa.int64(), **{c: pa.int64() for c in FIGURES}, "audit": pa.string(),
                    "repaired_sha256": pa.string()})


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong with it, and what ``repair`` makes of it.

    - gaps: numbers missing between its first and last turn
    - blank, duplicate, truncated: turns by their first fault
    - illegal: neighbours that should not follow each other
    - cost, audit: of the edits, and their letters
    - repaired_sha256: checksum of the repaired turns, as ``role:text`` lines

    ``conversations`` may name conv_ids that have no turns left; they get zeros.
    """
    def run(batches):
        for block in blocks(batches):
            rows = []
            for figures, lines in repaired(block):
                digest, mark = hashlib.sha256(), ""
                for _, role, text in lines:
                    if role is not None:
                        digest.update(f"{mark}{role}:{text}".encode())
                        mark = "\n"
                rows.append({**figures, "repaired_sha256": digest.hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, REPORT)

    columns = [*(f"{c} long" for c in ("conv_id", *FIGURES)), "audit string", "repaired_sha256 string"]
    found = _by_conversation(turns).mapInArrow(returning_memory(run), ", ".join(columns))
    if conversations is None:
        return found
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return ids.join(found, "conv_id", "left").na.fill(0).na.fill(
        {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
