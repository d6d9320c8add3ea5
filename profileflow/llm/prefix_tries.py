"""What conversations share: a trie of their turns, with totals for every prefix.

Conversations are put in order of their turns, so that those with equal beginnings stand
together, and cut into shards. Each task packs one shard at a time into a double array:
turn ``c`` leads from node ``s`` to ``BASE[s] + c`` if ``CHECK`` there says ``s``. Only
the first and the last path of a shard can go on in other shards; the totals of the
nodes on them are merged afterwards, in one pass that holds a single path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once, returning_memory
from profileflow.session import stored

#: Turns in one trie.
SHARD_TURNS = 200_000
#: Free slots tried for a node with several children before the array is extended.
TRIES = 64
DIGEST_BYTES = 16
FREE, ROOT = -1, 0
NO_ENDS = hashlib.sha256().hexdigest()


class Levels:
    """The turns of a shard by depth: turn ids, and the conversation that each belongs to."""

    def __init__(self, lengths: np.ndarray, turns: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        depth = np.arange(len(turns)) - np.repeat(starts, lengths)
        self.order = np.argsort(depth, kind="stable")
        self.conversation = np.repeat(np.arange(len(lengths)), lengths)[self.order]
        self.turn = turns[self.order]
        self.edges = np.cumsum(np.bincount(depth)) if len(turns) else np.zeros(0, int)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b in zip([0, *self.edges], self.edges):
            yield self.conversation[a:b], self.turn[a:b]


class DoubleArray:
    """A trie over small whole numbers in the arrays BASE and CHECK."""

    def __init__(self, turns: int):
        self.turns = turns
        self.base, self.check = np.zeros(2 * turns + 2, np.int64), np.full(2 * turns + 2, FREE)
        self.check[ROOT] = ROOT
        self.size = 1

    def _fit(self, turns: np.ndarray) -> int:
        """A base at which all these turns lead to free slots."""
        recent = max(0, self.size - 16 * TRIES)
        free = np.flatnonzero(self.check[recent:self.size] == FREE)[:TRIES]
        for base in (free + recent - turns[0]).tolist():
            if (self.check[base + turns] == FREE).all():
                return base
        return self.size - int(turns[0])

    def add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Slots for new children, given with equal parents together."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        count = np.diff(np.append(first, len(parents)))
        slots = np.zeros(len(parents), np.int64)
        for at, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            some = np.sort(turns[at:at + n])
            base = self._fit(some)
            self._claim(parents[at:at + n], turns[at:at + n], base + turns[at:at + n])
            slots[at:at + n] = base + turns[at:at + n]
        single = first[count == 1]
        free = np.flatnonzero(self.check[:self.size] == FREE)[:len(single)]
        slots[single] = np.append(free, np.arange(self.size, self.size + len(single) - len(free)))
        self._claim(parents[single], turns[single], slots[single])
        return slots

    def _claim(self, parents: np.ndarray, turns: np.ndarray, slots: np.ndarray) -> None:
        if len(slots) == 0:
            return
        self.size = max(self.size, int(slots.max()) + 1)
        if self.size + self.turns >= len(self.check):
            more = self.size + self.turns
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE))
        self.base[parents], self.check[slots] = slots - turns, parents

    def walk(self, levels: Levels, conversations: int) -> np.ndarray:
        """The slot that each turn leads to, in the order of ``levels``."""
        at, slots = np.full(conversations, ROOT), []
        for who, turns in levels:
            at[who] = self.base[at[who]] + turns
            slots.append(at[who])
        return np.concatenate(slots) if slots else np.zeros(0, np.int64)


def pack(levels: Levels, conversations: int, turns: int) -> DoubleArray:
    """The trie of conversations that are in order of their turns."""
    trie, at = DoubleArray(turns), np.full(conversations, ROOT)
    for who, some in levels:
        parents = at[who]
        new = (np.diff(parents, prepend=-1) != 0) | (np.diff(some, prepend=-1) != 0)
        at[who] = trie.add(parents[new], some[new])[np.cumsum(new) - 1]
    return trie


NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
        "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string()}
OPEN = {"n": pa.int64(), "low": pa.int64(), "size": pa.int64(), "children": pa.int64(), "leaves": pa.int64(),
        "saved": pa.int64(), "ends": pa.string()}
SHARD = {**NODE, "edge": pa.int64(), "path": pa.binary(), "open": pa.list_(pa.struct(OPEN))}
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string")
SHARD_SCHEMA = (f"{NODE_SCHEMA}, edge long, path binary, "
                "open array<struct<n:long,low:long,size:long,children:long,leaves:long,saved:long,ends:string>>")


def _batch(columns: dict, types: dict) -> pa.RecordBatch:
    n = max(len(c) for c in columns.values())
    return pa.record_batch([pa.array(columns[k], t) if k in columns else pa.nulls(n, t) for k, t in types.items()],
                           list(types))


def shard_nodes(table: pa.Table, edge: int) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one shard, and its first and last path with what is known of their nodes.

    The two paths are numbered ``edge`` and ``edge + 1``. A finished node right below one
    of them names it in ``edge``, as its parent's conv_id is not known yet.
    """
    ids, paths = table["conv_id"].to_numpy(), table["path"].to_pylist()
    lengths = np.array([len(p) // DIGEST_BYTES for p in paths])
    digests = pa.Array.from_buffers(pa.binary(DIGEST_BYTES), int(lengths.sum()), [None, pa.py_buffer(b"".join(paths))])
    order = Levels(lengths, np.zeros(len(digests), np.int64)).order
    # Numbered by depth, the turns that follow one node get ids close to each other.
    coded = digests.take(pa.array(order)).dictionary_encode()
    turns = np.zeros(len(digests), np.int64)
    turns[order] = coded.indices.to_numpy()
    levels = Levels(lengths, turns)
    trie = pack(levels, len(ids), len(coded.dictionary))
    visits = trie.walk(levels, len(ids))

    n = np.bincount(visits, minlength=trie.size)
    low = np.full(trie.size, np.iinfo(np.int64).max)
    np.minimum.at(low, visits, ids[levels.conversation])
    n[ROOT], low[ROOT] = len(ids), ids.min()
    size, depth = np.zeros((2, trie.size), np.int64)
    size[visits] = pc.list_flatten(table["sizes"]).to_numpy()[levels.order]
    depth[visits] = np.repeat(np.arange(len(levels.edges)) + 1, np.diff(levels.edges, prepend=0))
    side = np.full(trie.size, -1)
    for which, row in ((1, len(ids) - 1), (0, 0)):
        side[visits[levels.conversation == row]] = which
    side[ROOT] = 0

    children, leaves = np.zeros((2, trie.size), np.int64)
    saved = np.where(side < 0, (n - 1) * size, 0)
    nodes = np.unique(visits)
    inner = nodes[side[nodes] < 0]
    for some in np.split(inner[np.argsort(-depth[inner], kind="stable")],
                         np.flatnonzero(np.diff(np.sort(-depth[inner]))) + 1):
        leaves[some[children[some] == 0]] = 1
        parents = trie.check[some]
        for total, part in ((children, 1), (leaves, leaves[some]), (saved, saved[some])):
            np.add.at(total, parents, part)

    last = np.full(len(ids), ROOT)
    last[levels.conversation] = visits  # deeper turns come later
    runs = np.flatnonzero(np.diff(last, prepend=-1))
    ends = {int(last[a]): ",".join(map(str, ids[a:b].tolist())) for a, b in zip(runs, [*runs[1:], len(ids)])}

    above = trie.check[inner]
    known = side[above] < 0
    yield _batch({
        "conv_id": low[inner], "depth": depth[inner], "n_convs": n[inner], "n_children": children[inner],
        "parent_conv_id": pa.array(low[above], mask=~known), "n_leaves": leaves[inner], "saved_tokens": saved[inner],
        "ends_sha256": [hashlib.sha256(ends[s].encode()).hexdigest() if s in ends else NO_ENDS for s in inner.tolist()],
        "edge": pa.array(edge + side[above], mask=known)}, SHARD)
    for which, row in ((0, 0), (1, len(ids) - 1)):
        path = [ROOT, *visits[levels.conversation == row].tolist()]
        yield _batch({"edge": [edge + which], "path": [paths[row]], "open": [[
            dict(zip(OPEN, (int(n[s]), int(low[s]), int(size[s]), int(children[s]), int(leaves[s]), int(saved[s]),
                            ends.get(s)))) if side[s] == which else None for s in path]]}, SHARD)


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += batch["path"].nbytes // DIGEST_BYTES
        if turns >= most:
            yield pa.Table.from_batches(held)
            held, turns = [], 0
    if held:
        yield pa.Table.from_batches(held)


MERGED = {**NODE, "node": pa.int64(), "parent": pa.int64(), "edge": pa.int64()}


def merge_edges(rows: Iterator[dict]) -> Iterator[dict]:
    """Totals of the nodes on the edges of shards, whose paths come in order.

    Gives each node once no further path can pass through it, and beforehand, for every
    edge and depth, the number of the node there.
    """
    path, stack, count = b"", [], 0

    def close() -> dict:
        top = stack.pop()
        leaves, saved = top["leaves"] or int(top["children"] == 0), top["saved"] + (top["n"] - 1) * top["size"]
        if stack:
            for name, part in (("children", 1), ("leaves", leaves), ("saved", saved)):
                stack[-1][name] += part
        return {"conv_id": top["low"], "depth": len(stack), "n_convs": top["n"], "n_children": top["children"],
                "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": top["ends"].hexdigest(),
                "node": top["node"], "parent": stack[-1]["node"] if stack else None}

    for row in rows:
        shared = 0
        while stack and path[shared:shared + DIGEST_BYTES] == row["path"][shared:shared + DIGEST_BYTES] != b"":
            shared += DIGEST_BYTES
        while len(stack) > shared // DIGEST_BYTES + 1:
            yield close()
        path = row["path"]
        for depth, new in enumerate(row["open"]):
            if depth == len(stack):
                stack.append({"n": 0, "low": new["low"], "size": new["size"], "children": 0, "leaves": 0, "saved": 0,
                              "ends": hashlib.sha256(), "ended": False, "node": count})
                count += 1
            node = stack[depth]
            yield {"edge": row["edge"], "depth": depth, "node": node["node"]}
            if new is None:
                continue
            node["low"] = min(node["low"], new["low"])
            for name in ("n", "children", "leaves", "saved"):
                node[name] += new[name]
            if new["ends"] is not None:
                node["ends"].update(("," * node["ended"] + new["ends"]).encode())
                node["ended"] = True
    while stack:
        yield close()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has the columns conv_id, turn, role and text. Turns follow by number, NULL
    first, and equal numbers by role and a digest of the text. NULL roles and texts count
    as empty ones; repeated rows are further turns; turns without a conv_id are left
    out. ``conversations`` may name conv_ids that have no turns. Returns:

    - conv_id, depth: the smallest conversation that begins so, and the number of turns
    - parent_conv_id: the conv_id of the node one turn shorter
    - n_convs, n_children, n_leaves: conversations, next turns, and ends of the tree below
    - saved_tokens: bytes of text that sharing equal beginnings saves, here and below
    - ends_sha256: checksum of the conversations that end here, in ascending order

    A task holds one shard and a conversation's digests, never its texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
                    F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
                                .withColumn("t", F.lit(None).cast(rows.schema["t"].dataType)))
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes")))

    def run(batches):
        edge = TaskContext.get().partitionId() << 32
        for table in _shards(batches, SHARD_TURNS):
            yield from shard_nodes(table, edge)
            edge += 2

    ordered = few_at_once(paths).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = stored(ordered.mapInArrow(returning_memory(run), SHARD_SCHEMA), "trie-shards")

    def merge(batches):
        held = []
        for row in merge_edges(row for batch in batches for row in batch.to_pylist()):
            held.append(row)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, pa.schema(MERGED))
                held = []
        yield pa.RecordBatch.from_pylist(held, pa.schema(MERGED))

    # Two rows per shard.
    edges = shards.where("path is not null").select("edge", "path", "open").repartition(1).sortWithinPartitions("edge")
    merged = stored(edges.mapInArrow(merge, f"{NODE_SCHEMA}, node long, parent long, edge long"), "trie-edges")
    upper = merged.where("edge is null")
    names = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = shards.columns[:len(NODE)]
    inner = shards.where("path is null")
    below = merged.where("edge is not null").select("edge", (F.col("depth") + 1).alias("depth"),
                                                    F.col("node").alias("parent"))
    return (inner.where("edge is null").select(columns)
            .unionByName(inner.where("edge is not null").join(below.join(names, "parent"), ["edge", "depth"])
                         .withColumn("parent_conv_id", F.col("above")).select(columns))
            .unionByName(upper.join(names, "parent", "left").withColumn("parent_conv_id", F.col("above"))
                         .select(columns)))
