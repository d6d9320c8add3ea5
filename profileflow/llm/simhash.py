"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

Two fingerprints within ``distance`` bits agree wholly in one of ``distance + 1``
blocks, so each block's value brings together all that may match, and only distinct
fingerprints travel. Within such a group a hierarchical index finds the pairs:
fingerprints are sorted by Gray rank, which puts similar ones side by side, and each
node of the tree holds the bits that all below it share. Two nodes whose shared bits
already differ in too many places are dropped with everything below them. So are nodes
that are known to be connected, as only the groups matter, not each pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once, returning_memory
from profileflow.operators.clusters import component_roots
from profileflow.session import stored
from profileflow.sources.tables import read_table

SHINGLE_WORDS, DISTANCE, SEED = 3, 3, 42
#: Children of each node of the index, and rows of each leaf.
FAN = 16
#: Node pairs looked at together.
AT_ONCE = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 if it has no word."""
    from xxhash import xxh64_intdigest

    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = zip(*[found[k:] for k in range(words)]) if len(found) >= words else [found]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for each row of ``docs``, the fingerprint as a signed long."""
    def run(batches):
        for batch in batches:
            found = [fingerprint(t.as_py() or "", words) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["text_hash"],
                                   pa.array(np.array(found, np.uint64).view(np.int64))],
                                  ["doc_id", "text_hash", "fingerprint"])

    return (few_at_once(docs)
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(returning_memory(run), "doc_id long, text_hash long, fingerprint long"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Groups:
    """Rows joined into groups; each group goes by its first row."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(self.of, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(up := self.of[self.of], self.of):
                self.of = up


def near_groups(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each of the distinct ``codes``, a row of its group of chained near neighbours."""
    n = len(codes)
    order = np.argsort(gray_rank(codes))
    codes, groups = codes[order], Groups(n)
    # Level 0 has the codes. Above, a node has the bits that its children share.
    shared, values = [np.full(n, ALL)], [codes]
    while len(values[-1]) > 1:
        starts = np.arange(0, len(values[-1]), FAN)
        all_one = np.bitwise_and.reduceat(values[-1] & shared[-1], starts)
        all_zero = np.bitwise_and.reduceat(~values[-1] & shared[-1], starts)
        shared.append(all_one | all_zero)
        values.append(all_one)

    def settled(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether all rows below both nodes are in one group already."""
        starts = np.arange(0, n, FAN ** level)
        low, high = np.minimum.reduceat(groups.of, starts), np.maximum.reduceat(groups.of, starts)
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])

    top = len(values) - 1
    work = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        level, a, b = work.pop()
        if len(a) > AT_ONCE:
            work += [(level, a[k:k + AT_ONCE], b[k:k + AT_ONCE]) for k in range(0, len(a), AT_ONCE)]
            continue
        differ = np.bitwise_count((values[level][a] ^ values[level][b]) & shared[level][a] & shared[level][b])
        near = differ <= distance
        a, b = a[near], b[near]
        if level == 0:
            groups.join(a, b)
            continue
        open_ = ~settled(level, a, b)
        a, b = a[open_], b[open_]
        if len(a):
            kids = np.arange(FAN)
            left = (a[:, None, None] * FAN + kids[None, :, None] + np.zeros((1, 1, FAN), np.int64)).ravel()
            right = (b[:, None, None] * FAN + kids[None, None, :] + np.zeros((1, FAN, 1), np.int64)).ravel()
            real = (left <= right) & (right < len(values[level - 1]))
            work.append((level - 1, left[real], right[real]))
    found = np.empty(n, np.int64)
    found[order] = order[groups.of]
    return found


def near_links(points: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (node, other) that connect all ``points`` (node, fingerprint) within ``distance``.

    Fingerprints are distinct. Each group sends at most one link per point.
    """
    blocks = distance + 1
    width = -(-64 // blocks)

    def search(batches):
        held = []
        for batch in batches:
            held.append(batch)
            whole = pa.Table.from_batches(held)
            keys = whole["key"].to_numpy()
            done = len(keys) if keys[0] == keys[-1] else int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            if keys[0] != keys[-1]:
                yield link(whole.slice(0, done))
                held = whole.slice(done).combine_chunks().to_batches()
        if held:
            yield link(pa.Table.from_batches(held))

    def link(table):
        keys, nodes = table["key"].to_numpy(), table["node"].to_numpy()
        codes = table["fingerprint"].to_numpy().view(np.uint64)
        cuts = [*np.flatnonzero(np.diff(keys, prepend=~keys[0])).tolist(), len(keys)]
        ones, others = [], []
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                to = near_groups(codes[start:end], distance)
                moved = np.flatnonzero(to != np.arange(end - start))
                ones.append(nodes[start:end][moved])
                others.append(nodes[start:end][to[moved]])
        none = [np.zeros(0, np.int64)]
        return pa.record_batch([np.concatenate(ones or none), np.concatenate(others or none)], ["node", "other"])

    block = F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(F.shiftleft("fingerprint", k * width), 64 - min(width, 64 - k * width))
                 .alias("value")) for k in range(blocks)]))
    keyed = points.select("node", "fingerprint", block.alias("x")).select(
        "node", "fingerprint", (F.col("x.value") * blocks + F.col("x.block")).alias("key"))
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(returning_memory(search), "node long, other long").where("node <> other"))


def near_components(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed), component_id, text_hash.

    ``component_id`` is the smallest doc_id that links of at most ``distance`` bits
    lead to. Texts without words have fingerprint 0 and link like any other. Rows that
    repeat a doc_id are one document; a row without one has no component unless
    another row has its fingerprint.
    """
    marks = stored(fingerprints(docs, words), "simhash")
    points = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                    .where("node is not null"), "simhash-points")
    roots = component_roots(near_links(points, distance))
    labels = points.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return marks.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id", "text_hash")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_components(read_table(spark, base_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_near_copy(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` without those that have a near duplicate with a smaller doc_id.

    A row without a doc_id goes if a near duplicate has one. Rows that repeat a doc_id
    with other texts are judged one by one.
    """
    drop = stored(near_components(docs, words, distance)
                  .where("component_id < doc_id or doc_id is null and component_id is not null")
                  .select(F.struct("doc_id", "text_hash").alias("dropped")).distinct(), "simhash-drop")
    # Fields of a struct are compared with NULL equal to NULL.
    row = F.struct(docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))
    return docs.join(drop, row == drop["dropped"], "left_anti")
