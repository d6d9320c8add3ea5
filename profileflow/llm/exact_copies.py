"""Exact duplicates by Grace hash join techniques: spill until a bucket fits, then compare.

Equal texts first meet where they are read: each task compares the rows of a batch and
passes on one row per text, so a text that a third of all rows share is thinned out
before the shuffle. After it, a task divides its rows among spill files by further bits
of their hash, again and again, until a bucket fits in memory. An open-addressing table
then compares complete texts; a hash only says where to look.

Spill files are unnamed temporary files of one running task, as Spark's own spills are.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once, returning_memory
from profileflow.session import stored
from profileflow.sources.tables import read_table

#: Bytes of rows that one table compares at once.
TABLE_BYTES = 32 << 20
#: Spill files at each level take so many bits of the hash.
SPILL_BITS = 4


def same_text(hashes: np.ndarray, texts: pa.Array) -> np.ndarray:
    """For each row, the row that holds its text in an open-addressing table."""
    n = len(hashes)
    mask = (1 << max(4, (2 * n).bit_length())) - 1
    slots, held_by = np.full(mask + 1, -1), np.full(n, -1)
    at, pending = (hashes.view(np.uint64) & np.uint64(mask)).astype(np.int64), np.arange(n)
    while len(pending):
        here = at[pending]
        free = slots[here] < 0
        slots[here[free][::-1]] = pending[free][::-1]
        holder = slots[here]
        same = hashes[holder] == hashes[pending]
        other = np.flatnonzero(same & (holder != pending))
        if len(other):
            equal = pc.equal(texts.take(pa.array(holder[other])), texts.take(pa.array(pending[other])))
            same[other] = equal.to_numpy(zero_copy_only=False)
        held_by[pending[same]] = holder[same]
        pending = pending[~same]
        at[pending] = (at[pending] + 1) & mask
    return held_by


def _drain(rows: deque) -> Iterator[pa.RecordBatch]:
    while rows:
        yield rows.popleft()


def buckets(batches: Iterator[pa.RecordBatch], limit: int, level: int = 0) -> Iterator[pa.Table]:
    """Tables of at most about ``limit`` bytes that together hold all rows.

    Rows with equal ``hash`` are in the same table. Only rows of one single hash can
    exceed the limit.
    """
    held: deque = deque()
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size <= limit or level * SPILL_BITS >= 64:
            continue
        files = [tempfile.TemporaryFile() for _ in range(1 << SPILL_BITS)]
        writers = [pa.ipc.new_stream(f, batch.schema) for f in files]
        for rows in (*[_drain(held)], batches):
            for some in rows:
                hashes = some["hash"].to_numpy().view(np.uint64)
                digit = hashes >> np.uint64(64 - SPILL_BITS * (level + 1)) & np.uint64(len(files) - 1)
                for k in np.unique(digit):
                    writers[k].write_batch(some.take(pa.array(np.flatnonzero(digit == k))))
        for writer, file in zip(writers, files):
            writer.close()
            file.seek(0)
            with pa.ipc.open_stream(file) as stream:
                yield from buckets(iter(stream), limit, level + 1)
            file.close()
        return
    if held:
        yield pa.Table.from_batches(held)


def _chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Consecutive rows in tables of about ``limit`` bytes, for a first comparison."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _winners(holder: np.ndarray, ids: pa.ChunkedArray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ordered by text with the largest id first, NULL last; where each text begins."""
    known = ids.is_valid().to_numpy(zero_copy_only=False) if isinstance(ids, pa.Array) else \
        ids.is_valid().combine_chunks().to_numpy(zero_copy_only=False)
    values = pc.fill_null(ids, 0).to_numpy()
    order = np.lexsort((ties, -values, ~known, holder))
    first = np.flatnonzero(np.diff(holder[order], prepend=-1))
    return order, first


def _text_hash(text) -> F.Column:
    return F.xxhash64(text).alias("hash")


def keep_one_copy(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with one row of each text, all its columns unchanged.

    The row with the largest doc_id stays; one without a doc_id stays only if no copy
    has one, and of fully equal rows any one stays.
    """
    rows = few_at_once(docs).select(F.struct("*").alias("row"), _text_hash(F.coalesce("text", F.lit(""))))

    def thin(tables):
        for table in tables:
            rows = table["row"].combine_chunks()
            rows = rows if isinstance(rows, pa.StructArray) else rows.chunk(0)
            hashes = table["hash"].to_numpy()
            holder = same_text(hashes, pc.fill_null(rows.field("text"), ""))
            order, first = _winners(holder, rows.field("doc_id"), np.zeros(len(hashes)))
            yield from table.take(pa.array(np.sort(order[first]))).to_batches(max_chunksize=2000)

    once = rows.mapInArrow(returning_memory(lambda b: thin(_chunks(b, table_bytes // 2))), rows.schema)
    return (once.repartition("hash").mapInArrow(returning_memory(lambda b: thin(buckets(b, table_bytes))), rows.schema)
            .select("row.*"))


def find_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the largest doc_id with the same text, ``group_size`` the number of
    rows with it. Exactly one row of each text is kept, also where doc_ids repeat or
    are NULL.
    """
    texts = few_at_once(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def gather(batches):
        base, count = TaskContext.get().partitionId() << 40, 0
        for table in _chunks(batches, table_bytes // 2):
            ids, text = table["doc_id"].combine_chunks(), table["text"].combine_chunks()
            order, first = _winners(same_text(table["hash"].to_numpy(), text), ids, np.zeros(len(text)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()),
                                             ids.take(pa.array(order)))
            keep = pa.array(order[first])
            yield from pa.table({
                "local": np.arange(base + count, base + count + len(first)), "hash": table["hash"].take(keep),
                "text": text.take(keep), "ids": lists}).to_batches(max_chunksize=2000)
            count += len(first)

    # Copies within a batch, written once: texts for the comparison, doc_ids for the answer.
    local = stored(
        texts.withColumn("hash", F.xxhash64("text"))
        .mapInArrow(returning_memory(gather), "local long, hash long, text string, ids array<long>")
        .withColumn("sha", F.sha2("text", 256)), "copies")

    def compare(batches):
        for table in buckets(batches, table_bytes):
            holder = same_text(table["hash"].to_numpy(), table["text"].combine_chunks())
            local_ids, rows = table["local"].to_numpy(), table["rows"].to_numpy()
            order, first = _winners(holder, table["top"], local_ids)
            sizes = np.diff(np.append(first, len(order)))
            best = np.repeat(order[first], sizes)
            yield from pa.table({
                "local": local_ids[order], "best": local_ids[best], "keep_id": table["top"].take(pa.array(best)),
                "group_size": np.repeat(np.add.reduceat(rows[order], first), sizes)}).to_batches()

    groups = (local.select("local", "hash", "text", F.get("ids", F.lit(0)).alias("top"),
                           F.size("ids").cast("long").alias("rows"))
              .repartition("hash")
              .mapInArrow(returning_memory(compare), "local long, best long, keep_id long, group_size long"))
    return (local.select("local", "ids", "sha").join(groups, "local")
            .select(F.posexplode("ids").alias("place", "doc_id"), "keep_id", "group_size",
                    (F.col("local") == F.col("best")).alias("best"), "sha")
            .select("doc_id", "keep_id", "group_size", (F.col("best") & (F.col("place") == 0)).alias("kept"),
                    F.col("sha").alias("text_sha256")))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return find_copies(read_table(spark, base_dir, "documents"))
