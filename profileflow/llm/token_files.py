"""Token files: a corpus as compact token ids, in document order.

Ids are numbered anew by how often they occur, so common ones are small, and written
in one to four bytes. The byte counts stand apart in control bytes, four ids to each
byte, so numpy decodes a whole segment by table lookup without looking at single ids.

A folder of token files holds two Parquet tables, written and committed by Spark, so
it works on any store and survives lost executors:

- ``vocabulary``: (rank, id), most frequent first.
- ``segments``: (part, segment, doc_ids, lengths, control, data). Segments are ordered
  by (part, segment), and documents within them by doc_id.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once
from profileflow.llm.tokens import default_tokenizer, encoder
from profileflow.session import ensure_checkpoint_dir
from profileflow.sources.tables import read_table

END_ID = 2
#: A segment is closed after the batch of documents with which it holds so many ids.
SEGMENT_IDS = 1 << 18
#: Byte counts of the four ids that a control byte describes.
COUNTS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    four.ravel()[:len(ranks)] = extra
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode_ranks`` wrote."""
    counts = COUNTS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(counts, dtype=np.int64) - counts
    raw, out = np.frombuffer(data, np.uint8), np.zeros((n, 4), np.uint8)
    out[:, 0] = raw[starts]
    for k in (1, 2, 3):
        longer = np.flatnonzero(counts > k)
        out[longer, k] = raw[starts[longer] + k]
    return out.view("<u4").ravel()


def _tokenized(docs: DataFrame, path: str) -> DataFrame:
    """Segments of plain ids over documents in ascending doc_id order."""
    def run(batches):
        number, doc_ids, sizes, ids, held = 0, [], [], [], 0

        def segment():
            plain = np.concatenate(ids)
            packed = plain.astype("<u2") if plain.max() < 1 << 16 else plain
            return pa.record_batch([pa.array([number], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                                    pa.array([sizes], pa.list_(pa.int64())), pa.array([packed.tobytes()])],
                                   ["segment", "doc_ids", "lengths", "ids"])

        for batch in batches:
            some, counts = encoder(path).encode(batch["text"], END_ID)
            doc_ids += batch["doc_id"].to_pylist()
            sizes += counts.tolist()
            ids.append(some)
            held += len(some)
            if held >= SEGMENT_IDS:
                yield segment()
                number, doc_ids, sizes, ids, held = number + 1, [], [], [], 0
        if held:
            yield segment()
        encoder(path).rest()

    ordered = (few_at_once(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return (ordered.mapInArrow(run, "segment long, doc_ids array<long>, lengths array<long>, ids binary")
            .select(F.spark_partition_id().alias("part"), "*"))


def _plain(ids: bytes, lengths: list[int]) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * sum(lengths) else "<u4")


def _count(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids, lengths in zip(batch["ids"], batch["lengths"]):
            new = np.bincount(_plain(ids.as_py(), lengths.as_py()))
            if len(new) > len(total):
                new, total = total, new
            total[:len(new)] += new
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write ``docs`` as token files into the new folder ``folder``.

    A NULL or empty text is written as its end id alone. Rows without a doc_id come
    first, and rows that repeat one stand side by side.
    """
    spark = docs.sparkSession
    plain_path = f"{ensure_checkpoint_dir(spark)}/profileflow-ids-{uuid.uuid4().hex}"
    _tokenized(docs, tokenizer or default_tokenizer()).write.parquet(plain_path, compression="zstd")
    plain = spark.read.parquet(plain_path)
    counts = (plain.select("ids", "lengths").mapInArrow(_count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")))
    # One row per id of the vocabulary at most.
    by_rank = [r.id for r in sorted(counts.collect(), key=lambda r: (-r.n, r.id))]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(
        f"{folder}/vocabulary")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def code(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = _plain(row["ids"][0].as_py(), row["lengths"][0].as_py())
                control, data = encode_ranks(ranks[ids])
                yield pa.record_batch([row["part"], row["segment"], row["doc_ids"], row["lengths"],
                                       pa.array([control]), pa.array([data])], SEGMENT_COLUMNS)

    plain.mapInArrow(code, SEGMENT_SCHEMA).write.parquet(f"{folder}/segments")


SEGMENT_COLUMNS = ["part", "segment", "doc_ids", "lengths", "control", "data"]
SEGMENT_SCHEMA = ("part int, segment long, doc_ids array<long>, lengths array<long>, "
                  "control binary, data binary")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: part, segment, before (ids before it in the segment), doc_id, ids.

    ``ids`` are little-endian unsigned 32-bit integers with the end id.
    """
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").collect()
    ids_by_rank = np.zeros(len(vocabulary), "<u4")
    for row in vocabulary:
        ids_by_rank[row.rank] = row.id

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                ids = ids_by_rank[decode_ranks(row["control"], row["data"], int(lengths.sum()))].tobytes()
                n = len(lengths)
                yield pa.record_batch(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int64()),
                     pa.array(starts), pa.array(row["doc_ids"], pa.int64()),
                     pa.array([ids[4 * s:4 * (s + k)] for s, k in zip(starts.tolist(), lengths.tolist())],
                              pa.binary())],
                    ["part", "segment", "before", "doc_id", "ids"])

    return spark.read.parquet(f"{folder}/segments").mapInArrow(
        decode, "part int, segment long, before long, doc_id long, ids binary")


def segment_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids before each segment: those of earlier parts, and of earlier segments in its part."""
    sizes = spark.read.parquet(f"{folder}/segments").select(
        "part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    inside = Window.partitionBy("part").orderBy("segment")
    return (sizes.withColumn("inside", F.sum("n").over(inside) - F.col("n")).join(before, "part")
            .select("part", "segment", (F.col("earlier") + F.col("inside")).alias("first")))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and say where each one lies."""
    folder = f"{ensure_checkpoint_dir(spark)}/profileflow-tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, base_dir, "documents"), folder)
    read = read_token_files(spark, folder).select(
        "part", "segment", "before", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return read.join(segment_starts(spark, folder), ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
