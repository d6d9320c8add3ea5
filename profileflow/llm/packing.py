"""Pack documents into training sequences without padding and without mixing documents.

The ids of a document are cut into pieces whose lengths are powers of two: as many
of the greatest length as fit, then the binary digits of what is left. Each piece is
a sequence of its own, so attention never crosses documents. Sequences of equal length
are brought together in every partition, and form batches that need no padding.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once, returning_memory
from profileflow.llm.tokens import default_tokenizer, encoder
from profileflow.sources.tables import read_table

END_ID = 0
#: Documents whose pieces leave the worker together.
DOCUMENTS_A_BATCH = 500


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, falling, that sum to ``n`` with none above ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str | None = None, longest: int = 1024) -> DataFrame:
    """One row per sequence: the piece of a document that fills it.

    Columns: doc_id, start (ids of the document before the piece), length, doc_tokens
    (ids of the whole document, with the end id), ids (little-endian unsigned 32-bit),
    sequence_id and offset (always 0, as a piece has its sequence to itself). Every
    partition, and so every file written from it, holds its sequences by length, and
    ``sequence_id >> 59`` is the length's logarithm. An empty or NULL text is packed as its end id. Repeated rows are packed
    one by one. ``longest`` is a power of two.
    """
    path = tokenizer or default_tokenizer()
    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_A_BATCH):
                part = batch.slice(at, DOCUMENTS_A_BATCH)
                ids, totals = encoder(path).encode(part["text"], END_ID)
                ids, before, rows = ids.tobytes(), 0, []
                for doc_id, total in zip(part["doc_id"].to_pylist(), totals.tolist()):
                    start = 0
                    for length in piece_lengths(total, longest):
                        at_id = before + start
                        rows.append((doc_id, start, length, total, ids[4 * at_id:4 * (at_id + length)]))
                        start += length
                    before += total
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)
        encoder(path).rest()

    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    pieces = (few_at_once(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
              .mapInArrow(returning_memory(cut), "doc_id long, start long, length long, doc_tokens long, ids binary")
              .sortWithinPartitions("length"))
    bucket = F.log2("length").cast("bigint")
    return pieces.withColumns({
        "sequence_id": F.shiftleft(bucket, 59).bitwiseOR(F.monotonically_increasing_id()),
        "offset": F.lit(0).cast("bigint")})


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack(read_table(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
