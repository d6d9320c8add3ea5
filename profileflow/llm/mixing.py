"""Mix sources to target weights: exact draws of whole documents, dealt to shards.

Each source's documents are grouped into blocks of about a million words and the
blocks put in a fixed random order. The mix draws a source's blocks in that order,
starting over when it needs more words than the source has, until the target is met to
within half a document. The number of draws from each source is split among the output shards by a
tree of multivariate hypergeometric draws: each node divides what it was given between
its halves as a random deal of the blocks would, and the sums stay exact. Shards then
hold disjoint draws, which are shuffled within the shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.session import stored
from profileflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
#: No document is used more often than this.
MOST_PASSES = 3
BLOCK_WORDS = 1 << 20
SEED = 17


def source_targets(sizes: list[int], weights: list[float], most: int = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a size is shared anew."""
    targets, free, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / total > most * sizes[i]]
        for i in over or free:
            targets[i] = float(most * sizes[i]) if over else left * weights[i] / total
        if not over:
            break
        free = [i for i in free if i not in over]
        left = sum(sizes) - sum(targets)
    return targets


def split_draws(draws: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Deal each source's draws to shards of equal size; one row per shard, one column per source."""
    out = np.zeros((shards, len(draws)), np.int64)

    def split(low: int, high: int, here: np.ndarray) -> None:
        if high - low == 1:
            out[low] = here
            return
        middle = (low + high) // 2
        share = int(here.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            here, share, method="marginals")
        split(low, middle, left)
        split(middle, high, here - left)

    split(0, shards, np.array(draws, np.int64))
    return out


def document_words(text: str = "text") -> Column:
    """Number of words, cut at ASCII white space; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def _block(doc_id: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(SEED)), F.col("n_blocks"))


def plan_mix(sized: DataFrame, shards: int, weights: tuple = WEIGHTS,
             block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """What to draw, from rows (doc_id, source, size): sources and their blocks.

    Sources take the weights in turn, in code point order with NULL last. The driver
    holds one row per source and, per source, one number per shard.
    """
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.size for r in found]
    targets = source_targets(sizes, [float(weights[i % len(weights)]) for i in range(len(found))])
    rows = []
    for i, (r, target) in enumerate(zip(found, targets)):
        passes, rest = divmod(round(target), r.size) if r.size else (0, 0)
        rows.append((r.source, i, r.size, target, passes, rest, max(1, -(-r.size // block_words))))
    sources = spark.createDataFrame(rows, "source string, number int, source_size long, target double, "
                                          "passes long, rest long, n_blocks long")
    permuted = Window.partitionBy("number").orderBy(F.xxhash64("block", F.lit(SEED)), "block")
    blocks = (sized.join(sources, sized.source.eqNullSafe(sources.source))
              .groupBy("number", "passes", "rest", _block().alias("block")).agg(F.sum("size").alias("words"))
              .withColumns({"before": F.sum("words").over(permuted) - F.col("words"),
                            "place": F.row_number().over(permuted) - 1})
              .withColumn("part", F.greatest(F.lit(0), F.least("words", F.col("rest") - F.col("before"))))
              .withColumn("draws", F.col("passes") + (F.col("part") > 0).cast("long")))
    blocks = stored(blocks.drop("rest", "before", "words"), "mix-blocks")
    drawn = {r.number: r for r in blocks.groupBy("number").agg(
        F.sum("draws").alias("draws"), F.count(F.lit(1)).alias("blocks")).collect()}
    dealt = split_draws([drawn[i].draws for i in range(len(rows))], shards) if rows else np.zeros((shards, 0), int)
    ends = spark.createDataFrame(
        [(i, drawn[i].blocks, dealt[:, i].cumsum().tolist()) for i in range(len(rows))],
        "number int, blocks long, ends array<long>")
    # The n-th draw of a source goes to the shard in whose range n lies.
    shard = F.transform(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1), lambda turn: F.size(
        F.filter("ends", lambda end: end <= turn * F.col("blocks") + F.col("place"))))
    blocks = blocks.join(ends, "number").select(
        "number", "block", "passes", "part",
        F.when(F.col("draws") > 0, shard).otherwise(F.array().cast("array<int>")).alias("shards"))
    return sources, blocks


def _drawn(rows: DataFrame, sources: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, size, ...) with passes, extra (whether the last, partial pass takes it) and shards."""
    order = (Window.partitionBy("number", "block").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(sources.drop("passes", "rest").withColumnRenamed("source", "_source"),
                      rows.source.eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("block", _block()).join(blocks, ["number", "block"])
            # The document in which the pass ends is taken whole if at least half of it is wanted.
            .withColumn("extra", 2 * (F.sum("size").over(order) - F.col("part")) <= F.col("size"))
            .withColumn("shards", F.when(F.col("size") > 0, F.slice("shards", F.lit(1), (
                F.col("passes") + (F.col("extra") & (F.col("part") > 0)).cast("long")).cast("int")))
                .otherwise(F.array().cast("array<int>"))))


def _shards(spark: SparkSession, shards: int | None) -> int:
    return shards or int(spark.conf.get("spark.sql.shuffle.partitions"))


def words_taken(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, taken and shards.

    ``shards`` are those that the document is dealt to, once for each copy, and ``taken``
    counts the words of all copies: at most three times ``size``. Over a source they come
    within half a document of its target.
    """
    sized = stored(docs.select("doc_id", "source", document_words().alias("size")), "mix-sizes")
    return _drawn(sized, *plan_mix(sized, _shards(docs.sparkSession, shards))).select(
        "doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")


def mix(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """The mixed corpus: whole rows of ``docs``, as often as drawn, shard by shard in random order.

    Each shard is a partition of its own. Documents without words are never drawn.
    """
    sized = stored(docs.select("doc_id", "source", document_words().alias("size")), "mix-sizes")
    shards = _shards(docs.sparkSession, shards)
    plan = plan_mix(sized, shards)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", document_words().alias("size"))
    return (_drawn(rows, *plan).select("row", F.posexplode("shards").alias("turn", "shard"))
            .repartitionById(shards, F.col("shard"))
            .sortWithinPartitions(F.xxhash64("row.doc_id", "turn")).select("row.*"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 takes."""
    return words_taken(read_table(spark, base_dir, "documents"))
