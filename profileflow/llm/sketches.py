"""Document fingerprints of a size that follows the text: threshold-scaled sketches.

A sketch keeps every hash of a text's word shingles that falls below a fixed share of
the hash range. Long texts keep more hashes than short ones, so a short text can be
found inside a long one, and sketches of parts merge by union into that of the whole.
Where none falls below, the smallest hash is kept, so that only texts without words
have an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.operators.ordered import with_bucket
from profileflow.sources.tables import read_table

SHINGLE_WORDS = 5
#: Two to this power shingles are hashed for each one kept.
SCALE_BITS = 3


def sketch(text: Column, words: int = SHINGLE_WORDS, scale_bits: int = SCALE_BITS) -> Column:
    """Sorted distinct hashes of word shingles below the threshold.

    A text of fewer words than a shingle counts as one shingle. NULL is an empty text.
    """
    hashed = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""),
                         lambda word: F.xxhash64(word))
    # Bound to a name by a one-element array, so the words are hashed once.
    shingles = F.flatten(F.transform(F.array(hashed), lambda h: F.when(
        F.size(h) >= words, F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(h) - words)),
                                        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)])))
        .when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))))
    below = 1 << (64 - scale_bits)
    kept = F.flatten(F.transform(F.array(shingles), lambda all_: F.flatten(F.transform(
        F.array(F.filter(all_, lambda h: (h >= 0) & (h < below))), lambda few: F.when(
            (F.size(few) > 0) | (F.size(all_) == 0), few).otherwise(F.array(F.array_min(all_)))))))
    return F.array_sort(F.array_distinct(kept))


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two sketches that both have; two empty ones are alike."""
    both = F.size(F.array_intersect(one, other))
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(
        both / (F.size(one) + F.size(other) - both)).cast("double")


def containment(part: Column, whole: Column) -> Column:
    """Share of the hashes of ``part`` that ``whole`` has, however much longer it is."""
    return F.when(F.size(part) == 0, 1.0).otherwise(
        F.size(F.array_intersect(part, whole)) / F.size(part)).cast("double")


def merged(sketches: Column) -> Column:
    """Aggregate: the sketch of all texts together."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(sketches))))


def as_text(hashes: Column) -> Column:
    """Hashes as 16 hexadecimal digits each, joined by commas."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), ",")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, sketch, next_text, next_sketch): the next document by falling doc_id.

    After the last document comes the first. Documents are dealt by ranges of doc_id,
    and the greatest of each range also travels to the range above, whose last document
    it follows; so each text moves once and no task orders the whole table. Rows
    without a doc_id come last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_bucket(rows.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)))), "key")
    # One row per range: as many as shuffle partitions.
    tops = sorted(rows.groupBy("_bucket").agg(F.max("key").alias("top")).collect(), key=lambda r: r.top)
    above = [(low.top, high._bucket, False) for low, high in zip(tops, tops[1:])]
    if tops:
        above.append((tops[-1].top, tops[0]._bucket, True))
    guests = spark.createDataFrame(above, "top long, guest_in double, wraps boolean")
    places = F.array(F.struct(F.col("_bucket").alias("range"), F.lit(False).alias("guest"), F.lit(False).alias("wraps")),
                     F.struct(F.col("guest_in").alias("range"), F.lit(True).alias("guest"), "wraps"))
    dealt = (rows.withColumn("sketch", sketch(F.col("text")))
             .join(F.broadcast(guests), F.col("key") == F.col("top"), "left")
             .withColumn("place", F.explode(F.when(F.col("guest_in").isNull(), F.slice(places, 1, 1)).otherwise(places)))
             .select("doc_id", "key", "text", "sketch", "place.*"))
    order = Window.partitionBy("range").orderBy("wraps", F.desc("key"), "guest", "text")
    return (dealt.withColumns({"next_text": F.lead("text").over(order), "next_sketch": F.lead("sketch").over(order)})
            .where("not guest").drop("key", "range", "guest", "wraps"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Sketches of each document and of an edited version, and how alike they are.

    The edit replaces the last third of the text by the beginning of the next document.
    """
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
                      F.substring("next_text", F.lit(1), third))
    return (with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("sketch")).alias("fingerprint"),
                    as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried on an edit and on an unrelated text."""
    return edited_fingerprints(read_table(spark, base_dir, "documents"))
