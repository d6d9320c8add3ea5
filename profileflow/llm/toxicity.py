"""Toxicity from subword vectors: an average of n-gram embeddings under a linear softmax.

A text is the bag of its words' character n-grams, word ends included. Each n-gram has
a vector, texts are the average of theirs, and vectors and softmax are trained jointly.
A misspelling that was never seen still shares most n-grams with the word it hides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once
from profileflow.sources.tables import read_table

#: Labelled documents that the model is trained on, at most.
TRAINING_ROWS = 8_000
SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
PASSES = 6
TOXIC_FROM = 0.3
#: Averages over thousands of n-grams are small; this brings them to the order of 1.
SCALE = 30.0


def _letters() -> np.ndarray:
    """Lower-case letters and all bytes of other scripts; anything else ends a word."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTER = _letters()


def ngrams(text: str | None) -> np.ndarray:
    """Bucket of each character n-gram of the text's words."""
    data = LETTER[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
    blank = data == 32
    held, found = data.astype(np.uint32), []
    inside = np.ones(len(data), bool)
    for size in range(2, max(SIZES) + 1):
        if len(data) < size:
            break
        held = held[:-1] * np.uint32(16777619) + data[size - 1:]
        # A blank may stand at either end, not between.
        inside = inside[:-1] & ~blank[size - 2:-1] if size > 2 else inside[:-1]
        if size in SIZES:
            found.append((held[inside] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def train(texts: list[str], toxic: np.ndarray, passes: int = PASSES, rate: float = 0.2,
          seed: int = 5) -> tuple[np.ndarray, float]:
    """What each n-gram adds to the log odds, and their constant.

    The vectors times the difference of the two softmax rows: all that scoring needs.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 1, DIMENSIONS).astype(np.float32)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    constant = float(np.log(share / (1 - share)))
    speed, output_speed = np.full(1 << BUCKET_BITS, 1e-8, np.float32), np.full(DIMENSIONS, 1e-8)
    for _ in range(passes if texts else 0):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, max(1, len(order) // 32)):
            grams = [ngrams(texts[i]) for i in rows]
            sizes = np.array([max(1, len(g)) for g in grams])
            adds = vectors @ output
            odds = constant + np.array([adds[g].sum() for g in grams]) / sizes * SCALE
            wrong = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[rows]
            push = np.bincount(np.concatenate(grams), minlength=len(vectors), weights=np.repeat(
                wrong / sizes, [len(g) for g in grams])).astype(np.float32) * (SCALE / len(rows))
            turn = vectors.T @ push
            speed += push * push
            output_speed += turn * turn
            vectors -= (rate * push / np.sqrt(speed))[:, None] * output
            output -= (0.1 * rate * turn / np.sqrt(output_speed)).astype(np.float32)
            constant -= 0.1 * float(wrong.mean())
    return (vectors @ output) * np.float32(SCALE), constant


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of the id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """A model from at most ``most`` labelled documents that are not held out."""
    chosen = (labels.where("toxic is not null and doc_id is not null").where(~held_out())
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select("doc_id", "toxic"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"]))
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(float))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    Only the text counts for the score. Empty and NULL texts get the base rate, and so
    do all texts if nothing is labelled.
    """
    adds, constant = fit(few_at_once(docs), labels)
    model = docs.sparkSession.sparkContext.broadcast(adds)

    @F.pandas_udf("double")
    def odds(texts: pd.Series) -> pd.Series:
        def one(text):
            grams = ngrams(text)
            return constant + float(model.value[grams].sum()) / max(1, len(grams))
        return texts.map(one).astype(float)

    return (docs.select("doc_id", held_out().alias("held_out"), (1 / (1 + F.exp(-odds("text")))).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
