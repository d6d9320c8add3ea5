"""From raw documents to training sequences: filter, deduplicate, mix, pack.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. ``run`` writes each
result as Parquet and hands it to the next stage, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow.llm import exact_copies, mixing, packing, quality, simhash
from profileflow.session import stored
from profileflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, does not reject."""
    return quality.keep_good(docs, read_table(spark, base_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.keep_one_copy(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_near_copy(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for, in random order."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
