"""Ingest: landed API answers to rows of the users table.

Status-200 answers are taken once per ``resp_id``, validated and flattened in
one pass over the bodies. Accepted answers are numbered after the table's
largest id in ``resp_id`` order and appended; rejects go to a quarantine table
with their reason. The classified answers are checkpointed once, so numbering,
appending and quarantining do not parse the bodies again, and a lost executor
recomputes nothing upstream of the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.profile import classify_answers, once_per_answer
from profileflow.operators.ordered import assign_ids
from profileflow.schemas import PROFILE_COLUMNS, USER_COLUMNS
from profileflow.session import checkpoint
from profileflow.sources import tables


def max_id(spark: SparkSession, users_path: str) -> int:
    """Largest id stored in the users table, 0 when it is empty."""
    row = spark.read.parquet(users_path).agg(F.max("id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def classified_answers(responses: DataFrame, compat: bool = False) -> DataFrame:
    """Status-200 answers once per resp_id with reject reason and profile columns."""
    return once_per_answer(classify_answers(responses, ["resp_id"], compat=compat))


def number_accepted(classified: DataFrame, after: int) -> DataFrame:
    """Accepted answers with ids ``after`` + 1, + 2, ... in resp_id order."""
    accepted = classified.where(F.col("reject_reason").isNull())
    numbered = assign_ids(accepted, "resp_id", after=after)
    return numbered.select("id", "resp_id", *PROFILE_COLUMNS)


def ingest(responses: DataFrame, users_path: str, quarantine_path: str,
           compat: bool = False) -> DataFrame:
    """Validate, flatten, number and append answers; quarantine rejects.

    Creates the users table if absent (existing rows are kept), appends the
    accepted rows (all columns but ``resp_id``) and writes each rejected
    candidate with its reason. A failed write raises. Returns the appended rows
    with their ``resp_id``.
    """
    spark = responses.sparkSession
    tables.ensure_table(spark, users_path)
    classified = checkpoint(classified_answers(responses, compat))
    numbered = checkpoint(number_accepted(classified, max_id(spark, users_path)))
    tables.append_rows(numbered.select(*USER_COLUMNS), users_path)
    (classified.where(F.col("reject_reason").isNotNull()).select("resp_id", "reject_reason")
     .write.mode("append").parquet(quarantine_path))
    return numbered
