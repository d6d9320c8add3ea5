"""Jobs that keep the pipeline whole: archive, repeated exports, recovered rejects, table copies, missed calls."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.envelope import decode_records
from profileflow.functions.profile import classify_answers
from profileflow.functions.text import utc_day
from profileflow.operators.ingest import classified_answers
from profileflow.operators.ordered import missing_runs
from profileflow.plans import streams
from profileflow.plans.topic import (
    DECODE_TOPIC_RECORDS_SQL, PUBLISHED_IDS_SQL, TOPIC_LATEST_STATE_SQL, capture_once, decode_users, last_captured_id,
    latest_state, published_ids, topic_latest_state,
)
from profileflow.plans.users import lower_median_id
from profileflow.schemas import TOPIC_RECORD_SCHEMA, USER_COLUMNS, USERS_SCHEMA, USERS_TOPIC
from profileflow.session import checkpoint, scratch_dir
from profileflow.sources import csv, export_folder, http, tables, topics
from profileflow.streaming import jobs

POSITION = ["partition", "offset"]
#: The stretch that ``reexport_topic_window`` exports unless told otherwise.
WINDOW_START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
WINDOW_END = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)


def archive_topic_records(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every record of every topic, copied to an archive stored by topic and day.

    Each run adds a report of offsets that were gone before they could be read to the
    ``dropped`` table of the work folder.
    """
    work_dir = work_dir or scratch_dir(spark, "archive")
    archive = os.path.join(work_dir, "records")
    jobs.archive_topics(streams.landed(spark, base_dir, "topic_records", TOPIC_RECORD_SCHEMA), archive,
                        os.path.join(work_dir, "checkpoint"))
    archived = jobs.read_archive(spark, archive)
    (dropped_offsets(archived).withColumn("reported_at", F.current_timestamp())
     .write.mode("append").parquet(os.path.join(work_dir, "dropped")))
    return archived


def dropped_offsets(archived: DataFrame, first: int = 0) -> DataFrame:
    """Offsets from ``first`` on that the broker dropped before they were archived.

    One row per run of missing offsets: topic, partition, gap_start, gap_end, missing.
    """
    keys = ["topic", "partition"]
    before = (archived.groupBy(*keys).agg(F.min("offset").alias("least")).where(F.col("least") > first)
              .select(*keys, F.lit(first).cast("bigint").alias("gap_start"), (F.col("least") - 1).alias("gap_end"),
                      (F.col("least") - first).alias("missing")))
    return before.unionByName(missing_runs(archived.select(*keys, "offset"), "offset", keys))


def capture_to_export_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored, published and exported rows per UTC day of insertion, to see where rows are lost."""
    records = tables.topic_records(spark, base_dir).where(F.col("topic") == USERS_TOPIC)
    accepted = decode_users(records).where("reject_reason is null and id is not null")
    reached = (published_ids(records, []).select("id", F.lit(False).alias("exported"))
               .unionByName(accepted.select("id", F.lit(True).alias("exported")))
               .groupBy("id").agg(F.max("exported").alias("exported")))
    inserted = tables.read_table(spark, base_dir, "user_inserts").select(
        "id", utc_day(F.col("inserted_at")).alias("day"))
    return (tables.user_rows(spark, base_dir).select("id").join(inserted, "id", "left").join(reached, "id", "left")
            .groupBy("day").agg(F.count(F.lit(1)).alias("stored"), F.count("exported").alias("published"),
                                F.count(F.when(F.col("exported"), 1)).alias("exported")))


def export_window(records: DataFrame, start: dt.datetime, end: dt.datetime, folder: str,
                  most: int = 1_000_000) -> DataFrame:
    """Decode and export the records of one stretch of time, at most ``most`` in a batch.

    Each partition is read from its first record at or after ``start`` up to its first
    at or after ``end``, so windows that adjoin share no record. Accepted rows go to CSV
    files under ``folder/csv``, rejects with their reason to ``folder/rejects``, both by
    batch. A folder that holds an export already is refused. Returns the accepted rows
    with their position.
    """
    # One row per partition of the topic.
    ranges = checkpoint(records.groupBy("partition").agg(
        F.min(F.when(F.col("timestamp") >= F.lit(start), F.col("offset"))).alias("first"),
        F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(end), F.col("offset"))),
                   F.max("offset") + 1).alias("stop")).where("first < stop"))
    step = max(1, most // max(1, ranges.count()))
    inside = (records.join(F.broadcast(ranges), "partition").where("offset >= first and offset < stop")
              .withColumn("batch", F.floor((F.col("offset") - F.col("first")) / step)))
    decoded_path = os.path.join(folder, "decoded")
    decoded = decode_records(inside, USERS_SCHEMA, [*POSITION, "batch"])
    decoded.write.partitionBy("batch").parquet(decoded_path)
    decoded = records.sparkSession.read.schema(decoded.schema).parquet(decoded_path)
    accepted = decoded.where("reject_reason is null")
    csv.write_csv(accepted.select("batch", *USER_COLUMNS), os.path.join(folder, "csv"), "error", folders=["batch"])
    (decoded.where("reject_reason is not null").select("batch", *POSITION, "reject_reason")
     .write.partitionBy("batch").parquet(os.path.join(folder, "rejects")))
    return accepted.select(*POSITION, *USER_COLUMNS)


def reexport_topic_window(spark: SparkSession, base_dir: str, start: dt.datetime = WINDOW_START,
                          end: dt.datetime = WINDOW_END, work_dir: str | None = None) -> DataFrame:
    """The export repeated for one stretch of time, into a folder of its own."""
    records = tables.topic_records(spark, base_dir).where(F.col("topic") == USERS_TOPIC)
    return export_window(records, start, end, work_dir or scratch_dir(spark, "reexport"))


def apply_records(spark: SparkSession, copy_path: str, records: DataFrame) -> DataFrame:
    """Bring the table copy at ``copy_path`` up to date with users-topic records, by id.

    Known ids take the values of their last accepted record, new ids are added. Applying
    the same records again changes nothing.
    """
    newest = latest_state(decode_users(records))
    kept = spark.read.parquet(copy_path).join(newest, "id", "left_anti")
    return tables.replace_table(spark, kept.unionByName(newest), copy_path)


def replicate_users_table(spark: SparkSession, base_dir: str, after: int | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """A copy of the users table, filled from the topic once and brought up to date by one poll.

    The first poll publishes the rows with an id above ``after``, by default the lower
    median; another run with the same ``work_dir`` goes on after the last published id.
    """
    work_dir = work_dir or scratch_dir(spark, "replica")
    copy_path, log_path, state_path = (os.path.join(work_dir, name) for name in ("copy", "log", "state"))
    users = tables.user_rows(spark, base_dir).select(*USER_COLUMNS)
    if not tables.path_exists(spark, copy_path):
        tables.replace_table(spark, topic_latest_state(spark, base_dir), copy_path)
    last = last_captured_id(spark, state_path)
    if last is None:
        last = lower_median_id(users) if after is None else after
    capture_once(users, last, log_path, state_path)
    return apply_records(spark, copy_path, topics.read_topic(spark, USERS_TOPIC, log_path=log_path))


def unserved_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests that never brought an accepted answer, with the number of the next attempt."""
    served = classify_answers(responses, ["req_id"], columns=False).where("reject_reason is null")
    tried = responses.groupBy("req_id").agg(F.max("attempt").alias("last"))
    return (requests.join(served, "req_id", "left_anti").join(tried, "req_id", "left")
            .select("req_id", "url", (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("attempt")))


def refetch_failed_requests(requests: DataFrame, responses: DataFrame, work_dir: str,
                            transport: http.Transport | None = None) -> DataFrame:
    """Call the API again for unserved requests, land the answers and ingest the good ones.

    Answers are landed under ``work_dir`` before they are parsed; accepted profiles are
    added to its users table under new ids, the others quarantined with their reason.
    Another run with the same ``work_dir`` first ingests what a stopped run has landed,
    and calls only for requests that are still unserved. Returns this run's answers.
    """
    spark = requests.sparkSession
    landed_path, users, quarantine, ledger = (
        os.path.join(work_dir, name) for name in ("landed", "users", "quarantine", "ledger"))

    def ingest_run(number: int) -> DataFrame:
        landed = spark.read.parquet(os.path.join(landed_path, f"batch={number}"))
        jobs.ingest_batch(classified_answers(landed.withColumn("resp_id", F.col("req_id"))), number, users, quarantine,
                          ledger)
        return landed

    runs = len(export_folder.complete_folders(spark, landed_path))
    if len(export_folder.complete_folders(spark, ledger + "-commits")) < runs:
        ingest_run(runs - 1)
    answers = ["req_id", "attempt", "status", "body"]
    known = responses.select(*answers)
    if runs:
        known = known.unionByName(spark.read.parquet(landed_path).select(*answers))
    http.land(http.fetch_json(unserved_requests(requests, known), transport),
              os.path.join(landed_path, f"batch={runs}"))
    return ingest_run(runs).select("req_id", "url", "attempt", "status", "body", "error")


def reprocess_export_rejects(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Export the users topic, then add what can be recovered of the records it rejected.

    Returns the recovered rows with their position and the number of values lost.
    """
    work_dir = work_dir or scratch_dir(spark, "recovery")
    csv_path, rejects_path, recovered = (os.path.join(work_dir, name) for name in ("csv", "rejects", "recovered"))
    jobs.export_stream(streams.landed(spark, base_dir, "topic_records", TOPIC_RECORD_SCHEMA), csv_path, rejects_path,
                       os.path.join(work_dir, "checkpoint"))
    records = tables.topic_records(spark, base_dir).where(F.col("topic") == USERS_TOPIC)
    export_folder.recover_rejects(records, csv_path, rejects_path, recovered)
    rows = export_folder.recovered_rows(spark, recovered)
    if rows is None:
        return decode_users(records.where("false")).select(*POSITION, *USER_COLUMNS, F.lit(0).alias("lost"))
    return rows


# Reference SQL (DuckDB) over the landed tables, used by the tests to check the jobs above.
ARCHIVE_TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, timestamp, timestampType,
       CAST(timezone('UTC', timestamp) AS DATE) AS day FROM topic_records
"""

CAPTURE_TO_EXPORT_FUNNEL_SQL = f"""
WITH p AS (SELECT DISTINCT id FROM ({PUBLISHED_IDS_SQL})),
e AS (SELECT DISTINCT id FROM ({DECODE_TOPIC_RECORDS_SQL}) WHERE reject_reason IS NULL)
SELECT CAST(timezone('UTC', i.inserted_at) AS DATE) AS day, count(*) AS stored, count(p.id) AS published,
       count(e.id) AS exported
FROM user_rows u LEFT JOIN user_inserts i ON u.id = i.id LEFT JOIN p ON u.id = p.id LEFT JOIN e ON u.id = e.id
GROUP BY 1
"""

REEXPORT_TOPIC_WINDOW_SQL = f"""
WITH b AS (SELECT "partition" AS p, min("offset") FILTER (WHERE timestamp >= TIMESTAMPTZ '{WINDOW_START}') AS lo,
                  min("offset") FILTER (WHERE timestamp >= TIMESTAMPTZ '{WINDOW_END}') AS hi
           FROM topic_records WHERE topic = 'sqlite-users' GROUP BY 1)
SELECT "partition", "offset", {", ".join(USER_COLUMNS)}
FROM ({DECODE_TOPIC_RECORDS_SQL}) JOIN b ON "partition" = p
WHERE reject_reason IS NULL AND "offset" >= lo AND (hi IS NULL OR "offset" < hi)
"""

REPLICATE_USERS_TABLE_SQL = f"""
WITH fresh AS (SELECT {", ".join(USER_COLUMNS)} FROM user_rows
               WHERE id > (SELECT quantile_disc(id, 0.5) FROM user_rows))
SELECT * FROM fresh UNION ALL SELECT * FROM ({TOPIC_LATEST_STATE_SQL}) WHERE id NOT IN (SELECT id FROM fresh)
"""


def _recovered(name: str, kind: str) -> str:
    """DuckDB expression for a column recovered from the payload of ``j``."""
    of_type, text = f"json_type(j, '$.payload.{name}')", f"json_extract_string(j, '$.payload.{name}')"
    if kind == "string":
        return f"CASE WHEN {of_type} = 'VARCHAR' THEN {text} END AS {name}"
    return (f"CASE WHEN {of_type} IN ('BIGINT', 'UBIGINT') OR ({of_type} = 'VARCHAR' AND "
            f"regexp_full_match({text}, '-?[0-9]+')) THEN TRY_CAST({text} AS {kind}) END AS {name}")


_RECOVERED_COLUMNS = ", ".join(_recovered(f.name, f.dataType.simpleString()) for f in USERS_SCHEMA.fields)
_LOST = " + ".join(f"CAST({c} IS NULL AND coalesce(json_type(j, '$.payload.{c}'), 'NULL') <> 'NULL' AS INT)"
                   for c in USER_COLUMNS)
REPROCESS_EXPORT_REJECTS_SQL = f"""
WITH r AS (SELECT "partition", "offset" FROM ({DECODE_TOPIC_RECORDS_SQL}) WHERE reject_reason = 'type_mismatch'),
d AS (SELECT "partition", "offset", CAST(decode(value) AS JSON) AS j
      FROM topic_records SEMI JOIN r USING ("partition", "offset") WHERE topic = 'sqlite-users'),
c AS (SELECT "partition", "offset", j, {_RECOVERED_COLUMNS} FROM d)
SELECT "partition", "offset", {", ".join(USER_COLUMNS)}, {_LOST} AS lost FROM c WHERE id IS NOT NULL
"""
