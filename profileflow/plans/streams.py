"""Streaming jobs run once over the landed tables (``availableNow``), results read back.

The landed tables are read as file streams; on a cluster the same jobs run with
processing-time triggers against folders that keep receiving files, or against
Kafka for the topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.schemas import (
    API_RESPONSE_SCHEMA, FETCH_REQUEST_SCHEMA, TOPIC_RECORD_SCHEMA, USER_COLUMNS, USERS_SCHEMA,
    USERS_TOPIC,
)
from profileflow.session import scratch_dir
from profileflow.sources import csv
from profileflow.streaming import alerts, jobs


def landed(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    """A landed table as a file stream: its folder of part files, or a single file by name."""
    path = os.path.join(base_dir, f"{name}.parquet")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return jobs.stream_files(spark, path, schema)
    return jobs.stream_files(spark, base_dir, schema, name_glob=f"{name}.parquet")


def read_topic_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every users-topic record exactly once, all seven columns, read offsets checkpointed."""
    work_dir = work_dir or scratch_dir(spark, "read-topic")
    records = jobs.subscribe(landed(spark, base_dir, "topic_records", TOPIC_RECORD_SCHEMA), USERS_TOPIC)
    out = os.path.join(work_dir, "records")
    jobs.mirror_topic(records, out, os.path.join(work_dir, "checkpoint"))
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(out)


def export_topic_csv_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The export job over the users topic; the CSV rows read back."""
    work_dir = work_dir or scratch_dir(spark, "export")
    records = landed(spark, base_dir, "topic_records", TOPIC_RECORD_SCHEMA)
    csv_path = os.path.join(work_dir, "csv")
    jobs.export_stream(records, csv_path, os.path.join(work_dir, "rejects"),
                       os.path.join(work_dir, "checkpoint"))
    return csv.read_csv(spark, csv_path, USERS_SCHEMA)


def ingested_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows appended by ``ingest_stream`` with the resp_id each came from."""
    users = jobs.read_users_table(spark, os.path.join(work_dir, "users"))
    ledger = spark.read.parquet(os.path.join(work_dir, "ledger")).where(F.col("id").isNotNull())
    return users.join(ledger.select("id", "resp_id"), "id").select("id", "resp_id", *USER_COLUMNS[1:])


def run_ingest_stream(spark: SparkSession, responses: DataFrame, work_dir: str) -> None:
    """Run the ingest stream once over ``responses`` with its tables and checkpoint under ``work_dir``."""
    jobs.ingest_stream(responses, os.path.join(work_dir, "users"), os.path.join(work_dir, "quarantine"),
                       os.path.join(work_dir, "ledger"), os.path.join(work_dir, "checkpoint"))


def ingest_responses_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Continuous ingest run once over the landed answers; the appended rows with resp_id."""
    work_dir = work_dir or scratch_dir(spark, "ingest-stream")
    run_ingest_stream(spark, landed(spark, base_dir, "api_responses", API_RESPONSE_SCHEMA), work_dir)
    return ingested_rows(spark, work_dir)


def ingest_rate_per_minute_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accepted answers per UTC minute of fetch time, late landings counted in their minute."""
    work_dir = work_dir or scratch_dir(spark, "ingest-rate")
    accepted = jobs.accepted_answers_stream(landed(spark, base_dir, "api_responses", API_RESPONSE_SCHEMA))
    out = os.path.join(work_dir, "counts")
    jobs.count_per_minute(accepted, "fetched_at", [], None, out,
                          os.path.join(work_dir, "checkpoint"), "accepted")
    return jobs.latest_counts(spark, out, [], "accepted").select("minute", "accepted")


def topic_records_per_minute_stream(spark: SparkSession, base_dir: str,
                                    work_dir: str | None = None) -> DataFrame:
    """Records per topic and UTC minute of record time, records up to two hours late included."""
    work_dir = work_dir or scratch_dir(spark, "topic-rate")
    records = landed(spark, base_dir, "topic_records", TOPIC_RECORD_SCHEMA)
    out = os.path.join(work_dir, "counts")
    jobs.count_per_minute(records, "timestamp", ["topic"], "3 hours", out,
                          os.path.join(work_dir, "checkpoint"), "records")
    return jobs.latest_counts(spark, out, ["topic"], "records").select("topic", "minute", "records")


def dedupe_topic_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Users-topic rows with redelivered copies dropped, each id once."""
    work_dir = work_dir or scratch_dir(spark, "dedupe-topic")
    records = landed(spark, base_dir, "topic_records", TOPIC_RECORD_SCHEMA)
    out = os.path.join(work_dir, "rows")
    jobs.dedupe_topic_stream(records, out, os.path.join(work_dir, "checkpoint"))
    return jobs.read_deduplicated(spark, out)


def unanswered_requests_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Requests without a good answer within ten minutes of their tick.

    Another run with the same ``work_dir`` reads what has landed since, and withdraws
    reports that turn out to be answered.
    """
    work_dir = work_dir or scratch_dir(spark, "unanswered")
    out = os.path.join(work_dir, "alerts")
    alerts.alert_unanswered(landed(spark, base_dir, "fetch_requests", FETCH_REQUEST_SCHEMA),
                            landed(spark, base_dir, "api_responses", API_RESPONSE_SCHEMA),
                            out, os.path.join(work_dir, "checkpoint"))
    return alerts.unanswered(spark, out)
