"""Jobs that run again, over the same folders, neither lose nor repeat what they wrote before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profileflow.functions.json import with_complete_object
from profileflow.functions.profile import accepted_profiles
from profileflow.plans import streams, topic, users
from profileflow.schemas import USER_COLUMNS, USERS_SCHEMA
from profileflow.sources import tables, topics
from profileflow.streaming import jobs


def test_ingest_refuses_an_old_table(spark, tmp_path, tiny):
    users = str(tmp_path / "users")
    spark.createDataFrame([], USERS_SCHEMA).write.parquet(users)
    landed = spark.readStream.schema(spark.read.parquet(f"{tiny}/api_responses.parquet").schema).parquet(tiny)
    with pytest.raises(Exception, match="checkpoint"):
        jobs.ingest_stream(landed, users, str(tmp_path / "q"), str(tmp_path / "l"), str(tmp_path / "new"))


def test_repeated_member_names_are_accepted(spark):
    df = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": 1} x',)], "body string")
    assert [r[0] for r in with_complete_object(df, df.body, []).selectExpr("_doc is not null").collect()] == [True, False]


def test_unanswered_requests_are_reported_once_over_two_runs(spark, sf001, tmp_path):
    first = streams.unanswered_requests_stream(spark, sf001, str(tmp_path)).collect()
    again = streams.unanswered_requests_stream(spark, sf001, str(tmp_path)).collect()
    assert first and sorted(again) == sorted(first)
    assert len({r.req_id for r in again}) == len(again)


def test_two_polls_capture_each_row_once(spark, tiny, tmp_path):
    rows = tables.user_rows(spark, tiny).select(*USER_COLUMNS)
    log, state, middle = str(tmp_path / "log"), f"file:{tmp_path}/state", users.lower_median_id(rows)
    topic.capture_next(rows.where(F.col("id") <= middle), log, state)
    topic.capture_next(rows, log, state)
    records = topics.read_topic(spark, topic.USERS_TOPIC, log_path=log)
    ids = [r[0] for r in records.orderBy("offset").select(
        F.get_json_object(F.col("value").cast("string"), "$.payload.id").cast("bigint")).collect()]
    assert ids == sorted(r.id for r in rows.select("id").collect())
    assert topic.last_captured_id(spark, state) == ids[-1]


def test_capture_sends_to_a_broker_when_given_one(spark, tiny, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(topics, "write_topic", lambda records, **options: sent.append((records.count(), options)))
    rows = tables.user_rows(spark, tiny).select(*USER_COLUMNS)
    topic.capture_once(rows, None, None, str(tmp_path / "state"), servers="broker:9092")
    assert sent == [(rows.count(), {"log_path": None, "servers": "broker:9092", "order_by": "id"})]


def test_a_crash_before_the_records_are_written_repeats_no_offset(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "log")
    # Made up for the test: two records per write.
    records = spark.createDataFrame([("t", None, b"a", 1), ("t", None, b"b", 2)],
                                    "topic string, key binary, value binary, n long")
    topics.write_topic(records, log_path=log, order_by="n")
    writer = type(records.write)
    with monkeypatch.context() as crash:
        crash.setattr(writer, "partitionBy", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            topics.write_topic(records, log_path=log, order_by="n")
    topics.write_topic(records, log_path=log, order_by="n")
    offsets = [r.offset for r in topics.read_topic(spark, "t", log_path=log).collect()]
    assert len(set(offsets)) == len(offsets) == 4


def test_profile_table_takes_rows_stored_since(spark, tiny, tmp_path):
    rows, path = tables.user_rows(spark, tiny).select(*USER_COLUMNS), str(tmp_path / "profiles")
    answers = accepted_profiles(tables.api_responses(spark, tiny), ["resp_id", "fetched_at"])
    users.upsert_latest_profiles(spark, path, rows, answers)
    # Made up for the test: a person who was not there at the first merge.
    new = rows.limit(1).withColumns({"id": F.lit(10**9).cast("bigint"), "email": F.lit("new.person@example.org")})
    merged = users.upsert_latest_profiles(spark, path, rows.unionByName(new), answers)
    assert merged.where("email_norm = 'new.person@example.org' and source_id = 1000000000").count() == 1


def test_topic_reads_can_be_bounded():
    options = topics.kafka_read_options("broker:9092", "t", starting="latest", max_per_batch=1000)
    assert options["startingOffsets"] == "latest" and options["maxOffsetsPerTrigger"] == "1000"
