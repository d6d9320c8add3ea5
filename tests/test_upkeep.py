"""Archive, repeated export, table copy and missed calls: reruns change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from profileflow.plans import upkeep
from profileflow.schemas import TOPIC_RECORD_SCHEMA, USERS_TOPIC
from profileflow.sources import tables
from profileflow.streaming import jobs
from tests.compare import canon, spark_rows


def test_reading_the_log_again_archives_no_second_copy(spark, tiny, tmp_path):
    archive = str(tmp_path / "archive")
    for name in ("one", "two"):
        records = jobs.stream_files(spark, tiny, TOPIC_RECORD_SCHEMA, name_glob="topic_records.parquet")
        jobs.archive_topics(records, archive, str(tmp_path / name))
    assert jobs.read_archive(spark, archive).count() == tables.topic_records(spark, tiny).count()


def test_windows_that_adjoin_split_the_topic(spark, tiny, tmp_path):
    records = tables.topic_records(spark, tiny).where(f"topic = '{USERS_TOPIC}'")
    cuts = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2000, 2100)]
    middle = records.selectExpr("percentile_approx(timestamp, 0.5) m").first().m.astimezone(dt.timezone.utc)
    whole = upkeep.export_window(records, *cuts, str(tmp_path / "whole"))
    parts = [upkeep.export_window(records, a, b, str(tmp_path / name), most=50)
             for name, a, b in (("old", cuts[0], middle), ("new", middle, cuts[1]))]
    assert all(p.count() for p in parts)
    assert canon(spark_rows(parts[0].unionByName(parts[1]))) == canon(spark_rows(whole))


def test_a_used_folder_takes_no_second_export(spark, tiny, tmp_path):
    records = tables.topic_records(spark, tiny).where(f"topic = '{USERS_TOPIC}'")
    cuts = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2000, 2100)]
    upkeep.export_window(records, *cuts, str(tmp_path / "window"))
    with pytest.raises(AnalysisException):
        upkeep.export_window(records, *cuts, str(tmp_path / "window"))


def test_offsets_missing_from_the_archive_are_reported(spark):
    kept = spark.createDataFrame([("a", 0, 3), ("a", 0, 4), ("a", 0, 7), ("b", 0, 0), ("b", 1, 0), ("b", 1, 2)],
                                 "topic string, partition int, offset long")
    found = sorted(tuple(r) for r in upkeep.dropped_offsets(kept).collect())
    assert found == [("a", 0, 0, 2, 3), ("a", 0, 5, 6, 2), ("b", 1, 1, 1, 1)]


def test_a_second_replication_changes_nothing(spark, tiny, tmp_path):
    before = canon(spark_rows(upkeep.replicate_users_table(spark, tiny, work_dir=str(tmp_path))))
    log = upkeep.topics.read_topic(spark, USERS_TOPIC, log_path=str(tmp_path / "log")).count()
    assert canon(spark_rows(upkeep.replicate_users_table(spark, tiny, work_dir=str(tmp_path)))) == before
    assert upkeep.topics.read_topic(spark, USERS_TOPIC, log_path=str(tmp_path / "log")).count() == log


def test_only_unserved_requests_are_called_again(spark, tmp_path):
    # Made up for the test: one answer is good, one is no profile, one request failed twice, one has no answer.
    good = '{"results": [{"email": "a@example.org", "name": {"first": "A", "last": "B"}, "gender": "female", ' \
           '"location": {"street": {"number": 1, "name": "S"}, "city": "C", "state": "T", "country": "L", ' \
           '"timezone": {"offset": "0:00"}}, "dob": {"date": "1990-01-01T00:00:00.000Z", "age": 30}, ' \
           '"phone": "1", "cell": "2"}]}'
    requests = spark.createDataFrame([(i, f"https://api.invalid/{i}") for i in range(1, 5)], "req_id long, url string")
    responses = spark.createDataFrame(
        [(1, 1, 1, 200, good), (2, 2, 1, 200, "{}"), (3, 3, 1, 500, None), (4, 3, 2, None, None), (5, 9, 1, 500, None)],
        "resp_id long, req_id long, attempt int, status int, body string")
    again = upkeep.refetch_failed_requests(requests, responses, str(tmp_path), lambda url: (200, good))
    assert sorted((r.req_id, r.attempt, r.status) for r in again.collect()) == [(2, 2, 200), (3, 3, 200), (4, 1, 200)]
    assert spark.read.parquet(str(tmp_path / "users")).count() == 3
    more = requests.unionByName(spark.createDataFrame([(5, "https://api.invalid/5")], requests.schema))
    again = upkeep.refetch_failed_requests(more, responses, str(tmp_path), lambda url: (200, good))
    assert [(r.req_id, r.attempt) for r in again.collect()] == [(5, 1)]
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "users")).collect()) == [1, 2, 3, 4]
