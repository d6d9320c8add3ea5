"""Catalog table, recovered loads and corrected topic: reruns add nothing, changes arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from profileflow.plans import sync
from profileflow.schemas import USERS_SCHEMA, USERS_TOPIC
from profileflow.sources import catalog, topics
from tests.compare import canon, spark_rows


def people(spark, *rows):
    """Made up for the test: users rows of which only id, name and age matter."""
    return spark.createDataFrame([(i, name, *[None] * 7, age, None, "") for i, name, age in rows], USERS_SCHEMA)


def test_only_changed_parts_are_rewritten(spark, tmp_path):
    folder = str(tmp_path)

    def load(*rows):
        given = spark.createDataFrame(rows, "day string, id long, name string")
        return catalog.refresh_table(given.select(F.col("day").cast("date").alias("day"), "id", "name"), "parts_test",
                                     "day", folder)

    def runs():
        return {(str(r.day), r.run) for r in spark.table("parts_test_parts").collect()}

    first = [("2026-01-01", 1, "a"), ("2026-01-02", 2, "b"), ("2026-01-02", 2, "b"), (None, 3, None)]
    before = load(*first)
    assert before.dtypes == [("day", "date"), ("id", "bigint"), ("name", "string")]
    assert sorted(r.id for r in before.collect()) == [1, 2, 2, 3]
    old = runs()
    load(*first)
    assert runs() == old and len(old) == 3
    after = load(("2026-01-02", 2, "b"), ("2026-01-03", 4, "d"), (None, 3, None))
    assert sorted((r.id, r.name) for r in after.collect()) == [(2, "b"), (3, None), (4, "d")]
    assert {day for day, _ in runs()} == {"2026-01-02", "2026-01-03", "None"}
    assert len(runs() & old) == 1
    assert sorted(r.id for r in before.collect()) == [1, 2, 2, 3]
    one_day = after.where("day = date'2026-01-02'")
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().toString()


def test_a_second_recovery_adds_nothing(spark, tiny, tmp_path):
    responses = spark.read.parquet(f"{tiny}/api_responses.parquet")
    people(spark).write.option("path", str(tmp_path)).saveAsTable("recovery_test")
    loaded = sync.recover_failed_loads(responses, "recovery_test").count()
    assert loaded == spark.table("recovery_test").count() > 0
    assert sync.recover_failed_loads(responses, "recovery_test").count() == 0


def test_the_topic_follows_inserts_edits_and_deletions(spark, tmp_path):
    log, state = str(tmp_path / "log"), str(tmp_path / "state")
    spark.createDataFrame([], topics.TOPIC_RECORD_SCHEMA).write.partitionBy("topic").parquet(log)

    def resync(*rows):
        users = people(spark, *rows)
        found = sync.resync_topic(users, state, log_path=log)
        published = sync.published_users(topics.read_topic(spark, USERS_TOPIC, log_path=log))
        assert canon(spark_rows(published)) == canon(spark_rows(users))
        return sorted((r.id, r.action) for r in found.collect())

    assert resync((1, "a", 30), (2, None, 31)) == [(1, "insert"), (2, "insert")]
    assert sync.last_captured_id(spark, state) == 2
    assert resync((1, "a", 30), (2, None, 31)) == []
    assert resync((1, "a", None), (3, "c", 3)) == [(1, "update"), (2, "delete"), (3, "insert")]
    assert resync((1, "a", 30), (2, "again", 31), (3, "c", 3)) == [(1, "update"), (2, "insert")]
    assert sync.last_captured_id(spark, state) == 3
