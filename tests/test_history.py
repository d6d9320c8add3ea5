"""The history of a row: versions, deletions, redeliveries and clocks that run back."""

from __future__ import annotations

import datetime as dt
import json

from profileflow.plans.history import extend_history, read_history
from profileflow.schemas import TOPIC_RECORD_SCHEMA, USERS_TOPIC


def log(spark, *records):
    """Made up for the test: records of (offset, minute, id, name), a name of None for a deletion."""
    def record(offset, minute, number, name):
        value = None if name is None else json.dumps({"payload": {"id": number, "full_name": name}}).encode()
        key = str(number).encode() if name is None else None
        return key, value, USERS_TOPIC, 0, offset, dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc), 0
    return spark.createDataFrame([record(*r) for r in records], TOPIC_RECORD_SCHEMA)


def versions(spark, path):
    found = read_history(spark, path).selectExpr("id", "version", "full_name", "minute(valid_from)", "minute(valid_to)")
    return sorted(tuple(r) for r in found.collect())


RECORDS = [(0, 5, 7, None), (1, 1, 7, "a"), (2, 9, 7, "a"), (3, 6, 7, "b"), (4, 12, 7, "a"), (5, 13, 7, None),
           (6, 14, 7, None), (7, 20, 7, "a"), (8, 1, 8, "x"), (9, 2, 8, "x")]
EXPECTED = [(7, 1, "a", 5, 9), (7, 2, "b", 9, 12), (7, 3, "a", 12, 13), (7, 4, "a", 20, None), (8, 1, "x", 1, None)]


def test_history_is_the_same_in_one_run_or_many(spark, tmp_path):
    extend_history(log(spark, *RECORDS), str(tmp_path / "whole"))
    assert versions(spark, str(tmp_path / "whole")) == EXPECTED
    for upto in (1, 3, 6, len(RECORDS)):
        extend_history(log(spark, *RECORDS[:upto]), str(tmp_path / "steps"))
    assert versions(spark, str(tmp_path / "steps")) == EXPECTED


def test_a_run_without_new_records_writes_nothing(spark, tmp_path):
    path = tmp_path / "history"
    assert versions(spark, str(path)) == []
    for _ in range(2):
        extend_history(log(spark, *RECORDS), str(path))
        assert len(list(path.iterdir())) == 1
