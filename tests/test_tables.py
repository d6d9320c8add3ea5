"""The users table: creation, appends and id continuity."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from profileflow.operators.ingest import ingest
from profileflow.schemas import USER_COLUMNS, USERS_SCHEMA
from profileflow.sources import tables
from tests.test_codec import _profile


def _answers(spark, first_id, profiles):
    # Made up for the test: status-200 answers holding the given profiles.
    rows = [(first_id + i, 200, json.dumps({"results": [p]})) for i, p in enumerate(profiles)]
    return spark.createDataFrame(rows, "resp_id long, status int, body string")


def test_ensure_table_creates_once_and_never_touches_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="users-"), "users")
    empty = tables.ensure_table(spark, path)
    assert empty.count() == 0 and [f.name for f in empty.schema.fields] == USER_COLUMNS
    assert [f.dataType for f in empty.schema.fields] == [f.dataType for f in USERS_SCHEMA.fields]
    ingest(_answers(spark, 1, [_profile(email=f"p{i}@example.com") for i in range(3)]), path, path + "-q")
    before = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    for _ in range(2):
        tables.ensure_table(spark, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == before


def test_appends_continue_ids_and_keep_repeats(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="users-"), "users")
    five = [_profile(email=f"p{i}@example.com") for i in range(5)]
    ingest(_answers(spark, 100, five), path, path + "-q")
    three = [_profile(email="p0@example.com"), _profile(email="x@example.com"),
             _profile(**{"name.first": None})]
    ingest(_answers(spark, 200, three), path, path + "-q")
    rows = spark.read.parquet(path).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 9))
    assert [r.email for r in rows[:5]] == [f"p{i}@example.com" for i in range(5)]
    # The repeated profile is stored again under a new id; nothing is deduplicated.
    assert [r.id for r in rows if r.email == "p0@example.com"] == [1, 6]
    assert rows[7].full_name is None
    assert spark.read.parquet(path + "-q").count() == 0
    assert spark.read.parquet(path).where(F.col("id").isNull()).count() == 0
