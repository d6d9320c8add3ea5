"""The CSV export as a table: merged files, recovered rejects, one dialect for all writers."""

from __future__ import annotations

import glob
import json

from profileflow.schemas import TOPIC_RECORD_SCHEMA, USERS_SCHEMA, USERS_TOPIC
from profileflow.sources import export_folder
from profileflow.streaming import jobs
from tests.compare import canon, spark_rows


def records(spark, payloads: list[dict], first: int = 0):
    """Made up for the test: users-topic records with these payloads."""
    rows = [(None, json.dumps({"payload": p}).encode(), USERS_TOPIC, 0, first + i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int").select(*TOPIC_RECORD_SCHEMA.fieldNames())


def export(spark, folder):
    source = jobs.stream_files(spark, str(folder / "topic"), TOPIC_RECORD_SCHEMA, max_files=1)
    jobs.export_stream(source, str(folder / "csv"), str(folder / "rejects"), str(folder / "checkpoint"))


def ids(df) -> list:
    return sorted(r.id for r in df.collect())


def test_merging_keeps_each_distinct_row_and_the_export_goes_on(spark, tmp_path):
    path = str(tmp_path / "csv")
    for first in (0, 3):  # the second file repeats the first one's rows and adds a version of id 1
        given = [{"id": 1, "full_name": "a\nb"}, {"id": 2, "full_name": ""}, {"id": 2}] + [{"id": 1}] * (first > 0)
        records(spark, given, first).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    export(spark, tmp_path)
    assert export_folder.read_export(spark, path).count() == 7
    export_folder.compact(spark, path)
    merged = canon(spark_rows(export_folder.read_export(spark, path).select("id", "full_name")))
    assert merged == canon([(1, "a\nb"), (1, None), (2, ""), (2, None)])
    assert len(export_folder.current_folders(spark, path)) == 1
    export_folder.compact(spark, path)
    assert len(glob.glob(path + "-merged/*")) == 1

    records(spark, [{"id": 3}, {"id": 2}], 7).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    export(spark, tmp_path)
    assert ids(export_folder.read_export(spark, path)) == [1, 1, 2, 2, 2, 3]
    export_folder.compact(spark, path)
    assert ids(export_folder.read_export(spark, path)) == [1, 1, 2, 2, 3]


def test_rejects_are_recovered_once(spark, tmp_path):
    given = [{"id": 1}, {"id": "2", "age": "-30", "phone": 5}, {"id": "x", "age": 1}, {"id": "99999999999999999999"},
             {"id": 3, "age": "3000000000", "cell": None}, {"id": "4\n"}, {"id": "5", "full_name": " \u00e9 "}]
    records(spark, given).write.parquet(str(tmp_path / "topic"))
    export(spark, tmp_path)
    paths = [str(tmp_path / name) for name in ("csv", "rejects", "recovered")]
    for _ in range(2):
        export_folder.recover_rejects(spark.read.parquet(str(tmp_path / "topic")), *paths)
        rows = export_folder.recovered_rows(spark, paths[2]).select("offset", "id", "age", "full_name", "lost")
        assert sorted(map(tuple, rows.collect())) == [
            (1, 2, -30, None, 1), (4, 3, None, None, 1), (6, 5, None, " \u00e9 ", 0)]
        assert ids(export_folder.read_export(spark, paths[0])) == [1, 2, 3, 5]
        left = export_folder.remaining_rejects(spark, *paths[1:])
        assert sorted(map(tuple, left.select("offset", "reject_reason").collect())) == [
            (2, "type_mismatch"), (3, "type_mismatch"), (5, "type_mismatch")]
