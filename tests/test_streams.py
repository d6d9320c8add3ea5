"""Streaming jobs over several micro-batches and a restart give the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from profileflow.operators.ingest import classified_answers
from profileflow.plans import topic
from profileflow.schemas import TOPIC_RECORD_SCHEMA, USER_COLUMNS
from profileflow.streaming import jobs
from tests.compare import canon, spark_rows


def _split(table, column, cuts):
    """Slices of an Arrow table by ranges of ``column`` (cut points ascending)."""
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        mask = None
        if lo is not None:
            mask = pc.greater(table[column], lo)
        if hi is not None:
            upper = pc.less_equal(table[column], hi)
            mask = upper if mask is None else pc.and_(mask, upper)
        parts.append(table.filter(mask))
    return parts


def test_dedupe_topic_stream_over_batches(spark, tiny):
    table = pq.read_table(os.path.join(tiny, "topic_records.parquet"))
    offsets = sorted(table["offset"].to_pylist())
    # Later offsets first, so that copies at smaller positions arrive last.
    parts = _split(table, "offset", [offsets[len(offsets) // 2]])[::-1]
    work = tempfile.mkdtemp(prefix="dedupe-stream-")
    folder = os.path.join(work, "records")
    os.makedirs(folder)
    out, cp = os.path.join(work, "rows"), os.path.join(work, "checkpoint")
    for k, part in enumerate([*parts, parts[1]]):
        pq.write_table(part, os.path.join(folder, f"part-{k}.parquet"))
        jobs.dedupe_topic_stream(jobs.stream_files(spark, folder, TOPIC_RECORD_SCHEMA, max_files=1), out, cp)
    got = jobs.read_deduplicated(spark, out)
    decoded = topic.decode_topic_records(spark, tiny).where(
        F.col("reject_reason").isNull() & F.col("id").isNotNull())
    first = (decoded.groupBy("id").agg(F.min(F.struct("partition", "offset")).alias("p"))
             .select("id", "p.*"))
    want = decoded.join(first, ["id", "partition", "offset"]).select("partition", "offset", *USER_COLUMNS)
    assert canon(spark_rows(got)) == canon(spark_rows(want))


def test_export_refuses_new_checkpoint_over_old_output(spark, tiny):
    work = tempfile.mkdtemp(prefix="export-")
    records = jobs.stream_files(spark, tiny, TOPIC_RECORD_SCHEMA, name_glob="topic_records.parquet")
    csv_path, rejects = os.path.join(work, "csv"), os.path.join(work, "rejects")
    jobs.export_stream(records, csv_path, rejects, os.path.join(work, "cp1"))
    try:
        jobs.export_stream(records, csv_path, rejects, os.path.join(work, "cp2"))
    except RuntimeError as exc:
        assert "not empty" in str(exc)
    else:
        raise AssertionError("a new checkpoint over written output must be refused")
    # Rerunning on its own checkpoint adds nothing.
    before = spark.read.text(csv_path).count()
    jobs.export_stream(records, csv_path, rejects, os.path.join(work, "cp1"))
    assert spark.read.text(csv_path).count() == before


def test_replayed_ingest_batches_change_nothing(spark, tiny):
    answers = spark.read.parquet(os.path.join(tiny, "api_responses.parquet"))
    ids = sorted(r.resp_id for r in answers.select("resp_id").distinct().collect())
    cut = ids[len(ids) // 2]
    first, second = answers.where(F.col("resp_id") <= cut), answers.where(F.col("resp_id") > cut)
    work = tempfile.mkdtemp(prefix="ingest-replay-")
    paths_ = [os.path.join(work, n) for n in ("users", "quarantine", "ledger")]

    def table():
        return canon(spark_rows(spark.read.parquet(paths_[0]).select(*USER_COLUMNS)))

    first, second = classified_answers(first), classified_answers(second)
    jobs.ingest_batch(first, 0, *paths_)
    jobs.ingest_batch(second, 1, *paths_)
    before = table()
    jobs.ingest_batch(second, 1, *paths_)
    assert table() == before
    jobs.ingest_batch(first, 0, *paths_)
    assert table() == before
    assert sorted(r[0] for r in before) == list(range(1, len(before) + 1))


def test_capture_stream_restarts_and_ignores_edits(spark, tiny):
    from profileflow.schemas import USERS_SCHEMA, USERS_TOPIC
    from profileflow.sources import topics

    users = spark.read.parquet(os.path.join(tiny, "user_rows.parquet")).select(*USER_COLUMNS)
    ids = sorted(r.id for r in users.select("id").collect())[:8]
    work = tempfile.mkdtemp(prefix="capture-")
    table, log, state, cp = (os.path.join(work, n) for n in ("users", "log", "state", "checkpoint"))

    def run():
        stream = spark.readStream.schema(USERS_SCHEMA).parquet(table)
        jobs.capture_stream(stream, log, state, cp)
        records = topics.read_topic(spark, USERS_TOPIC, log_path=log)
        return records.select(F.get_json_object(F.col("value").cast("string"), "$.payload.id")
                              .cast("bigint").alias("id"), "offset").collect()

    users.where(F.col("id").isin(ids[:5])).write.mode("append").parquet(table)
    assert sorted(r.id for r in run()) == ids[:5]
    users.where(F.col("id").isin(ids[5:8])).write.mode("append").parquet(table)
    after_two = run()
    assert sorted(r.id for r in after_two) == ids[:8]
    assert [r.id for r in sorted(after_two, key=lambda r: r.offset)] == ids[:8]
    assert len(run()) == 8
    # An edited copy of an already captured row is not published again.
    users.where(F.col("id") == ids[0]).withColumn("full_name", F.lit("Edited")) \
        .write.mode("append").parquet(table)
    assert len(run()) == 8
