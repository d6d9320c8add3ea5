"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder and can run continuously
(``trigger='1 minute'`` style processing-time triggers) or once over what is
available (``available_now=True``), resuming where it stopped. Jobs whose
output must not repeat after a replayed micro-batch write each batch to its own
``batch=<id>`` folder with overwrite, so a replay rewrites the same rows. Keys seen
before are kept in the stream's own state, never looked up in what was written; for
many keys, sessions should use the RocksDB state store, as ``build_session`` does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from profileflow import session
from profileflow.functions.envelope import decode_records, encode_envelope
from profileflow.functions.profile import classify_answers
from profileflow.functions.text import utc_day, utc_minute
from profileflow.operators.ingest import classified_answers, number_accepted
from profileflow.schemas import TOPIC_RECORD_SCHEMA, USER_COLUMNS, USERS_SCHEMA, USERS_TOPIC
from profileflow.sources import topics
from profileflow.sources.csv import EXPORT_OPTIONS, trimmed, write_csv


def stream_files(spark: SparkSession, path: str, schema: T.StructType, name_glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of newly arriving files (optionally filtered by name)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _folder_has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def refuse_stale_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a new checkpoint over an output folder that already holds files.

    The file sink would skip batch numbers already in the folder's log and
    silently drop their rows.
    """
    if not _folder_has_files(spark, checkpoint) and _folder_has_files(spark, output):
        raise RuntimeError(f"output folder {output} is not empty but checkpoint {checkpoint} is new; "
                           "use the checkpoint that wrote it or an empty output folder")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
    return query


def subscribe(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic from a record stream."""
    return records.where(F.col("topic") == topic)


def mirror_topic(records: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                 interval: str = "10 seconds") -> StreamingQuery:
    """Copy a record stream, all seven columns unchanged, to a Parquet folder exactly once."""
    spark = records.sparkSession
    refuse_stale_output(spark, output, checkpoint)
    writer = (records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _finish(_trigger(writer, available_now, interval).start(output), available_now)


def archive_topics(records: DataFrame, archive: str, checkpoint: str, available_now: bool = True,
                   interval: str = "1 minute") -> StreamingQuery:
    """Copy a record stream to a Parquet archive stored by topic and UTC day of the record.

    A replayed micro-batch, or a log read again with a new checkpoint, stores records a
    second time; ``read_archive`` gives each position once.
    """
    dated = records.withColumn("day", utc_day(F.col("timestamp")))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("topic", "day").parquet(archive)

    writer = dated.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Archived records with their ``day``, one per topic, partition and offset.

    Filters on ``topic`` and ``day`` read the folders of that topic and day alone.
    """
    columns = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "day"]
    schema = T.StructType([*TOPIC_RECORD_SCHEMA.fields, T.StructField("day", T.DateType())])
    # Copies are identical, so day may be part of the key and is pruned before the shuffle.
    return (spark.read.schema(schema).parquet(archive).select(*columns)
            .dropDuplicates(["topic", "day", "partition", "offset"]))


def write_csv_stream(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                     interval: str = "10 seconds", wait: bool = True) -> StreamingQuery:
    """Append each micro-batch of ``rows`` as headerless CSV part files under ``path``.

    The dialect is that of ``csv.write_csv``. Refuses a new checkpoint over a
    folder that already holds output. With ``wait`` off the query is returned
    running, so several sinks can progress together.
    """
    refuse_stale_output(rows.sparkSession, path, checkpoint)
    writer = (trimmed(rows).writeStream.format("csv").options(**EXPORT_OPTIONS).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    query = _trigger(writer, available_now, interval).start(path)
    return _finish(query, available_now) if wait else query


def export_stream(records: DataFrame, csv_path: str, rejects_path: str, checkpoint: str,
                  available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """The export job: decode users-topic records and append accepted rows as CSV.

    Each micro-batch is decoded once; accepted rows are written as headerless CSV
    part files under ``csv_path/batch=<id>`` and rejected records, with partition,
    offset and reason, under ``rejects_path/batch=<id>``. Both are overwritten when
    a batch is replayed, so a restart loses and repeats nothing. Refuses a new
    checkpoint over output folders that already hold files.
    """
    spark = records.sparkSession
    refuse_stale_output(spark, csv_path, checkpoint)
    refuse_stale_output(spark, rejects_path, checkpoint)
    decoded = decode_records(subscribe(records, USERS_TOPIC), USERS_SCHEMA, ["partition", "offset"])

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept for the two writes below; a lost block is recomputed from the replayable source.
        batch.persist()
        try:
            target = f"batch={batch_id}"
            write_csv(batch.where(F.col("reject_reason").isNull()).select(*USER_COLUMNS),
                      os.path.join(csv_path, target), mode="overwrite")
            (batch.where(F.col("reject_reason").isNotNull())
             .select("partition", "offset", "reject_reason")
             .write.mode("overwrite").parquet(os.path.join(rejects_path, target)))
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def _last_id(spark: SparkSession, commits_path: str, batch_id: int) -> int:
    """The largest id handed out before ``batch_id``, as the batch before it wrote it down."""
    if batch_id == 0:
        return 0
    return spark.read.parquet(os.path.join(commits_path, f"batch={batch_id - 1}")).first()["last_id"]


def ingest_batch(classified: DataFrame, batch_id: int, users_path: str, quarantine_path: str,
                 ledger_path: str) -> None:
    """Store one micro-batch of classified answers; running it again rewrites the same rows.

    Accepted answers are numbered after the largest id of earlier batches, which each
    batch writes down for the next. Rows, rejects, ledger entries (resp_id and id) and
    that id go to ``batch=<id>`` folders with overwrite, so a replay gives the same
    rows with the same ids. Repeated answers must be gone already: see ``ingest_stream``.
    """
    commits_path = ledger_path.rstrip("/") + "-commits"
    after = _last_id(classified.sparkSession, commits_path, batch_id)
    classified = session.checkpoint(classified)
    numbered = session.checkpoint(number_accepted(classified, after))
    target = f"batch={batch_id}"
    numbered.select(*USER_COLUMNS).write.mode("overwrite").parquet(os.path.join(users_path, target))
    (classified.where(F.col("reject_reason").isNotNull()).select("resp_id", "reject_reason")
     .write.mode("overwrite").parquet(os.path.join(quarantine_path, target)))
    entries = numbered.select("resp_id", "id").unionByName(
        classified.where(F.col("reject_reason").isNotNull())
        .select("resp_id", F.lit(None).cast("bigint").alias("id")))
    entries.write.mode("overwrite").parquet(os.path.join(ledger_path, target))
    (numbered.agg(F.coalesce(F.max("id"), F.lit(after).cast("bigint")).alias("last_id"))
     .write.mode("overwrite").parquet(os.path.join(commits_path, target)))


def ingest_stream(responses: DataFrame, users_path: str, quarantine_path: str, ledger_path: str,
                  checkpoint: str, available_now: bool = True, interval: str = "1 minute",
                  compat: bool = False) -> StreamingQuery:
    """Continuous ingest of newly landed answers into the users table (see ``ingest_batch``).

    Answers are parsed as they arrive, and those whose resp_id came before are dropped:
    the ids seen are kept in the stream's checkpointed state. Progress through the landed
    files is kept in ``checkpoint``; a restart resumes
    after the last completed micro-batch and a replayed one changes nothing. Refuses a
    new checkpoint over a table that already holds rows.
    """
    refuse_stale_output(responses.sparkSession, users_path, checkpoint)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, users_path, quarantine_path, ledger_path)

    writer = (classified_answers(responses, compat).writeStream.foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def read_users_table(spark: SparkSession, users_path: str) -> DataFrame:
    """The users table written by ``ingest_stream`` (batch folders), in table layout."""
    return spark.read.parquet(users_path).select(*USER_COLUMNS)


def capture_stream(users: DataFrame, log_path: str | None, state_path: str, checkpoint: str,
                   available_now: bool = True, interval: str = "1 second",
                   servers: str | None = None) -> StreamingQuery:
    """Keep the users topic fed from a growing users table.

    Every poll publishes rows whose id is above the stored last id, in id order,
    as envelopes to the Kafka ``servers`` or the file log, then stores the greatest
    published id. Rows at or below it are never sent again, so edits or deletes of
    captured rows are not published. Delivery is at least once: a poll that fails after
    publishing is repeated. The id is written to two places in turn, so that one is
    whole at any time.
    """
    spark = users.sparkSession
    places = [os.path.join(state_path, name) for name in ("even", "odd")]

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        stored = [path for path in places if _folder_has_files(spark, path)]
        last = spark.read.parquet(*stored).agg(F.max("last_id")).first()[0] if stored else None
        fresh = batch if last is None else batch.where(F.col("id") > F.lit(last))
        fresh = session.checkpoint(fresh)
        records = fresh.select(F.lit(USERS_TOPIC).alias("topic"), F.lit(None).cast("binary").alias("key"),
                               encode_envelope("users", USERS_SCHEMA).cast("binary").alias("value"), "id")
        topics.write_topic(records, log_path=log_path, servers=servers, order_by="id")
        top = fresh.agg(F.coalesce(F.max("id"), F.lit(last).cast("bigint")).alias("last_id"))
        top.write.mode("overwrite").parquet(places[batch_id % 2])

    writer = users.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def dedupe_topic_stream(records: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                        interval: str = "10 seconds") -> StreamingQuery:
    """Exactly-once view of the users topic: each decoded row id emitted once.

    The accepted record with the smallest (partition, offset) per id is kept in the
    stream's checkpointed state, and written when it arrives. Should a copy at a smaller
    position arrive in a later batch, it is written too and ``read_deduplicated``
    prefers it. Any other copy adds nothing.
    """
    spark = records.sparkSession
    refuse_stale_output(spark, output, checkpoint)
    decoded = decode_records(subscribe(records, USERS_TOPIC), USERS_SCHEMA, ["partition", "offset"])
    accepted = decoded.where(F.col("reject_reason").isNull() & F.col("id").isNotNull())
    # All rows of a micro-batch have the same arrival time.
    row = F.struct("partition", "offset", *USER_COLUMNS[1:], "arrived")
    first = (accepted.withColumn("arrived", F.current_timestamp()).groupBy("id")
             .agg(F.min_by(row, F.struct("partition", "offset")).alias("r"), F.max("arrived").alias("latest")))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.where("r.arrived = latest").select("id", "r.*").select("partition", "offset", *USER_COLUMNS)
         .write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}")))

    writer = (first.writeStream.outputMode("update").foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """The rows written by ``dedupe_topic_stream``: per id, the one at the smallest position."""
    columns = ["partition", "offset", *USER_COLUMNS]
    return (spark.read.parquet(output).groupBy("id")
            .agg(F.min_by(F.struct(*columns), F.struct("partition", "offset")).alias("r"))
            .select("r.*"))


def count_per_minute(events: DataFrame, time_col: str, keys: list[str], lateness: str | None,
                     output: str, checkpoint: str, count_col: str, available_now: bool = True,
                     interval: str = "1 minute") -> StreamingQuery:
    """Rows per UTC minute of ``time_col`` (and ``keys``), updated as late rows arrive.

    The watermark allows rows up to ``lateness`` behind the newest event time;
    counts of a minute are revised until the watermark passes it. Each batch
    appends its revised counts with the batch id; ``latest_counts`` reads the
    newest count per minute. Pass ``lateness=None`` when ``events`` already
    carries a watermark on ``time_col``.
    """
    timed = events if lateness is None else events.withWatermark(time_col, lateness)
    counts = (timed
              .groupBy(F.window(time_col, "1 minute").alias("w"), *keys)
              .agg(F.count(F.lit(1)).alias(count_col)))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*keys, F.col("w.start").alias("minute"), count_col, F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}")))

    writer = (counts.writeStream.outputMode("update").foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def latest_counts(spark: SparkSession, output: str, keys: list[str], count_col: str) -> DataFrame:
    """The newest count per (keys, minute) written by ``count_per_minute``."""
    updates = spark.read.parquet(output)
    return (updates.groupBy(*keys, "minute").agg(F.max_by(count_col, "batch").alias(count_col))
            .select(*keys, utc_minute(F.col("minute")).alias("minute"), count_col))


def accepted_answers_stream(responses: DataFrame, lateness: str = "49 hours") -> DataFrame:
    """Accepted status-200 answers from a landed-answer stream, a repeated landing dropped.

    Bodies are parsed first and only the small classified rows (resp_id, fetch
    time, reason) are kept in the deduplication state, for ``lateness``.
    """
    classified = classify_answers(responses, ["resp_id", "fetched_at"], columns=False)
    once = (classified.withWatermark("fetched_at", lateness)
            .dropDuplicatesWithinWatermark(["resp_id"]))
    return once.where(F.col("reject_reason").isNull())


def unanswered_requests(requests: DataFrame, responses: DataFrame, window_s: int = 600) -> DataFrame:
    """Requests with no status-200 answer fetched within ``window_s`` seconds of their tick."""
    ok = responses.where(F.col("status") == 200).select("req_id", "fetched_at")
    r, a = requests.alias("r"), ok.alias("a")
    cond = ((F.col("r.req_id") == F.col("a.req_id"))
            & (F.col("a.fetched_at") >= F.col("r.scheduled_at"))
            & (F.col("a.fetched_at") <= F.col("r.scheduled_at") + F.expr(f"INTERVAL {window_s} SECONDS")))
    return r.join(a, cond, "left_anti").select("req_id", "url", "scheduled_at")
