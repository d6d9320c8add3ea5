"""The change topic: reading and writing records in Spark's Kafka record shape.

Two backends share one record layout (key, value, topic, partition, offset,
timestamp, timestampType):

* ``kafka``: a broker, through Spark's Kafka source and sink. Needs the
  spark-sql-kafka package on the classpath and ``servers``.
* ``files``: a folder of Parquet files partitioned by topic, for clusters or
  tests without a broker. Offsets are dense per (topic, partition), continuing
  after the largest offset already in the folder.

Readers start from the earliest retained record and, like the export job,
tolerate records that expired before they were read (``failOnDataLoss`` off).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators.ordered import assign_ids
from profileflow.schemas import TOPIC_RECORD_SCHEMA
from profileflow.session import checkpoint
from profileflow.sources.tables import path_exists

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]


def kafka_read_options(servers: str, topics: str | list[str], starting: str = "earliest",
                       fail_on_data_loss: bool = False, ending: str | None = None,
                       max_per_batch: int | None = None) -> dict:
    """Options for ``spark.read``/``readStream.format('kafka')`` subscribed to ``topics``."""
    topics = topics if isinstance(topics, str) else ",".join(topics)
    options = {"kafka.bootstrap.servers": servers, "subscribe": topics,
               "startingOffsets": starting, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if ending is not None:
        options["endingOffsets"] = ending
    if max_per_batch is not None:
        options["maxOffsetsPerTrigger"] = str(max_per_batch)
    return options


def read_topic(spark: SparkSession, topics: str | list[str], *, log_path: str | None = None,
               servers: str | None = None, streaming: bool = False,
               fail_on_data_loss: bool = False, starting: str = "earliest",
               max_per_batch: int | None = None) -> DataFrame:
    """All retained records of ``topics``, batch or streaming.

    From Kafka, ``starting`` names where a first read begins (``earliest``, ``latest`` or
    offsets per partition as JSON) and ``max_per_batch`` bounds a stream's micro-batches,
    the first one over a long topic included.
    """
    wanted = [topics] if isinstance(topics, str) else list(topics)
    if servers is not None:
        reader = spark.readStream if streaming else spark.read
        options = kafka_read_options(servers, wanted, starting, fail_on_data_loss,
                                     ending=None if streaming else "latest",
                                     max_per_batch=max_per_batch if streaming else None)
        return reader.format("kafka").options(**options).load()
    if log_path is None:
        raise ValueError("read_topic needs either servers (Kafka) or log_path (files)")
    reader = spark.readStream if streaming else spark.read
    records = reader.schema(TOPIC_RECORD_SCHEMA).option("basePath", log_path).parquet(log_path)
    return records.where(F.col("topic").isin(wanted)).select(*RECORD_COLUMNS)


OFFSETS_FOLDER = "_offsets"


def _next_offsets(spark: SparkSession, log_path: str) -> DataFrame | None:
    """Next free offset per (topic, partition): from the small offsets table, else from the log.

    None for a log that does not exist yet.
    """
    if not path_exists(spark, log_path):
        return None
    offsets = os.path.join(log_path, OFFSETS_FOLDER)
    if path_exists(spark, offsets):
        return spark.read.parquet(offsets)
    existing = spark.read.schema(TOPIC_RECORD_SCHEMA).option("basePath", log_path).parquet(log_path)
    return existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_start"))


def next_offsets(spark: SparkSession, log_path: str, topic: str) -> dict[int, int]:
    """Next free offset of each partition of ``topic`` in the file log (empty for a new topic)."""
    starts = _next_offsets(spark, log_path)
    if starts is None:
        return {}
    # One row per partition of one topic.
    return {r["partition"]: r["_start"] for r in starts.where(F.col("topic") == topic).collect()}


def write_topic(records: DataFrame, *, log_path: str | None = None, servers: str | None = None,
                order_by: str | list[str] | None = None, partitions: int = 1) -> None:
    """Append ``records`` (topic, key, value) to the log, each to the topic its row names.

    A ``partition`` column, if there is one, names each record's partition. Otherwise the
    broker assigns it with Kafka, and with the file log
    records go to partition ``pmod(hash(key), partitions)`` (0 when the key is NULL)
    and get dense offsets in ``order_by`` order after the partition's last offset.
    The next offset of every partition is kept in a small table inside the log
    (one row per topic partition, hidden from readers), so a write never scans
    the log itself. It is written before the records: a crash in between skips offsets,
    as brokers do too, and never uses one twice. A single writer per log is assumed.
    """
    named = [c for c in records.columns if c == "partition"]
    if servers is not None:
        (records.select("topic", "key", "value", *named).write.format("kafka")
         .option("kafka.bootstrap.servers", servers).save())
        return
    if log_path is None:
        raise ValueError("write_topic needs either servers (Kafka) or log_path (files)")
    spark = records.sparkSession
    order = [] if order_by is None else ([order_by] if isinstance(order_by, str) else list(order_by))
    part = F.col("partition") if named else F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.hash("key"), F.lit(partitions)))
    keyed = records.select("topic", "key", "value", *order, part.cast("int").alias("partition"))
    if not order:
        keyed = keyed.withColumn("_order", F.monotonically_increasing_id())
        order = ["_order"]
    # Numbering reads its input several times; evaluate it once.
    keyed = checkpoint(keyed)
    starts = _next_offsets(spark, log_path)
    if starts is None:
        starts = spark.createDataFrame([], "topic string, partition int, _start bigint")
    starts = checkpoint(starts)
    numbered = (assign_ids(keyed, order, after=-1, id_col="offset", groups=["topic", "partition"])
                .join(F.broadcast(starts), ["topic", "partition"], "left")
                .withColumn("offset", F.col("offset") + F.coalesce("_start", F.lit(0))))
    out = numbered.select("key", "value", "topic", "partition", "offset",
                          F.current_timestamp().alias("timestamp"),
                          F.lit(1).alias("timestampType"))
    counts = keyed.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_n"))
    nexts = counts.join(starts, ["topic", "partition"], "full_outer").select(
        "topic", "partition",
        (F.coalesce("_start", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("_start"))
    # One row per topic partition: small enough to rebuild in one piece.
    rows = nexts.collect()
    (spark.createDataFrame(rows, "topic string, partition int, _start bigint").coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(log_path, OFFSETS_FOLDER)))
    out.write.mode("append").partitionBy("topic").parquet(log_path)


def lines_as_records(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """Text lines as bare records on ``topic``: NULL key, the line's UTF-8 bytes as value."""
    return lines.select("*", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.col(line_col).cast("binary").alias("value"))


def route_tables(named_tables: dict[str, DataFrame], allow: list[str], prefix: str) -> dict[str, DataFrame]:
    """Allow-listed tables mapped to their topics (prefix + name, case kept, exact match)."""
    return {prefix + name: df for name, df in named_tables.items() if name in allow}
