"""Capture of a whole database: each allowed table feeds a topic of its own."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profileflow.functions.envelope import encode_envelope
from profileflow.schemas import TOPIC_PREFIX
from profileflow.sources.database import KeyedRows, new_rows
from profileflow.sources.topics import route_tables


def capture_database(spark: SparkSession, tables: dict[str, KeyedRows], allow: list[str], folder: str,
                     servers: str | None = None, prefix: str = TOPIC_PREFIX, available_now: bool = True,
                     interval: str = "1 second") -> list[StreamingQuery]:
    """Publish the new rows of every allowed table to the topic named prefix + table.

    Each table has a query and a checkpoint of its own under ``folder``, so it resumes at
    its own last id, and one without new rows or with a failure holds up no other. Rows
    become envelopes with all their columns. They go to the Kafka ``servers``, where a
    record may repeat after a crash, or to Parquet under ``folder/topics``, where none
    does. Tasks publish side by side; ``id`` carries the order.
    """
    queries = []
    for topic, rows in route_tables(tables, allow, prefix).items():
        records = new_rows(spark, rows).select(
            F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
            encode_envelope(topic.removeprefix(prefix), rows.schema).cast("binary").alias("value"),
            F.col(rows.key).cast("bigint").alias("id"))
        writer = records.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoints", topic))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        if servers is not None:
            queries.append(writer.format("kafka").option("kafka.bootstrap.servers", servers).start())
        else:
            queries.append(writer.format("parquet").start(os.path.join(folder, "topics", topic)))
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def captured_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The records of one topic that ``capture_database`` wrote without a broker: topic, key, value, id."""
    return (spark.read.schema("topic string, key binary, value binary, id bigint")
            .parquet(os.path.join(folder, "topics", topic)))
