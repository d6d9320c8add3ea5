"""The file-backed message log and the Kafka options."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from profileflow.sources import topics


def test_successive_writes_continue_offsets(spark):
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    # Made up for the test: small records on two topics, one with keys.
    first = spark.createDataFrame(
        [("a", None, b"1", 1), ("a", None, b"", 2), ("b", b"k1", None, 3)],
        "topic string, key binary, value binary, n long")
    topics.write_topic(first, log_path=log, order_by="n", partitions=2)
    second = spark.createDataFrame(
        [("a", None, b"3", 4), ("a", None, b"3", 5), ("b", b"k1", b"x", 6)],
        "topic string, key binary, value binary, n long")
    topics.write_topic(second, log_path=log, order_by="n", partitions=2)
    records = topics.read_topic(spark, ["a", "b"], log_path=log)
    a = records.where(F.col("topic") == "a").orderBy("offset").collect()
    assert [r.offset for r in a] == [0, 1, 2, 3]
    assert [None if r.value is None else bytes(r.value) for r in a] == [b"1", b"", b"3", b"3"]
    b = records.where(F.col("topic") == "b").collect()
    assert sorted(r.offset for r in b) == [0, 1] and len({r.partition for r in b}) == 1
    assert records.count() == 6


def test_kafka_options():
    opts = topics.kafka_read_options("broker:9092", ["sqlite-users"])
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "sqlite-users",
                    "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert topics.kafka_read_options("b:1", "t", ending="latest")["endingOffsets"] == "latest"


def test_publish_lines_twice_returns_each_runs_records(spark):
    from profileflow.plans.topic import publish_lines

    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    # Made up for the test: typed lines, including an empty one and a repeat.
    lines = spark.createDataFrame([(1, "a"), (2, ""), (3, "a"), (4, " x\\t")], "line_no long, line string")
    first = {r.line_no: (r.offset, bytes(r.value)) for r in publish_lines(spark, lines, "t", log).collect()}
    assert first == {1: (0, b"a"), 2: (1, b""), 3: (2, b"a"), 4: (3, b" x\\t")}
    second = {r.line_no: r.offset for r in publish_lines(spark, lines, "t", log).collect()}
    assert second == {1: 4, 2: 5, 3: 6, 4: 7}


def test_typed_lines_go_to_the_broker_in_order(spark, monkeypatch):
    from profileflow.plans.topic import publish_lines

    sent = []
    monkeypatch.setattr(topics, "write_topic", lambda records, **to: sent.append((records.collect(), to)))
    # Made up for the test: typed lines out of order, with a column named like one of a record's.
    lines = spark.createDataFrame([(2, "b", 9), (1, "", 9)], "line_no long, line string, partition int")
    returned = publish_lines(spark, lines, "t", servers="broker:9092")
    (records, to), = sent
    assert to == {"servers": "broker:9092"} and returned.count() == 2
    assert [tuple(r) for r in records] == [(1, "t", None, b""), (2, "t", None, b"b")]
