"""Alerts on scheduled requests that bring no good answer in time.

Requests and answers are read as streams and meet in shared states, each for the requests
whose ids hash to it, since a call of Python for every single request takes far longer than
the work in it. A timer goes off when the next request's time is up; an answer that was
fetched in time but lands later withdraws the report.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

REPORT = "url string, scheduled long, change int"
CHANGE = f"req_id long, {REPORT}"
#: One entry per request in each array. ``fetched`` holds the times of its good answers.
STATE = ("req_id array<string>, url array<string>, scheduled array<long>, fetched array<array<long>>, "
         "change array<int>")
#: Number of states. A checkpoint goes on with the number that it began with.
STATES = 4096


def judge(events: Iterator[pd.DataFrame], state: GroupState, window_us: int,
          now_us: int | None) -> Iterator[pd.DataFrame]:
    """Report the requests whose time is up without an answer, and withdraw reports of answered ones.

    ``change`` counts the reports and withdrawals of a request: odd ones are reports.
    Without ``now_us`` the time of every request counts as up.
    """
    requests = {req_id: [url, scheduled, set(fetched), change]
                for req_id, url, scheduled, fetched, change in zip(*state.get)} if state.exists else {}
    for part in events:
        for req_id, url, at, asked in zip(part["req_id"], part["url"], part["at"].tolist(), part["asked"]):
            request = requests.setdefault(req_id, [None, None, set(), 0])
            if asked:
                request[:2] = url, at
            else:
                request[2].add(at)
    changes, waits = [], []
    for req_id, request in requests.items():
        url, scheduled, fetched, change = request
        if scheduled is None:
            continue
        answered = any(scheduled <= t <= scheduled + window_us for t in fetched)
        left = 0 if now_us is None else scheduled + window_us - now_us
        if answered == bool(change % 2) and (answered or left <= 0):
            request[3] = change + 1
            changes.append((req_id, url, scheduled, change + 1))
        if left > 0 and not answered:
            waits.append(left)
    urls, scheduled, fetched, change = map(list, zip(*requests.values()))
    state.update((list(requests), urls, scheduled, [sorted(times) for times in fetched], change))
    if waits:
        state.setTimeoutDuration(max(1, -(-min(waits) // 1000)))
    if changes:
        yield pd.DataFrame(changes, columns=["req_id", "url", "scheduled", "change"])


def alert_unanswered(requests: DataFrame, responses: DataFrame, output: str, checkpoint: str, window_s: int = 600,
                     available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Append a report for each request without a status-200 answer fetched within ``window_s`` seconds.

    A running query reports a request once that time has passed. A run over what is
    available takes its input as complete, so the time of every request counts as up; a
    later run withdraws what has been answered since. Read with ``unanswered``. The
    states keep a small entry per request, as an answer may land however late.
    """
    # Ids travel as text: beside a missing one, pandas would round large numbers.
    req_id = F.col("req_id").cast("string").alias("req_id")
    asked = requests.select(req_id, "url", F.unix_micros("scheduled_at").alias("at"), F.lit(True).alias("asked"))
    good = responses.where("status = 200").select(
        req_id, F.lit(None).cast("string").alias("url"), F.unix_micros("fetched_at").alias("at"),
        F.lit(False).alias("asked"))

    def run(key, events, state):
        now = None if available_now else time.time_ns() // 1000
        return judge(() if state.hasTimedOut else events, state, window_s * 1_000_000, now)

    changes = (asked.unionByName(good).where("at is not null")
               .withColumn("part", F.pmod(F.xxhash64("req_id"), F.lit(STATES))).groupBy("part")
               .applyInPandasWithState(run, f"req_id string, {REPORT}", STATE, "append",
                                       GroupStateTimeout.ProcessingTimeTimeout)
               .withColumn("req_id", F.col("req_id").cast("long")))
    writer = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime=interval).start(output)
    query = writer.trigger(availableNow=True).start(output)
    # With timers, Spark goes on with empty batches once the input is read.
    while query.isActive and not (query.lastProgress and query.lastProgress["numInputRows"] == 0):
        time.sleep(0.1)
    query.stop()
    if query.exception():
        raise query.exception()
    return query


def unanswered(spark: SparkSession, output: str) -> DataFrame:
    """Reported requests whose report was not withdrawn: req_id, url and scheduled_at."""
    last = F.max_by(F.struct("url", "scheduled", "change"), "change")
    return (spark.read.schema(CHANGE).parquet(output).groupBy("req_id").agg(last.alias("r")).where("r.change % 2 = 1")
            .select("req_id", "r.url", F.timestamp_micros("r.scheduled").alias("scheduled_at")))
