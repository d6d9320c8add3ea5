"""A backlog of API calls, worked off many at a time.

Calls are made in rounds: first every request once, then those that failed again after a
wait, and so on with longer waits. Each round is divided into portions, and each portion
is landed before the next one starts. What has landed is read back to see what is left,
so a run that was stopped goes on where it was.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.session import stored

LANDED = "req_id long, attempt int, url string, fetched_at timestamp, status int, body string, error string"
#: Makes one call for a request, given by column, and returns status, body and error.
Call = Callable[[dict], tuple[int | None, str | None, str | None]]


def call_all(due: DataFrame, call: Call, at_once: int) -> DataFrame:
    """One call for each row of ``due``, up to ``at_once`` under way in every task."""
    def one(request: dict) -> tuple:
        try:
            status, body, error = call(request)
        except Exception as failure:  # a failed call is a result, not a failed job
            status, body, error = None, None, f"{type(failure).__name__}: {failure}"
        now = dt.datetime.now(dt.timezone.utc)
        return request["req_id"], request["attempt"], request["url"], now, status, body, error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                done = pd.DataFrame(list(pool.map(one, batch.to_dict("records"))),
                                    columns=[c.split()[0] for c in LANDED.split(", ")])
                yield done.astype({"status": "Int32"})

    return due.mapInPandas(run, LANDED)


def fetch_backlog(requests: DataFrame, folder: str, call: Call, most_calls: int = 3, first_wait: float = 1.0,
                  at_once: int = 32, portion: int = 100_000) -> DataFrame:
    """Call the API for every request (``req_id``, ``url``) until it answers 200, and land each attempt.

    A request is called up to ``most_calls`` times. Before the second round there is a wait
    of ``first_wait`` seconds, before each later one twice the last. Attempts are
    appended to the Parquet table at ``folder``, which is returned, about ``portion`` calls
    at a time. Run again with the same folder, it repeats no landed call. Further
    columns of ``requests`` are passed on to ``call``.
    """
    spark = requests.sparkSession
    spark.createDataFrame([], LANDED).write.mode("append").parquet(folder)
    for attempt in range(1, most_calls + 1):
        landed = spark.read.schema(LANDED).parquet(folder).select("req_id", "attempt", "status")
        tried = landed.groupBy("req_id").agg(F.max("attempt").alias("tried"), F.max(
            F.coalesce(F.col("status") == 200, F.lit(False))).alias("served"))
        due = stored(requests.join(tried, "req_id", "left").where(
            (F.coalesce("tried", F.lit(0)) == attempt - 1) & ~F.coalesce("served", F.lit(False)))
            .drop("tried", "served").withColumn("attempt", F.lit(attempt)), "due-calls")
        count = due.count()
        if count and attempt > 1:
            time.sleep(first_wait * 2 ** (attempt - 2))
        portions = -(-count // portion)
        for k in range(portions):
            some = due.where(F.pmod(F.xxhash64("req_id"), F.lit(portions)) == k)
            call_all(some.repartition("req_id"), call, at_once).write.mode("append").parquet(folder)
    return spark.read.schema(LANDED).parquet(folder)
