"""Calling the profile API for a table of requests.

Requests are spread over tasks, each task calling the API for its rows with
one HTTP session, a timeout and no retries of its own (retries are new
requests, so they are visible in the landed table). The answers are meant to
be landed to storage before any parsing: an action or task retry calls the API
again, so downstream jobs must read the landed table, never this plan twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("req_id long, url string, attempt int, fetched_at timestamp, status int, "
                "body string, error string")

Transport = Callable[[str], tuple[int, str]]


def http_transport(timeout: float = 10.0) -> Transport:
    """A transport doing one GET per URL with ``urllib``; raises on transport failure."""
    import urllib.error
    import urllib.request

    def get(url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url.strip(), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


def fetch_json(requests: DataFrame, transport: Transport | None = None,
               partitions: int | None = None) -> DataFrame:
    """One API call per request row (``req_id``, ``url``, and ``attempt`` if it is not the first).

    Output: ``req_id, url, attempt, fetched_at, status, body, error``. A failed
    call gives a row with NULL status and body and the error text, never a
    failed job. ``partitions`` bounds how many calls run at once.
    """
    call = transport or http_transport()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for req_id, url, attempt in zip(pdf["req_id"], pdf["url"], pdf["attempt"]):
                status = body = error = None
                try:
                    status, body = call(url)
                except Exception as exc:  # transport failure is data, not a job failure
                    error = f"{type(exc).__name__}: {exc}"
                out.append((req_id, url, attempt, dt.datetime.now(dt.timezone.utc), status, body, error))
            yield pd.DataFrame(out, columns=["req_id", "url", "attempt", "fetched_at",
                                             "status", "body", "error"])

    attempt = F.col("attempt") if "attempt" in requests.columns else F.lit(1).alias("attempt")
    spread = requests.select("req_id", "url", attempt)
    if partitions:
        spread = spread.repartition(partitions, "req_id")
    return spread.mapInPandas(run, FETCH_SCHEMA)


def land(fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched answers once, with a landing time, and return the landed table."""
    fetched.withColumn("landed_at", F.current_timestamp()).write.mode("append").parquet(path)
    return fetched.sparkSession.read.parquet(path)


def one_per_minute(requests: DataFrame) -> DataFrame:
    """The first request of every UTC minute; minutes without a request stay empty (no catch-up)."""
    minute = F.floor(F.unix_micros("scheduled_at") / F.lit(60_000_000))
    first = (requests.groupBy(minute.alias("_minute"))
             .agg(F.min_by(F.struct("req_id", "url", "scheduled_at"),
                           F.struct("scheduled_at", "req_id")).alias("r")))
    return first.select("r.*")
