"""Calling the API for a table of requests, with a made-up transport (no network)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from profileflow.sources import http


def made_up_transport(url: str):
    # Made up for the test: fails for one URL, answers 429 for another, else a tiny body.
    if url.endswith("broken"):
        raise ConnectionError("TLS handshake failed")
    if url.endswith("busy"):
        return 429, json.dumps({"error": "service busy"})
    return 200, json.dumps({"results": [{"email": url}]})


def test_failed_calls_become_rows(spark):
    requests = spark.createDataFrame(
        [(1, "https://api.invalid/a"), (2, "https://api.invalid/broken"), (3, "https://api.invalid/busy")],
        "req_id long, url string")
    rows = {r.req_id: r for r in http.fetch_json(requests, made_up_transport, partitions=2).collect()}
    assert rows[1].status == 200 and json.loads(rows[1].body)["results"][0]["email"].endswith("/a")
    assert rows[2].status is None and rows[2].body is None and "TLS handshake failed" in rows[2].error
    assert rows[3].status == 429 and rows[3].error is None
    landed = http.land(http.fetch_json(requests, made_up_transport),
                       os.path.join(tempfile.mkdtemp(prefix="landed-"), "landed"))
    assert landed.count() == 3 and "landed_at" in landed.columns


def test_one_request_per_minute(spark):
    base = dt.datetime(2026, 1, 5, 9, 0, 0, tzinfo=dt.timezone.utc)
    ticks = [(1, base), (2, base + dt.timedelta(seconds=30)), (3, base + dt.timedelta(minutes=1)),
             (4, base + dt.timedelta(minutes=3, seconds=5)), (5, base + dt.timedelta(minutes=3))]
    requests = spark.createDataFrame([(i, f"u{i}", t) for i, t in ticks],
                                     "req_id long, url string, scheduled_at timestamp")
    chosen = sorted(r.req_id for r in http.one_per_minute(requests).collect())
    assert chosen == [1, 3, 5]
