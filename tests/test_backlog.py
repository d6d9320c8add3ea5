"""A backlog of calls to a made-up API that is slow, fails at times, and counts its calls."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from profileflow.sources import backlog


def _api(folder, wait=0.0, broken=-1):
    """Answers 200 on attempt ``req_id % 4``, and so never for multiples of four."""
    def call(request):
        open(os.path.join(folder, f"{request['req_id']}-{request['attempt']}-{uuid.uuid4().hex}"), "w").close()
        time.sleep(wait)
        if request["attempt"] == request["req_id"] % 4:
            return 200, f"body of {request['url']}", None
        if request["req_id"] % 2:
            raise TimeoutError("no answer")
        return 503, "busy", None
    return call


def _want(ids):
    return sorted((i, a, 200 if a == i % 4 else None if i % 2 else 503)
                  for i in ids for a in range(1, (i % 4 or 3) + 1))


@pytest.fixture
def calls(tmp_path):
    (tmp_path / "calls").mkdir()
    return str(tmp_path / "calls")


def test_failed_calls_are_repeated_and_landed_ones_are_not(spark, tmp_path, calls):
    landed = str(tmp_path / "landed")
    requests = spark.createDataFrame([(i, f"u{i % 5}") for i in range(40)], "req_id long, url string")
    # A run that was stopped after its first round, then whole runs over more requests.
    backlog.fetch_backlog(requests.where("req_id < 20"), landed, _api(calls), most_calls=1)
    for _ in range(2):
        got = backlog.fetch_backlog(requests, landed, _api(calls), first_wait=0.01, portion=7).collect()
        assert sorted((r.req_id, r.attempt, r.status) for r in got) == _want(range(40))
    made = [tuple(map(int, name.split("-")[:2])) for name in os.listdir(calls)]
    assert sorted(made) == [(i, a) for i, a, _ in _want(range(40))]
    assert {r.error for r in got if r.status is None} == {"TimeoutError: no answer"}
    assert {r.body for r in got if r.status == 200 and r.req_id == 1} == {"body of u1"}


def test_slow_calls_overlap(spark, tmp_path, calls):
    requests = spark.range(1, 401, 4, 1).selectExpr("id as req_id", "'u' as url")
    start = time.time()
    rows = backlog.fetch_backlog(requests, str(tmp_path / "landed"), _api(calls, wait=0.5), at_once=50).count()
    assert rows == 100 and time.time() - start < 25  # one after another they take 50 seconds
