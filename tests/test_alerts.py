"""Alerts on unanswered requests while the stream runs, with made-up requests and answers."""

from __future__ import annotations

import datetime as dt
import time

from profileflow.schemas import API_RESPONSE_SCHEMA, FETCH_REQUEST_SCHEMA
from profileflow.streaming.alerts import STATES, alert_unanswered, unanswered


def test_report_leaves_when_the_time_is_up_and_a_late_answer_withdraws_it(spark, tmp_path):
    requests, responses, out, checkpoint = (str(tmp_path / n) for n in ("requests", "responses", "out", "checkpoint"))

    def land(path, schema, rows):
        spark.createDataFrame([r + (None,) * (len(schema) - len(r)) for r in rows], schema).write.mode(
            "append").parquet(path)

    def answer(resp_id, req_id, fetched, status):
        return resp_id, req_id, "u", 1, fetched, fetched, status

    start = dt.datetime.now(dt.timezone.utc)
    window, second = 25, dt.timedelta(seconds=1)
    land(requests, FETCH_REQUEST_SCHEMA, [(1, "u1", start), (2, "u2", start), (3, "u3", start - 60 * second)])
    land(responses, API_RESPONSE_SCHEMA, [answer(1, 1, start + second, 200), answer(2, 2, start, 500)])
    read = spark.readStream.schema
    query = alert_unanswered(read(FETCH_REQUEST_SCHEMA).parquet(requests), read(API_RESPONSE_SCHEMA).parquet(responses),
                             out, checkpoint, window, available_now=False, interval="1 second")

    def reported_within(seconds, wanted):
        end = time.time() + seconds
        while time.time() < end:
            if query.lastProgress and {r.req_id for r in unanswered(spark, out).collect()} == wanted:
                return dt.datetime.now(dt.timezone.utc)
            time.sleep(0.5)
        raise AssertionError(f"reported: {unanswered(spark, out).collect()}")

    try:
        reported_within(60, {3})
        assert reported_within(60, {2, 3}) >= start + window * second
        land(responses, API_RESPONSE_SCHEMA, [answer(3, 2, start + 5 * second, 200), answer(4, 3, start, 200)])
        reported_within(60, {3})
    finally:
        query.stop()


def test_requests_share_a_bounded_number_of_states(spark, tmp_path):
    requests, responses, out, checkpoint = (str(tmp_path / n) for n in ("requests", "responses", "out", "checkpoint"))
    # Made up for the test: ids far apart and too large for a float, one of them missing; every second one is answered.
    count, start = STATES + 2000, "timestamp '2026-01-01 00:00:00'"
    given = spark.range(count).selectExpr("id", "if(id = 1, null, 2305843009213693953 + id * 1000003) req_id")
    given.selectExpr("req_id", "'u' url", f"{start} scheduled_at", "'r' run_id").write.parquet(requests)
    given.where("id % 2 = 0").selectExpr("id resp_id", "req_id", "'u' url", "1 attempt", f"{start} fetched_at",
                                         f"{start} landed_at", "200 status").write.parquet(responses)
    read = spark.readStream.schema
    query = alert_unanswered(read(FETCH_REQUEST_SCHEMA).parquet(requests), read(API_RESPONSE_SCHEMA).parquet(responses),
                             out, checkpoint)
    assert ({r.req_id for r in unanswered(spark, out).collect()}
            == {r.req_id for r in given.where("id % 2 = 1").collect()})
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= STATES
