"""Jobs without a reference SQL query: laws, brute-force checks and bounds, at sf0.001."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import unicodedata

from pyspark.sql import functions as F

from profileflow.plans import landing, streams, topic, users
from profileflow.schemas import USER_COLUMNS
from tests.compare import canon, spark_rows


def _users(spark, base):
    return spark.read.parquet(os.path.join(base, "user_rows.parquet")).select(*USER_COLUMNS)


def _norm(e):
    return None if e is None else unicodedata.normalize("NFC", e.strip()).lower()


def test_roundtrip_and_envelope_layout(spark, tiny):
    original = _users(spark, tiny)
    back = users.encode_decode_roundtrip(spark, tiny)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    value = users.encode_users_envelope(spark, tiny).first().value
    assert value.startswith('{"schema":') and '"payload":{"id":' in value


def test_scan_after_law(spark, tiny):
    median = users.lower_median_id(_users(spark, tiny))
    top = _users(spark, tiny).agg(F.max("id")).first()[0]
    after_a = users.scan_users_after(spark, tiny, median)
    between = _users(spark, tiny).where((F.col("id") > median) & (F.col("id") <= top))
    assert canon(spark_rows(after_a)) == canon(spark_rows(between))
    assert users.scan_users_after(spark, tiny, None).count() == _users(spark, tiny).count()


def test_email_groupings_follow_normalization(spark, tiny):
    rows = _users(spark, tiny).select("id", "email").collect()
    groups = {}
    for r in rows:
        if r.email is not None:
            groups.setdefault(_norm(r.email), []).append(r.id)
    repeated = {r.email_norm: (r.rows, r.first_id, r.last_id) for r in users.repeated_profiles(spark, tiny).collect()}
    assert repeated == {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    kept = {r.id for r in users.dedupe_users_by_email(spark, tiny).collect()}
    assert kept == {min(v) for v in groups.values()} | {r.id for r in rows if r.email is None}


def test_invalid_emails_rules(spark):
    # Made up for the test: addresses with one problem each.
    emails = ["ok@example.com", "noat.example.com", "a@b@c.com", "@example.com", "a@nodot",
              "a@.example.com", "a b@example.com", " a@example.com", "Zoë@Example.COM"]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "id long, email string")
    got = {r.id: r.problem for r in df.select("id", users.email_problem(F.col("email")).alias("problem")).collect()}
    assert got == {0: None, 1: "no_at", 2: "many_at", 3: "empty_part", 4: "bad_domain",
                   5: "bad_domain", 6: "inner_space", 7: "surrounding_space", 8: None}


def test_age_mismatch_brute_force(spark, tiny):
    flat = {r.resp_id: r for r in landing.accepted_profiles(
        landing.tables.api_responses(spark, tiny), ["resp_id", "fetched_at"]).collect()}
    expected = {}
    for rid, r in flat.items():
        if r.age is None or r.dob is None:
            continue
        try:
            born = dt.datetime.strptime(r.dob, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        at = r.fetched_at.replace(tzinfo=dt.timezone.utc) if r.fetched_at.tzinfo is None else r.fetched_at
        years = at.year - born.year
        def anniversary(n):
            y = born.year + n
            day = born.day if not (born.month == 2 and born.day == 29) or (y % 4 == 0 and (y % 100 or y % 400 == 0)) else 28
            return born.replace(year=y, day=day)
        while anniversary(years) > at:
            years -= 1
        if years != r.age:
            expected[rid] = years
    got = {r.resp_id: r.computed_age for r in landing.age_dob_mismatch(spark, tiny).collect()}
    assert got == expected


def test_approximate_jobs_within_bounds(spark, sf001):
    answers = landing.tables.api_responses(spark, sf001)
    emails = [(_norm(r.email), r.fetched_at) for r in landing.accepted_profiles(answers, ["resp_id", "fetched_at"]).collect()]
    n = len(emails)
    counts = {}
    for e, _ in emails:
        if e is not None:
            counts[e] = counts.get(e, 0) + 1
    frequent = {r.email_norm: r.answers for r in landing.approx_frequent_profiles(spark, sf001).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * n} <= set(frequent)
    assert all(counts[e] >= 0.005 * n and abs(c - counts[e]) <= 0.001 * n for e, c in frequent.items())
    per_day = {}
    for e, at in emails:
        if e is not None:
            per_day.setdefault(at.date(), set()).add(e)
    approx = {r.day: r.people for r in landing.approx_distinct_profiles_per_day(spark, sf001).collect()}
    assert set(approx) == set(per_day)
    assert all(abs(approx[d] - len(s)) <= 0.05 * len(s) for d, s in per_day.items())
    top = [(r.rank, r.email_norm, r.answers) for r in landing.top_repeated_profiles(spark, sf001).collect()]
    exact = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    assert top == [(i + 1, e, c) for i, (e, c) in enumerate(exact)]


def test_restore_gender_and_latest_state(spark, tiny):
    restored = topic.restore_gender_from_table(spark, tiny)
    stored = {r.id: r.gender for r in _users(spark, tiny).collect()}
    for r in restored.collect():
        assert r.found == (r.id in stored) and r.gender == stored.get(r.id)
    newest = {}
    for r in topic.decode_topic_records(spark, tiny).collect():
        if r.reject_reason is None and r.id is not None:
            if r.id not in newest or (r.partition, r.offset) > newest[r.id][0]:
                newest[r.id] = ((r.partition, r.offset), tuple(r[c] for c in USER_COLUMNS))
    got = canon(spark_rows(topic.topic_latest_state(spark, tiny)))
    assert got == canon(v for _, v in newest.values())


def test_upsert_latest_profiles_is_idempotent(spark, tiny):
    answers = landing.accepted_profiles(landing.tables.api_responses(spark, tiny), ["resp_id", "fetched_at"])
    table = os.path.join(tempfile.mkdtemp(prefix="profiles-"), "profiles")
    first = users.upsert_latest_profiles(spark, table, _users(spark, tiny), answers)
    expected = users.latest_profiles(_users(spark, tiny), answers)
    cols = expected.columns
    assert canon(spark_rows(first.select(*cols))) == canon(spark_rows(expected))
    again = users.upsert_latest_profiles(spark, table, _users(spark, tiny), answers)
    assert canon(spark_rows(again.select(*cols))) == canon(spark_rows(expected))


def test_unanswered_requests_stream_equals_batch(spark, sf001):
    from profileflow.streaming.jobs import unanswered_requests

    requests = spark.read.parquet(os.path.join(sf001, "fetch_requests.parquet"))
    answers = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    exact = canon(spark_rows(unanswered_requests(requests.select("req_id", "url", "scheduled_at"), answers)))
    streamed = spark_rows(streams.unanswered_requests_stream(spark, sf001))
    assert len({r[0] for r in streamed}) == len(streamed)
    assert canon(streamed) == exact


def test_age_quantiles_within_rank_error(spark, sf001):
    ages = {}
    for r in _users(spark, sf001).where(F.col("age").isNotNull()).select("country", "age").collect():
        ages.setdefault(r.country, []).append(r.age)
    got = {r.country: r for r in users.approx_age_quantiles_by_country(spark, sf001).collect()}
    assert set(got) == set(ages)
    for country, values in ages.items():
        values.sort()
        n = len(values)
        assert got[country].users == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[country][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1)
