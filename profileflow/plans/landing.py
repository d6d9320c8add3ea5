"""Jobs over fetch requests and landed API answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.functions.profile import (
    accepted_profiles, classify_answers, every_result, once_per_answer, results_count, validated,
)
from profileflow.functions.json import with_complete_object
from profileflow.functions.text import email_norm, utc_day, utc_hour, utc_minute
from profileflow.operators.ordered import assign_ids, missing_runs
from profileflow.session import checkpoint
from profileflow.sources import tables


def _answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.api_responses(spark, base_dir)


def _once(df: DataFrame) -> DataFrame:
    """Landed rows once per resp_id; repeated landings are identical copies."""
    return df.dropDuplicates(["resp_id"])


def validate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each status-200 answer with the first validation rule it fails (NULL when accepted)."""
    return validated(_answers(spark, base_dir))


def flatten_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted answers flattened from their first profile into the eleven profile columns."""
    return accepted_profiles(_answers(spark, base_dir))


def flatten_all_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile of accepted answers, with its position in ``results``."""
    return every_result(_answers(spark, base_dir))


def parse_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each landed body is one complete JSON object and how many results it holds.

    Bodies are parsed where they lie; only the small per-answer results are
    deduplicated, so no body is shuffled.
    """
    answers = _answers(spark, base_dir).select("resp_id", "status", "body")
    parsed = with_complete_object(answers, F.col("body"), ["resp_id", "status"])
    summary = parsed.select("resp_id", "status", F.col("_doc").isNotNull().alias("is_json"),
                           results_count(F.col("_doc")).cast("int").alias("results"))
    return _once(summary)


def multi_result_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted answers holding more than one profile, and how many profiles are dropped."""
    classified = once_per_answer(classify_answers(_answers(spark, base_dir), ["resp_id"], columns=False,
                                   extra=[results_count(F.col("_doc")).alias("results")]))
    multi = classified.where(F.col("reject_reason").isNull() & (F.col("results") > 1))
    return multi.select("resp_id", F.col("results").cast("int").alias("results"),
                        (F.col("results") - 1).cast("int").alias("dropped"))


def fetch_status_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed attempts and requests per UTC hour and HTTP status (NULL: transport failure)."""
    rows = _answers(spark, base_dir).select("resp_id", "req_id", "status",
                                           utc_hour(F.col("fetched_at")).alias("hour"))
    return rows.groupBy("hour", "status").agg(
        F.count_distinct("resp_id").alias("attempts"),
        F.count_distinct("req_id").alias("requests"))


def fetch_retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: attempts landed, the last attempt's status and whether a retry recovered."""
    rows = _once(_answers(spark, base_dir).select("resp_id", "req_id", "attempt", "status"))
    per_req = rows.groupBy("req_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("status", F.struct("attempt", "resp_id")).alias("final_status"),
        # A failed attempt: an HTTP status other than 200, or none at all (transport failure).
        F.max(F.when(F.col("status").isNull() | (F.col("status") != 200), 1)
              .otherwise(0)).alias("_failed"))
    return per_req.select(
        "req_id", "attempts", "last_attempt", "final_status",
        F.coalesce((F.col("final_status") == 200) & (F.col("_failed") == 1), F.lit(False)).alias("recovered"))


def requests_without_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled requests for which nothing was ever landed."""
    requests = tables.fetch_requests(spark, base_dir).select("req_id", "url", "scheduled_at")
    landed = _answers(spark, base_dir).select("req_id")
    return requests.join(landed, "req_id", "left_anti")


def schedule_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of UTC minutes, between the first and last scheduled minute, with no request."""
    minutes = tables.fetch_requests(spark, base_dir).select(
        F.floor(F.unix_micros("scheduled_at") / F.lit(60_000_000)).alias("m"))
    runs = missing_runs(minutes, "m")
    return runs.select(F.timestamp_micros(F.col("gap_start") * F.lit(60_000_000)).alias("gap_start"),
                       F.timestamp_micros(F.col("gap_end") * F.lit(60_000_000)).alias("gap_end"),
                       F.col("missing").alias("minutes"))


def landing_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers landed more than once, with the number of copies."""
    counts = _answers(spark, base_dir).groupBy("resp_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def deduplicated_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed answer exactly once, all nine columns kept."""
    return _once(_answers(spark, base_dir))


def late_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers stored more than an hour after they were fetched."""
    rows = _once(_answers(spark, base_dir).select("resp_id", "fetched_at", "landed_at"))
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000))
    return (rows.select("resp_id", "fetched_at", "landed_at", delay.cast("bigint").alias("delay_seconds"))
            .where(F.unix_micros("landed_at") - F.unix_micros("fetched_at") > F.lit(3_600_000_000)))


def reject_report_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rejected answers by reason, with the day's candidate count."""
    classified = validated(_answers(spark, base_dir), ["resp_id", "fetched_at"])
    daily = classified.select(utc_day(F.col("fetched_at")).alias("day"), "reject_reason")
    per_reason = daily.groupBy("day", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    totals = per_reason.select(
        "day", "reject_reason", "n",
        F.sum("n").over(Window.partitionBy("day")).alias("candidates"))
    return totals.where(F.col("reject_reason").isNotNull()).select(
        "day", "reject_reason", F.col("n").alias("rejects"), "candidates")


def pick_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers and distinct bodies per pinned ``pick`` value, and their share of all answers."""
    ok = _once(_answers(spark, base_dir).where(F.col("status") == 200)
               .select("resp_id", "url", F.when(F.col("url").rlike(r"[?&]pick="), F.sha2("body", 256)).alias("body")))
    pick = F.when(F.col("url").rlike(r"[?&]pick="),
                  F.regexp_extract("url", r"[?&]pick=([^&]*)", 1))
    picked = ok.select(pick.alias("pick"), "body")
    # Bodies travel as hashes, and only those of pinned answers, which alone are compared.
    per_pick = picked.groupBy("pick").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(F.when(F.col("pick").isNotNull(), F.col("body"))).alias("distinct_bodies"))
    per_pick = checkpoint(per_pick)
    # The denominator is one number: sum it once rather than windowing every pick into one task.
    total = per_pick.agg(F.sum("responses")).first()[0] or 0
    return (per_pick.where(F.col("pick").isNotNull())
            .select("pick", "responses", "distinct_bodies",
                    (F.col("responses") / F.lit(float(total) if total else None)).alias("share")))


# An ISO-8601 instant in UTC, such as 1987-06-02T11:23:45.123Z.
_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def full_years(born: "F.Column", at: "F.Column") -> "F.Column":
    """Largest n with born + n calendar years at or before ``at`` (UTC calendar).

    Adding years keeps the time of day and moves 29 February to 28 February in
    years without it, as ``add_months`` does.
    """
    born_d, at_d = utc_day(born), utc_day(at)
    years = F.floor(F.months_between(at_d, born_d, False) / 12).cast("int")

    def anniversary(n):
        days = F.unix_date(F.add_months(born_d, n * 12)) - F.unix_date(born_d)
        return F.unix_micros(born) + days.cast("bigint") * F.lit(86_400_000_000)

    at_us = F.unix_micros(at)
    return (F.when(anniversary(years + 1) <= at_us, years + 1)
            .when(anniversary(years) <= at_us, years)
            .otherwise(years - 1))


def age_dob_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted profiles whose age differs from the full years between dob and fetch time."""
    profiles = accepted_profiles(_answers(spark, base_dir), ["resp_id", "fetched_at"])
    born = F.when(F.col("dob").rlike(_ISO_UTC), F.col("dob").try_cast("timestamp"))
    rows = (profiles.where(F.col("age").isNotNull())
            .select("resp_id", "dob", "age", "fetched_at", born.alias("_born"))
            .where(F.col("_born").isNotNull()))
    computed = full_years(F.col("_born"), F.col("fetched_at")).cast("int")
    return (rows.select("resp_id", "dob", "age", computed.alias("computed_age"))
            .where(F.col("age") != F.col("computed_age")))


def fetch_delay_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests, how many got a good answer, and the delay to the first good answer."""
    requests = tables.fetch_requests(spark, base_dir).select("req_id", "scheduled_at")
    good = (_answers(spark, base_dir).where(F.col("status") == 200)
            .groupBy("req_id").agg(F.min("fetched_at").alias("_first_ok")))
    joined = requests.join(good, "req_id", "left")
    delay = (F.unix_micros("_first_ok") - F.unix_micros("scheduled_at")) / F.lit(1_000_000.0)
    return (joined.select(utc_day(F.col("scheduled_at")).alias("day"), delay.alias("_delay"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count("_delay").alias("answered"),
                F.avg("_delay").alias("mean_delay_s"),
                F.max("_delay").alias("max_delay_s")))


def _accepted_emails(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    profiles = accepted_profiles(_answers(spark, base_dir), ["resp_id"] + (keep or []))
    return profiles.select("resp_id", *(keep or []), email_norm(F.col("email")).alias("email_norm"))


def top_repeated_profiles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequently returned profiles by normalized email."""
    counts = (_accepted_emails(spark, base_dir).where(F.col("email_norm").isNotNull())
              .groupBy("email_norm").agg(F.count(F.lit(1)).alias("answers")))
    top = counts.orderBy(F.col("answers").desc(), F.col("email_norm").asc()).limit(k)
    ranked = top.select("email_norm", "answers", F.row_number().over(
        Window.orderBy(F.col("answers").desc(), F.col("email_norm").asc())).alias("rank"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "email_norm", "answers")


def approx_distinct_profiles_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct people fetched per UTC day, from mergeable HyperLogLog sketches."""
    emails = _accepted_emails(spark, base_dir, ["fetched_at"]).where(F.col("email_norm").isNotNull())
    return (emails.groupBy(utc_day(F.col("fetched_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("email_norm", 14)).alias("people")))


def approx_frequent_profiles(spark: SparkSession, base_dir: str, support: float = 0.01,
                             max_tracked: int = 8192) -> DataFrame:
    """Profiles making up at least ``support`` of accepted answers, from a frequent-items sketch.

    The sketch tracks ``max_tracked`` items, so each count is off by at most about
    3.5 / ``max_tracked`` of all answers (0.04% by default). Items are kept when
    their estimate reaches three quarters of the support, which admits every item
    at the support and none at half of it.
    """
    emails = _accepted_emails(spark, base_dir)
    k = int(2 / support) + 1  # one slot more, as NULL emails are tracked as an item too
    sketch = emails.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(email_norm, {k}, {max_tracked})").alias("top"))
    items = sketch.select("n", F.explode("top").alias("t"))
    return (items.select(F.col("t.item").alias("email_norm"), F.col("t.count").cast("bigint").alias("answers"), "n")
            .where(F.col("email_norm").isNotNull() & (F.col("answers") >= F.lit(0.75 * support) * F.col("n")))
            .select("email_norm", "answers"))


def assign_profile_ids(spark: SparkSession, base_dir: str, after: int = 1000) -> DataFrame:
    """Dense ids after ``after`` for the distinct resp_id values, in ascending order."""
    keys = _answers(spark, base_dir).select("resp_id").distinct()
    return assign_ids(keys, "resp_id", after=after).select("resp_id", "id")


def ingest_per_minute(responses: DataFrame) -> DataFrame:
    """Accepted answers per UTC minute of fetch time (the batch form of the streaming count)."""
    classified = validated(responses, ["resp_id", "fetched_at"])
    return (classified.where(F.col("reject_reason").isNull())
            .groupBy(utc_minute(F.col("fetched_at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("accepted")))


def ingest_funnel_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where landed answers are lost on the way to the users table, per UTC day of fetch time.

    attempts: distinct landed answers; transport_failures: no HTTP status;
    not_ok: an HTTP status other than 200; candidates: status 200; accepted and
    rejected: candidates passing or failing validation. Each answer counts once,
    and only status-200 bodies are parsed.
    """
    answers = _answers(spark, base_dir)
    landed = (_once(answers.select("resp_id", "status", "fetched_at"))
              .groupBy(utc_day(F.col("fetched_at")).alias("day"))
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count(F.when(F.col("status").isNull(), 1)).alias("transport_failures"),
                   F.count(F.when(F.col("status") != 200, 1)).alias("not_ok"),
                   F.count(F.when(F.col("status") == 200, 1)).alias("candidates")))
    classified = (validated(answers, ["resp_id", "fetched_at"])
              .groupBy(utc_day(F.col("fetched_at")).alias("day"))
              .agg(F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
                   F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected")))
    return (landed.join(classified, "day", "left")
            .select("day", "attempts", "transport_failures", "not_ok", "candidates",
                    F.coalesce("accepted", F.lit(0)).alias("accepted"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected")))

# Reference SQL (DuckDB) over the landed tables, used by the tests to check the jobs above.
FETCH_STATUS_BY_HOUR_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour, status,
       count(DISTINCT resp_id) AS attempts, count(DISTINCT req_id) AS requests
FROM api_responses GROUP BY ALL
"""

FETCH_RETRY_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT resp_id, req_id, attempt, status FROM api_responses)
SELECT req_id, count(*) AS attempts, max(attempt) AS last_attempt,
       arg_max_null(status, (attempt, resp_id)) AS final_status,
       coalesce(arg_max_null(status, (attempt, resp_id)) = 200, false)
         AND bool_or(status IS NULL OR status <> 200) AS recovered
FROM r GROUP BY req_id
"""

REQUESTS_WITHOUT_RESPONSE_SQL = """
SELECT req_id, url, scheduled_at FROM fetch_requests
WHERE req_id NOT IN (SELECT req_id FROM api_responses)
"""

LANDING_DUPLICATES_SQL = """
SELECT resp_id, count(*) AS copies FROM api_responses GROUP BY resp_id HAVING count(*) >= 2
"""

DEDUPED_LANDING_SQL = "SELECT DISTINCT * FROM api_responses"

LATE_LANDINGS_SQL = """
SELECT DISTINCT resp_id, fetched_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM api_responses WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
"""

FETCH_DELAY_BY_DAY_SQL = """
WITH ok AS (SELECT req_id, min(fetched_at) AS first_ok FROM api_responses WHERE status = 200 GROUP BY req_id),
d AS (SELECT CAST(r.scheduled_at AS DATE) AS day,
             (epoch_us(ok.first_ok) - epoch_us(r.scheduled_at)) / 1000000.0 AS delay
      FROM fetch_requests r LEFT JOIN ok USING (req_id))
SELECT day, count(*) AS requests, count(delay) AS answered, avg(delay) AS mean_delay_s,
       max(delay) AS max_delay_s FROM d GROUP BY day
"""

SCHEDULE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT CAST(floor(epoch_us(scheduled_at) / 60000000) AS BIGINT) AS m FROM fetch_requests),
n AS (SELECT m, lead(m) OVER (ORDER BY m) AS nxt FROM m)
SELECT make_timestamptz((m + 1) * 60000000) AS gap_start, make_timestamptz((nxt - 1) * 60000000) AS gap_end,
       nxt - m - 1 AS minutes
FROM n WHERE nxt > m + 1
"""

ASSIGN_PROFILE_IDS_SQL = """
SELECT resp_id, 1000 + row_number() OVER (ORDER BY resp_id) AS id
FROM (SELECT DISTINCT resp_id FROM api_responses)
"""

PICK_CONSISTENCY_SQL = """
WITH ok AS (SELECT DISTINCT resp_id, url, body FROM api_responses WHERE status = 200),
p AS (SELECT CASE WHEN regexp_matches(url, '[?&]pick=') THEN regexp_extract(url, '[?&]pick=([^&]*)', 1) END AS pick,
             resp_id, body FROM ok)
SELECT pick, count(*) AS responses, count(DISTINCT body) AS distinct_bodies,
       count(*) / (SELECT count(*) FROM ok) AS share
FROM p WHERE pick IS NOT NULL GROUP BY pick
"""

# Leaves of the first profile whose absence rejects an answer, as DuckDB JSON paths.
_LEAF_PATHS = ["gender", "name.first", "name.last", "location.street.number", "location.street.name",
               "location.city", "location.state", "location.country", "location.timezone.offset",
               "email", "dob.date", "dob.age", "phone", "cell"]


def _classified_sql(extra: str = "") -> str:
    """DuckDB SQL: status-200 answers once each, the body when it is one JSON object, and the reason."""
    missing = " OR ".join(f"json_type(body, '$.results[0].{p}') IS NULL" for p in _LEAF_PATHS)
    return f"""
WITH c AS (SELECT DISTINCT resp_id, fetched_at, body AS raw FROM api_responses WHERE status = 200),
v AS (SELECT resp_id, fetched_at, CASE WHEN coalesce(try(json_valid(raw)), false) THEN raw END AS jv FROM c),
j AS (SELECT resp_id, fetched_at, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS body FROM v)
SELECT resp_id, fetched_at, body{extra}, CASE
  WHEN body IS NULL THEN 'bad_json'
  WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.results') = 0
    THEN 'no_result'
  WHEN {missing} THEN 'missing_field'
  WHEN json_type(body, '$.results[0].location.street.name') <> 'VARCHAR'
    OR json_type(body, '$.results[0].location.city') <> 'VARCHAR' THEN 'bad_street'
  END AS reject_reason
FROM j"""


def _profile_sql(prefix: str, compat: bool = False) -> str:
    """DuckDB SQL for the eleven profile columns of the profile at JSON path ``prefix``."""
    def leaf(p):
        return f"json_extract_string(body, '{prefix}.{p}')"

    first, last, number = leaf("name.first"), leaf("name.last"), leaf("location.street.number")
    state, country = leaf("location.state"), leaf("location.country")
    if compat:
        first, last, number = (f"coalesce({first}, 'None')", f"coalesce({last}, 'None')",
                               f"coalesce({number}, 'None')")
        state, country = country, state
    age_kind = f"json_type(body, '{prefix}.dob.age')"
    return ", ".join([
        f"{first} || ' ' || {last} AS full_name", f"{leaf('gender')} AS gender",
        f"{number} || ' ' || {leaf('location.street.name')} || ', ' || {leaf('location.city')} AS street",
        f"{state} AS state", f"{country} AS country", f"{leaf('location.timezone.offset')} AS timezone",
        f"{leaf('email')} AS email", f"{leaf('dob.date')} AS dob",
        f"CASE WHEN {age_kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({leaf('dob.age')} AS INT) END AS age",
        f"{leaf('phone')} AS phone", f"{leaf('cell')} AS cell"])


VALIDATE_PROFILES_SQL = f"SELECT resp_id, reject_reason FROM ({_classified_sql()})"

FLATTEN_PROFILES_SQL = f"""
SELECT resp_id, {_profile_sql('$.results[0]')} FROM ({_classified_sql()}) WHERE reject_reason IS NULL
"""

FLATTEN_ALL_RESULTS_SQL = f"""
WITH a AS (SELECT resp_id, body FROM ({_classified_sql()}) WHERE reject_reason IS NULL),
e AS (SELECT resp_id, CAST(pos AS INT) AS position, json_extract(body, '$.results[' || pos || ']') AS body
      FROM a, range(CAST(json_array_length(body, '$.results') AS BIGINT)) r(pos))
SELECT resp_id, position, {_profile_sql('$')} FROM e
"""

PARSE_RESPONSES_SQL = """
WITH c AS (SELECT DISTINCT resp_id, status, body AS raw FROM api_responses),
v AS (SELECT resp_id, status, CASE WHEN coalesce(try(json_valid(raw)), false) THEN raw END AS jv FROM c),
j AS (SELECT resp_id, status, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS body FROM v)
SELECT resp_id, status, body IS NOT NULL AS is_json,
       CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN CAST(json_array_length(body, '$.results') AS INT) END
         AS results
FROM j
"""

MULTI_RESULT_RESPONSES_SQL = f"""
SELECT resp_id, CAST(json_array_length(body, '$.results') AS INT) AS results,
       CAST(json_array_length(body, '$.results') - 1 AS INT) AS dropped
FROM ({_classified_sql()}) WHERE reject_reason IS NULL AND json_array_length(body, '$.results') > 1
"""

REJECT_REPORT_BY_DAY_SQL = f"""
WITH d AS (SELECT CAST(fetched_at AS DATE) AS day, reject_reason FROM ({_classified_sql()}))
SELECT day, reject_reason, count(*) AS rejects,
       (SELECT count(*) FROM d d2 WHERE d2.day = d.day) AS candidates
FROM d WHERE reject_reason IS NOT NULL GROUP BY day, reject_reason
"""

INGEST_LANDED_RESPONSES_SQL = f"""
SELECT row_number() OVER (ORDER BY resp_id) AS id, resp_id, {_profile_sql('$.results[0]')}
FROM ({_classified_sql()}) WHERE reject_reason IS NULL
"""

INGEST_LANDED_RESPONSES_COMPAT_SQL = f"""
SELECT row_number() OVER (ORDER BY resp_id) AS id, resp_id, {_profile_sql('$.results[0]', compat=True)}
FROM ({_classified_sql()}) WHERE reject_reason IS NULL
"""

_TRIMMED = ", ".join(f"trim({c}, ' ') AS {c}" if c != "age" else c for c in
                     ["full_name", "gender", "street", "state", "country", "timezone", "email", "dob",
                      "age", "phone", "cell"])

RESPONSES_TO_CSV_END_TO_END_SQL = f"SELECT id, {_TRIMMED} FROM ({INGEST_LANDED_RESPONSES_SQL})"

RESPONSES_TO_CSV_COMPAT_SQL = (
    f"SELECT CAST(id AS INT) AS id, full_name, CAST(NULL AS INT) AS gender, street, state, country, "
    f"timezone, email, dob, age, phone, cell FROM (SELECT id, {_TRIMMED} FROM ({INGEST_LANDED_RESPONSES_COMPAT_SQL}))")

INGEST_RATE_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', fetched_at) AS minute, count(*) AS accepted
FROM ({_classified_sql()}) WHERE reject_reason IS NULL GROUP BY 1
"""

UNANSWERED_REQUESTS_SQL = """
SELECT r.req_id, r.url, r.scheduled_at FROM fetch_requests r
WHERE NOT EXISTS (SELECT 1 FROM api_responses a WHERE a.req_id = r.req_id AND a.status = 200
                  AND a.fetched_at >= r.scheduled_at AND a.fetched_at <= r.scheduled_at + INTERVAL 600 SECOND)
"""

# Normalized email in DuckDB: surrounding white space removed, NFC, lower case.
_EMAIL_NORM_SQL = "lower(nfc_normalize(regexp_replace(email, '^\\s+|\\s+$', '', 'g')))"

TOP_REPEATED_PROFILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY answers DESC, email_norm) AS INT) AS rank, email_norm, answers FROM (
  SELECT {_EMAIL_NORM_SQL} AS email_norm, count(*) AS answers
  FROM (SELECT {_profile_sql('$.results[0]')} FROM ({_classified_sql()}) WHERE reject_reason IS NULL)
  WHERE email IS NOT NULL GROUP BY 1)
ORDER BY answers DESC, email_norm LIMIT 10
"""

_ACCEPTED_SQL = f"""
SELECT resp_id, fetched_at, {_profile_sql('$.results[0]')} FROM ({_classified_sql()}) WHERE reject_reason IS NULL
"""

_PROFILE_LIST = "full_name, gender, street, state, country, timezone, email, dob, age, phone, cell"
_NEWEST = ", ".join(f"arg_max_null({c}, v) AS {c}" for c in
                    ["source", "source_id"] + _PROFILE_LIST.split(", "))

LATEST_PROFILE_PER_EMAIL_SQL = f"""
WITH v AS (
  SELECT {_EMAIL_NORM_SQL} AS email_norm, 'table' AS source, id AS source_id, {_PROFILE_LIST},
         (0, TIMESTAMPTZ '1970-01-01 00:00:00+00', id) AS v FROM user_rows
  UNION ALL
  SELECT {_EMAIL_NORM_SQL}, 'answer', resp_id, {_PROFILE_LIST}, (1, fetched_at, resp_id) FROM ({_ACCEPTED_SQL}))
SELECT email_norm, {_NEWEST} FROM v WHERE email_norm IS NOT NULL GROUP BY email_norm
"""

AGE_DOB_MISMATCH_SQL = f"""
WITH a AS (SELECT resp_id, dob, age, fetched_at,
                  CASE WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z')
                       THEN TRY_CAST(dob AS TIMESTAMPTZ) END AS born
           FROM ({_ACCEPTED_SQL}) WHERE age IS NOT NULL),
y AS (SELECT *, year(fetched_at) - year(born) AS n0 FROM a WHERE born IS NOT NULL)
SELECT resp_id, dob, age, CAST(CASE WHEN born + to_years(CAST(n0 AS INT)) <= fetched_at THEN n0 ELSE n0 - 1 END AS INT)
  AS computed_age
FROM y WHERE age <> CASE WHEN born + to_years(CAST(n0 AS INT)) <= fetched_at THEN n0 ELSE n0 - 1 END
"""


INGEST_FUNNEL_BY_DAY_SQL = f"""
WITH l AS (SELECT DISTINCT resp_id, status, fetched_at FROM api_responses),
d AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS attempts,
             count(*) FILTER (WHERE status IS NULL) AS transport_failures,
             count(*) FILTER (WHERE status <> 200) AS not_ok,
             count(*) FILTER (WHERE status = 200) AS candidates FROM l GROUP BY 1),
j AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
             count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected FROM ({_classified_sql()}) GROUP BY 1)
SELECT d.day, attempts, transport_failures, not_ok, candidates, coalesce(accepted, 0) AS accepted,
       coalesce(rejected, 0) AS rejected
FROM d LEFT JOIN j USING (day)
"""
