"""Jobs over the change topic (records in Spark's Kafka record shape)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.envelope import decode_records, decode_records_legacy, encode_envelope
from profileflow.functions.json import is_json_integer, with_complete_object
from profileflow.operators.ordered import assign_ids, missing_runs, with_prior_max
from profileflow.schemas import (
    DEVICES_SCHEMA, DEVICES_TOPIC, LEGACY_INTEGER_COLUMNS, LEGACY_USERS_SCHEMA, TOPIC_PREFIX, USER_COLUMNS, USERS_SCHEMA,
    USERS_TOPIC,
)
from profileflow.session import checkpoint, scratch_dir
from profileflow.sources import tables, topics

POSITION = ["partition", "offset"]


def _records(spark: SparkSession, base_dir: str, topic: str | None = USERS_TOPIC) -> DataFrame:
    records = tables.topic_records(spark, base_dir)
    return records if topic is None else records.where(F.col("topic") == topic)


def decode_users(records: DataFrame) -> DataFrame:
    """Users-topic records decoded into the twelve columns with a reject reason."""
    return decode_records(records, USERS_SCHEMA, POSITION)


def decode_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each users-topic record decoded against the table schema, with a reason for rejects."""
    return decode_users(_records(spark, base_dir)).select(*POSITION, *USER_COLUMNS, "reject_reason")


def decode_topic_records_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users-topic records decoded as the legacy reader did (32-bit id, integer gender)."""
    return decode_records_legacy(_records(spark, base_dir), LEGACY_USERS_SCHEMA, POSITION)


def decode_devices_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices-topic records decoded with the same rules and their own three columns."""
    decoded = decode_records(_records(spark, base_dir, DEVICES_TOPIC), DEVICES_SCHEMA, POSITION)
    return decoded.select(*POSITION, "id", "user_id", "model", "reject_reason")


def export_rejects_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users-topic records the export cannot decode, counted by reason."""
    decoded = decode_users(_records(spark, base_dir))
    return (decoded.where(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("records")))


def replay_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every retained users-topic record as a text line with its position."""
    return _records(spark, base_dir).select(*POSITION, F.col("value").cast("string").alias("line"))


def published_ids(records: DataFrame, keep: list[str]) -> DataFrame:
    """Records whose value is a JSON object with an object payload holding an integer id."""
    parsed = with_complete_object(records, F.col("value").cast("string"), keep)
    with_id = parsed.select(*keep, F.try_variant_get("_doc", "$.payload", "struct<id: variant>")
                            .getField("id").alias("_id"))
    return (with_id.select(*keep, F.inline(F.array(F.struct(
        F.when(is_json_integer(F.col("_id")), F.try_variant_get("_id", "$", "bigint")).alias("id")))))
        .where(F.col("id").isNotNull()))


def capture_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stored rows the topic has never carried, and the largest ids on each side."""
    users = tables.user_rows(spark, base_dir).select("id")
    captured = published_ids(_records(spark, base_dir), []).distinct().select(
        "id", F.lit(True).alias("_captured"))
    joined = users.join(captured, "id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_captured").alias("captured"),
        (F.count(F.lit(1)) - F.count("_captured")).alias("missing"),
        F.max("id").alias("max_user_id"),
        F.max(F.when(F.col("_captured"), F.col("id"))).alias("max_captured_id"))


def capture_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row ids carried by two or more records, with copies, distinct values and time span."""
    published = published_ids(_records(spark, base_dir), ["value", "timestamp"])
    per_id = published.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return per_id.where(F.col("copies") >= 2)


def reconcile_users_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids never published, published but not stored, or published with other values."""
    users = tables.user_rows(spark, base_dir).select(*USER_COLUMNS)
    published = (decode_users(_records(spark, base_dir))
                 .where(F.col("reject_reason").isNull() & F.col("id").isNotNull())
                 .select(*USER_COLUMNS).distinct())
    t, p = users.alias("t"), published.alias("p")
    same = F.lit(True)
    for c in USER_COLUMNS[1:]:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}"))
    joined = t.join(p, F.col("t.id") == F.col("p.id"), "full_outer").select(
        F.coalesce("t.id", "p.id").alias("id"),
        F.col("t.id").isNotNull().alias("_in_table"),
        F.col("p.id").isNotNull().alias("_published"),
        (F.col("t.id").isNotNull() & F.col("p.id").isNotNull() & ~same).alias("_differs"))
    per_id = joined.groupBy("id").agg(F.max("_in_table").alias("in_table"),
                                      F.max("_published").alias("published"),
                                      F.max("_differs").alias("differs"))
    status = (F.when(~F.col("published"), F.lit("not_published"))
              .when(~F.col("in_table"), F.lit("not_in_table"))
              .when(F.col("differs"), F.lit("differs")))
    return per_id.select("id", status.alias("status")).where(F.col("status").isNotNull())


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes between the smallest and largest offset of every topic partition."""
    records = _records(spark, base_dir, None).select("topic", "partition", "offset")
    return missing_runs(records, "offset", ["topic", "partition"])


def late_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose timestamp is behind a record at a smaller offset of the same partition."""
    records = _records(spark, base_dir, None).select("topic", "partition", "offset", "timestamp")
    ranked = with_prior_max(records, "offset", "timestamp", ["topic", "partition"])
    behind = F.floor((F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1000))
    return (ranked.where(F.col("timestamp") < F.col("prior_max"))
            .select("topic", "partition", "offset", "timestamp", behind.cast("bigint").alias("behind_ms")))


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count, offset range, time range and missing or empty values per partition."""
    records = _records(spark, base_dir, None)
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.length("value") == 0, 1)).alias("empty_values"))


def latest_state(decoded: DataFrame) -> DataFrame:
    """The last accepted version of every row id, by (partition, offset)."""
    accepted = decoded.where(F.col("reject_reason").isNull() & F.col("id").isNotNull())
    newest = accepted.groupBy("id").agg(
        F.max_by(F.struct(*USER_COLUMNS[1:]), F.struct(*POSITION)).alias("v"))
    return newest.select("id", *[F.col(f"v.{c}").alias(c) for c in USER_COLUMNS[1:]])


def topic_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users table rebuilt from the change log alone."""
    return latest_state(decode_users(_records(spark, base_dir)))


def restore_gender_from_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy export rows with their lost gender taken from the users table by id."""
    legacy = decode_records_legacy(_records(spark, base_dir), LEGACY_USERS_SCHEMA, POSITION)
    rows = legacy.where(F.col("id").isNotNull()).select(*POSITION, F.col("id").cast("bigint").alias("id"))
    genders = tables.user_rows(spark, base_dir).select("id", F.col("gender").alias("_g"),
                                                      F.lit(True).alias("_found"))
    return rows.join(genders, "id", "left").select(
        *POSITION, "id", F.col("_g").alias("gender"), F.coalesce("_found", F.lit(False)).alias("found"))


def write_topic_records(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Write every record to the topic its row names, then read all written topics back."""
    log_path = log_path or scratch_dir(spark, "topic-log")
    records = _records(spark, base_dir, None).select(
        "topic", "key", "value", F.col("offset").alias("_src_offset"),
        F.col("partition").alias("_src_partition"))
    topics.write_topic(records, log_path=log_path, order_by=["_src_offset", "_src_partition"])
    written = [r["topic"] for r in records.select("topic").distinct().collect()]
    return topics.read_topic(spark, written, log_path=log_path).select("topic", "key", "value")


def publish_lines(spark: SparkSession, lines: DataFrame, topic: str, log_path: str | None = None,
                  servers: str | None = None) -> DataFrame:
    """Publish text lines in ``line_no`` order as bare records; returns them with their offsets.

    With Kafka ``servers`` the broker gives out the offsets, so the records come back without;
    many lines are sent by several tasks at once, each in order.
    In the file log at ``log_path`` the n-th line gets the n-th new offset of the topic, so
    lines and read-back records are matched by rank; both ranks come from the bucketed id
    operator, never from a window over the whole input.
    """
    records = topics.lines_as_records(lines, topic)
    if servers is not None:
        sent = records.select("line_no", "topic", "key", "value")
        topics.write_topic(sent.sort("line_no"), servers=servers)
        return sent
    starts = topics.next_offsets(spark, log_path, topic)
    topics.write_topic(records.select("topic", "key", "value", "line_no"), log_path=log_path,
                       order_by="line_no")
    published = topics.read_topic(spark, topic, log_path=log_path)
    fresh = F.lit(True)
    for partition, start in starts.items():
        fresh = fresh & ((F.col("partition") != partition) | (F.col("offset") >= start))
    published = published.where(fresh)
    offsets = assign_ids(published.select("offset"), "offset", id_col="_n")
    numbered = assign_ids(lines.select("line_no"), "line_no", id_col="_n")
    return numbered.join(offsets, "_n").join(published, "offset").select(
        "line_no", "topic", "key", "value", "partition", "offset")


def publish_console_lines(spark: SparkSession, base_dir: str, topic: str = USERS_TOPIC,
                          log_path: str | None = None) -> DataFrame:
    """Typed console lines published unchanged, one record per line, no envelope."""
    log_path = log_path or scratch_dir(spark, "console-log")
    lines = tables.console_lines(spark, base_dir).select("line_no", "line")
    return publish_lines(spark, lines, topic, log_path).select("line_no", "topic", "key", "value")


def console_roundtrip_decode(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """What the export's decoder makes of each typed line once it is published."""
    log_path = log_path or scratch_dir(spark, "console-log")
    lines = tables.console_lines(spark, base_dir).select("line_no", "line")
    published = publish_lines(spark, lines, USERS_TOPIC, log_path)
    decoded = decode_records(published, USERS_SCHEMA, ["line_no"])
    return decoded.select("line_no", "reject_reason", *USER_COLUMNS)


def route_tables_to_topics(spark: SparkSession, base_dir: str, allow: tuple[str, ...] = ("users",),
                           prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Rows routed per topic when only allow-listed tables are captured."""
    offered = {"users": tables.user_rows(spark, base_dir),
               "requests": tables.fetch_requests(spark, base_dir),
               "responses": tables.api_responses(spark, base_dir)}
    routed = topics.route_tables(offered, list(allow), prefix)
    counts = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(topic).alias("topic"), "records")
              for topic, df in routed.items()]
    if not counts:
        return spark.createDataFrame([], "topic string, records bigint")
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def capture_once(users: DataFrame, after: int | None, log_path: str | None, state_path: str,
                 servers: str | None = None) -> DataFrame:
    """One capture poll: publish rows with id above ``after`` and store the new last id.

    Records go out in id order as envelopes on the users topic, to the Kafka ``servers``
    or to the file log at ``log_path``. The greatest published id is written to
    ``state_path`` so the next poll resumes after it. ``users`` is read once, so it can
    be a database table that grows meanwhile (``tables.read_jdbc_after``).
    """
    fresh = checkpoint(tables.scan_after(users, after))
    records = fresh.select("id", F.lit(USERS_TOPIC).alias("topic"),
                           F.lit(None).cast("binary").alias("key"),
                           encode_envelope("users", USERS_SCHEMA).alias("value"))
    topics.write_topic(records.select("topic", "key", F.col("value").cast("binary").alias("value"), "id"),
                       log_path=log_path, servers=servers, order_by="id")
    last = fresh.agg(F.max("id").alias("last_id"))
    last.select(F.coalesce("last_id", F.lit(after).cast("bigint")).alias("last_id")) \
        .write.mode("overwrite").parquet(state_path)
    return records


def last_captured_id(spark: SparkSession, state_path: str) -> int | None:
    """The last id stored by ``capture_once``, or None before the first poll."""
    if not tables.path_exists(spark, state_path):
        return None
    row = spark.read.parquet(state_path).first()
    return None if row is None else row["last_id"]


def capture_next(users: DataFrame, log_path: str | None, state_path: str,
                 servers: str | None = None) -> DataFrame:
    """The next capture poll: ``capture_once`` from the last id stored at ``state_path``."""
    return capture_once(users, last_captured_id(users.sparkSession, state_path), log_path, state_path, servers)


def capture_users_once(spark: SparkSession, base_dir: str, after: int | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """A first capture poll of the users table onto the users topic."""
    work_dir = work_dir or scratch_dir(spark, "capture")
    users = tables.user_rows(spark, base_dir).select(*USER_COLUMNS)
    return capture_once(users, after, os.path.join(work_dir, "log"), os.path.join(work_dir, "state"))


# Reference SQL (DuckDB) over the landed tables, used by the tests to check the jobs above.
REPLAY_TOPIC_SQL = """
SELECT "partition", "offset", decode(value) AS line FROM topic_records WHERE topic = 'sqlite-users'
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

LATE_TOPIC_RECORDS_SQL = """
WITH w AS (SELECT topic, "partition", "offset", timestamp,
  max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM topic_records)
SELECT topic, "partition", "offset", timestamp,
       CAST(floor((epoch_us(prior_max) - epoch_us(timestamp)) / 1000) AS BIGINT) AS behind_ms
FROM w WHERE timestamp < prior_max
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values
FROM topic_records GROUP BY topic, "partition"
"""

ROUTE_TABLES_TO_TOPICS_SQL = "SELECT 'sqlite-users' AS topic, count(*) AS records FROM user_rows"


def _decode_sql(source: str, keys: str, text: str, empty: str, schema, legacy: bool = False) -> str:
    """DuckDB SQL decoding envelopes from ``source`` by the rules of ``decode_records``.

    ``text`` is the value as text and ``empty`` the test for an empty value. With
    ``legacy`` it follows ``decode_records_legacy`` instead: nothing is rejected and
    integer columns keep only JSON integers within 32 bits.
    """
    def kind(c):
        return f"json_type(j, '$.payload.{c}')"

    def value(c):
        return f"json_extract_string(j, '$.payload.{c}')"

    def fits(f):
        k, v = kind(f.name), value(f.name)
        if f.dataType.simpleString() == "bigint":
            return (f"({k} = 'BIGINT' OR ({k} = 'UBIGINT' AND TRY_CAST({v} AS HUGEINT) "
                    f"<= 9223372036854775807))")
        if f.dataType.simpleString() == "int":
            return (f"({k} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({v} AS HUGEINT) "
                    f"BETWEEN -2147483648 AND 2147483647)")
        return f"{k} = 'VARCHAR'"

    mismatch = " OR ".join(f"coalesce({kind(f.name)} <> 'NULL' AND NOT {fits(f)}, false)"
                           for f in schema.fields)
    reason = f"""CASE WHEN {empty} THEN 'empty_value' WHEN j IS NULL THEN 'bad_json'
      WHEN coalesce(json_type(j, '$.payload'), '') <> 'OBJECT' THEN 'no_payload'
      WHEN {mismatch} THEN 'type_mismatch' END"""
    if legacy:
        cols = ", ".join(
            f"CASE WHEN coalesce({fits(f)}, false) THEN TRY_CAST({value(f.name)} AS INT) END AS {f.name}"
            if f.name in LEGACY_INTEGER_COLUMNS else f"{value(f.name)} AS {f.name}"
            for f in schema.fields)
        return f"""
WITH t AS (SELECT {keys}, {text} AS txt FROM {source}),
v AS (SELECT {keys}, CASE WHEN coalesce(try(json_valid(txt)), false) THEN txt END AS jv FROM t),
w AS (SELECT {keys}, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j0 FROM v),
x AS (SELECT {keys}, CASE WHEN json_type(j0, '$.payload') = 'OBJECT' THEN j0 END AS j FROM w)
SELECT {keys}, {cols} FROM x"""
    cols = ", ".join(
        (f"CASE WHEN reject_reason IS NULL THEN TRY_CAST({value(f.name)} AS "
         f"{'BIGINT' if f.dataType.simpleString() == 'bigint' else 'INT'}) END AS {f.name}")
        if f.dataType.simpleString() in ("bigint", "int")
        else f"CASE WHEN reject_reason IS NULL THEN {value(f.name)} END AS {f.name}"
        for f in schema.fields)
    return f"""
WITH t AS (SELECT {keys}, {text} AS txt, {empty} AS is_empty FROM {source}),
v AS (SELECT {keys}, is_empty, CASE WHEN coalesce(try(json_valid(txt)), false) THEN txt END AS jv FROM t),
w AS (SELECT {keys}, is_empty, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM v),
k AS (SELECT {keys}, j, {reason.replace(empty, 'is_empty')} AS reject_reason FROM w)
SELECT {keys}, {cols}, reject_reason FROM k"""


_USERS_RECORDS = "(SELECT * FROM topic_records WHERE topic = 'sqlite-users')"
_VALUE_TEXT = "CASE WHEN octet_length(value) > 0 THEN decode(value) END"
_VALUE_EMPTY = "(value IS NULL OR octet_length(value) = 0)"
_POSITION = '"partition", "offset"'

DECODE_TOPIC_RECORDS_SQL = _decode_sql(_USERS_RECORDS, _POSITION, _VALUE_TEXT, _VALUE_EMPTY, USERS_SCHEMA)

DECODE_TOPIC_RECORDS_COMPAT_SQL = _decode_sql(_USERS_RECORDS, _POSITION, _VALUE_TEXT, _VALUE_EMPTY,
                                              LEGACY_USERS_SCHEMA, legacy=True)

DECODE_DEVICES_TOPIC_SQL = """
SELECT "partition", "offset", id, user_id, model, reject_reason FROM (""" + _decode_sql(
    "(SELECT * FROM topic_records WHERE topic = 'sqlite-devices')", _POSITION, _VALUE_TEXT,
    _VALUE_EMPTY, DEVICES_SCHEMA) + ")"

EXPORT_REJECTS_BY_REASON_SQL = f"""
SELECT reject_reason, count(*) AS records FROM ({DECODE_TOPIC_RECORDS_SQL})
WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

_NEWEST_COLUMNS = ", ".join(f'arg_max_null({c}, ("partition", "offset")) AS {c}' for c in USER_COLUMNS[1:])
TOPIC_LATEST_STATE_SQL = f"""
SELECT id, {_NEWEST_COLUMNS}
FROM ({DECODE_TOPIC_RECORDS_SQL}) WHERE reject_reason IS NULL AND id IS NOT NULL GROUP BY id
"""

CONSOLE_ROUNDTRIP_DECODE_SQL = "SELECT line_no, reject_reason, " + ", ".join(USER_COLUMNS) + " FROM (" + _decode_sql(
    "console_lines", "line_no", "CASE WHEN octet_length(encode(line)) > 0 THEN line END",
    "(line IS NULL OR line = '')", USERS_SCHEMA) + ")"

RESTORE_GENDER_FROM_TABLE_SQL = f"""
SELECT d."partition", d."offset", CAST(d.id AS BIGINT) AS id, u.gender, u.id IS NOT NULL AS found
FROM ({DECODE_TOPIC_RECORDS_COMPAT_SQL}) d LEFT JOIN user_rows u ON u.id = CAST(d.id AS BIGINT)
WHERE d.id IS NOT NULL
"""

PUBLISHED_IDS_SQL = f"""
SELECT "offset", value, timestamp, TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) AS id
FROM (SELECT "offset", value, timestamp,
        CASE WHEN coalesce(try(json_valid({_VALUE_TEXT})), false) THEN {_VALUE_TEXT} END AS jv
      FROM {_USERS_RECORDS}) v, LATERAL (SELECT CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j)
WHERE json_type(j, '$.payload') = 'OBJECT'
  AND (json_type(j, '$.payload.id') = 'BIGINT'
       OR (json_type(j, '$.payload.id') = 'UBIGINT'
           AND TRY_CAST(json_extract_string(j, '$.payload.id') AS HUGEINT) <= 9223372036854775807))
"""

CAPTURE_LAG_SQL = f"""
WITH c AS (SELECT DISTINCT id FROM ({PUBLISHED_IDS_SQL})),
j AS (SELECT u.id, c.id IS NOT NULL AS captured FROM user_rows u LEFT JOIN c ON u.id = c.id)
SELECT count(*) AS users, count(*) FILTER (WHERE captured) AS captured,
       count(*) - count(*) FILTER (WHERE captured) AS missing, max(id) AS max_user_id,
       max(id) FILTER (WHERE captured) AS max_captured_id FROM j
"""

CAPTURE_REDELIVERIES_SQL = f"""
SELECT id, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({PUBLISHED_IDS_SQL}) GROUP BY id HAVING count(*) >= 2
"""

RECONCILE_USERS_TOPIC_SQL = f"""
WITH p AS (SELECT DISTINCT {", ".join(USER_COLUMNS)} FROM ({DECODE_TOPIC_RECORDS_SQL})
           WHERE reject_reason IS NULL AND id IS NOT NULL),
pair AS (SELECT coalesce(u.id, p.id) AS id, u.id IS NOT NULL AS in_table, p.id IS NOT NULL AS published,
                u.id IS NOT NULL AND p.id IS NOT NULL AND NOT ({" AND ".join(
                    f"u.{c} IS NOT DISTINCT FROM p.{c}" for c in USER_COLUMNS[1:])}) AS differs
         FROM user_rows u FULL OUTER JOIN p ON u.id = p.id),
g AS (SELECT id, bool_or(in_table) AS in_table, bool_or(published) AS published, bool_or(differs) AS differs
      FROM pair GROUP BY id)
SELECT id, CASE WHEN NOT published THEN 'not_published' WHEN NOT in_table THEN 'not_in_table'
                WHEN differs THEN 'differs' END AS status
FROM g WHERE NOT published OR NOT in_table OR differs
"""

PUBLISH_CONSOLE_LINES_SQL = """
SELECT line_no, 'sqlite-users' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM console_lines
"""

WRITE_TOPIC_RECORDS_SQL = "SELECT topic, key, value FROM topic_records"

READ_TOPIC_STREAM_SQL = "SELECT * FROM topic_records WHERE topic = 'sqlite-users'"

_ACCEPTED_COLUMNS = ", ".join(USER_COLUMNS)
DEDUPE_TOPIC_STREAM_SQL = f"""
SELECT "partition", "offset", {_ACCEPTED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") AS n
  FROM ({DECODE_TOPIC_RECORDS_SQL}) WHERE reject_reason IS NULL AND id IS NOT NULL)
WHERE n = 1
"""

EXPORT_TOPIC_CSV_STREAM_SQL = "SELECT id, " + ", ".join(
    f"trim({c}, ' ') AS {c}" if c != "age" else c for c in USER_COLUMNS[1:]) + f"""
FROM ({DECODE_TOPIC_RECORDS_SQL}) WHERE reject_reason IS NULL
"""

COMPACT_CSV_EXPORT_SQL = f"SELECT DISTINCT * FROM ({EXPORT_TOPIC_CSV_STREAM_SQL})"

TOPIC_RECORDS_PER_MINUTE_SQL = """
SELECT topic, date_trunc('minute', timestamp) AS minute, count(*) AS records FROM topic_records GROUP BY ALL
"""
