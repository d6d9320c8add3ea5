"""Schemas shared by the ingest, capture and export stages."""

from pyspark.sql import types as T

# The users table: the generated id plus the eleven profile columns, in table order.
USER_COLUMNS = [
    "id", "full_name", "gender", "street", "state", "country",
    "timezone", "email", "dob", "age", "phone", "cell",
]
PROFILE_COLUMNS = USER_COLUMNS[1:]

# Column types of the users table; everything not listed here is text.
INTEGER_COLUMNS = {"id": T.LongType(), "age": T.IntegerType()}

USERS_SCHEMA = T.StructType([
    T.StructField(c, INTEGER_COLUMNS.get(c, T.StringType()), c != "id")
    for c in USER_COLUMNS
])

# The legacy export reader declared id and gender as 32-bit integers.
LEGACY_INTEGER_COLUMNS = {"id", "gender", "age"}
LEGACY_USERS_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in LEGACY_INTEGER_COLUMNS else T.StringType(), True)
    for c in USER_COLUMNS
])

# Declared lengths of the users table's text columns in the original database DDL.
DECLARED_LENGTHS = {
    "full_name": 255, "gender": 50, "street": 255, "state": 255, "country": 255,
    "timezone": 50, "email": 255, "dob": 50, "phone": 50, "cell": 50,
}

# A message-log record, in the shape Spark's Kafka source produces.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FETCH_REQUEST_SCHEMA = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("scheduled_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
])

API_RESPONSE_SCHEMA = T.StructType([
    T.StructField("resp_id", T.LongType()),
    T.StructField("req_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

CONSOLE_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Topic names: the capture connector prefixes each captured table's name.
TOPIC_PREFIX = "sqlite-"
USERS_TOPIC = TOPIC_PREFIX + "users"
DEVICES_TOPIC = TOPIC_PREFIX + "devices"

DEVICES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("model", T.StringType()),
])
