"""Jobs that bring stored copies back in line: the analysts' table, lost loads, the users topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.envelope import encode_envelope
from profileflow.functions.profile import accepted_profiles
from profileflow.functions.text import offset_minutes, utc_day
from profileflow.operators.ordered import assign_ids
from profileflow.plans.topic import POSITION, TOPIC_LATEST_STATE_SQL, decode_users, last_captured_id
from profileflow.plans.users import NONE_TEXT_ARTIFACTS_SQL, TIMEZONE_OFFSET_MINUTES_SQL
from profileflow.schemas import PROFILE_COLUMNS, USER_COLUMNS, USERS_SCHEMA, USERS_TOPIC
from profileflow.session import checkpoint, scratch_dir
from profileflow.sources import catalog, tables, topics

#: An ISO-8601 UTC time with up to six decimals of a second.
UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def typed_users(users: DataFrame, inserts: DataFrame) -> DataFrame:
    """Stored profiles with the day of insertion, the birth time and the UTC offset as typed values.

    Values that name no real time or offset are NULL, and so are a full name or street in
    which the text ``None`` stands for a missing part.
    """
    name, street, dob = F.col("full_name"), F.col("street"), F.col("dob")
    days = inserts.select("id", utc_day(F.col("inserted_at")).alias("day"))
    return users.join(days, "id", "left").select(
        "day", "id",
        F.when(~(name.startswith("None ") | name.endswith(" None")), name).alias("full_name"), "gender",
        F.when(~street.startswith("None "), street).alias("street"), "state", "country",
        offset_minutes(F.col("timezone")).alias("offset_minutes"), "email",
        F.when(dob.rlike(UTC_TIME), dob.try_cast("timestamp")).alias("born"), "age", "phone", "cell")


def load_users_warehouse(spark: SparkSession, base_dir: str, table: str = "users_by_day",
                         folder: str | None = None) -> DataFrame:
    """The stored profiles as a typed catalog table, split by day of insertion.

    Another run rewrites only the days on which rows were added, edited or deleted.
    """
    rows = typed_users(tables.user_rows(spark, base_dir), tables.read_table(spark, base_dir, "user_inserts"))
    return catalog.refresh_table(rows, table, "day", folder or scratch_dir(spark, "warehouse"))


def missing_loads(responses: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted answers whose profile the users table holds less often than the answers do.

    Of a profile's answers, those with the greatest resp_id count as missing. Only the
    answers of such profiles are ranked, each profile's in many tasks if it has many.
    """
    answers = checkpoint(accepted_profiles(responses).select("resp_id", F.struct(*PROFILE_COLUMNS).alias("profile")))
    counted = (answers.select("profile", F.lit(1).alias("answered"), F.lit(0).alias("stored"))
               .unionByName(users.select(F.struct(*PROFILE_COLUMNS).alias("profile"), F.lit(0).alias("answered"),
                                         F.lit(1).alias("stored")))
               .groupBy("profile").agg(F.sum("answered").alias("answered"), F.sum("stored").alias("stored"))
               .where("answered > stored").select("profile", "stored"))
    short = checkpoint(answers.join(counted, "profile"))
    ranked = assign_ids(short, "resp_id", id_col="nth", groups=["profile"])
    return ranked.where("nth > stored").select("resp_id", "profile.*")


def recover_failed_loads(responses: DataFrame, table: str) -> DataFrame:
    """Append to the catalog table ``table`` the accepted answers whose insert failed unnoticed.

    They are numbered after the table's greatest id in resp_id order; existing rows stay as
    they are and a failed write fails the run. Another run finds nothing to add. Returns the
    appended rows with their ``resp_id``.
    """
    users = responses.sparkSession.table(table)
    last = users.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = checkpoint(assign_ids(checkpoint(missing_loads(responses, users)), "resp_id", after=last))
    catalog.append_users(added, table)
    return added.select("id", "resp_id", *PROFILE_COLUMNS)


def deletions(records: DataFrame, keep: list[str]) -> DataFrame:
    """Users-topic records that report a deleted row: no value, and the id in decimal digits as key."""
    key = F.col("key").cast("string")
    named = records.where(F.col("value").isNull()).select(*keep, key.alias("_key"), key.try_cast("bigint").alias("id"))
    return named.where(F.col("_key") == F.col("id").cast("string")).drop("_key")


def published_users(records: DataFrame) -> DataFrame:
    """The users table as the users topic tells it: last versions, without rows deleted since."""
    values = F.struct(*PROFILE_COLUMNS).alias("row")
    accepted = decode_users(records).where("reject_reason is null and id is not null").select(*POSITION, "id", values)
    gone = deletions(records, POSITION).withColumn("row", F.lit(None).cast(accepted.schema["row"].dataType))
    newest = accepted.unionByName(gone).groupBy("id").agg(
        F.max_by(F.struct("row"), F.struct(*POSITION)).alias("last"))
    return newest.where("last.row is not null").select("id", "last.row.*")


def topic_corrections(users: DataFrame, records: DataFrame) -> DataFrame:
    """Ids on which topic and table disagree: insert, update or delete, with the stored values."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("id", F.struct(*PROFILE_COLUMNS).alias(name))

    both = side(users, "stored").join(side(published_users(records), "published"), "id", "full_outer")
    action = (F.when(F.col("published").isNull(), "insert").when(F.col("stored").isNull(), "delete")
              .when(~F.col("stored").eqNullSafe(F.col("published")), "update"))
    return both.select("id", action.alias("action"), "stored.*").where("action is not null")


def resync_topic(users: DataFrame, state_path: str, *, log_path: str | None = None,
                 servers: str | None = None) -> DataFrame:
    """Publish what capture by rising id misses: skipped rows, later edits and deletions.

    Edits and inserts go out as envelopes, deletions as records without value under the
    row's id. All go to the topic's last partition, after every earlier record. Then the
    last id that capture keeps at ``state_path`` is raised, so that it sends no inserted row
    again. Another run publishes nothing. Returns the published corrections.
    """
    spark = users.sparkSession
    records = topics.read_topic(spark, USERS_TOPIC, log_path=log_path, servers=servers)
    found = checkpoint(topic_corrections(users, records))
    if found.isEmpty():
        return found
    partition = records.agg(F.coalesce(F.max("partition"), F.lit(0))).first()[0]
    gone = F.col("action") == "delete"
    topics.write_topic(
        found.select("id", F.lit(USERS_TOPIC).alias("topic"), F.lit(partition).alias("partition"),
                     F.when(gone, F.col("id").cast("string")).cast("binary").alias("key"),
                     F.when(~gone, encode_envelope("users", USERS_SCHEMA)).cast("binary").alias("value")),
        log_path=log_path, servers=servers, order_by="id")
    inserted = found.where("action = 'insert'").agg(F.max("id")).first()[0]
    known = last_captured_id(spark, state_path)
    if inserted is not None and (known is None or inserted > known):
        (spark.range(1).select(F.lit(inserted).cast("bigint").alias("last_id"))
         .write.mode("overwrite").parquet(state_path))
    return found


# Reference SQL (DuckDB) over the landed tables, used by the tests to check the jobs above.
LOAD_USERS_WAREHOUSE_SQL = f"""
WITH n AS (SELECT id, bool_or(column_name = 'full_name') AS name, bool_or(column_name = 'street') AS street
           FROM ({NONE_TEXT_ARTIFACTS_SQL}) GROUP BY id)
SELECT CAST(timezone('UTC', i.inserted_at) AS DATE) AS day, u.id, CASE WHEN n.name THEN NULL ELSE u.full_name END,
       u.gender, CASE WHEN n.street THEN NULL ELSE u.street END, u.state, u.country, z.offset_minutes, u.email,
       CASE WHEN regexp_full_match(u.dob, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d{{1,6}})?Z')
            THEN TRY_CAST(u.dob AS TIMESTAMPTZ) END AS born, u.age, u.phone, u.cell
FROM user_rows u LEFT JOIN user_inserts i USING (id) LEFT JOIN n ON n.id = u.id
LEFT JOIN ({TIMEZONE_OFFSET_MINUTES_SQL}) z ON z.id = u.id
"""

RESYNC_USERS_TOPIC_SQL = f"""
WITH p AS (SELECT {", ".join(USER_COLUMNS)} FROM ({TOPIC_LATEST_STATE_SQL})),
gone AS (SELECT id FROM p ANTI JOIN user_rows USING (id)),
changed AS (SELECT {", ".join(USER_COLUMNS)} FROM user_rows EXCEPT SELECT * FROM p)
SELECT id, CASE WHEN id IN (SELECT id FROM p) THEN 'update' ELSE 'insert' END AS action, {", ".join(PROFILE_COLUMNS)}
FROM changed UNION ALL SELECT id, 'delete', {", ".join(["NULL"] * len(PROFILE_COLUMNS))} FROM gone
"""
