"""Jobs over the stored users table."""

from __future__ import annotations


import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.envelope import decode_records, encode_envelope
from profileflow.functions.profile import accepted_profiles
from profileflow.functions.text import digits, email_norm, offset_minutes, trim_white
from profileflow.operators.clusters import connected_components
from profileflow.operators.ordered import assign_ids, missing_runs
from profileflow.schemas import DECLARED_LENGTHS, PROFILE_COLUMNS, USER_COLUMNS, USERS_SCHEMA
from profileflow.session import checkpoint, scratch_dir
from profileflow.sources import tables


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.user_rows(spark, base_dir).select(*USER_COLUMNS)


def lower_median_id(users: DataFrame) -> int | None:
    """The lower median of ``id``: the ceil(n/2)-th smallest, as ``percentile_disc(0.5)`` gives.

    Found by the bucketed rank operator rather than an exact percentile aggregate,
    which would hold every id in one buffer; only the one number reaches the driver.
    """
    ids = users.select("id").where(F.col("id").isNotNull()).distinct()
    n = ids.count()
    if n == 0:
        return None
    ranked = assign_ids(ids, "id", id_col="_rank")
    return int(ranked.where(F.col("_rank") == (n + 1) // 2).first()["id"])


def scan_users_after(spark: SparkSession, base_dir: str, after: int | None = None) -> DataFrame:
    """Every column of users rows with id above ``after`` (all rows when None)."""
    return tables.scan_after(_users(spark, base_dir), after)


def ensure_users_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the users table if it is absent, leave it untouched otherwise; return its rows."""
    return tables.ensure_table(spark, tables.table_path(base_dir, "user_rows")).select(*USER_COLUMNS)


def oversize_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values longer (in code points) than the column's declared length."""
    users = _users(spark, base_dir)
    cells = [F.struct(F.lit(name).alias("column_name"), F.length(name).alias("chars"),
                      F.lit(limit).alias("limit")) for name, limit in DECLARED_LENGTHS.items()]
    exploded = users.select("id", F.explode(F.array(*cells)).alias("c"))
    return (exploded.where(F.col("c.chars") > F.col("c.limit"))
            .select("id", F.col("c.column_name").alias("column_name"),
                    F.col("c.chars").cast("int").alias("chars")))


def none_text_artifacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where the legacy loader wrote a missing name part or street number as ``None``."""
    users = _users(spark, base_dir)
    name_hit = F.col("full_name").startswith("None ") | F.col("full_name").endswith(" None")
    street_hit = F.col("street").startswith("None ")
    hits = F.array_compact(F.array(F.when(name_hit, F.lit("full_name")),
                                   F.when(street_hit, F.lit("street"))))
    return (users.where(name_hit | street_hit)
            .select("id", F.explode(hits).alias("column_name")))


def email_problem(email: Column) -> Column:
    """First problem that makes an email unusable as given, NULL when there is none."""
    t = trim_white(email)
    at_count = F.length(t) - F.length(F.regexp_replace(t, "@", ""))
    local = F.substring_index(t, "@", 1)
    domain = F.substring_index(t, "@", -1)
    return (
        F.when(at_count == 0, F.lit("no_at"))
        .when(at_count > 1, F.lit("many_at"))
        .when((F.length(local) == 0) | (F.length(domain) == 0), F.lit("empty_part"))
        .when(~domain.contains(".") | domain.startswith(".") | domain.endswith("."),
              F.lit("bad_domain"))
        .when(t.rlike(r"[\s\p{Z}]"), F.lit("inner_space"))
        .when(email != t, F.lit("surrounding_space"))
    )


def invalid_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored emails that are not usable as given, with the first problem found."""
    users = _users(spark, base_dir).where(F.col("email").isNotNull())
    return (users.select("id", "email", email_problem(F.col("email")).alias("problem"))
            .where(F.col("problem").isNotNull()))


def timezone_offset_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored UTC offset text as signed minutes."""
    return _users(spark, base_dir).select("id", "timezone",
                                          offset_minutes(F.col("timezone")).alias("offset_minutes"))


def email_domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and distinct addresses per email domain, ignoring case and surrounding space."""
    e = F.lower(trim_white(F.col("email")))
    rows = (_users(spark, base_dir).select(e.alias("e")).where(F.col("e").contains("@"))
            .select("e", F.substring_index("e", "@", -1).alias("domain")))
    return rows.groupBy("domain").agg(F.count(F.lit(1)).alias("users"),
                                      F.count_distinct("e").alias("distinct_emails"))


def users_by_country_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored users per (country, state), text compared exactly."""
    return _users(spark, base_dir).groupBy("country", "state").agg(F.count(F.lit(1)).alias("users"))


def age_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored users per country and ten-year age band."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (_users(spark, base_dir).select("country", band.alias("band"))
            .groupBy("country", "band").agg(F.count(F.lit(1)).alias("users")))


def user_id_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of ids missing between the smallest and largest stored id."""
    return missing_runs(_users(spark, base_dir).select("id"), "id")


def swap_location(users: DataFrame, cutover: int) -> DataFrame:
    """Swap state and country back for rows stored at or below ``cutover``; ids unchanged.

    Applying it twice with the same cutover gives the original rows back.
    """
    legacy = F.col("id") <= F.lit(cutover)
    return users.select(*[
        F.when(legacy, F.col("country")).otherwise(F.col("state")).alias("state") if c == "state"
        else F.when(legacy, F.col("state")).otherwise(F.col("country")).alias("country") if c == "country"
        else F.col(c)
        for c in USER_COLUMNS])


def repair_swapped_location(spark: SparkSession, base_dir: str, cutover: int | None = None) -> DataFrame:
    """The users table with the legacy swap of state and country undone up to ``cutover``.

    ``cutover`` is the last id the legacy loader stored; by default the lower median id.
    """
    users = _users(spark, base_dir)
    if cutover is None:
        cutover = lower_median_id(users)
    if cutover is None:
        return users
    return swap_location(users, cutover)


def _with_email_norm(users: DataFrame) -> DataFrame:
    return users.withColumn("email_norm", email_norm(F.col("email")))


def repeated_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized emails stored under two or more ids."""
    keyed = _with_email_norm(_users(spark, base_dir).select("id", "email")).where(
        F.col("email_norm").isNotNull())
    groups = keyed.groupBy("email_norm").agg(F.count(F.lit(1)).alias("rows"),
                                             F.min("id").alias("first_id"),
                                             F.max("id").alias("last_id"))
    return groups.where(F.col("rows") >= 2)


def dedupe_users_by_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per normalized email (the smallest id), plus every row without an email.

    The first id per email comes from a partial aggregation and is joined back on
    the unique id, so a very common email never lands in one task with all its rows.
    """
    users = _users(spark, base_dir)
    keyed = _with_email_norm(users.select("id", "email"))
    firsts = (keyed.where(F.col("email_norm").isNotNull()).groupBy("email_norm")
              .agg(F.min("id").alias("id")).select("id"))
    keep = firsts.unionByName(keyed.where(F.col("email_norm").isNull()).select("id"))
    return users.join(keep, "id", "left_semi")


def latest_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Newest version per ``email_norm`` from stored rows (older) and answers (newer).

    ``old`` has ``id`` and the profile columns; ``new`` has ``resp_id``,
    ``fetched_at`` and the profile columns. Stored rows are older than any answer,
    a later id is newer; answers are ordered by fetch time, then resp_id.
    """
    profile = [F.col(c) for c in PROFILE_COLUMNS]
    old_v = _with_email_norm(old).select(
        "email_norm", F.lit("table").alias("source"), F.col("id").alias("source_id"), *profile,
        F.struct(F.lit(0).alias("tier"), F.lit(None).cast("timestamp").alias("at"),
                 F.col("id").alias("n")).alias("_version"))
    new_v = _with_email_norm(new).select(
        "email_norm", F.lit("answer").alias("source"), F.col("resp_id").alias("source_id"), *profile,
        F.struct(F.lit(1).alias("tier"), F.col("fetched_at").alias("at"),
                 F.col("resp_id").alias("n")).alias("_version"))
    versions = old_v.unionByName(new_v).where(F.col("email_norm").isNotNull())
    body = F.struct("source", "source_id", *PROFILE_COLUMNS)
    newest = versions.groupBy("email_norm").agg(F.max_by(body, "_version").alias("v"))
    return newest.select("email_norm", "v.*")


def latest_profile_per_email(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Profile table keyed by normalized email: stored rows and accepted answers, upserted.

    The merge is upserted into the profile table at ``table_path`` (a fresh one under
    the checkpoint folder by default), which is returned.
    """
    table_path = table_path or os.path.join(scratch_dir(spark, "profiles"), "profiles")
    new = accepted_profiles(tables.api_responses(spark, base_dir), ["resp_id", "fetched_at"])
    table = upsert_latest_profiles(spark, table_path, _users(spark, base_dir), new)
    return table.select("email_norm", "source", "source_id", *PROFILE_COLUMNS)


def profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows grouped into people by shared email, phone digits or cell digits."""
    users = _users(spark, base_dir).select(
        "id", email_norm(F.col("email")).alias("k_email"),
        digits(F.col("phone")).alias("k_phone"), digits(F.col("cell")).alias("k_cell"))
    labelled = connected_components(users, "id", ["k_email", "k_phone", "k_cell"])
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.select("id", "cluster_id").join(sizes, "cluster_id").select(
        "id", "cluster_id", "cluster_size")


def approx_age_quantiles_by_country(spark: SparkSession, base_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of age per country (rank error 1/accuracy)."""
    users = _users(spark, base_dir).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (users.groupBy("country").agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
            .select("country", "users", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def encode_users_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each users row as the JSON envelope carried on the users topic."""
    users = _users(spark, base_dir)
    return users.select("id", encode_envelope("users", USERS_SCHEMA).alias("value"))


def encode_decode_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users rows encoded as envelopes and decoded again; equals the table exactly."""
    encoded = _users(spark, base_dir).select(
        F.col("id").alias("_row"), encode_envelope("users", USERS_SCHEMA).cast("binary").alias("value"))
    decoded = decode_records(encoded, USERS_SCHEMA, ["_row"])
    return decoded.select(*USER_COLUMNS)




# Reference SQL (DuckDB) over the landed tables, used by the tests to check the jobs above.
ALL_USERS_SQL = "SELECT * FROM user_rows"

OVERSIZE_FIELDS_SQL = """
SELECT id, column_name, chars FROM (
  SELECT id, 'full_name' AS column_name, length(full_name) AS chars, 255 AS lim FROM user_rows
  UNION ALL SELECT id, 'gender', length(gender), 50 FROM user_rows
  UNION ALL SELECT id, 'street', length(street), 255 FROM user_rows
  UNION ALL SELECT id, 'state', length(state), 255 FROM user_rows
  UNION ALL SELECT id, 'country', length(country), 255 FROM user_rows
  UNION ALL SELECT id, 'timezone', length(timezone), 50 FROM user_rows
  UNION ALL SELECT id, 'email', length(email), 255 FROM user_rows
  UNION ALL SELECT id, 'dob', length(dob), 50 FROM user_rows
  UNION ALL SELECT id, 'phone', length(phone), 50 FROM user_rows
  UNION ALL SELECT id, 'cell', length(cell), 50 FROM user_rows) t
WHERE chars > lim
"""

NONE_TEXT_ARTIFACTS_SQL = """
SELECT id, 'full_name' AS column_name FROM user_rows
WHERE starts_with(full_name, 'None ') OR ends_with(full_name, ' None')
UNION ALL
SELECT id, 'street' FROM user_rows WHERE starts_with(street, 'None ')
"""

TIMEZONE_OFFSET_MINUTES_SQL = """
SELECT id, timezone,
  CASE WHEN regexp_full_match(timezone, '[+-]?[0-9]{1,2}:[0-5][0-9]')
        AND CAST(regexp_extract(timezone, '([0-9]{1,2}):', 1) AS INT) <= 14
  THEN CAST((CASE WHEN starts_with(timezone, '-') THEN -1 ELSE 1 END)
       * (CAST(regexp_extract(timezone, '([0-9]{1,2}):', 1) AS INT) * 60
          + CAST(regexp_extract(timezone, ':([0-9]{2})', 1) AS INT)) AS INT) END AS offset_minutes
FROM user_rows
"""

USERS_BY_COUNTRY_STATE_SQL = """
SELECT country, state, count(*) AS users FROM user_rows GROUP BY country, state
"""

AGE_BAND_COUNTS_SQL = """
SELECT country, CAST(floor(age / 10) * 10 AS INT) AS band, count(*) AS users
FROM user_rows GROUP BY ALL
"""

USER_ID_GAPS_SQL = """
SELECT id + 1 AS gap_start, nxt - 1 AS gap_end, nxt - id - 1 AS missing
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS nxt FROM (SELECT DISTINCT id FROM user_rows))
WHERE nxt > id + 1
"""

REPAIR_SWAPPED_LOCATION_SQL = """
WITH cut AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY id) AS c FROM user_rows)
SELECT id, full_name, gender, street,
       CASE WHEN id <= c THEN country ELSE state END AS state,
       CASE WHEN id <= c THEN state ELSE country END AS country,
       timezone, email, dob, age, phone, cell
FROM user_rows, cut
"""

EMAIL_DOMAIN_COUNTS_SQL = """
WITH e AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM user_rows)
SELECT regexp_extract(e, '@([^@]*)$', 1) AS domain, count(*) AS users, count(DISTINCT e) AS distinct_emails
FROM e WHERE contains(e, '@') GROUP BY 1
"""


def upsert_latest_profiles(spark: SparkSession, table_path: str, users: DataFrame,
                           answers: DataFrame) -> DataFrame:
    """Merge accepted answers into the profile table at ``table_path``, keyed by email_norm.

    Existing keys take the newer version, new keys are inserted, and the whole table is
    replaced. A rerun with the same input writes the same rows.
    ``users`` (the stored rows) are merged every time, so rows added since count too.
    """
    old = users.select("id", *PROFILE_COLUMNS, F.lit("table").alias("source"),
                       F.lit(None).cast("timestamp").alias("fetched_at"))
    if tables.path_exists(spark, table_path):
        old = old.unionByName(spark.read.parquet(table_path).select(
            F.col("source_id").alias("id"), *PROFILE_COLUMNS, "source", F.col("_at").alias("fetched_at")))
    merged = _merge_versions(old, answers)
    return tables.replace_table(spark, checkpoint(merged), table_path)


def _merge_versions(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Newest per email_norm between stored versions (with their source) and new answers."""
    body = F.struct("source", "source_id", *PROFILE_COLUMNS, "_at")
    old_v = _with_email_norm(stored).select(
        "email_norm", "source", F.col("id").alias("source_id"), *PROFILE_COLUMNS,
        F.col("fetched_at").alias("_at"),
        F.struct(F.when(F.col("source") == "answer", 1).otherwise(0).alias("tier"),
                 F.col("fetched_at").alias("at"), F.col("id").alias("n")).alias("_version"))
    new_v = _with_email_norm(answers).select(
        "email_norm", F.lit("answer").alias("source"), F.col("resp_id").alias("source_id"),
        *PROFILE_COLUMNS, F.col("fetched_at").alias("_at"),
        F.struct(F.lit(1).alias("tier"), F.col("fetched_at").alias("at"),
                 F.col("resp_id").alias("n")).alias("_version"))
    versions = old_v.unionByName(new_v).where(F.col("email_norm").isNotNull())
    newest = versions.groupBy("email_norm").agg(F.max_by(body, "_version").alias("v"))
    return newest.select("email_norm", "v.*")


# Normalized email in DuckDB: surrounding white space removed, NFC, lower case.
_EMAIL_NORM_SQL = "lower(nfc_normalize(regexp_replace(email, '^\\s+|\\s+$', '', 'g')))"

REPEATED_PROFILES_SQL = f"""
SELECT {_EMAIL_NORM_SQL} AS email_norm, count(*) AS rows, min(id) AS first_id, max(id) AS last_id
FROM user_rows WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

DEDUPE_USERS_BY_EMAIL_SQL = f"""
SELECT * FROM user_rows WHERE email IS NULL
   OR id IN (SELECT min(id) FROM user_rows WHERE email IS NOT NULL GROUP BY {_EMAIL_NORM_SQL})
"""

INVALID_EMAILS_SQL = """
WITH t AS (SELECT id, email, regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS t FROM user_rows
           WHERE email IS NOT NULL),
p AS (SELECT id, email, CASE
  WHEN NOT contains(t, '@') THEN 'no_at'
  WHEN length(t) - length(replace(t, '@', '')) > 1 THEN 'many_at'
  WHEN starts_with(t, '@') OR ends_with(t, '@') THEN 'empty_part'
  WHEN NOT contains(split_part(t, '@', 2), '.') OR starts_with(split_part(t, '@', 2), '.')
       OR ends_with(split_part(t, '@', 2), '.') THEN 'bad_domain'
  WHEN regexp_matches(t, '\\s') THEN 'inner_space'
  WHEN email <> t THEN 'surrounding_space' END AS problem FROM t)
SELECT id, email, problem FROM p WHERE problem IS NOT NULL
"""

_DIGITS_SQL = "CASE WHEN length(regexp_replace({c}, '[^0-9]', '', 'g')) >= 7 THEN regexp_replace({c}, '[^0-9]', '', 'g') END"

# Connected components by repeated relabelling over all linked pairs; fine for checking, not for scale.
PROFILE_CLUSTERS_SQL = f"""
WITH RECURSIVE n AS (
  SELECT id, {_EMAIL_NORM_SQL} AS e, {_DIGITS_SQL.format(c='phone')} AS p, {_DIGITS_SQL.format(c='cell')} AS c
  FROM user_rows),
edges AS (SELECT a.id AS src, b.id AS dst FROM n a JOIN n b
          ON a.e = b.e OR a.p = b.p OR a.c = b.c),
reach(id, label) AS (SELECT id, id FROM n UNION SELECT e.dst, r.label FROM reach r JOIN edges e ON r.id = e.src),
lab AS (SELECT id, min(label) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""
