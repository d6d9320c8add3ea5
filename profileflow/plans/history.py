"""Every version of each user row with the time it was valid, kept from the users topic.

The history is stored as events, one folder for each run that found new records: a version
begins, a row is deleted, or a repeated record moves an id's clock on. Earlier events are
never rewritten; reading puts each version's end next to its start. Every folder also notes
how far the topic was read, so progress and events are stored by the same write.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.functions.envelope import decode_records
from profileflow.plans.sync import deletions
from profileflow.plans.topic import DECODE_TOPIC_RECORDS_SQL
from profileflow.schemas import PROFILE_COLUMNS, USERS_SCHEMA
from profileflow.session import checkpoint
from profileflow.sources.export_folder import complete_folders

PLACE = ["partition", "offset", "timestamp"]
ORDER = ["run", "partition", "offset"]
_ROW = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in USERS_SCHEMA.fields if f.name != "id")
EVENTS = f"id bigint, run int, partition int, offset bigint, at timestamp, kind string, row struct<{_ROW}>"


def _events(spark: SparkSession, path: str) -> DataFrame:
    """Stored events of all completed runs."""
    folders = [os.path.join(path, name) for name in complete_folders(spark, path)]
    return spark.read.schema(EVENTS).parquet(*folders) if folders else spark.createDataFrame([], EVENTS)


def extend_history(records: DataFrame, path: str) -> None:
    """Add to the history at ``path`` what the users-topic ``records`` not read before change.

    Records count in the order of runs, then partition, then offset. A version begins at an
    id's first record, at its first after a deletion, and wherever a value differs from the
    id's record before; NULL equals NULL. An event's time is the greatest timestamp of the
    id's records so far, as clocks may run back. Records that cannot be decoded or have no id
    are passed over. Without new records nothing is written. One writer at a time.
    """
    spark = records.sparkSession
    run, stored = len(complete_folders(spark, path)), _events(spark, path)
    # One row per partition of the topic.
    known = stored.where("kind = 'read'").groupBy("partition").agg(F.max("offset").alias("read_to"))
    fresh = records.join(F.broadcast(known), "partition", "left").where("read_to is null or offset > read_to")
    reached = checkpoint(fresh.groupBy("partition").agg(F.max("offset").alias("offset")))
    if reached.isEmpty():
        return
    changes = (decode_records(fresh, USERS_SCHEMA, PLACE).where("reject_reason is null and id is not null")
               .select("id", *PLACE, F.struct(*PROFILE_COLUMNS).alias("row")))
    changes = checkpoint(changes.unionByName(deletions(fresh, PLACE), allowMissingColumns=True))
    before = (stored.where("kind <> 'read'").join(changes.select("id").distinct(), "id", "left_semi")
              .groupBy("id").agg(F.max_by(F.struct("at", "row"), F.struct(*ORDER)).alias("last"))
              .select("id", F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
                      F.col("last.at").alias("timestamp"), "last.row"))
    by_id = Window.partitionBy("id").orderBy("partition", "offset")
    row, earlier = F.col("row"), F.col("earlier")
    kind = (F.when(row.isNull() & earlier.isNotNull(), "end")
            .when(row.isNotNull() & ~row.eqNullSafe(earlier), "version")
            .when(F.col("clock").isNull() | (F.col("at") > F.col("clock")), "seen"))
    events = (changes.unionByName(before).withColumn("at", F.max("timestamp").over(by_id))
              .withColumn("clock", F.lag("at").over(by_id)).withColumn("earlier", F.lag("row").over(by_id))
              .withColumn("kind", kind).where("partition >= 0 and kind is not null")
              .select("id", "partition", "offset", "at", "kind", "row"))
    (events.unionByName(reached.withColumn("kind", F.lit("read")), allowMissingColumns=True)
     .withColumn("run", F.lit(run)).write.parquet(os.path.join(path, f"{run:08d}-{uuid.uuid4().hex}")))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Versions of every id, numbered from 1, with the time from and up to which each was valid.

    ``valid_to`` is NULL for the version in force; those versions are the users table.
    """
    by_id = Window.partitionBy("id").orderBy(*ORDER)
    begun = F.col("kind") == "version"
    return (_events(spark, path).where("kind in ('version', 'end')")
            .withColumn("version", F.sum(begun.cast("int")).over(by_id).cast("int"))
            .withColumn("valid_to", F.lead("at").over(by_id)).where(begun)
            .select("id", "version", F.col("at").alias("valid_from"), "valid_to", "row.*"))


def history_sql(later: str, later_time: str) -> str:
    """Reference SQL (DuckDB): the history of the users topic followed by ``later`` corrections.

    ``later`` is a query for id, action and the profile columns, all stamped ``later_time``.
    """
    columns = ", ".join(PROFILE_COLUMNS)
    return f"""
WITH e AS (SELECT id, "partition" AS p, "offset" AS o, timestamp AS t, false AS gone, {columns}
           FROM ({DECODE_TOPIC_RECORDS_SQL}) JOIN (SELECT "partition", "offset", timestamp FROM topic_records
                WHERE topic = 'sqlite-users') USING ("partition", "offset")
           WHERE reject_reason IS NULL AND id IS NOT NULL
           UNION ALL SELECT id, 2147483647, 0, TIMESTAMPTZ '{later_time}', action = 'delete', {columns} FROM ({later})),
w AS (SELECT *, max(t) OVER i AS seen, lag(gone, 1, true) OVER i AS fresh,
             {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER i" for c in PROFILE_COLUMNS)} AS differs
      FROM e WINDOW i AS (PARTITION BY id ORDER BY p, o)),
b AS (SELECT *, lead(seen) OVER i AS valid_to, count(*) FILTER (WHERE NOT gone) OVER i AS version
      FROM w WHERE gone OR fresh OR differs WINDOW i AS (PARTITION BY id ORDER BY p, o))
SELECT id, version, seen AS valid_from, valid_to, {columns} FROM b WHERE NOT gone
"""
