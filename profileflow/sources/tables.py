"""Tables of the ingest workload, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` under a base folder. Reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.schemas import USER_COLUMNS, USERS_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Path of the landed table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whichever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table by name from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def fetch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled API calls."""
    return read_table(spark, base_dir, "fetch_requests")


def api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch attempts as landed, repeated landings included."""
    return read_table(spark, base_dir, "api_responses")


def user_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored users table."""
    return read_table(spark, base_dir, "user_rows")


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log, in the message-record shape."""
    return read_table(spark, base_dir, "topic_records")


def console_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines typed into a console producer."""
    return read_table(spark, base_dir, "console_lines")


def users_layout(df: DataFrame) -> DataFrame:
    """Project any frame with the twelve users columns into table order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in USERS_SCHEMA.fields])


def ensure_table(spark: SparkSession, path: str, schema=USERS_SCHEMA) -> DataFrame:
    """Create an empty Parquet table at ``path`` if none is there; never touch existing rows.

    Writing an empty frame with ``mode('ignore')`` is a no-op when the table exists,
    so calling this any number of times leaves the rows and layout as they were.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows in users-table order; a failed write raises and fails the run."""
    users_layout(df).write.mode("append").parquet(path)


def scan_after(df: DataFrame, after: int | None, id_col: str = "id") -> DataFrame:
    """Rows whose ``id_col`` exceeds ``after``; every row when ``after`` is None.

    This is the incremental read behind capture: the predicate reaches the
    Parquet scan (or a JDBC query) as a pushed filter.
    """
    if after is None:
        return df
    return df.where(F.col(id_col) > F.lit(after))


def scan_incremental(table: DataFrame, id_col: str, after: int | None) -> DataFrame:
    """Every column of the rows whose ``id_col`` exceeds ``after``: one capture poll's read.

    Updates and deletes of rows at or below ``after`` are invisible to it, so it
    relies on an insert-only table with rising ids.
    """
    return scan_after(table, after, id_col)


def scan_users_after(spark: SparkSession, path: str, after: int | None) -> DataFrame:
    """Users rows in table layout with id above ``after`` from the Parquet table at ``path``."""
    users = spark.read.parquet(path).select(*USER_COLUMNS)
    return scan_after(users, after)


def read_jdbc_after(spark: SparkSession, url: str, table: str, after: int | None,
                    id_col: str = "id", upper: int | None = None, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Incremental read from a database table, split into id ranges for parallel reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if upper is not None:
        lower = (after or 0) + 1
        reader = (reader.option("partitionColumn", id_col).option("lowerBound", lower)
                  .option("upperBound", max(upper, lower + 1)).option("numPartitions", partitions))
    return scan_after(reader.load(), after, id_col)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the rows of the Parquet table at ``path`` with ``df``.

    The new rows are written next to the table first; only after that write
    succeeds is the old folder swapped for the new one by two renames, so
    readers never see a partly written table. Between the renames there is none at
    ``path``: after a crash right there, rename ``<path>.replacing`` by hand. The
    previous rows are kept in a ``<path>.replaced-<id>`` folder.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    staged = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + ".replacing")
    retired = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + ".replaced-" + uuid.uuid4().hex)
    df.write.mode("overwrite").parquet(staged.toString())
    if fs.exists(target) and not fs.rename(target, retired):
        raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(staged, target):
        fs.rename(retired, target)
        raise RuntimeError(f"could not publish the new rows of {path}")
    return spark.read.parquet(path)
