"""The CSV export as one table: its batches, merged files and rows recovered later.

The streaming export writes one folder of CSV files for every micro-batch. ``compact``
merges them into few files next to the export folder, and ``recover_rejects`` adds rows
that the export had turned away. ``read_export`` gives what counts at that moment.

A folder counts once Spark has marked its write as complete, so readers see either the
files before a merge or those after it. No batch folder is changed: the export goes on
from its checkpoint, and a repeated micro-batch rewrites files that a merge has replaced.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.envelope import recover_records
from profileflow.schemas import USER_COLUMNS, USERS_SCHEMA
from profileflow.session import checkpoint
from profileflow.sources import csv

POSITION = ["partition", "offset"]
#: Size that merged files come near.
TARGET_BYTES = 128 << 20


def complete_folders(spark: SparkSession, path: str, inside: str = "") -> list[str]:
    """Names of the folders in ``path`` whose write, or that of their part ``inside``, is complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*", inside, "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    up = 2 if inside else 1
    return sorted(str(status.getPath().toString()).split("/")[-1 - up] for status in found)


def _merge_folder(csv_path: str) -> str:
    return csv_path.rstrip("/") + "-merged"


def current_folders(spark: SparkSession, csv_path: str) -> list[str]:
    """Folders that hold the export's rows: the last merge, then the batches it does not hold."""
    batches, merged = complete_folders(spark, csv_path), _merge_folder(csv_path)
    merges = complete_folders(spark, merged, "sources")
    if not merges:
        return [os.path.join(csv_path, name) for name in batches]
    last = os.path.join(merged, merges[-1])
    held = {row.value for row in spark.read.text(os.path.join(last, "sources")).collect()}
    return [os.path.join(last, "rows"), *(os.path.join(csv_path, name) for name in batches if name not in held)]


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return csv.read_csv(spark, folders, USERS_SCHEMA) if folders else spark.createDataFrame([], USERS_SCHEMA)


def read_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """The exported rows in table layout."""
    return _read(spark, current_folders(spark, csv_path))


def _bytes(spark: SparkSession, path: str) -> int:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def compact(spark: SparkSession, csv_path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge the export's files into few near ``target_bytes``, each distinct row once.

    Rows are the same if all columns are, NULL being equal to NULL only. Without new
    batches since the last merge nothing is done. Replaced files stay on disk, as readers
    may still use them; the names of their batches are in the merge's ``sources``.
    """
    batches, folders = complete_folders(spark, csv_path), current_folders(spark, csv_path)
    merged = _merge_folder(csv_path)
    merges = complete_folders(spark, merged, "sources")
    if len(folders) <= len(merges[-1:]):
        return
    files = max(1, round(sum(_bytes(spark, folder) for folder in folders) / target_bytes))
    number = int(merges[-1].split("-")[0]) + 1 if merges else 0
    target = os.path.join(merged, f"{number:09d}-{uuid.uuid4().hex}")
    csv.write_csv(_read(spark, folders).distinct().repartition(files), os.path.join(target, "rows"))
    # Written last: from here on, readers take the merged files.
    (spark.createDataFrame([(name,) for name in batches], "value string").coalesce(1)
     .write.text(os.path.join(target, "sources")))


def recovered_rows(spark: SparkSession, recovered_path: str) -> DataFrame | None:
    """All rows that ``recover_rejects`` has recovered, with position and ``lost``, if any."""
    runs = complete_folders(spark, recovered_path)
    return spark.read.parquet(*(os.path.join(recovered_path, run) for run in runs)) if runs else None


def remaining_rejects(spark: SparkSession, rejects_path: str, recovered_path: str) -> DataFrame:
    """Quarantined records, with position and reason, that have not been recovered."""
    rejects, recovered = spark.read.parquet(rejects_path), recovered_rows(spark, recovered_path)
    rejects = rejects.select(*POSITION, "reject_reason")
    return rejects if recovered is None else rejects.join(recovered.select(*POSITION), POSITION, "left_anti")


def _export_recovered(spark: SparkSession, csv_path: str, recovered_path: str) -> None:
    exported = complete_folders(spark, csv_path)
    for run in complete_folders(spark, recovered_path):
        batch = f"batch=recovered-{run}"
        if not any(name.startswith(batch) for name in exported):
            # Never the name of an attempt that stopped halfway.
            csv.write_csv(spark.read.parquet(os.path.join(recovered_path, run)).select(*USER_COLUMNS),
                          os.path.join(csv_path, f"{batch}-{uuid.uuid4().hex}"))


def recover_rejects(records: DataFrame, csv_path: str, rejects_path: str, recovered_path: str) -> None:
    """Add to the export what can be used of quarantined ``records`` with values of a wrong type.

    See ``recover_records`` for the repairs. Recovered rows are stored under
    ``recovered_path`` first and then exported as a batch of their own, which a run after
    a crash makes up for. Records recovered before are left alone, so another run adds
    no row again. All others stay in quarantine: see ``remaining_rejects``.
    """
    spark = records.sparkSession
    wanted = remaining_rejects(spark, rejects_path, recovered_path).where("reject_reason = 'type_mismatch'")
    rows = checkpoint(recover_records(records.join(wanted, POSITION, "left_semi"), USERS_SCHEMA, POSITION)
                      .where(F.col("id").isNotNull()))
    if not rows.isEmpty():
        rows.write.parquet(os.path.join(recovered_path, uuid.uuid4().hex))
    _export_recovered(spark, csv_path, recovered_path)
