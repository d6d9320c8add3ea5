"""Catalog tables that change part by part and switch from old rows to new ones in one step.

A table ``t`` is kept as three catalog entries: ``t_rows`` holds the files, split by the
part column and the run that wrote them; ``t_parts`` lists which run's rows count for each
part; the view ``t`` shows just those. A run writes the parts that changed and a new list,
then points ``t_parts`` at the new list with a single catalog change. Readers see all of
the old rows or all of the new ones, and after a stop at any point the table stays readable.
Rows that no longer count stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.sources.tables import users_layout


def create_table(rows: DataFrame, table: str, part: str, folder: str) -> None:
    """Create the catalog table ``table`` with the columns of ``rows`` if it is absent, without rows."""
    spark = rows.sparkSession
    empty = rows.where(F.lit(False)).withColumn("run", F.lit(""))
    (empty.write.partitionBy("run", part).option("path", f"{folder}/rows").mode("ignore").format("parquet")
     .saveAsTable(f"{table}_rows"))
    (empty.select("run", part).write.option("path", f"{folder}/parts/none").mode("ignore").format("parquet")
     .saveAsTable(f"{table}_parts"))
    columns = ", ".join(f"r.`{c}`" for c in rows.columns)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS SELECT {columns} FROM {table}_rows r "
              f"JOIN {table}_parts p ON r.run = p.run AND r.`{part}` <=> p.`{part}`")


def refresh_table(rows: DataFrame, table: str, part: str, folder: str) -> DataFrame:
    """Make the catalog table ``table`` hold exactly ``rows``, rewriting only parts that differ.

    Creates the table under ``folder`` if it is absent. Rows count as often as they occur;
    NULL equals NULL and is a part of its own. Without differences nothing is written.
    """
    spark = rows.sparkSession
    create_table(rows, table, part, folder)
    stored = spark.table(table).withColumn("_times", F.lit(-1))
    differing = (stored.unionByName(rows.withColumn("_times", F.lit(1)))
                 .groupBy(*rows.columns).agg(F.sum("_times").alias("_times")).where("_times <> 0"))
    run = uuid.uuid4().hex
    changed_path = f"{folder}/changed/{run}"
    differing.select(F.col(part).alias("_part")).distinct().write.parquet(changed_path)
    changed = spark.read.schema(differing.select(F.col(part).alias("_part")).schema).parquet(changed_path)
    if changed.isEmpty():
        return spark.table(table)
    in_changed = F.col(part).eqNullSafe(F.col("_part"))
    (rows.join(changed, in_changed, "left_semi").hint("rebalance", part).withColumn("run", F.lit(run))
     .write.mode("append").partitionBy("run", part).format("parquet").saveAsTable(f"{table}_rows"))
    written = spark.table(f"{table}_rows").where(F.col("run") == run).select("run", part).distinct()
    parts_path = f"{folder}/parts/{run}"
    # One row per part of the table.
    (spark.table(f"{table}_parts").join(changed, in_changed, "left_anti").unionByName(written)
     .coalesce(1).write.parquet(parts_path))
    spark.sql(f"ALTER TABLE {table}_parts SET LOCATION '{parts_path}'")
    spark.catalog.refreshTable(f"{table}_parts")
    return spark.table(table)


def append_users(rows: DataFrame, table: str) -> None:
    """Append rows to the catalog table ``table`` in users-table order; a failed write raises."""
    users_layout(rows).write.mode("append").format("parquet").saveAsTable(table)
