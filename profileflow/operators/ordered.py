"""Order-dependent operators that scale past one task.

A window ordered over a whole table, or over one hot group such as a topic
partition holding most records, sorts all its rows in a single task. These
operators instead cut the order key's range into buckets at approximate
quantiles, so every bucket holds a similar share of rows whatever the key's
distribution. Each (group, bucket) chunk is handled by its own task, and a small
table with one row per chunk carries what a chunk needs from those before it.
That table has at most ``groups x buckets`` rows.

Bucket edges come from the data alone, so results do not depend on how the
input is partitioned or ordered in files.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """The session's shuffle partition count, used as the number of order-key buckets."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_bucket(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: the quantile bucket of numeric column ``key``.

    Bucket numbers never decrease as ``key`` grows, so ordering by
    (``_bucket``, ``key``) is ordering by ``key``.
    """
    buckets = max(1, int(buckets or default_buckets(df)))
    keyed = df.withColumn("_order_key", F.col(key).cast("double"))
    edges: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        edges = sorted(set(keyed.approxQuantile("_order_key", probs, 1.0 / (4 * buckets))))
    if not edges:
        return keyed.withColumn("_bucket", F.lit(0.0)).drop("_order_key")
    splits = [float("-inf")] + edges + [float("inf")]
    return (Bucketizer(splits=splits, inputCol="_order_key", outputCol="_bucket",
                       handleInvalid="keep").transform(keyed).drop("_order_key"))


def assign_ids(df: DataFrame, order_by: str | list[str], after: int | Column = 0,
               id_col: str = "id", groups: list[str] | None = None,
               buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``after`` + 1-based rank in ``order_by`` order (within ``groups``).

    ``order_by`` must identify rows uniquely within a group and its first column
    be numeric. Ids are dense, with no gaps or repeats, and the same for the same
    input however it is partitioned. Each bucket is numbered by its own task; the
    running bucket sizes, one row per (group, bucket), are joined back by key.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    groups = list(groups or [])
    bucketed = with_bucket(df, order[0], buckets)
    chunk = groups + ["_bucket"]
    sizes = bucketed.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*groups).orderBy("_bucket") if groups else Window.orderBy("_bucket")
    offsets = sizes.select(*chunk, (F.sum("_size").over(running) - F.col("_size")).alias("_offset"))
    ranked = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*chunk).orderBy(*order)))
    base = after if isinstance(after, Column) else F.lit(after)
    return (ranked.join(offsets, chunk)
            .withColumn(id_col, (base + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_offset", "_local"))


def with_next(df: DataFrame, key: str, groups: list[str] | None = None,
              next_col: str = "_next", buckets: int | None = None) -> DataFrame:
    """Add ``next_col``: the next larger ``key`` in the same group, NULL for the last.

    ``key`` must be unique within a group. Inside a chunk this is ``lead``; the
    last row of a chunk takes the smallest key of the next non-empty chunk.
    """
    groups = list(groups or [])
    bucketed = with_bucket(df, key, buckets)
    chunk = groups + ["_bucket"]
    firsts = bucketed.groupBy(*chunk).agg(F.min(key).alias("_chunk_first"))
    following = Window.partitionBy(*groups).orderBy("_bucket") if groups else Window.orderBy("_bucket")
    carry = firsts.select(*chunk, F.lead("_chunk_first").over(following).alias("_carry_next"))
    inside = bucketed.withColumn(
        "_lead", F.lead(key).over(Window.partitionBy(*chunk).orderBy(key)))
    return (inside.join(carry, chunk)
            .withColumn(next_col, F.coalesce("_lead", "_carry_next"))
            .drop("_bucket", "_lead", "_carry_next"))


def with_prior_max(df: DataFrame, key: str, value: str, groups: list[str] | None = None,
                   out_col: str = "prior_max", buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` among rows of the group with a smaller ``key``.

    Inside a chunk it is a running maximum over preceding rows; what came before
    the chunk is the maximum of the chunk maxima before it.
    """
    groups = list(groups or [])
    bucketed = with_bucket(df, key, buckets)
    chunk = groups + ["_bucket"]
    maxima = bucketed.groupBy(*chunk).agg(F.max(value).alias("_chunk_max"))
    before = ((Window.partitionBy(*groups) if groups else Window).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = maxima.select(*chunk, F.max("_chunk_max").over(before).alias("_carry_max"))
    preceding = (Window.partitionBy(*chunk).orderBy(key)
                 .rowsBetween(Window.unboundedPreceding, -1))
    inside = bucketed.withColumn("_run_max", F.max(value).over(preceding))
    # greatest() skips NULLs, so a chunk's first row takes the carried maximum alone.
    return (inside.join(carry, chunk)
            .withColumn(out_col, F.greatest("_run_max", "_carry_max"))
            .drop("_bucket", "_run_max", "_carry_max"))


def missing_runs(df: DataFrame, key: str, groups: list[str] | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Maximal runs of integers absent from ``key`` between its smallest and largest value.

    Output: ``groups``, ``gap_start``, ``gap_end``, ``missing``. Only present
    values are touched; the missing values are never generated one by one.
    """
    groups = list(groups or [])
    present = df.select(*groups, key).where(F.col(key).isNotNull()).distinct()
    nexts = with_next(present, key, groups, buckets=buckets)
    gaps = nexts.where(F.col("_next") > F.col(key) + 1)
    return gaps.select(*groups, (F.col(key) + 1).alias("gap_start"),
                       (F.col("_next") - 1).alias("gap_end"),
                       (F.col("_next") - F.col(key) - 1).alias("missing"))
