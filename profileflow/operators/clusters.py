"""Connected components of linked rows, in a number of rounds that grows with the logarithm.

Each round draws every row to the smallest row that it or its neighbours know, in
two steps: a row hands its larger neighbours to its smallest one, then hands its
smaller neighbours on in the same way. Links turn into stars around the smallest
row of each component. A chain of a thousand rows takes about ten rounds, and each
round keeps at most as many links as there were. Links are checkpointed per round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.session import checkpoint


def _rewire(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    drawn = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    least = drawn.groupBy("a").agg(F.min("b").alias("m"))
    return (drawn.join(least, "a")
            .select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a > b").distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``): the smallest node that each linked node reaches.

    ``links`` has two integer columns, in any order and with any repeats. Links with
    a NULL end or between a node and itself are ignored. A node that is its own root
    is not returned.
    """
    one, two = links.columns
    links = checkpoint(links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
                       .where(F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col(one) != F.col(two)))
                       .distinct())
    state = None
    while True:
        # The same number of links with the same checksum: nothing has moved.
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = checkpoint(_rewire(links))


def connected_components(df: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Add ``cluster_id`` (smallest ``id_col`` of the component) to each row of ``df``.

    ``df`` holds one row per ``id_col`` with the linking keys; a NULL key never
    links, and each key column only links to the same column. Rows that share a key
    value are linked to the value's smallest row, never pair by pair.
    """
    nodes = checkpoint(df.select(id_col, *key_cols))
    links = []
    for key in key_cols:
        held = nodes.where(F.col(key).isNotNull()).select(id_col, key)
        least = held.groupBy(key).agg(F.min(id_col).alias("_least"), F.count(F.lit(1)).alias("_rows"))
        links.append(held.join(least.where("_rows > 1"), key).select(id_col, "_least"))
    roots = component_roots(reduce(DataFrame.unionByName, links))
    return (df.join(roots, F.col(id_col) == F.col("node"), "left")
            .withColumn("cluster_id", F.coalesce("root", id_col)).drop("node", "root"))
