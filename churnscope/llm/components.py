"""Connected groups of linked nodes, found with distributed union-find.

Each round hooks every node to the smallest label among its neighbours and
then shortens the paths, on tables of links that only shrink; no links or
groups pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's result to shared storage and read it back, which ends its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_roots(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each linked node: columns node, root.

    ``links`` has two columns a and b of one orderable type.  Alternates the
    large-star and small-star steps of Kiveris et al. until every node of a
    group points at its smallest node.
    """
    up = stored(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                .distinct(), folder, "links-0")
    turn, before = 0, None
    while True:
        state = up.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return up
        turn, before = turn + 1, state
        both = up.unionByName(up.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select(
            F.col("node").alias("of"), F.least("node", "low").alias("low"))
        large = both.filter("root > node").join(least, F.col("node") == F.col("of")).select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low")).select(F.col("node").alias("of"), "low")
        small = large.join(lowest, F.col("node") == F.col("of")).select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("x")
        ).select("x.*").filter("node != root").distinct()
        up = stored(small, folder, f"links-{turn}")
