"""Connected components of a graph given as a table of links.

Alternating star contraction: every round links each node's neighbours to the
smallest node around it, first the larger neighbours, then the smaller ones. A
component becomes a star around its smallest node after a number of rounds that
grows with the logarithm of its size. Rounds are written tables in the shared
folder, so no plan grows and lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(around: DataFrame, keep) -> DataFrame:
    """Link the neighbours ``b`` of each node ``a`` to the smallest node among them and ``a``."""
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return around.join(lowest, "a").where(keep)


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not a root itself.

    ``links`` has the columns ``a`` and ``b`` of one orderable type, in any
    direction and with repeats. Its rounds are written below ``folder``.
    """
    spark = links.sparkSession
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, number = None, 0
    while True:
        links.write.parquet(f"{folder}/round-{number}")
        links = spark.read.parquet(f"{folder}/round-{number}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, number = now, number + 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # After the first step all links lead from larger to smaller nodes.
        small = _to_smallest(large, F.lit(True))
        links = (small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
