"""Connected components of links between whole numbers, without a driver-side graph.

Each round hangs every node's larger neighbours, then its smaller ones, under the
smallest neighbour.  Components become stars around their smallest node after a
number of rounds that grows with the logarithm of their size.  A node's links are
never gathered in one place: its smallest neighbour is a partial aggregate, joined
back to its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.session import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (bigint): ``node`` and ``root``, the smallest number it
    reaches.  Nodes that are a root themselves are left out; so are self-links."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = smaller.distinct().checkpoint()
