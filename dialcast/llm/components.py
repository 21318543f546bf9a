"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.session import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` has columns a and b of one type; direction and repeats do not
    matter. Alternately every node passes its smallest neighbour to its larger
    neighbours and to its smaller ones, until each component is a star around
    its smallest node. Nothing but two sums per step reaches the driver.
    Returns (node, component); nodes without a link to another are absent.
    """
    spark = links.sparkSession
    scratch = scratch_dir(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(f"{scratch}/{step}")
        edges = spark.read.parquet(f"{scratch}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = smaller.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
