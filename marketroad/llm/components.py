"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import materialised


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each node of ``links`` its ``root``: the smallest node it is linked to, directly or not.

    Alternates two steps until the links no longer change: every node hands
    its smallest neighbour to its larger neighbours, then to its smaller ones.
    The links end as stars around the smallest nodes. The number of rounds
    grows with the logarithm of the longest chain, and the links never leave
    the cluster. Links to NULL are ignored.
    """
    edges = materialised(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A node's own link to its smallest neighbour keeps it attached.
        large = large.unionByName(nearest.where("m < u").select("u", F.col("m").alias("v"))).where("u > v").distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .where("u > v")
            .distinct()
        )
        edges = materialised(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = now
