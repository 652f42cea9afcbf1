"""Connected components of a table of links, by alternating star contractions.

Every round replaces each node's links by links to its smallest neighbour,
first over larger neighbours and then over smaller ones, until nothing
changes. A node with very many links is aggregated before the shuffle, and
the joins are ordinary ones whose skewed partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.texts import durable


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    joined = both.where("other > node").join(least, "node")
    return joined.select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node but the smallest itself.

    ``links`` has two columns of whole numbers; loops are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = durable(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        links = durable(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
