"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.session import durable


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: node, component.

    ``edges`` (a long, b long) should have scattered ids such as hashes: every
    round joins each node to the least node beside it, and with ids in random
    order that shrinks the graph by a constant factor, whatever its shape.  Loops
    and repeated edges do no harm; an empty table gives an empty result.
    """
    edges = durable(edges.where("a <> b").distinct())
    levels = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = durable(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("up")))
        levels.append(up)
        a, b = (up.select(F.col("node").alias(c), F.col("up").alias(f"{c}_up")) for c in "ab")
        edges = durable(
            edges.join(a, "a").join(b, "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b")).where("a <> b").distinct()
        )
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels[-1].select("node", F.col("up").alias("component"))
    for lower in reversed(levels[:-1]):
        found = lower.join(found.withColumnRenamed("node", "up"), "up", "left").select(
            "node", F.coalesce("component", "up").alias("component")
        )
    return durable(found)
