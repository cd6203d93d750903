"""Connected components of a graph given as a table of links.

Every round rewires the links twice: first each node hands its larger
neighbours to the smallest one it knows, then each node hands its smaller
neighbours to the smallest of them.  Links only ever move towards the smallest
node of their component, and the longest path shrinks by a constant factor per
round, so a chain of n nodes needs about log n rounds.  The loop ends when a
round changes nothing.

Both sides of every join grow with the graph, so they are merged, not broadcast:
the driver never holds a table of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.workspace import materialize


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return both.where("v > u").join(smallest.hint("merge"), "u").select(
        F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(smallest.hint("merge"), "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(smallest).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``left`` and ``right`` name the linked columns, of one orderable type.
    Nulls and links of a node to itself are ignored, so a node without any
    other neighbour has no row.
    """
    pairs = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    pairs = materialize(pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    seen = _fingerprint(pairs)
    while seen[0]:
        pairs = materialize(_smaller_to_smallest(_larger_to_smallest(pairs)))
        now = _fingerprint(pairs)
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct()
    )
