"""Connected components of an edge list by repeated contraction.

Each round every node joins its smallest neighbour, edges move to the nodes joined, and those within
one node vanish. "Smallest" is taken after an exclusive or with the round's own mask, so that no
chain of nodes is in order for long. Edges and labels are written to shared storage every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.llm.text import stage


def _round_mask(number: int) -> int:
    """A 63-bit mask that differs from round to round (multiples of the golden ratio's fraction)."""
    return (number * 0x9E3779B97F4A7C15) & ((1 << 63) - 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b: long) with its ``component``, a node that all linked nodes share.

    Repeated edges and loops change nothing; a node without any edge is not listed. An edge with a
    null end is ignored.
    """
    edges = stage(edges.select("a", "b").where("a != b").distinct(), "edges")
    labels = None
    number = 0
    while not edges.isEmpty():
        mask = F.lit(_round_mask(number))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("least"))
        joined = stage(joined.select(
            F.col("a").alias("node"), F.least("least", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("into")), "joined")
        if labels is None:
            labels = joined.select("node", F.col("into").alias("component"))
        else:
            step = joined.select(F.col("node").alias("component"), "into")
            labels = stage(labels.join(step, "component", "left").select(
                "node", F.coalesce("into", "component").alias("component")), "labels")
        first = joined.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        second = joined.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        moved = edges.join(first, "a").join(second, "b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = stage(moved.where("a != b").distinct(), "edges")
        number += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
