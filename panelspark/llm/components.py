"""Connected components of links that don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node it can reach.

    ``links`` has two long columns, in any order; null ends and self links count
    for nothing.  Two steps alternate until nothing moves: each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are.
    The number of links never grows, paths halve, and every round is written to
    the shared checkpoint folder.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    edges, before = checkpointed(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("node", "root").cast("long"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = checkpointed(_to_smallest(_to_smallest(edges, larger=True), larger=False))


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or smaller) neighbours, and for the smaller ones itself, to its minimum."""
    down = edges.select(F.col("node").alias("at"), F.col("root").alias("to"))
    if larger:
        both = down.unionByName(edges.select(F.col("root").alias("at"), F.col("node").alias("to")))
        least = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("root"))
        moved = both.filter(F.col("to") > F.col("at")).join(least, "at").select(F.col("to").alias("node"), "root")
        return moved.distinct()
    least = down.groupBy("at").agg(F.min("to").alias("root"))
    moved = down.join(least, "at").filter(F.col("to") != F.col("root")).select(F.col("to").alias("node"), "root")
    return moved.unionByName(least.select(F.col("at").alias("node"), "root")).distinct()
