"""Connected sets of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """Ties every node to the smallest node that it or its neighbours know, first upwards, then downwards.

    ``links`` (a, b) have a > b.  Both steps keep connected what was connected.  Nodes
    meet only the smallest of their neighbours, never each other.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
    up = both.join(least, F.col("a") == F.col("of")).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = up.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), "m")
    joined = up.join(least, F.col("a") == F.col("of"))
    down = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") > F.col("b"))
    return down.unionByName(least.select(F.col("of").alias("a"), F.col("m").alias("b"))).distinct()


def connected_sets(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``links``: the smallest node it is connected to, however long the chain.

    Nodes are of any type that sorts.  Links with a null on either side connect
    nothing; a link of a node to itself makes it a set of its own.  The number of
    passes grows with the logarithm of the longest chain, and each one is written to
    the checkpoint folder, so a lost executor costs one pass at most.
    """
    checkpoint_root(links.sparkSession)
    named = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    named = named.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    nodes = named.select(F.col("a").alias("node")).union(named.select("b")).distinct()
    now, before = named.where(F.col("a") > F.col("b")), None
    while True:
        now = _stars(now).checkpoint()
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(now, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("root"))
