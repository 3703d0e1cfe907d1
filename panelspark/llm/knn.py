"""Exact top-k search as a Voronoi join of queries with all vectors.

Some vectors serve as pivots.  Every vector belongs to the cell of its nearest
pivot, and neighbouring cells form groups of queries.  A group is summed up by
two kinds of distances: how far its queries have to look at most, which the
pivots tell because they are candidates themselves, and how near its queries
come to each pivot.  By the triangle inequality a vector can only matter to a
group if its pivot isn't too far away, so it is sent to those groups alone,
where blocks of queries and vectors are compared in full.

Scores are inner products.  One more component makes all candidates equally
long, and then the nearest vectors are those with the highest inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.common import checkpointed, read_table
from panelspark.llm.vectors import matrix, usable, widest


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


def longer(vectors: np.ndarray, norm2: float) -> np.ndarray:
    """Candidates with the component that makes their squared length ``norm2``."""
    rest = np.sqrt(np.maximum(0, norm2 - (vectors * vectors).sum(1)))
    return np.concatenate([vectors, rest[:, None]], 1)


def group_cells(pivots: np.ndarray, groups: int) -> np.ndarray:
    """The group of each pivot's cell: that of the nearest of ``groups`` pivots far from each other."""
    apart = distances(pivots, pivots)
    seeds = [0]
    while len(seeds) < min(groups, len(pivots)):
        seeds.append(int(apart[seeds].min(0).argmax()))
    return apart[seeds].argmin(0)


def top_products(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = 128, block: int = 2048,
                 slice_rows: int = 25_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Both inputs have the columns ``vec_id`` and ``vector`` (numbers).  A query is not
    compared with rows of its own ``vec_id``.  Ties go to the smaller ``vec_id``; fewer
    candidates than ``k`` give fewer rows.  Vectors that are null or hold null or
    non-finite components take no part, missing last components count as zero.
    Products are exact for whole numbers as long as they stay below 2**53.
    ``block`` queries and ``slice_rows`` vectors meet in a task at most, on average.
    """
    vectors, queries = (df.select("vec_id", "vector").filter(usable(F.col("vector"))) for df in (vectors, queries))
    norm2 = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    facts = vectors.agg(F.count(F.lit(1)), F.max(norm2), F.max(F.size("vector"))).first()
    rows, longest, width = facts[0], facts[1] or 0.0, max(facts[2] or 0, widest(queries, "vector"))
    asked = queries.count()
    order = [F.xxhash64("vec_id"), "vec_id"]
    ids = vectors.select("vec_id").distinct().orderBy(*order).limit(pivots)  # so a query is one pivot at most
    drawn = vectors.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(*order).collect()
    centres = longer(np.array([[*r["vector"], *[0.0] * (width - len(r["vector"]))] for r in drawn]).reshape(-1, width),
                     longest)
    cells = group_cells(centres, ceil(asked / block)) if len(centres) else np.zeros(0, int)
    slices = ceil(rows / slice_rows) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries with their group, bound and distances to the pivots."""
        for batch in batches:
            own = matrix(batch.column("vector"), width)
            to = distances(np.concatenate([own, np.zeros((len(own), 1))], 1), centres)
            # One pivot may be the query itself, so the next one bounds the k-th neighbour.
            bound = np.sort(to, 1)[:, k] if len(centres) > k else np.full(len(own), np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cells[to.argmin(1)]), pa.array(bound),
                 pa.array(list(to), pa.list_(pa.float64()))], ["query_id", "query", "group", "bound", "near"])

    if not len(centres):
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.lit(0).cast("long").alias("score")).limit(0)
    placed = checkpointed(queries.mapInArrow(
        place, "query_id long, query array<double>, group long, bound double, near array<double>"))
    summary = placed.groupBy("group").agg(
        F.count(F.lit(1)).alias("rows"), F.max("bound").alias("bound"),
        *[F.min(F.get("near", F.lit(p))).alias(f"p{p}") for p in range(len(centres))]).collect()
    groups = np.array([r["group"] for r in summary], int)
    bound = np.array([r["bound"] for r in summary], float)
    near = np.array([r[3:] for r in summary], float).reshape(len(groups), len(centres))
    parts = {int(r["group"]): ceil(r["rows"] / block) for r in summary}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors, once for each part of each group that may need them."""
        for batch in batches:
            to = distances(longer(matrix(batch.column("vector"), width), longest), centres)
            cell = to.argmin(1)
            least = near[:, cell] - to[np.arange(len(cell)), cell]  # group, vector
            for g in range(len(groups)):
                needed = pa.array(np.nonzero(least[g] <= bound[g] * (1 + 1e-9) + 1e-6)[0])
                chosen = batch.take(needed)
                for part in range(parts[int(groups[g])]):
                    yield pa.RecordBatch.from_arrays(
                        [chosen.column("vec_id"), chosen.column("vector"), pa.array(np.full(len(needed), groups[g])),
                         pa.array(np.full(len(needed), part))], ["vec_id", "vector", "group", "part"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, other = np.asarray(left["query_id"]), np.asarray(right["vec_id"])
        found: list[tuple] = []
        if len(ids) and len(other):
            order = np.argsort(other, kind="stable")
            other, candidates = other[order], matrix(right["vector"], width)[order]
            asked_for = matrix(left["query"], width)
            for start in range(0, len(ids), 256):
                scores = asked_for[start:start + 256] @ candidates.T
                scores[ids[start:start + 256, None] == other] = -np.inf
                least = np.partition(scores, -k, 1)[:, -k] if len(other) > k else np.full(len(scores), -np.inf)
                for i, row in enumerate(scores):
                    best = np.nonzero((row >= least[i]) & (row > -np.inf))[0]
                    best = best[np.argsort(-row[best], kind="stable")][:k]  # stable: ties stay in order of id
                    found += [(int(ids[start + i]), int(other[b]), int(row[b])) for b in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    part_of = F.create_map(*[F.lit(x) for item in parts.items() for x in item])
    left = placed.select(
        "query_id", "query", "group", F.pmod(F.xxhash64("query_id"), part_of[F.col("group")]).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    right = vectors.mapInArrow(send, "vec_id long, vector array<double>, group long, part long").withColumn(
        "slice", F.pmod(F.xxhash64("vec_id", F.lit("slice")), F.lit(slices)).cast("int"))
    keys = ("group", "part", "slice")
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector, by inner products of components in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    table = read_table(spark, sf_dir, "embeddings").filter(usable(F.col("embedding"))).select(
        "vec_id", whole.alias("vector"))
    return top_products(table, table.filter(F.col("vec_id") % 50 == 0), k=5)
