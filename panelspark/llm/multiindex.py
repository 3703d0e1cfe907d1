"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut in halves, each half has a codebook of its own, and the
pairs of codes form a fine grid of cells.  A vector visits cells in the order of
how near they can come to it, in a multi-sequence walk over both codebooks, and
stops where no cell can hold a linked vector any more.  What it meets there is
compared in full, so no link is wrong and none is missing.

Blocks of a cell's members and visitors are compared in tasks of bounded size.
They report the number of links of each vector and which vectors hang together,
not the pairs, which can be very many among near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.common import checkpointed, read_table
from panelspark.llm.components import connected_components
from panelspark.llm.vectors import matrix, usable, widest


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors * vectors).sum(1, keepdims=True)), 1e-300)


def codebook(half: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``half`` by k-means."""
    centres = half[np.random.default_rng(5).permutation(len(half))[:codes]].copy()
    for _ in range(rounds):
        nearest = squares(half, centres).argmin(1)
        for c in np.unique(nearest):
            centres[c] = half[nearest == c].mean(0)
    return centres


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


class Grid:
    """Two codebooks and the walk over their product."""

    def __init__(self, sample: np.ndarray, codes: int) -> None:
        self.half = sample.shape[1] // 2
        self.books = [codebook(part, codes) for part in (sample[:, :self.half], sample[:, self.half:])]
        self.gaps = [np.sqrt(squares(b, b)) + 1e-12 for b in self.books]

    def reach(self, units: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Own codes of each vector, and its squared distance to the border of each code's region."""
        codes, borders = [], []
        for book, gap, part in zip(self.books, self.gaps, (units[:, :self.half], units[:, self.half:])):
            to = squares(part, book)
            own = to.argmin(1)
            codes.append(own)
            borders.append(((to - to.min(1, keepdims=True)) / 2 / gap[own]) ** 2)
        return np.stack(codes, 1), borders

    @staticmethod
    def walk(first: np.ndarray, second: np.ndarray, most: float) -> list[tuple[int, int]]:
        """Pairs of codes by rising sum of their distances, up to ``most`` (multi-sequence algorithm)."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, seen, cells = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
        while heap:
            reached, i, j = heappop(heap)
            if reached > most:
                break
            cells.append((int(a[i]), int(b[j])))
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(a) and y < len(b) and (x, y) not in seen:
                    seen.add((x, y))
                    heappush(heap, (first[a[x]] + second[b[y]], x, y))
        return cells


def link_block(left: pa.Table, right: pa.Table, width: int, cosine: float) -> pa.Table:
    """Links of visitors (left) to members (right): how many each visitor has, and what hangs together."""
    ids, other = np.asarray(left["id"]), np.asarray(right["id"])
    empty = np.zeros(0, np.int64)
    found = {"id": empty, "links": empty, "root": empty}
    if len(ids) and len(other):
        a, b = unit(matrix(left["vector"], width)), unit(matrix(right["vector"], width))
        close = (a @ b.T >= cosine) & (ids[:, None] != other)
        links = close @ np.asarray(right["copies"])
        x, y = np.nonzero(close)
        mine, theirs = ids.copy(), other.copy()
        while True:  # the smallest id spreads along the links
            before = mine.sum(dtype=object) + theirs.sum(dtype=object)
            np.minimum.at(mine, x, theirs[y])
            np.minimum.at(theirs, y, mine[x])
            if mine.sum(dtype=object) + theirs.sum(dtype=object) == before:
                break
        p, q = close.any(1), close.any(0)
        found = {"id": np.concatenate([ids[p], other[q]]), "root": np.concatenate([mine[p], theirs[q]]),
                 "links": np.concatenate([links[p], np.zeros(q.sum(), np.int64)])}
    return pa.table({n: pa.array(found[n], pa.int64()) for n in ("id", "links", "root")})


def link_blocks(left: pa.Table, right: pa.Table, width: int, cosine: float, tile: int = 2048) -> pa.Table:
    """``link_block`` for all pairs of ``tile`` visitors and ``tile`` members, which bounds memory."""
    found = [link_block(left.slice(i, tile), right.slice(j, tile), width, cosine)
             for i in range(0, max(1, len(left)), tile) for j in range(0, max(1, len(right)), tile)]
    return pa.concat_tables(found)


def near_vectors(vectors: DataFrame, cosine: float = 0.93, sample_rows: int = 8192, cell_rows: int = 8192,
                 block: int = 8192) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label are linked if their cosine is ``cosine`` or more.  Null labels
    and vectors that are null, zero or hold null or non-finite components link with
    nothing and are their own component.  Equal vectors are searched once and count
    as links of each other.  At most ``sample_rows`` vectors reach the driver, for the
    codebooks; all are indexed and all are looked up.  Vectors of many dimensions visit
    most cells of their label, so cells are large: a vector is copied for each visit.
    """
    table = vectors.select("vec_id", "embedding", "label")
    nonzero = F.exists("embedding", lambda x: x != 0)
    valid = F.coalesce(usable(F.col("embedding")) & nonzero & F.col("label").isNotNull(), F.lit(False))
    good = table.filter(valid)
    distinct = checkpointed(good.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    alone = table.filter(~valid).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    facts = distinct.agg(F.count(F.lit(1)), F.approx_count_distinct("label")).first()
    if not facts[0]:
        return alone.withColumn("kept", F.lit(True))
    width = widest(distinct, "embedding")
    codes = max(1, round((facts[0] / facts[1] / cell_rows) ** 0.5))
    one_in = max(1, facts[0] // sample_rows)
    drawn = (distinct.filter(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("embedding")
             .limit(sample_rows).toArrow())
    units = unit(matrix(drawn["embedding"], width))
    grid = Grid(units, min(codes, len(units)))
    length = 2 - 2 * cosine + 1e-6  # linked vectors are never further apart, squared; the rest is for rounding

    def cells(visit: bool) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 1000):
                    batch = whole.slice(start, 1000)
                    own, borders = grid.reach(unit(matrix(batch.column("embedding"), width)))
                    ways = ([grid.walk(a, b, length) for a, b in zip(*borders)] if visit
                            else [[(int(a), int(b))] for a, b in own])
                    rows = batch.take(pa.array(np.repeat(np.arange(len(ways)), [len(w) for w in ways])))
                    cell = [a * 65536 + b for w in ways for a, b in w]
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(cell, pa.int64())], [*rows.schema.names, "cell"])

        return distinct.mapInArrow(place, distinct.select("*").schema.add("cell", "long")).withColumnRenamed("embedding", "vector")

    members, visitors = cells(False), cells(True)
    key = ["label", "cell"]
    sizes = (members.groupBy(*key).agg(F.count(F.lit(1)).alias("members"))
             .join(visitors.groupBy(*key).agg(F.count(F.lit(1)).alias("visitors")), key)
             .select(*key, F.ceil(F.col("members") / block).alias("slices"), F.ceil(F.col("visitors") / block).alias("parts")))
    sizes = checkpointed(sizes)

    def dealt(rows: DataFrame, own: str, every: str, slot: str, other: str) -> DataFrame:
        """Each row in one of its cell's ``own`` blocks and, copied, facing all ``every`` blocks of the other side."""
        return rows.join(sizes, key).select(
            *key, "id", "vector", "copies", F.pmod(F.xxhash64("id"), F.col(own)).alias(slot),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(every) - 1)).alias(other))

    by = (*key, "slice", "part")
    found = checkpointed(
        dealt(visitors, "parts", "slices", "part", "slice").groupBy(*by)
        .cogroup(dealt(members, "slices", "parts", "slice", "part").groupBy(*by))
        .applyInArrow(lambda left, right: link_blocks(left, right, width, cosine), "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    answer = distinct.join(links, "id", "left").join(roots, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    linked = good.join(answer, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within labels."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
