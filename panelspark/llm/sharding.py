"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points (virtual nodes) on a ring of hash values.  A
row goes to the shard of the next point clockwise; if that shard is full, it
continues to the next point of a shard with room.  Room is bounded by an equal
share of the rows, so shards differ by one row at most, and a change of the
number of shards moves few rows besides those that must move.

Rows are not placed one by one.  The ring is cut into fixed cells, rows are
counted per cell, and the driver lets whole stretches of a cell's row numbers
flow clockwise.  Its work depends on cells and shards, never on rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.common import checkpointed, inline_rows, read_table, with_results


def ring_points(shards: int, per_shard: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order; a node stands at the end of its cell."""
    points = [(zlib.crc32(f"shard {s} node {v}".encode()) % cells, s) for s in range(shards) for v in range(per_shard)]
    return sorted(points)


def flow(counts: dict[int, int], points: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Stretches (cell, first row, last row, shard, first slot) that place all rows.

    ``counts`` holds rows per cell.  In each lap of the ring every node takes what
    waits at it, as far as its shard has room; the rest moves on.  Rows that reach
    their own node first are served before rows that overflowed from elsewhere.
    """
    left, used = list(room), [0] * len(room)
    waiting: list[list[tuple[int, int, int]]] = [[] for _ in points]
    where = [cell for cell, _ in points]
    for cell in sorted(counts):
        waiting[bisect_left(where, cell) % len(points)].append((cell, 1, counts[cell]))
    placed = []
    for _ in range(len(points) + 1):
        moved: list[list[tuple[int, int, int]]] = [[] for _ in points]
        for p, (_, shard) in enumerate(points):
            for cell, first, last in waiting[p]:
                take = min(left[shard], last - first + 1)
                if take:
                    placed.append((cell, first, first + take - 1, shard, used[shard]))
                    used[shard] += take
                    left[shard] -= take
                if first + take <= last:
                    moved[(p + 1) % len(points)].append((cell, first + take, last))
        waiting = moved
        if not any(waiting):
            break
    return placed


def shard_rows(df: DataFrame, shards: int, key: str, per_shard: int = 64, cells: int = 16384,
               per_key: int = 8) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, a gapless number inside the shard.

    Shards differ by one row at most, whatever the keys.  Rows with equal keys
    are neighbours on the ring and may be split where a shard is full; null is a
    key like any other.  A key's rows fill ``per_key`` neighbouring cells, dealt
    out by their other columns, so a very frequent key is numbered by several
    tasks.  Equal rows are interchangeable.  An empty table stays empty.
    """
    spark = df.sparkSession
    by_row = F.xxhash64(*[F.col(c) for c, kind in df.dtypes if "map<" not in kind])
    placed = df.select(F.struct("*").alias("row"), F.xxhash64(F.col(key), F.lit("ring")).alias("place"),
                       by_row.alias("tie"))
    cell = (F.pmod(F.col("place"), F.lit(cells // per_key)) * per_key + F.pmod(F.col("tie"), F.lit(per_key))).cast("int")
    placed = placed.withColumn("cell", cell)
    counts = {r["cell"]: r["rows"] for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).collect()}
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    stretches = flow(counts, ring_points(shards, per_shard, cells), room)
    # At most one stretch per cell and further ones where a shard fills up: a size the arguments bound.
    plan = inline_rows(spark, stretches, "cell int, first long, last long, shard int, slot long")
    plan = plan.groupBy("cell").agg(F.collect_list(F.struct("first", "last", "shard", "slot")).alias("stretches"))
    numbered = placed.withColumn("number", F.row_number().over(
        Window.partitionBy("cell").orderBy("place", "tie")).cast("long"))
    found = numbered.join(F.broadcast(plan), "cell").withColumn("stretch", F.element_at(F.filter(
        "stretches", lambda s: F.col("number").between(s["first"], s["last"])), 1))
    return with_results("row", found, {
        "shard": F.col("stretch.shard"),
        "slot": F.col("stretch.slot") + F.col("number") - F.col("stretch.first")})


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return shard_rows(checkpointed(docs), 24, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
