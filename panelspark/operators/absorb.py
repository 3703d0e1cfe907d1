"""Absorbing fixed effects: projecting group means out of model columns.

* No effect: columns are used as they are (the model adds an intercept).
* One effect g: v - mean_g(v).
* Two effects, a large g (tranches) and a smaller b (banks or years): the
  columns are demeaned by g, and the b effects are the solution of
  ``L beta = r`` with ``L = D_b' M_g D_b``.  No pairs of b levels within a g group
  are ever formed, so a group holding a third of all rows costs no more than its
  number of cells.

Up to ``DIRECT_LIMIT`` levels of b, the driver holds the effects and tasks multiply them by
``L`` (``panelspark.operators.levels``).  Above that, all vectors stay in tables
(``panelspark.operators.effects``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.components import connected_sets
from panelspark.operators.effects import shared_links, solve_levels
from panelspark.operators.joins import broadcast_if_small
from panelspark.operators.levels import PackedCells, solve

# Up to this many levels the driver holds one number for each level and column.
DIRECT_LIMIT = 100_000


@dataclass
class Absorbed:
    """Demeaned model columns and the rank of the absorbed effects."""

    frame: DataFrame
    fe_rank: int
    fe_levels: dict[str, int]
    cells: DataFrame | None = None

    def release(self) -> None:
        """Frees the cell table; call it when ``frame`` has been read for the last time."""
        if self.cells is not None:
            self.cells.unpersist()


def _count_levels(df: DataFrame, fe: list[str]) -> dict[str, int]:
    row = df.agg(*[F.countDistinct(f).alias(f) for f in fe]).first()
    return {f: int(row[f]) for f in fe}


def absorb(df: DataFrame, cols: list[str], fe: list[str], levels: dict[str, int] | None = None) -> Absorbed:
    """Demeans ``cols`` of ``df`` (complete rows only) by the effects in ``fe``.

    ``levels`` (distinct values per effect) may be passed when already counted; for two
    effects an estimate will do.
    """
    if not fe:
        return Absorbed(df, 0, {})
    levels = levels or _count_levels(df, fe)
    if len(fe) == 1:
        g = fe[0]
        means = df.groupBy(g).agg(*[F.avg(c).alias(f"__mg_{c}") for c in cols])
        means = broadcast_if_small(means, rows=levels[g])
        out = df.join(means, g, "inner").withColumns({c: F.col(c) - F.col(f"__mg_{c}") for c in cols})
        return Absorbed(out.drop(*[f"__mg_{c}" for c in cols]), levels[g], levels)
    if len(fe) != 2:
        raise NotImplementedError("at most two absorbed effects are supported")
    big, small = sorted(fe, key=lambda f: -levels[f])
    return _absorb_two(df, cols, big, small, levels)


def _absorb_two(df: DataFrame, cols: list[str], g: str, b: str, levels: dict[str, int]) -> Absorbed:
    k = len(cols)
    # (g, b) cells: counts and column sums; one shuffle of the rows, partial aggregation.
    cells = df.groupBy(g, b).agg(F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__s{j}") for j, c in enumerate(cols)])
    wg = Window.partitionBy(g)
    cells = cells.withColumns({"__first": F.row_number().over(wg.orderBy(b)) == 1, "__ng": F.sum("__n").over(wg)})
    cells = cells.withColumns({f"__mg{j}": F.sum(f"__s{j}").over(wg) / F.col("__ng") for j in range(k)})
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    if levels[b] <= DIRECT_LIMIT:
        bdf, rank_l, levels = _driver_levels(cells, g, b, k)
    else:
        levels = _count_levels(cells, [g, b])
        solved = solve_levels(cells.select(g, b, F.col("__n").alias("n"), *[f"__s{j}" for j in range(k)]), g, b,
                              [f"__s{j}" for j in range(k)], levels[b])
        sets = connected_sets(shared_links(cells, g, b), "least", "level")
        rank_l = levels[b] - sets.select("root").distinct().count()
        # A level that shares no g with another has no effect of its own.
        bdf = cells.select(b).distinct().join(solved, b, "left").select(b, *[F.coalesce(f"x{j}", F.lit(0.0)).alias(f"__b{j}") for j in range(k)])
        bdf = broadcast_if_small(bdf, rows=levels[b])
    # final: v - mean_g v - (beta_b - sum_b' n_gb' beta_b' / n_g)
    adj = cells.select(g, b, "__n", "__ng", *[f"__mg{j}" for j in range(k)]).join(bdf, b, "inner")
    adj = adj.groupBy(g).agg(*[(F.first(f"__mg{j}") - F.sum(F.col("__n") * F.col(f"__b{j}")) / F.first("__ng"))
                               .alias(f"__t{j}") for j in range(k)])
    out = df.join(adj, g, "inner").join(bdf, b, "inner")
    out = out.withColumns({c: F.col(c) - F.col(f"__t{j}") - F.col(f"__b{j}") for j, c in enumerate(cols)})
    out = out.drop(*[f"__t{j}" for j in range(k)], *[f"__b{j}" for j in range(k)])
    return Absorbed(out, levels[g] + rank_l, levels, cells)


def _driver_levels(cells: DataFrame, g: str, b: str, k: int) -> tuple[DataFrame, int, dict[str, int]]:
    """The effects of at most ``DIRECT_LIMIT`` levels of b, their rank, and the number of levels of g and b."""
    # right-hand side r_b = sum over rows of b of (v - mean_g v)
    rows = cells.groupBy(b).agg(F.sum(F.col("__n") * (1 - F.col("__n") / F.col("__ng"))).alias("diagonal"), *[
        F.sum(F.col(f"__s{j}") - F.col("__n") * F.col(f"__mg{j}")).alias(f"r{j}") for j in range(k)]).collect()
    keys = [row[b] for row in rows]
    r = np.array([[row[f"r{j}"] for j in range(k)] for row in rows], dtype=float).reshape(len(keys), k)
    key_type = cells.schema[b].dataType.simpleString()
    places = cells.sparkSession.createDataFrame([(key, i) for i, key in enumerate(keys)], f"{b} {key_type}, __bi int")
    packed = PackedCells(cells.join(F.broadcast(places), b).select("__first", "__bi", "__n"), len(keys))
    groups, sets = packed.groups_and_sets()
    beta = solve(packed, r, np.array([row["diagonal"] for row in rows], dtype=float))
    packed.table.unpersist()
    bdf = cells.sparkSession.createDataFrame([(key, *map(float, beta[i])) for i, key in enumerate(keys)],
                                             f"{b} {key_type}, " + ", ".join(f"__b{j} double" for j in range(k)))
    return F.broadcast(bdf), len(keys) - sets, {g: groups, b: len(keys)}
