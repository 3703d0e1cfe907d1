"""Two effects with many levels each, estimated by least squares with all vectors in tables.

In y = effect of g + effect of b, the effects of g are group means once those of b
are known, so b's effects solve ``L x = r``.  ``L`` is never built: its product with
a vector is one pass over the table of (g, b) cells, a mean in each g and a sum in
each b.  A preconditioned conjugate gradient needs one such product a step, in the
form that takes both of its inner products from one aggregate.  Only these few sums
reach the driver; neither effect has to fit there or into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.components import connected_sets
from panelspark.operators.joins import broadcast_if_small
from panelspark.session import checkpoint_root

TOLERANCE = 1e-11
MOST_STEPS = 2_000


def solve_levels(cells: DataFrame, g: str, b: str, sums: list[str], levels: int | None = None) -> DataFrame:
    """(b, x0, x1, ...): effects of ``b`` for each column of ``sums``, with one free constant a connected set.

    ``cells`` has one row per (g, b), its number of rows ``n`` and the sums of the
    outcomes over them.  Keep it persisted by ``g``: it is read once a step.
    """
    checkpoint_root(cells.sparkSession)
    in_g, k = Window.partitionBy(g), range(len(sums))
    share = F.col("n") / F.sum("n").over(in_g)
    start = cells.select(b, "n", share.alias("share"), *[(F.col(c) - F.col("n") * F.sum(c).over(in_g) / F.sum("n").over(in_g)).alias(f"r{j}")
                                                         for j, c in enumerate(sums)])
    state = start.groupBy(b).agg(F.sum(F.col("n") * (1 - F.col("share"))).alias("diagonal"), *[F.sum(f"r{j}").alias(f"r{j}") for j in k])
    state = state.where(F.col("diagonal") > 1e-9)  # other levels never share a g, so nothing tells their effect
    state = state.select(b, "diagonal", *[c for j in k for c in (
        F.col(f"r{j}"), *[F.lit(0.0).alias(f"{v}{j}") for v in ("x", "p", "s")])]).checkpoint()
    levels = levels or state.count()

    def times(vectors: DataFrame) -> DataFrame:
        """``L`` times the columns u0, u1, ... of ``vectors``."""
        met = cells.select(g, b, "n").join(broadcast_if_small(vectors.select(b, *[f"u{j}" for j in k]), rows=levels), b)
        apart = met.select(b, *[(F.col("n") * (F.col(f"u{j}") - F.sum(F.col("n") * F.col(f"u{j}")).over(in_g) / F.sum("n").over(in_g))).alias(f"w{j}")
                                for j in k])
        return apart.groupBy(b).agg(*[F.sum(f"w{j}").alias(f"w{j}") for j in k])

    first, gamma, alpha = None, [0.0] * len(sums), [0.0] * len(sums)
    for _ in range(MOST_STEPS):
        state = state.withColumns({f"u{j}": F.col(f"r{j}") / F.col("diagonal") for j in k})
        state = state.join(times(state).withColumnRenamed(b, "same"), F.col(b) == F.col("same")).drop("same").checkpoint()
        facts = state.agg(*[c for j in k for c in (F.max(F.abs(f"u{j}")), F.sum(F.col(f"r{j}") * F.col(f"u{j}")),
                                                   F.sum(F.col(f"w{j}") * F.col(f"u{j}")))]).first()
        worst, now, along = ([v or 0.0 for v in facts[i::3]] for i in range(3))
        first = first or worst
        open_ = [w > TOLERANCE * f and a > 0 for w, f, a in zip(worst, first, along)]
        if not any(open_):
            return state.select(b, *[f"x{j}" for j in k])
        beta = [n / old if old > 0 and go else 0.0 for n, old, go in zip(now, gamma, open_)]
        alpha = [n / (a - bt * n / al if al else a) if go else 0.0 for n, a, bt, al, go in zip(now, along, beta, alpha, open_)]
        gamma = now
        state = state.withColumns({f"{v}{j}": F.col(f"{u}{j}") + F.lit(beta[j]) * F.col(f"{v}{j}") for j in k for v, u in (("p", "u"), ("s", "w"))})
        state = state.withColumns({f"{v}{j}": F.col(f"{v}{j}") + F.lit(sign * alpha[j]) * F.col(f"{d}{j}")
                                   for j in k for v, sign, d in (("x", 1, "p"), ("r", -1, "s"))})
        state = state.drop(*[f"{v}{j}" for j in k for v in "uw"])
    raise RuntimeError("the effects did not converge")


def shared_links(cells: DataFrame, g: str, b: str) -> DataFrame:
    """(a, b): each level of ``b`` with the smallest one that shares a level of ``g`` with it."""
    least = F.min(b).over(Window.partitionBy(g))
    return cells.select(least.alias("least"), F.col(b).alias("level"))


def two_way_effects(rows: DataFrame, outcome: str, group: str, level: list[str]) -> DataFrame:
    """The effect of each ``level`` on ``outcome`` once everything common to a ``group`` is removed.

    Returns the columns of ``level``, ``effect``, ``n_rows`` and ``n_connected``, the
    number of levels in the same connected set.  Effects compare only inside such a
    set, where their mean over the set's rows is 0; a level that shares no group with
    another has none.  Rows with a null outcome take no part.  Nulls in ``group`` or
    ``level`` are values like any other.
    """
    keyed = rows.where(F.col(outcome).isNotNull()).select(
        F.struct(F.col(group)).alias("g"), F.struct(*level).alias("b"), F.col(outcome).cast("double").alias("y"))
    cells = keyed.groupBy("g", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    cells = cells.repartition("g").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = cells.groupBy("b").agg(F.sum("n").alias("n_rows"))
    sets = connected_sets(shared_links(cells, "g", "b"), "least", "level")
    found = sizes.join(solve_levels(cells, "g", "b", ["y"]), "b", "left").join(sets, F.col("b") == F.col("node"))
    found = found.select("b", "root", "n_rows", F.col("x0").alias("x")).checkpoint()
    cells.unpersist()
    centres = found.groupBy("root").agg(F.count(F.lit(1)).alias("n_connected"),
                                        (F.sum(F.col("x") * F.col("n_rows")) / F.sum("n_rows")).alias("centre"))
    return found.join(centres, "root").select("b.*", F.when(F.col("n_connected") > 1, F.col("x") - F.col("centre")).alias("effect"),
                                              "n_rows", "n_connected")
