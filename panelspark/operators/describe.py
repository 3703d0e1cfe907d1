"""Distributions and descriptive statistics.

Exact quantiles are found without gathering a column in one task: an
approximate quantile sketch proposes values near the wanted rank and exact
counts decide, so that only a few values and counts reach the driver.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Steps of the sketch that proposes values near a wanted rank; one look narrows the search about this many times.
STEPS = 500


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> tuple[dict[float, float | None], int]:
    """Linearly interpolated quantiles: value at position h = (n - 1) p of the ascending values.

    Returns ({p: value}, n); values are None when there are no non-null values.
    """
    out, ns = exact_quantiles_counted(df, [col], probs)
    return out[col], ns[col]


def approx_quantiles(df: DataFrame, col: str, probs: list[float], rel_error: float = 1e-4) -> DataFrame:
    """Approximate quantiles (rank error at most ``rel_error * n``) and the exact count n."""
    acc = int(math.ceil(1.0 / rel_error))
    agg = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col), probs, acc).alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.posexplode("q").alias("i", "value"), "n").select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double"), F.col("n").cast("long"))


def clamp(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clamps to [lo, hi]; a null stays null (``greatest`` alone would skip it)."""
    if lo is None or hi is None:
        return c
    return F.when(c.isNull(), F.lit(None)).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def winsorize(df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99,
              suffix: str = "") -> tuple[DataFrame, dict[str, tuple[float | None, float | None]]]:
    """Clamps each column to its global ``lo`` and ``hi`` exact quantiles; nulls stay null."""
    bounds = {}
    out = df
    for c in cols:
        q, _ = exact_quantiles(df, c, [lo, hi])
        bounds[c] = (q[lo], q[hi])
        out = out.withColumn(f"{c}{suffix}", clamp(F.col(c), q[lo], q[hi]))
    return out, bounds


def summarize(df: DataFrame, cols: list[str]) -> DataFrame:
    """N, mean, sd, min and max of each column over its own non-null rows; one row per variable.

    One aggregate pass for all columns, then ``inline`` to a long table.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("variable"), F.col(f"{c}__n").alias("n"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("sd"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Counts in right-closed bins of width (max - min) / (bins - 1) centred on multiples of the width.

    Bin j covers ((j - 0.5) w, (j + 0.5) w].  Every bin from the minimum's to the
    maximum's is listed, empty ones with count 0.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    mm = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    spark = df.sparkSession
    schema = "j bigint, center double, lower double, upper double, count bigint"
    if mm["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi = mm["lo"], mm["hi"]
    if hi == lo:
        return vals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(0).cast("bigint").alias("j"), F.lit(lo).alias("center"), F.lit(lo).alias("lower"),
            F.lit(lo).alias("upper"), F.col("count").cast("bigint"))
    w = (hi - lo) / (bins - 1)
    j = F.ceil(F.col("v") / F.lit(w) - F.lit(0.5)).cast("bigint")
    counts = vals.groupBy(j.alias("j")).agg(F.count(F.lit(1)).alias("count"))
    j_lo = math.ceil(lo / w - 0.5)
    j_hi = math.ceil(hi / w - 0.5)
    grid = spark.range(j_lo, j_hi + 1).withColumnRenamed("id", "j")
    return (grid.join(counts, "j", "left")
            .select("j", (F.col("j") * w).alias("center"), ((F.col("j") - 0.5) * w).alias("lower"),
                    ((F.col("j") + 0.5) * w).alias("upper"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box, and the outlier count."""
    spark = df.sparkSession
    q, n = exact_quantiles(df, col, [0.25, 0.5, 0.75])
    schema = "n bigint, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, n_outliers bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    q1, med, q3 = q[0.25], q[0.5], q[0.75]
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col(col).cast("double")
    agg = df.where(v.isNotNull()).agg(
        F.min(F.when(v >= lo_f, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_f, v)).alias("upper_whisker"),
        F.count(F.when((v < lo_f) | (v > hi_f), 1)).alias("n_outliers"))
    return agg.select(F.lit(n).cast("bigint").alias("n"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
                      F.lit(q3).alias("q3"), "lower_whisker", "upper_whisker",
                      F.col("n_outliers").cast("bigint"))


def exact_quantiles_multi(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of many columns; see ``exact_quantiles_counted``."""
    return exact_quantiles_counted(df, cols, probs)[0]


def _cell(cuts: list[list[float]]) -> Column:
    """Where ``v`` of column ``i`` lies among the column's ascending cuts: 2j + 1 on cut j, 2j between cuts j - 1 and j."""
    most = max(map(len, cuts))
    if not most:
        return F.lit(0)
    lists = ["array(" + ", ".join(f"double('{v!r}')" for v in c + [math.nan] * (most - len(c))) + ")" for c in cuts]
    at = f"array({', '.join(lists)})[i]"
    return F.expr(" + ".join(f"int(v > {at}[{k}]) + int(v >= {at}[{k}])" for k in range(most)))


def _counts(values: DataFrame, cuts: list[list[float]]) -> dict[int, list[tuple[int, int]]]:
    """For each column ``i``: (cell, weight) of all cells that hold values, in order; cells as in ``_cell``."""
    marks = [np.array(c) for c in cuts]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(2 * len(m) + 1) for m in marks]
        for batch in batches:
            i, v, w = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("i", "v", "w"))
            for k, m in enumerate(marks):
                own = i == k
                cell = np.searchsorted(m, v[own], "left") + np.searchsorted(m, v[own], "right")
                totals[k] += np.bincount(cell, w[own], len(totals[k]))
        for k, total in enumerate(totals):
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.full(len(held), k), pa.int32()), "cell": pa.array(held, pa.int32()),
                                              "n": pa.array(total[held].astype("int64"), pa.int64())})

    found: dict[int, list[tuple[int, int]]] = {i: [] for i in range(len(cuts))}
    for r in values.mapInArrow(count, "i int, cell int, n long").groupBy("i", "cell").agg(F.sum("n").alias("n")).collect():
        found[r["i"]].append((r["cell"], r["n"]))
    return {i: sorted(cells) for i, cells in found.items()}


def exact_quantiles_counted(df: DataFrame, cols: list[str], probs: list[float], weight: str | None = None
                            ) -> tuple[dict[str, dict[float, float | None]], dict[str, int]]:
    """Exact linearly interpolated quantiles of many columns.

    With ``weight``, a column of positive whole numbers, a row counts as that many equal rows.

    A rank is searched in an interval of values, at first the whole column.  Each round
    takes values from a sketch of the interval as cuts and counts what lies on and
    between them.  The rank then lies on a cut, however often that value repeats, or in
    a smaller interval between two, and the next round counts only the values in
    there.  Null and NaN take no part.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    values = df.select(w.cast("long").alias("w"), F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v"))
                                                                     for i, c in enumerate(cols)]))).filter("v IS NOT NULL AND NOT isnan(v)")
    grid = [k / STEPS for k in range(STEPS + 1)]
    ends: list[list[float]] = [[] for _ in cols]  # of the intervals searched
    inside = None
    sizes: list[int] = []
    open_ranks: set[tuple[int, int]] = set()
    found: dict[tuple[int, int], float] = {}
    under: dict[tuple[int, int], tuple[int, float | None]] = {}  # values before a rank's interval, and its lower end
    while open_ranks or not sizes:
        cells = values.withColumn("cell", _cell(ends))
        cells = cells.filter(inside) if inside else cells
        sketch = cells.groupBy("i", "cell").agg(F.percentile_approx("v", grid, 4 * STEPS).alias("at"))
        cuts = [set(e) for e in ends]
        for r in sketch.collect():
            cuts[r["i"]].update(r["at"])
        cuts = [sorted(c) for c in cuts]
        counts = _counts(cells.drop("cell"), cuts)
        if not sizes:
            sizes = [sum(n for _, n in counts[i]) for i in range(len(cols))]
            open_ranks = {(i, min(math.floor((n - 1) * p) + d, n - 1)) for i, n in enumerate(sizes) if n for p in probs for d in (0, 1)}
        between: dict[int, set[int]] = {i: set() for i in range(len(cols))}
        for i, rank in sorted(open_ranks):
            before, low = under.get((i, rank), (0, None))
            start = 0 if low is None else 2 * bisect_right(cuts[i], low)
            for cell, n in counts[i]:
                if cell >= start:
                    if rank < before + n:
                        break
                    before += n
            if cell % 2:
                found[i, rank] = cuts[i][cell // 2]
            else:
                between[i].add(cell // 2)
                under[i, rank] = before, cuts[i][cell // 2 - 1] if cell else None
        open_ranks -= found.keys()
        ends = [sorted({v for j in between[i] for v in cuts[i][max(0, j - 1):j + 1]}) for i in range(len(cols))]
        inside = "(i, cell) IN (" + ", ".join(f"({i}, {2 * bisect_left(ends[i], cuts[i][j]) if j < len(cuts[i]) else 2 * len(ends[i])})"
                                              for i in between for j in sorted(between[i])) + ")"
    out: dict[str, dict[float, float | None]] = {}
    for i, (c, n) in enumerate(zip(cols, sizes)):
        out[c] = {p: None for p in probs}
        for p in probs if n else []:
            h = (n - 1) * p
            f = math.floor(h)
            low, high = found[i, f], found[i, min(f + 1, n - 1)]
            out[c][p] = low + (h - f) * (high - low)
    return out, dict(zip(cols, sizes))


def winsorize_many(df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99, weight: str | None = None) -> tuple[DataFrame, dict]:
    """Clamps every column in ``cols`` to its global exact ``lo``/``hi`` quantiles in one batch; ``weight`` tells how many rows a row stands for."""
    q, _ = exact_quantiles_counted(df, cols, [lo, hi], weight)
    out = df.withColumns({c: clamp(F.col(c), q[c][lo], q[c][hi]) for c in cols})
    return out, {c: (q[c][lo], q[c][hi]) for c in cols}
