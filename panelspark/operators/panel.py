"""Panel (entity x time) window operators.

Frames and lags count rows, not calendar periods.  Every window is partitioned
by an entity or group key; none runs over an unpartitioned frame.  For coarse
keys where one group can be very large (a country-year, a whole panel) the
statistics are computed with ``groupBy`` and joined back, which pre-aggregates
map-side, instead of a window that would gather the group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import if_else


def _w(by: list[str], order_by: list[Column] | list[str]) -> Window:
    return Window.partitionBy(*by).orderBy(*order_by)


def lag_diff(c: str, n: int, by: list[str], order_by: list) -> Column:
    """Value minus its n-th previous row's value in the entity's order."""
    return F.col(c) - F.lag(c, n).over(_w(by, order_by))


def rolling_mean_strict(c: str, width: int, by: list[str], order_by: list, lead: int = 0) -> Column:
    """Mean over a row frame of ``width`` rows, null unless every row exists and is non-null.

    ``lead`` rows after the current one are included (a centred window of even
    width leans forward: width 6 uses t-2..t+3 with lead 3).
    """
    w = _w(by, order_by).rowsBetween(-(width - 1 - lead), lead)
    return F.when(F.count(F.col(c)).over(w) == width, F.avg(c).over(w))


def rolling_mean_skipna(c: str, width: int, by: list[str], order_by: list) -> Column:
    """Trailing mean of non-null values; needs ``width`` rows in the frame and one value."""
    w = _w(by, order_by).rowsBetween(-(width - 1), 0)
    return F.when(F.count(F.lit(1)).over(w) == width, F.avg(c).over(w))


def rolling_sd_skipna(c: str, width: int, by: list[str], order_by: list) -> Column:
    """Trailing sample sd of non-null values; needs ``width`` rows and two values."""
    w = _w(by, order_by).rowsBetween(-(width - 1), 0)
    return F.when((F.count(F.lit(1)).over(w) == width) & (F.count(F.col(c)).over(w) >= 2),
                  F.stddev_samp(c).over(w))


def backfill(c: str, by: list[str], order_by: list[str]) -> Column:
    """Fills a null with the next non-null value in order; trailing nulls remain.

    Implemented as ``last(ignorenulls)`` over a running frame in reversed order
    (all rows from the current one to the end), so the window stays linear.
    """
    rev = [F.col(o).desc_nulls_first() for o in order_by]
    w = Window.partitionBy(*by).orderBy(*rev).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(F.col(c), ignorenulls=True).over(w)


def group_stats(df: DataFrame, by: list[str], aggs: dict[str, Column], broadcast: bool = False) -> DataFrame:
    """Attaches group aggregates to every row by ``groupBy`` + join (partial aggregation).

    Group keys match null-safely, so rows with a null key get the statistics of
    the null group, as a grouped computation would give.  With ``broadcast``
    (for coarse keys such as country-year) the statistics are broadcast after a
    size check, so the rows are not shuffled for the join.
    """
    from panelspark.operators.joins import broadcast_if_small

    stats = df.groupBy(*by).agg(*[v.alias(k) for k, v in aggs.items()])
    if broadcast:
        stats = broadcast_if_small(stats)
    renamed = {k: f"__g_{k}" for k in by}
    s2 = stats.withColumnsRenamed(renamed)
    cond = None
    for k in by:
        e = F.col(k).eqNullSafe(F.col(renamed[k]))
        cond = e if cond is None else cond & e
    return df.join(s2, cond, "left").drop(*renamed.values())


def loo_mean(x: Column, n: Column, mean: Column) -> Column:
    """Leave-one-out mean (n * mean - x) / (n - 1); null when undefined."""
    return F.when((n - 1 != 0) & x.isNotNull() & mean.isNotNull(), (n * mean - x) / (n - 1))


def ever_treated(flag_mean: Column) -> Column:
    """1 if the entity's mean flag is positive, 0 if not, null if the flag is always null."""
    return if_else(flag_mean > 0, F.lit(1), F.lit(0)).cast("int")


def transition_flags(df: DataFrame, flag: str, entity: str, time: str) -> DataFrame:
    """Event flags around a 0 -> 1 switch, by entity in time order.

    change = flag - previous flag; introduction = 1 after a change of 1, else
    change; post = treated and past the introduction window; pre = untreated.
    """
    w = _w([entity], [time])
    f = F.col(flag)
    change = f - F.lag(f, 1).over(w)
    out = df.withColumn("change", change.cast("int"))
    prev_change = F.lag("change", 1).over(w)
    out = out.withColumn("introduction", if_else(prev_change == 1, F.lit(1), F.col("change")).cast("int"))
    post = (F.when((f == 1) & (F.col("introduction") == 0), F.lit(1))
            .when((f == 0) | (F.col("introduction") == 1), F.lit(0)))
    pre = F.when(f == 1, F.lit(0)).when(f == 0, F.lit(1))
    return out.withColumn("post", post.cast("int")).withColumn("pre", pre.cast("int"))


def event_time_bins(df: DataFrame, flag: str, entity: str, time: str, width: int = 3, bins: int = 4) -> DataFrame:
    """Dummies for rows 0..width-1, width..2*width-1, ... after an entity's first 0 -> 1 switch.

    Positions count rows.  Entities without a switch get 0 everywhere, except
    those already treated on their first row, whose bins are null.
    """
    w = _w([entity], [time])
    g = Window.partitionBy(entity)
    pos = F.row_number().over(w)
    out = df.withColumn("__pos", pos).withColumn("__prev", F.lag(flag, 1).over(w))
    is_switch = (F.col(flag) == 1) & (F.col("__prev") == 0)
    out = out.withColumn("__switch_pos", F.min(F.when(is_switch, F.col("__pos"))).over(g))
    out = out.withColumn("__first_flag", F.min(F.when(F.col("__pos") == 1, F.col(flag))).over(g))
    k = F.col("__pos") - F.col("__switch_pos")
    out = out.withColumn("k", k.cast("int"))
    for i in range(bins):
        lo, hi = i * width, (i + 1) * width - 1
        inside = F.col("k").between(lo, hi)
        val = (F.when(F.col("__switch_pos").isNotNull(), F.when(inside, 1).otherwise(0))
               .when(F.col("__first_flag") == 1, F.lit(None))
               .otherwise(0))
        out = out.withColumn(f"bin{i + 1}", val.cast("int"))
    return out.drop("__pos", "__prev", "__switch_pos", "__first_flag")


def center(df: DataFrame, cols: list[str], prefix: str = "c_") -> DataFrame:
    """Subtracts each column's mean over its non-null rows of the whole table.

    One global aggregate (partial per partition, one tiny final row) gives the
    means; they return to the plan as literals, so there is neither a join nor
    an unpartitioned window.
    """
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({f"{prefix}{c}": F.col(c) - F.lit(row[c]).cast("double") for c in cols})


def impute_group_mean(df: DataFrame, col: str, by: list[str], donors: Column) -> DataFrame:
    """Fills a missing value with the mean of its group's donor rows (others stay missing).

    The donor means are a partial aggregate joined back on the group key.
    """
    stats = df.where(donors).groupBy(*by).agg(F.avg(col).alias("__donor_mean"))
    return df.join(stats, by, "left").withColumn(col, F.coalesce(F.col(col), F.col("__donor_mean"))).drop("__donor_mean")


def value_at(df: DataFrame, col: str, where: Column, entity: list[str], out: str) -> DataFrame:
    """Puts each entity's value in the selected period on all its rows; null if that value is null."""
    picked = df.where(where).groupBy(*entity).agg(
        F.when(F.count(F.lit(1)) == F.count(col), F.avg(col)).alias(out))
    return df.join(picked, entity, "left")


def weighted_peer_means(df: DataFrame, x: str, weight: str, by: list[str]) -> DataFrame:
    """Weighted group mean of ``x`` and its leave-one-out version per row.

    The weighted mean skips rows where x or the weight is null; rows with a null
    x still count in the weight total, as peers valued at zero.
    """
    g = group_stats(df, by, {"__w_total": F.sum(weight), "__wx_total": F.sum(F.col(x) * F.col(weight))})
    total, wx = F.col("__w_total"), F.col("__wx_total")
    own_w, own_x = F.col(weight), F.col(x)
    mean = F.coalesce(F.when(total != 0, wx / total), F.lit(0.0))
    loo = F.when(own_x.isNotNull() & own_w.isNotNull() & ((total - own_w) != 0),
                 (mean * total - own_x * own_w) / (total - own_w))
    return g.withColumn(f"w_mean_{x}", mean).withColumn(f"w_loo_{x}", loo).drop("__w_total", "__wx_total")


def balanced_panel(df: DataFrame, entity: str, time: str, lo: int, hi: int) -> DataFrame:
    """Rows of entities observed in every period lo..hi (distinct periods counted by aggregate)."""
    inside = df.where(F.col(time).between(lo, hi))
    full = inside.groupBy(entity).agg(F.countDistinct(time).alias("__n")).where(F.col("__n") == hi - lo + 1)
    return inside.join(full.select(entity), entity, "left_semi")
