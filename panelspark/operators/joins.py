"""Join operators: lookups, null-safe full joins, occurrence pairing, id harmonisation.

Broadcasting is only used behind a size check: a dimension table is broadcast
when its planned size bounds it under ``BROADCAST_BYTE_LIMIT`` (no job), or
else when a row count puts it under ``BROADCAST_ROW_LIMIT``; otherwise the join
is left to Spark's shuffle join and adaptive execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.numbering import MAX_GROUP_ROWS, number_within
from panelspark.operators.sizes import estimated_bytes

BROADCAST_ROW_LIMIT = 2_000_000
# A side whose planned size is at most this many bytes is broadcast without counting it
# (planned from compressed file bytes, so the table in memory may be a few times larger).
BROADCAST_BYTE_LIMIT = 32 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Marks ``df`` for broadcast when its size is proven small.

    The proof is the planned size (no job) when it is an upper bound under
    ``BROADCAST_BYTE_LIMIT``; otherwise the row count, which must be at most
    ``limit``.  Pass ``rows`` when the count is already known.  Larger inputs
    are returned unmarked, so Spark plans a shuffle join for them.
    """
    if rows is None:
        est = estimated_bytes(df)
        if est is not None and est <= BROADCAST_BYTE_LIMIT:
            return F.broadcast(df)
    n = rows if rows is not None else df.count()
    return F.broadcast(df) if n <= limit else df


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two frames share."""
    on = [c for c in left.columns if c in set(right.columns)]
    if not on:
        raise ValueError("natural_join: no shared columns")
    return left.join(right, on, how)


def enrich(facts: DataFrame, dim: DataFrame, on: list[str] | dict[str, str], *, check_size: bool = True) -> DataFrame:
    """Left lookup of a dimension; null keys never match (unknown stays unknown).

    ``on`` is a list of shared names or a mapping fact column -> dim column.
    The dimension is broadcast when its size is proven small.
    """
    if isinstance(on, dict):
        renamed = dim
        for fcol, dcol in on.items():
            if fcol != dcol:
                renamed = renamed.withColumnRenamed(dcol, fcol)
        dim, keys = renamed, list(on)
    else:
        keys = list(on)
    dim = broadcast_if_small(dim) if check_size else dim
    return facts.join(dim, keys, "left")


def full_join(left: DataFrame, right: DataFrame, on: list[str], null_safe: bool = True) -> DataFrame:
    """Full outer join keeping unmatched rows of both sides, with merged key columns.

    With ``null_safe`` null keys match each other (``<=>``), and each key column is
    the first non-null of the two sides.
    """
    if not null_safe:
        return left.join(right, on, "full")
    lk = {k: f"__l_{k}" for k in on}
    rk = {k: f"__r_{k}" for k in on}
    l2 = left.withColumnsRenamed(lk)
    r2 = right.withColumnsRenamed(rk)
    cond = reduce(lambda a, b: a & b, [F.col(lk[k]).eqNullSafe(F.col(rk[k])) for k in on])
    j = l2.join(r2, cond, "full")
    merged = [F.coalesce(F.col(lk[k]), F.col(rk[k])).alias(k) for k in on]
    rest = [c for c in j.columns if c not in set(lk.values()) | set(rk.values())]
    return j.select(*merged, *rest)


def join_all(slices: list[DataFrame], on: list[str]) -> DataFrame:
    """Puts slices of columns side by side: one row for every key that any slice has.

    Each slice has one row per key and columns of its own.  They are stacked and
    aggregated by key, so any number of slices takes one shuffle, and null keys match
    each other as in any grouping.  If a slice repeats a key, the highest values count.
    """
    own = [c for s in slices for c in s.columns if c not in on]
    if len(set(own)) < len(own):
        raise ValueError("join_all: slices share columns besides the keys")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), slices)
    return stacked.groupBy(*on).agg(*[F.max(c).alias(c) for c in own])


def occurrence_index(df: DataFrame, by: list[str], order_by: list[Column], name: str = "occurrence",
                     max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Numbers each group's rows 1, 2, ... in the given order; a huge group is split over tasks."""
    return number_within(df, by, order_by, name, max_group_rows=max_group_rows)


def join_by_occurrence(left: DataFrame, right: DataFrame, keys: list[str],
                       left_order: list[Column], right_order: list[Column],
                       name: str = "occurrence", max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Pairs repeated keys by position: the i-th row of a key on the left with its i-th on the right.

    m and n rows of a key give max(m, n) rows, never m x n; an unmatched row
    pairs with nulls.  Each side is numbered by its own order.
    """
    l2 = occurrence_index(left, keys, left_order, name, max_group_rows)
    r2 = occurrence_index(right, keys, right_order, name, max_group_rows)
    return full_join(l2, r2, keys + [name], null_safe=True)


def harmonize_ids(df: DataFrame, id_col: str, crosswalk: DataFrame, old: str, new: str,
                  out: str = "bank_id", mapped: str = "mapped") -> DataFrame:
    """Maps identifiers through an old -> new crosswalk, one hop.

    Keeps an id already among the new ids; else takes the new id of a crosswalk
    row whose old id equals it; else keeps it.  ``mapped`` says whether the
    second rule applied.  Both lookups are de-duplicated to one row per key, so
    the join never multiplies rows, and broadcast behind a size check.
    """
    current = crosswalk.select(F.col(new).alias("__cur")).where(F.col("__cur").isNotNull()).distinct()
    hop = (crosswalk.where(F.col(old).isNotNull())
           .groupBy(F.col(old).alias("__old")).agg(F.min(new).alias("__new")))
    j = (df.join(broadcast_if_small(current), F.col(id_col) == F.col("__cur"), "left")
         .join(broadcast_if_small(hop), F.col(id_col) == F.col("__old"), "left"))
    is_mapped = F.col("__cur").isNull() & F.col("__new").isNotNull()
    return (j.withColumn(out, F.when(F.col("__cur").isNotNull(), F.col(id_col))
                         .when(F.col("__new").isNotNull(), F.col("__new"))
                         .otherwise(F.col(id_col)))
            .withColumn(mapped, is_mapped)
            .drop("__cur", "__old", "__new"))


def keep_members(df: DataFrame, other: DataFrame, on: list[str] | dict[str, str]) -> DataFrame:
    """Semi-join: rows whose key appears in ``other``."""
    if isinstance(on, dict):
        other = other.select(*[F.col(o).alias(f) for f, o in on.items()])
        on = list(on)
    return df.join(other.select(*on), on, "left_semi")


def drop_members(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Anti-join: rows whose key is absent from ``other``."""
    return df.join(other.select(*on), on, "left_anti")


def attach_aggregate(facts: DataFrame, agg: DataFrame, on: list[str]) -> DataFrame:
    """Joins per-group statistics back to the rows, null keys matching (left join)."""
    ak = {k: f"__a_{k}" for k in on}
    a2 = agg.withColumnsRenamed(ak)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(ak[k])) for k in on])
    return facts.join(a2, cond, "left").drop(*ak.values())


def full_join_small(big: DataFrame, small: DataFrame, on: list[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Full outer join of a large fact table with a small keyed table, without shuffling the facts.

    Written as a broadcast left join plus the small table's rows whose key the
    facts lack (an anti join against the facts' distinct keys, which
    pre-aggregate map-side).  Null keys never match.  Falls back to a shuffled
    full join when the small side is not proven small.
    """
    est = estimated_bytes(small)
    if est is None or est > BROADCAST_BYTE_LIMIT:
        if small.count() > limit:
            return big.join(small, on, "full")
    left = big.join(F.broadcast(small), on, "left")
    seen = big.select(*on).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on])).distinct()
    only_small = small.join(seen, on, "left_anti")
    return left.unionByName(only_small, allowMissingColumns=True)
