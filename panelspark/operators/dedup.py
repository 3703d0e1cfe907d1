"""De-duplication: exact repeats, first row per key, latest delivery per key.

First-row selection always takes an explicit total order; Spark rows have no
inherent order, and ``dropDuplicates`` would pick an arbitrary row.  The
``row_number() == 1`` filter is planned as a window group limit, so each
partition keeps only its top row per key before the final window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_exact_repeats(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per distinct ``key`` where rows equal in ``key`` are copies.

    With a key that identifies copies (file and row of a delivery) rows meet by key
    first.  Text columns make Spark sort for this step, so that each task sorts one
    part of the shuffled rows instead of a whole file before the shuffle too.
    """
    return df.repartition(*key).dropDuplicates(key) if key else df.dropDuplicates()


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keeps the whole first row of each key under a total order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_vintage(df: DataFrame, keys: list[str], vintage: str, tiebreak: list[Column]) -> DataFrame:
    """Keeps each key's row from the latest delivery (integer vintage, so 10 beats 9)."""
    return first_per_key(df, keys, [F.col(vintage).desc_nulls_last(), *tiebreak])


def pick_one_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Deterministic representative per key via ``min_by`` of a struct (a partial aggregate).

    Unlike a window this pre-aggregates map-side, so a key holding a third of
    all rows never gathers into one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"__v_{c}") for c in others])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("__p"))
    return agg.select(*keys, *[F.col(f"__p.__v_{c}").alias(c) for c in others])
