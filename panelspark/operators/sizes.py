"""Size proofs taken from the query plan, so small inputs need no counting job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or ``None`` where it is no bound.

    Without cost-based statistics the estimate starts from the bytes of the
    files scanned and keeps that row count through filters, aggregates and
    joins (only projections rescale it by row width), so it bounds the rows;
    Spark's own broadcast choice uses the same figure.  The analysed plan is
    used, which exists as soon as the DataFrame does, so no optimisation pass
    is spent on it; before column pruning its figure is only larger.  File bytes are
    compressed, so callers leave room for expansion in their limits.  A
    generator (explode, inline) can multiply rows, so plans with one get
    ``None``.
    """
    plan = df._jdf.queryExecution().analyzed()
    if "Generate " in plan.toString():
        return None
    return int(str(plan.stats().sizeInBytes()))
