"""Size proofs from the plan: small scans broadcast without a job, generators need a count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelspark.operators.joins import broadcast_if_small
from panelspark.operators.sizes import estimated_bytes


def _is_broadcast(df) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_scan_estimate_bounds_rows(spark, small_dir):
    codes = spark.read.parquet(os.path.join(small_dir, "country_codes.parquet"))
    est = estimated_bytes(codes.where(F.col("iso3").isNotNull()).groupBy("iso3").count())
    assert est is not None and 0 < est < 1 << 20
    assert _is_broadcast(broadcast_if_small(codes))


def test_generator_has_no_estimate(spark):
    df = spark.range(3).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("v"))
    assert estimated_bytes(df) is None
    # Without a planned bound the row count decides.
    assert _is_broadcast(broadcast_if_small(df))
    assert not _is_broadcast(broadcast_if_small(df, limit=5))
