"""Numbering inside groups: the split path for huge groups equals the plain window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelspark.operators.numbering import number_within


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        # Half the rows share one key; null keys and null order values are mixed in.
        k = 1 if rng.random() < 0.5 else rng.choice([2, 3, None, 4, 5])
        d = rng.choice([10, None]) if k in (2, None) else 10
        rows.append((k, d, i % 1700, rng.choice(["a", "b", None]), i))
    return spark.createDataFrame(rows, "k bigint, d bigint, r int, f string, id int").repartition(6)


def _order():
    return [F.col("r").desc(), F.col("f").desc_nulls_last(), F.col("id")]


def _expected(df):
    w = Window.partitionBy("k", "d").orderBy(*_order())
    return {r.id: r.o for r in df.withColumn("o", F.row_number().over(w)).collect()}


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_split_path_equals_window(spark, skewed, parts):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = number_within(skewed, ["k", "d"], _order(), "o", max_group_rows=100, partitions=parts)
        assert got.columns == skewed.columns + ["o"]
        assert {r.id: r.o for r in got.collect()} == _expected(skewed)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_small_groups_use_window(spark, skewed):
    got = number_within(skewed, ["k", "d"], _order(), "o")
    assert "Window" in got._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.o for r in got.collect()} == _expected(skewed)


def test_occurrence_pairing_split_path_on_odd_tables(spark, odd_dir):
    import os

    from panelspark.operators.dedup import drop_exact_repeats
    from panelspark.operators.joins import join_by_occurrence

    keys = ["tranche_id", "deal_id"]
    t = drop_exact_repeats(spark.read.parquet(os.path.join(odd_dir, "tranche_slices.parquet")),
                           ["source_file", "source_row"]).select(
        *keys, F.col("source_row").alias("t_row"), F.col("source_file").alias("t_file"))
    b = drop_exact_repeats(spark.read.parquet(os.path.join(odd_dir, "borrower_slices.parquet")),
                           ["source_file", "source_row"]).select(
        *keys, F.col("source_row").alias("b_row"), F.col("source_file").alias("b_file"))
    lo = [F.col("t_row").desc(), F.col("t_file").desc()]
    ro = [F.col("b_row").desc(), F.col("b_file").desc()]
    window = join_by_occurrence(t, b, keys, lo, ro)
    split = join_by_occurrence(t, b, keys, lo, ro, max_group_rows=1)
    cols = window.columns
    assert split.columns == cols
    assert window.count() == split.count()
    assert split.select(*cols).exceptAll(window.select(*cols)).count() == 0
    assert window.select(*cols).exceptAll(split.select(*cols)).count() == 0
