"""Small operators on rows whose results are worked out by hand."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.numeric import round_even
from panelspark.functions.text import composite_key, flag_since
from panelspark.operators.describe import summarize
from panelspark.operators.joins import attach_aggregate, join_all, natural_join
from panelspark.operators.panel import center
from panelspark.operators.pca import pca_index
from panelspark.sources.raw import read_delimited, read_sheet, tag_vintage


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*[F.col(c).asc_nulls_first() for c in order or df.columns[:1]]).collect()]


def test_expressions(spark):
    df = spark.createDataFrame([("a", 2004, 2005, 2.5), (None, 2005, 2005, 3.5), ("b", 2006, None, -2.5)], "k string, y int, s int, v double")
    found = df.select("y", composite_key("k", "y").alias("id"), flag_since("y", "s").alias("on"), round_even("v").alias("even"))
    assert rows(found) == [(2004, "a2004", 0, 2.0), (2005, "NA2005", 1, 4.0), (2006, "b2006", None, -2.0)]


def test_slices_join_in_one_shuffle_and_null_keys_match(spark):
    a = spark.createDataFrame([(1, "x"), (None, "n")], "k int, a string")
    b = spark.createDataFrame([(2, 2.0), (None, 9.0)], "k int, b double")
    c = spark.createDataFrame([(1, True)], "k int, c boolean")
    joined = join_all([a, b, c], ["k"])
    assert rows(joined) == [(None, "n", 9.0, None), (1, "x", None, True), (2, None, 2.0, None)]
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    with pytest.raises(ValueError):
        join_all([a, a], ["k"])


def test_joins_on_shared_columns_and_of_aggregates(spark):
    left = spark.createDataFrame([(1, "a", 5), (2, None, 6)], "k int, g string, v int")
    assert rows(natural_join(left, spark.createDataFrame([(1, "a", 7), (1, "b", 8)], "k int, g string, w int"))) == [(1, "a", 5, 7)]
    means = spark.createDataFrame([("a", 1.0), (None, 2.0)], "g string, mean double")
    assert rows(attach_aggregate(left, means, ["g"])) == [(1, "a", 5, 1.0), (2, None, 6, 2.0)]


def test_description_and_centring(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, 4.0), (None, None)], "a double, b double")
    assert rows(summarize(df, ["a", "b"])) == [(0, "a", 2, 2.0, pytest.approx(2 ** 0.5), 1.0, 3.0), (1, "b", 1, 4.0, None, 4.0, 4.0)]
    assert sorted(r.c_a for r in center(df, ["a"]).dropna(subset=["a"]).collect()) == [-1.0, 1.0]


def test_first_component_points_along_its_anchor(spark):
    points = np.random.default_rng(3).normal(size=(40, 3)) @ np.array([[1, -1, 0.5], [0, 0.3, 0], [0, 0, 0.2]])
    df = spark.createDataFrame([*map(tuple, points.tolist()), (1.0, None, 2.0)], "a double, b double, c double")
    scaled = (points - points.mean(0)) / points.std(0, ddof=1)
    axis = np.linalg.svd(scaled)[2][0]
    expected = scaled @ (axis * np.sign(axis[1]))
    found = pca_index(df, ["a", "b", "c"], anchor="b").collect()
    assert [r.pc1 for r in found if r.b is not None] == pytest.approx(expected) and [r.pc1 for r in found if r.b is None] == [None]


def test_text_files_with_marks_banners_and_blank_headers(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8-sig") as file:
        file.write("key,value,\nAll rights reserved,,\nA1,2,\nB2,3,\n")
    path = os.path.join(folder, "a.csv")
    assert read_delimited(spark, path).columns == ["key", "value"]
    assert rows(read_sheet(spark, path, "key", "^[A-Z][0-9]$")) == [("A1", "2"), ("B2", "3")]
    tagged = tag_vintage(spark.createDataFrame([("f10",), ("f2",), ("f3",)], "source_file string"), ["f2", "f10"])
    assert rows(tagged) == [("f10", 2), ("f2", 1), ("f3", None)]
