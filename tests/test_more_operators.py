"""Group imputation, period values, weighted peer means, balanced panels and text sources."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelspark.operators import panel as ops
from panelspark.sources.raw import read_delimited, type_by_header


def test_impute_group_mean_only_from_donors(spark):
    df = spark.createDataFrame([("Euro", 2001, "EMU", 0.9), ("Euro", 2001, "DEU", None), ("Krone", 2001, "DNK", None)],
                               "cur string, year int, c string, fx double")
    out = {r.c: r.fx for r in ops.impute_group_mean(df, "fx", ["cur", "year"], F.col("c") == "EMU").collect()}
    assert out == {"EMU": 0.9, "DEU": 0.9, "DNK": None}


def test_value_at_period(spark):
    df = spark.createDataFrame([("a", 2017, 1), ("a", 2018, 0), ("b", 2018, None), ("c", 2017, 1)],
                               "e string, t int, f int")
    out = {(r.e, r.t): r.f2018 for r in ops.value_at(df, "f", F.col("t") == 2018, ["e"], "f2018").collect()}
    assert out == {("a", 2017): 0.0, ("a", 2018): 0.0, ("b", 2018): None, ("c", 2017): None}


def test_weighted_peer_means_match_brute_force(spark):
    data = [("x", 1, 0.5, 10.0), ("x", 2, 0.7, 30.0), ("x", 3, None, 20.0), ("x", 4, 0.9, None), ("y", 5, 0.4, 5.0)]
    df = spark.createDataFrame(data, "g string, id int, rw double, a double")
    out = {r.id: r for r in ops.weighted_peer_means(df, "rw", "a", ["g"]).collect()}
    total = 10.0 + 30.0 + 20.0
    mean = (0.5 * 10 + 0.7 * 30) / total
    assert out[1].w_mean_rw == pytest.approx(mean)
    assert out[1].w_loo_rw == pytest.approx((0.7 * 30) / (total - 10))
    assert out[3].w_loo_rw is None and out[4].w_loo_rw is None
    assert out[5].w_loo_rw is None and out[5].w_mean_rw == pytest.approx(0.4)


def test_balanced_panel(spark):
    rows = [("a", t) for t in range(2001, 2004)] + [("b", 2001), ("b", 2003), ("c", 2001), ("c", 2002), ("c", 2003),
                                                      ("c", 2003)]
    df = spark.createDataFrame(rows, "e string, t int")
    kept = {r.e for r in ops.balanced_panel(df, "e", "t", 2001, 2003).collect()}
    assert kept == {"a", "c"}


def test_delimited_text_with_byte_order_mark_and_typing(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "macro.csv")
    # made-up macro export with a byte-order mark and an unnamed trailing column
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("Country Code,Closing Date,2001,\nDEU,2001-12-31,1.5,\nFRA,bad,x,\n")
    df = read_delimited(spark, path)
    assert df.columns == ["Country Code", "Closing Date", "2001"]
    typed = type_by_header(df, [("Date", "date"), (r"^\d{4}$", "double")]).collect()
    assert typed[0]["2001"] == 1.5 and typed[1]["2001"] is None and typed[1]["Closing Date"] is None
