"""Operators on small hand-built rows, including nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions import (dayfirst_fiscal_parts, fiscal_year, if_else, method_family, name_key, parse_amount,
                                  parse_share, ratio, risk_weight, safe_log)
from panelspark.operators import panel as ops
from panelspark.operators.dedup import latest_vintage, pick_one_per_key
from panelspark.operators.describe import box_stats, exact_quantiles, exact_quantiles_multi, histogram, winsorize_many
from panelspark.operators.joins import full_join, full_join_small, harmonize_ids, join_by_occurrence


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_null_rules(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (4.0, 2.0), (-1.0, None)], "a double, b double")
    out = df.select(ratio("a", "b").alias("r"), safe_log("a").alias("l"),
                    if_else(F.col("a") > 2, F.lit(1), F.lit(0)).alias("f"),
                    risk_weight("a", "b").alias("rw")).collect()
    assert [r.r for r in out] == [None, None, 2.0, None]
    assert out[2].l == pytest.approx(math.log(4.0)) and out[3].l is None and out[0].l == 0.0
    assert [r.f for r in out] == [0, None, 1, 0]
    assert [r.rw for r in out] == [None, None, 2.0, None]


def test_text_parsing(spark):
    # made-up lender names, shares and commitments in the shapes the extracts use
    df = spark.createDataFrame(
        [("Big Bank \tGroup ", "12.5", "USD 12.50"), ("BIG BANK GROUP", "N/A", "1,200.00"),
         ("big bank  group", " 7 ", None), ("Other", "12d", "EUR 3"), ("Other", "-5", "x")],
        "name string, share string, commit string")
    out = df.select(name_key("name").alias("k"), parse_share("share").alias("s"),
                    parse_amount("commit").alias("c")).collect()
    assert {r.k for r in out[:3]} == {"bigbankgroup"}
    assert [r.s for r in out] == [12.5, None, 7.0, None, -5.0]
    assert [r.c for r in out] == [12.5, None, None, 3.0, None]


def test_dates_and_methods(spark):
    df = spark.createDataFrame([("31/12/2015", "AIRB"), ("31/03/2015", "IRB"), ("2014", "SA"), (None, "FIRB")],
                               "d string, m string")
    y, mo = dayfirst_fiscal_parts("d")
    out = df.select(y.alias("y"), mo.alias("mo"), method_family("m").alias("f"),
                    fiscal_year(F.lit(2020), F.lit(None).cast("int")).alias("fy")).collect()
    assert [r.y for r in out] == [2015, 2014, 2014, None]
    assert [r.mo for r in out] == [12, 3, None, None]
    assert [r.f for r in out] == ["IRB", "IRB", "A", "IRB"]
    assert out[0].fy == 2020


def test_null_safe_full_join_merges_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n"), (2, "b")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "k int, r string")
    out = rows(full_join(left, right, ["k"]), ["k", "l"])
    assert out == [(None, "n", "y"), (1, "a", "x"), (2, "b", None), (3, None, "z")]


def test_full_join_small_equals_full_join(spark):
    big = spark.createDataFrame([(1, 2001, 5.0), (1, 2001, 6.0), (None, 2001, 7.0), (2, 2002, 1.0)],
                                "k int, y int, v double")
    small = spark.createDataFrame([(1, 2001, "a"), (3, 2003, "c")], "k int, y int, s string")
    got = rows(full_join_small(big, small, ["k", "y"]), ["k", "y", "v"])
    want = rows(big.join(small, ["k", "y"], "full"), ["k", "y", "v"])
    assert got == want


def test_occurrence_pairing_gives_max_not_product(spark):
    t = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 20)], "id int, r int")
    b = spark.createDataFrame([(1, 5), (1, 6), (3, 7)], "id int, br int")
    out = join_by_occurrence(t, b, ["id"], [F.col("r").desc()], [F.col("br").desc()])
    got = rows(out.select("id", "occurrence", "r", "br"), ["id", "occurrence"])
    assert got == [(1, 1, 12, 6), (1, 2, 11, 5), (1, 3, 10, None), (2, 1, 20, None), (3, 1, None, 7)]


def test_harmonize_ids_one_hop(spark):
    cross = spark.createDataFrame([("N1", None), ("N2", "O2"), ("N3", "N2")], "new string, old string")
    df = spark.createDataFrame([("N1",), ("O2",), ("X",), ("N2",)], "id string")
    out = rows(harmonize_ids(df, "id", cross, "old", "new"), ["id"])
    # N2 is already current, so the N2 -> N3 hop never applies to it
    assert out == [("N1", "N1", False), ("N2", "N2", False), ("O2", "N2", True), ("X", "X", False)]


def test_latest_vintage_integer_order(spark):
    df = spark.createDataFrame([("b", 2001, 9, 1), ("b", 2001, 10, 5), ("b", 2001, 10, 3), ("c", 2001, 2, 1)],
                               "bank string, year int, vintage int, source_row long")
    w = rows(latest_vintage(df, ["bank", "year"], "vintage", [F.col("source_row")]), ["bank"])
    p = rows(pick_one_per_key(df.withColumn("nv", -F.col("vintage")), ["bank", "year"], ["nv", "source_row"])
             .select("bank", "year", "vintage", "source_row"), ["bank"])
    assert w == [("b", 2001, 10, 3), ("c", 2001, 2, 1)]
    assert p == w


def test_rolling_and_backfill(spark):
    df = spark.createDataFrame([("a", y, v) for y, v in [(1, 1.0), (2, None), (3, 3.0), (4, 5.0), (5, None)]],
                               "e string, t int, x double")
    out = df.select("t", ops.rolling_mean_strict("x", 3, ["e"], ["t"]).alias("strict"),
                    ops.rolling_mean_skipna("x", 3, ["e"], ["t"]).alias("skip"),
                    ops.rolling_sd_skipna("x", 3, ["e"], ["t"]).alias("sd"),
                    ops.backfill("x", ["e"], ["t"]).alias("fill"),
                    ops.lag_diff("x", 2, ["e"], ["t"]).alias("d2")).orderBy("t").collect()
    assert [r.strict for r in out] == [None, None, None, None, None]
    assert [r.skip for r in out] == [None, None, 2.0, 4.0, 4.0]
    assert out[1].sd is None
    assert [r.sd for r in out[2:]] == pytest.approx([math.sqrt(2.0)] * 3)
    assert [r.fill for r in out] == [1.0, 3.0, 3.0, 5.0, None]
    assert [r.d2 for r in out] == [None, None, 2.0, None, None]


def test_transition_flags_example(spark):
    df = spark.createDataFrame([("b", 2000 + i, v) for i, v in enumerate([0, 0, 1, 1, 1])], "e string, t int, f int")
    out = ops.transition_flags(df, "f", "e", "t").orderBy("t").collect()
    assert [r.change for r in out] == [None, 0, 1, 0, 0]
    assert [r.introduction for r in out] == [None, None, 1, 1, 0]
    assert [r.post for r in out] == [0, 0, 0, 0, 1]
    assert [r.pre for r in out] == [1, 1, 0, 0, 0]


def test_event_time_bins_example(spark):
    flags = [0] + [1] * 13
    df = spark.createDataFrame([("b", 2000 + i, v) for i, v in enumerate(flags)] +
                               [("c", 2000, 1), ("c", 2001, 1), ("d", 2000, 0)], "e string, t int, f int")
    out = ops.event_time_bins(df, "f", "e", "t")
    b = out.where("e = 'b'").orderBy("t").collect()
    assert [r.bin1 for r in b] == [0, 1, 1, 1] + [0] * 10
    assert [r.bin4 for r in b] == [0] * 10 + [1, 1, 1, 0]
    assert [r.k for r in b][:3] == [-1, 0, 1]
    assert {r.bin1 for r in out.where("e = 'c'").collect()} == {None}
    assert [r.bin2 for r in out.where("e = 'd'").collect()] == [0]


def test_leave_one_out_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    data = [("g%d" % (i % 3), i, float(v) if i % 5 else None) for i, v in enumerate(rng.normal(size=20))]
    df = spark.createDataFrame(data, "g string, id int, x double")
    g = ops.group_stats(df, ["g"], {"n": F.count(F.lit(1)), "s": F.sum("x"), "k": F.count("x")})
    out = {r.id: r for r in g.select("id", "x", ((F.col("s") - F.col("x")) / (F.col("k") - 1)).alias("loo")).collect()}
    for gid, i, x in data:
        if x is None:
            continue
        peers = [v for gg, j, v in data if gg == gid and j != i and v is not None]
        assert out[i].loo == pytest.approx(sum(peers) / len(peers))


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    import panelspark.operators.describe as d

    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(size=3000), 3)  # repeated values included
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    for steps in (d.STEPS, 10):  # a coarse sketch needs several rounds
        monkeypatch.setattr(d, "STEPS", steps)
        q, n = exact_quantiles(df, "v", probs)
        assert n == 3000
        for p in probs:
            assert q[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)
    multi = exact_quantiles_multi(df.withColumn("w", -F.col("v")), ["v", "w"], [0.01, 0.99])
    assert multi["v"][0.99] == pytest.approx(float(np.quantile(vals, 0.99)), rel=1e-12)
    assert multi["w"][0.01] == pytest.approx(float(np.quantile(-vals, 0.01)), rel=1e-12)


def test_exact_quantiles_of_a_value_that_fills_half_of_many_rows(spark):
    n = 3_000_000
    df = spark.range(n).select(F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("v"))
    vals = np.where(np.arange(n) % 2 == 0, 0.0, np.arange(n))
    probs = [0.01, 0.3, 0.5, 0.62, 0.99]
    q, _ = exact_quantiles(df, "v", probs)
    assert [q[p] for p in probs] == pytest.approx([float(np.quantile(vals, p)) for p in probs], rel=1e-12)
    assert exact_quantiles(df.where("v < 0"), "v", [0.5]) == ({0.5: None}, 0)


def test_winsorize_keeps_nulls(spark):
    df = spark.createDataFrame([(float(i),) for i in range(101)] + [(None,)], "v double")
    out, bounds = winsorize_many(df, ["v"])
    assert bounds["v"] == (pytest.approx(1.0), pytest.approx(99.0))
    vals = [r.v for r in out.collect()]
    assert None in vals and min(v for v in vals if v is not None) == 1.0


def test_histogram_and_box(spark):
    vals = [0.1, 0.2, 0.2, 0.5, 0.9, 1.0, 3.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    h = histogram(df, "v", 30).collect()
    assert sum(r["count"] for r in h) == len(vals)
    w = (3.0 - 0.1) / 29
    for r in h:
        inside = [v for v in vals if (r.j - 0.5) * w < v <= (r.j + 0.5) * w]
        assert r["count"] == len(inside)
    b = box_stats(df, "v").first()
    q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    assert b.q1 == pytest.approx(q1) and b.q3 == pytest.approx(q3)
    assert b.upper_whisker == max(v for v in vals if v <= q3 + 1.5 * (q3 - q1))
    assert b.n_outliers == sum(1 for v in vals if v > q3 + 1.5 * (q3 - q1) or v < q1 - 1.5 * (q3 - q1))
    one = histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v").collect()
    assert [(r.center, r["count"]) for r in one] == [(2.0, 2)]
