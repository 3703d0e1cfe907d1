"""The fixed-effects estimators against dense dummy-variable regressions in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelspark.operators.regress import ModelSpec, betainc, fit


def _data(seed: int = 0, groups: int = 120, banks: int = 9):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        for b in rng.choice(banks, size=rng.integers(1, 5), replace=False):
            for _ in range(rng.integers(1, 3)):
                rows.append((g, int(b)))
    df = pd.DataFrame(rows, columns=["g", "b"])
    n = len(df)
    fe_g, fe_b = rng.normal(size=groups)[df.g], rng.normal(size=banks)[df.b]
    z = rng.normal(size=n) + 0.3 * fe_b
    w = rng.normal(size=n)
    u = rng.normal(size=n)
    x = 0.8 * z + 0.5 * u + 0.2 * fe_g + rng.normal(size=n)
    df["y"] = 1.5 * x - 0.7 * w + fe_g + fe_b + u
    df["x"], df["z"], df["w"] = x, z, w
    return df


def _dense_2sls(df, x_cols, z_cols, dummies, cluster):
    y = df.y.values
    d = [pd.get_dummies(df[c]).values.astype(float)[:, (1 if i else 0):] for i, c in enumerate(dummies)]
    X = np.column_stack([df[c].values for c in x_cols] + d)
    Z = np.column_stack([df[c].values for c in z_cols] + d)
    Pi = np.linalg.lstsq(Z, X, rcond=None)[0]
    Xh = Z @ Pi
    beta = np.linalg.lstsq(Xh, y, rcond=None)[0]
    e = y - X @ beta
    A = np.linalg.pinv(Xh.T @ Xh)
    meat = np.zeros((X.shape[1],) * 2)
    for _, idx in df.groupby(cluster).indices.items():
        s = Xh[idx].T @ e[idx]
        meat += np.outer(s, s)
    n, g, k = len(df), df[cluster].nunique(), len(x_cols)
    v = g / (g - 1) * (n - 1) / (n - k) * A @ meat @ A
    return beta[:k], np.sqrt(np.diag(v))[:k], e @ e, np.linalg.matrix_rank(np.column_stack(d)) + k


@pytest.mark.parametrize("fe", [["g", "b"], ["g"], ["b"]])
def test_two_stage_matches_dense(spark, fe):
    df = _data()
    beta, se, rss, rank = _dense_2sls(df, ["x", "w"], ["z", "w"], fe, "g")
    r = fit(spark.createDataFrame(df), ModelSpec(y="y", endog=["x"], instruments=["z"], exog=["w"], fe=fe, cluster="g"))
    assert r.estimate == pytest.approx(list(beta), rel=1e-8)
    assert r.std_error == pytest.approx(list(se), rel=1e-8)
    assert r.rss == pytest.approx(rss, rel=1e-8)
    assert r.rank == rank
    assert r.n_obs == len(df) and r.n_clusters == df.g.nunique()


def test_least_squares_with_intercept_and_first_stage(spark):
    df = _data(seed=1)
    sdf = spark.createDataFrame(df)
    r = fit(sdf, ModelSpec(y="y", exog=["x", "w"], intercept=True, cluster="b"))
    X = np.column_stack([np.ones(len(df)), df.x, df.w])
    assert r.estimate == pytest.approx(list(np.linalg.lstsq(X, df.y.values, rcond=None)[0]), rel=1e-9)
    iv = fit(sdf, ModelSpec(y="y", endog=["x"], instruments=["z"], exog=["w"], fe=["g", "b"], cluster="g"))
    d = [pd.get_dummies(df[c]).values.astype(float)[:, (1 if i else 0):] for i, c in enumerate(["g", "b"])]
    Z = np.column_stack([df.z, df.w] + d)
    pi = np.linalg.lstsq(Z, df.x.values, rcond=None)[0]
    assert iv.first_stages[0].coefficient[0] == pytest.approx(pi[0], rel=1e-8)
    assert iv.first_stages[0].f_stat > 10


def test_planted_coefficient_recovered_where_ols_is_biased(spark):
    df = _data(seed=2, groups=400)
    sdf = spark.createDataFrame(df)
    iv = fit(sdf, ModelSpec(y="y", endog=["x"], instruments=["z"], exog=["w"], fe=["g", "b"], cluster="g"))
    ols = fit(sdf, ModelSpec(y="y", exog=["x", "w"], fe=["g", "b"], cluster="g"))
    assert abs(iv.estimate[0] - 1.5) < 3 * iv.std_error[0]
    assert abs(ols.estimate[0] - 1.5) > abs(iv.estimate[0] - 1.5)


def test_collinear_term_is_null_and_unidentified_model_is_null(spark):
    df = _data(seed=3)
    df["w2"] = 2 * df.w
    df["zero"] = 0.0
    sdf = spark.createDataFrame(df)
    r = fit(sdf, ModelSpec(y="y", exog=["x", "w", "w2"], fe=["g"], cluster="g"))
    assert r.estimate[2] is None and r.estimate[0] is not None
    u = fit(sdf, ModelSpec(y="y", endog=["x"], instruments=["zero"], exog=["w"], fe=["g"], cluster="g"))
    assert u.estimate == [None, None] and u.n_obs == len(df)


def test_terms_that_two_effects_absorb_are_null(spark):
    df = _data(seed=4)
    df["flag"] = (df.b % 2).astype(float) * 1000.3  # constant within b
    sdf = spark.createDataFrame(df)
    r = fit(sdf, ModelSpec(y="y", exog=["x", "flag"], fe=["g", "b"], cluster="g"))
    assert r.estimate[0] is not None and r.estimate[1] is None
    u = fit(sdf, ModelSpec(y="y", endog=["x"], instruments=["flag"], exog=["w"], fe=["g", "b"], cluster="g"))
    assert u.estimate == [None, None] and u.rss is None and u.adj_r2 is None
    dummies = np.column_stack([pd.get_dummies(df[c]).values.astype(float) for c in ("g", "b")])
    assert u.rank == np.linalg.matrix_rank(dummies) + 2
    assert [(s.endogenous, s.instruments, s.coefficient, s.f_stat) for s in u.first_stages] == [("x", ["flag"], [None], None)]


@pytest.mark.parametrize("direct", [2048, 10])
def test_many_levels_match_dense_and_leave_nothing_cached(spark, monkeypatch, direct):
    import panelspark.operators.absorb as a

    monkeypatch.setattr(a, "DIRECT_LIMIT", direct)
    rng = np.random.default_rng(5)
    n, levels = (3000, 600) if direct > 10 else (600, 20)
    df = pd.DataFrame({"g": rng.integers(0, 2 * levels, n), "b": rng.integers(0, levels, n)})
    df["x"], df["w"] = rng.normal(size=n), rng.normal(size=n)
    df["y"] = 2 * df.x - df.w + 0.01 * df.g + np.sin(df.b) + rng.normal(size=n)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    r = fit(spark.createDataFrame(df), ModelSpec(y="y", exog=["x", "w"], fe=["g", "b"], cluster="g"))
    dense = np.column_stack([df.x, df.w, *[pd.get_dummies(df[c]).values.astype(float) for c in ("g", "b")]])
    assert r.estimate == pytest.approx(list(np.linalg.lstsq(dense, df.y.values, rcond=None)[0][:2]), rel=1e-7)
    assert r.rank == np.linalg.matrix_rank(dense)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_student_t_tail():
    # two-sided p of t = 2.0 with 10 degrees of freedom
    assert betainc(5.0, 0.5, 10.0 / (10.0 + 4.0)) == pytest.approx(0.07338803477074723, rel=1e-10)
