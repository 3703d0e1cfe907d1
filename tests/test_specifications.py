"""Every lending model, restated by hand on the collected panel and fitted with explicit dummies."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators.regress import fit_many
from panelspark.operators.terms import moderated, term, with_terms
from panelspark.plans import models, panel
from panelspark.plans.workspace import workspace

X5 = ["deposit_ratio", "loans_ratio", "nii_ratio", "gdp_growth", "policy_rate"]
X6, X7 = [*X5, "log_assets"], [*X5, "log_assets", "leverage"]


@pytest.fixture(scope="module")
def loans(spark, small_dir):
    """The panel with centred variables (over all its rows) and the two samples as masks."""
    df = panel.build_loan_panel(spark, small_dir).toPandas()
    for name in ("rw", "log_assets", "asset_share_gdp", "log_supervisors", "supervisors_share_credit", "freq_onsite", "roa", "npl_ratio", "capital_ratio"):
        df[f"c_{name}"] = df[name] - df[name].mean()
    plain = lambda c: c.str.strip().str.upper()
    abroad = df.borrower_country.notna() & df.lender_country.notna() & (plain(df.borrower_country) != plain(df.lender_country))
    df["base"] = abroad & (df.year > 2000)
    df["main"] = df.base & (df.ever_irb == 1)
    return df


def dense(df, y, endog, instruments, controls, fe, cluster):
    """Two-stage least squares with dummies on complete rows: estimates, clustered errors and number of rows."""
    named = {"y": df[y], "cluster": df[cluster], **{f"f{i}": df[f] for i, f in enumerate(fe)},
             **{f"e{i}": v for i, v in enumerate(endog)}, **{f"z{i}": v for i, v in enumerate(instruments)}, **{f"x{i}": v for i, v in enumerate(controls)}}
    d = pd.DataFrame(named).replace([np.inf, -np.inf], np.nan).dropna()
    dummies = [pd.get_dummies(d[f"f{i}"]).to_numpy(float) for i in range(len(fe))] or [np.ones((len(d), 1))]
    dummies = np.concatenate(dummies, 1)
    out = lambda m: m - dummies @ np.linalg.lstsq(dummies, m, rcond=None)[0]
    column = lambda letter, n: out(d[[f"{letter}{i}" for i in range(n)]].to_numpy(float)) if n else np.zeros((len(d), 0))
    e, z, c, left = column("e", len(endog)), column("z", len(instruments)), column("x", len(controls)), out(d.y.to_numpy(float))
    x, z = np.concatenate([e, c], 1), np.concatenate([z if instruments else e, c], 1)
    size = np.linalg.norm(x, axis=0)
    z = z / np.maximum(np.linalg.norm(z, axis=0), 1e-12)
    fitted = z @ np.linalg.lstsq(z, x, rcond=None)[0]
    beta = np.linalg.lstsq(fitted / size, left, rcond=None)[0] / size
    scores = pd.DataFrame(fitted * (left - x @ beta)[:, None]).groupby(d.cluster.to_numpy()).sum().to_numpy()
    bread, g, n, k = np.linalg.pinv((fitted / size).T @ (fitted / size)) / np.outer(size, size), d.cluster.nunique(), len(d), x.shape[1]
    return beta, np.sqrt(np.diag(bread @ scores.T @ scores @ bread) * g / (g - 1) * (n - 1) / (n - k)), n


def specifications(df):
    """Query and model: sample, terms of interest, their instruments, controls, effects and clusters."""
    both, basel = ["bvdid", "tranche_id"], df.basel
    rw, size, systemic = df.c_rw, df.c_log_assets, df.c_asset_share_gdp
    own = lambda names: [df[n] for n in names]
    by = lambda m: ([rw, rw * m], [basel, basel * m])
    return {
        ("fe_ols_risk_weight_loans", ""): ("main", [df.rw], [], own(X7), both, "tranche_id"),
        ("fe_iv_risk_weight_loans", ""): ("main", [df.rw], [basel], own(X7), both, "tranche_id"),
        ("fe_iv_irb_lending", ""): ("main", [df.irb], [basel], own(X7), both, "tranche_id"),
        ("fe_iv_bank_clusters", ""): ("main", [df.rw], [basel], own(X7), both, "bvdid"),
        ("fe_iv_all_banks", ""): ("base", [df.rw], [basel], own(X7), both, "tranche_id"),
        ("fe_ols_rw_irb_banks", ""): ("irb", [df.rw], [], own(X7), both, "tranche_id"),
        ("moderated_iv_bank_size", "linear"): ("main", *by(size), own(X7), both, "tranche_id"),
        ("moderated_iv_bank_size", "quadratic"): ("main", [rw, rw * size, rw * size ** 2], [basel, basel * size, basel * size ** 2],
                                                  [*own(X7), size ** 2], both, "tranche_id"),
        ("moderated_iv_systemic_size", "linear"): ("main", *by(systemic), own([*X7, "asset_share_gdp"]), both, "tranche_id"),
        ("moderated_iv_systemic_size", "quadratic"): (
            "main", [rw, rw * systemic, rw * systemic ** 2], [basel, basel * systemic, basel * systemic ** 2],
            [*own([*X5, "leverage", "asset_share_gdp"]), systemic ** 2], both, "tranche_id"),
        **{("moderated_iv_supervision", m): ("main", *by(df[f"c_{m}"]), own(X7), both, "tranche_id")
           for m in ("log_supervisors", "supervisors_share_credit", "freq_onsite")},
        ("moderated_iv_supervision", "cb_supervisor"): (
            "main", [df.rw, df.rw * df.cb_supervisor], [basel, basel * df.cb_supervisor], own(X7), both, "tranche_id"),
        ("fe_ladder_iv", "bank"): ("base", [df.rw], [basel], [], ["bvdid"], "tranche_id"),
        ("fe_ladder_iv", "tranche"): ("base", [df.rw], [basel], [], ["tranche_id"], "tranche_id"),
        ("backup_specifications", "ols_no_controls"): ("base", [df.rw], [], [], both, "tranche_id"),
        ("backup_specifications", "iv_x6_profit_capital"): (
            "base", [df.rw], [basel], own([*X6, "roa", "npl_ratio", "capital_ratio"]), both, "tranche_id"),
        ("backup_specifications", "moderated_npl_ratio"): ("base", *by(df.c_npl_ratio), own([*X6, "npl_ratio"]), both, "tranche_id"),
        ("backup_specifications", "size_x_systemic"): (
            "base", [rw, rw * size, rw * systemic, rw * size * systemic], [basel, basel * size, basel * systemic, basel * size * systemic],
            [*own([*X6, "asset_share_gdp"]), size * systemic], both, "tranche_id"),
        ("backup_specifications", "irb_iv"): ("base", [df.irb], [basel], own(X6), both, "tranche_id"),
    }


def test_models_match_their_restatements(spark, small_dir, loans):
    ws, found, wanted = workspace(spark, small_dir), {}, specifications(loans)
    for query in dict.fromkeys(q for q, _ in wanted if q != "backup_specifications"):
        found |= {(query, name): result for name, _, result in models.fits(ws, query)}
    earlier = [(name, frame, spec) for name, frame, spec in models.catalogue()["backup_specifications"](ws) if ("backup_specifications", name) in wanted]
    found |= zip([("backup_specifications", name) for name, *_ in earlier], fit_many(earlier[0][1], [spec for *_, spec in earlier]))
    loans["irb_banks"] = loans.base & (loans.irb == 1)
    identified = 0
    for key, (sample, endog, instruments, controls, fe, cluster) in wanted.items():
        rows = loans["irb_banks" if sample == "irb" else sample]
        pick = lambda columns: [c[rows].astype(float) for c in columns]
        beta, errors, n = dense(loans[rows], "log_amount", pick(endog), pick(instruments), pick(controls), fe, cluster)
        result = found[key]
        assert result.n_obs == n, key
        if None not in result.estimate:
            identified += 1
            assert result.estimate == pytest.approx(beta, rel=1e-4), key
            assert result.std_error == pytest.approx(errors, rel=1e-4), key
    assert identified >= 10


def test_bank_level_models_find_planted_effects(spark, small_dir):
    """The given tables need not identify these models, so their specifications run on made-up bank-years."""
    specs = {name: spec for name, _, spec in models.catalogue()["bank_level_iv_outcomes"](workspace(spark, small_dir))}
    assert list(specs) == ["log_zscore", "roa_mean3", "roa_sd3", "leverage_mean3", "log_assets", "log_equity", "log_leverage"]
    rng, banks, years = np.random.default_rng(4), 80, 12
    df = pd.DataFrame({"bvdid": np.repeat([f"b{i}" for i in range(banks)], years), "year": np.tile(np.arange(2003, 2003 + years), banks)})
    noise = lambda: rng.normal(size=len(df))
    hidden, df["basel"] = noise(), (df.year > 2003 + np.repeat(rng.integers(0, years, banks), years)).astype(int)
    df["rw"] = 1 - 0.5 * df.basel + 0.3 * hidden + 0.1 * noise()
    for control in X6:
        df[control] = noise()
    for i, name in enumerate(specs):
        if name != "log_assets":
            df[name] = (i + 1) * df.rw + hidden + 0.2 * df.deposit_ratio + 0.1 * df.year + 0.1 * noise()
    table = spark.createDataFrame(df)
    for (name, spec), result in zip(specs.items(), fit_many(table, list(specs.values()))):
        controls = X5 if name in ("log_assets", "log_equity", "log_leverage") else X6
        assert (spec.endog, spec.instruments, spec.exog, spec.fe, spec.cluster) == (["rw"], ["basel"], controls, ["bvdid", "year"], "bvdid")
        beta, errors, n = dense(df, name, [df.rw], [df.basel], [df[c] for c in controls], ["bvdid", "year"], "bvdid")
        assert result.estimate == pytest.approx(beta, rel=1e-6, abs=1e-9) and result.std_error == pytest.approx(errors, rel=1e-6) and result.n_obs == n
        if name != "log_assets":
            assert abs(result.estimate[0] - list(specs).index(name) - 1) < 4 * result.std_error[0]


def test_all_subsets_of_controls_use_the_same_loans(spark, small_dir):
    rows = {r.controls: r for r in models.control_subset_effects(spark, small_dir).collect()}
    full, head = rows["+".join(X7)], models.fe_iv_risk_weight_loans(spark, small_dir).first()
    assert len(rows) == 128 and {r.n_obs for r in rows.values()} == {head.n_obs} and full.n_complete == full.n_obs
    assert (full.estimate, full.std_error) == pytest.approx((head.estimate, head.std_error), rel=1e-8)
    for r in rows.values():
        assert all(rows["+".join(c for c in X7 if c in {*r.controls.split("+"), more})].n_complete <= r.n_complete for more in X7)


def test_described_samples_match_the_panel(spark, small_dir, loans):
    main, irb = loans[loans.main], loans[loans.base & (loans.irb == 1)]
    table = {r.variable: r for r in panel.summary_table(spark, small_dir).collect()}
    assert len(table) == 24
    for name in ("amount_musd", "rw", "basel", "leverage", "capital_ratio", "freq_onsite"):
        values, r = main[name].astype(float).dropna(), table[name]
        assert (r.n, r.mean, r.sd, r.min, r.max) == pytest.approx((len(values), values.mean(), values.std(), values.min(), values.max()))
    spread = irb.groupby("tranche_id").amount_musd.agg(["mean", "std"]).dropna()
    r = panel.within_tranche_dispersion(spark, small_dir).first()
    assert tuple(r) == pytest.approx((len(spread), spread["mean"].mean(), spread["std"].mean(), irb.rw.count(), irb.rw.mean(), irb.rw.std()))
    frame = panel.centered_interaction_frame(spark, small_dir).toPandas()
    assert len(frame) == len(loans)
    for name, values in {"c_rw": loans.c_rw, "size_sq": loans.c_log_assets ** 2, "basel_x_systemic": loans.basel * loans.c_asset_share_gdp,
                         "c_rw_x_size_sq": loans.c_rw * loans.c_log_assets ** 2}.items():
        assert np.allclose(np.sort(frame[name].dropna()), np.sort(values.astype(float).dropna()), rtol=1e-9)


def test_terms_expand_to_products_and_their_instruments(spark):
    square = term("size_sq", size=2)
    terms = [square, *moderated(square, "rw", "basel"), *moderated(term("both", size=1, gdp=1), "rw", "basel")]
    assert [t.name for t in terms] == ["size_sq", "rw_x_size_sq", "basel_x_size_sq", "rw_x_both", "basel_x_both"]
    df = spark.createDataFrame([(2.0, 3.0, 5.0, 1), (None, 3.0, 5.0, 1)], "size double, gdp double, rw double, basel int")
    assert [tuple(r)[4:] for r in with_terms(df, terms).orderBy(F.col("size").desc_nulls_last()).collect()] == [(4.0, 20.0, 4.0, 30.0, 6.0), (None,) * 5]
