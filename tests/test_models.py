"""Model tables on the small extracts: internal consistency of estimates, fit statistics and comparison rows."""

from __future__ import annotations

import math

import pytest

from panelspark.plans import models


def test_headline_model_rows_are_consistent(spark, small_dir):
    rows = models.fe_iv_risk_weight_loans(spark, small_dir).collect()
    terms = [r.term for r in rows]
    assert terms == ["rw", *models.X7]
    for r in rows:
        if r.estimate is not None and r.std_error:
            assert r.t_value == pytest.approx(r.estimate / r.std_error)
            assert 0.0 <= r.p_value <= 1.0
        assert r.n_obs == rows[0].n_obs and r.n_clusters <= r.n_obs


def test_fit_statistics_and_first_stages(spark, small_dir):
    fits = {(r.source_query, r.model): r for r in models.fit_statistics(spark, small_dir).collect()}
    head = fits[("fe_iv_risk_weight_loans", "")]
    tss = models.fits(__import__("panelspark.plans.workspace", fromlist=["workspace"]).workspace(spark, small_dir),
                      "fe_iv_risk_weight_loans")[0][2].tss
    if head.n_obs > head.p:
        assert head.adj_r2 == pytest.approx(1 - (head.rss / (head.n_obs - head.p)) / (tss / (head.n_obs - 1)))
    fs = [r for r in models.first_stage_diagnostics(spark, small_dir).collect()
          if r.source_query == "fe_iv_risk_weight_loans"]
    assert {(r.endogenous, r.instrument) for r in fs} <= {("rw", "basel")}
    ladder = {r.model for r in models.fe_ladder_iv(spark, small_dir).collect()}
    assert ladder == {"none", "bank", "tranche", "none_x6"}


def test_comparison_table_marks_and_effect_size(spark, small_dir):
    table = models.model_comparison_table(spark, small_dir).collect()
    coef = {(r.source_query, r.model, r.term): r for r in table}
    assert ("fe_iv_risk_weight_loans", "", "n_obs") in coef
    for r in models.fe_iv_risk_weight_loans(spark, small_dir).collect():
        row = coef[("fe_iv_risk_weight_loans", "", r.term)]
        p = r.p_value
        want = "" if p is None else "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.1 else ""
        assert row.stars == want
    e = models.lending_effect_size(spark, small_dir).first()
    if e.coefficient is not None and e.rw_sd is not None:
        assert e.effect_log == pytest.approx(e.coefficient * e.rw_sd)
        assert e.pct_change == pytest.approx(math.exp(e.effect_log) - 1)
