"""Jobs with an exact SQL statement agree with DuckDB over the same raw tables,
on the small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from panelspark.plans import banks, dimensions, loans, panel, quality, risk
from tests.oracle import assert_same


MORE = [
    (dimensions.build_irb_status, dimensions.IRB_STATUS_SQL),
    (dimensions.build_ssm_status, dimensions.SSM_STATUS_SQL),
    (banks.build_bank_financials, banks.BANK_FINANCIALS_SQL),
    (banks.ever_irb_banks, banks.EVER_IRB_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_more_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


from panelspark.plans import adoption

LOOKUPS = [
    (loans.cross_border_loans, loans.CROSS_BORDER_SQL),
    (loans.deflate_loan_amounts, loans.DEFLATED_LOANS_SQL),
    (loans.attach_policy_rates, loans.ATTACHED_RATES_SQL),
    (risk.tranche_risk_weight_mix, risk.TRANCHE_RW_MIX_SQL),
    (risk.syndicate_composition, risk.SYNDICATE_COMPOSITION_SQL),
    (panel.bank_year_panel_coverage, panel.BANK_YEAR_COVERAGE_SQL),
    (risk.loan_weighted_peer_risk_weight, risk.LOAN_WEIGHTED_PEER_SQL),
    (risk.asset_weighted_peer_risk_weight, risk.ASSET_WEIGHTED_PEER_SQL),
    (adoption.balanced_bank_panel, adoption.BALANCED_BANKS_SQL),
    (adoption.build_adoption_panel, adoption.ADOPTION_PANEL_SQL),
    (adoption.transition_flags, adoption.TRANSITION_FLAGS_SQL),
    (adoption.irb_adoption_counts, adoption.IRB_ADOPTION_COUNTS_SQL),
    (adoption.rw_quantiles, adoption.RW_QUANTILES_SQL),
    (adoption.event_time_bins, adoption.EVENT_TIME_BINS_SQL),
]


@pytest.mark.parametrize("job,sql", LOOKUPS, ids=[c[0].__name__ for c in LOOKUPS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lookup_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


EVENT_TABLES = [
    (adoption.rw_decomposition, adoption.RW_DECOMPOSITION_SQL),
    (adoption.mean_rw_trend, adoption.MEAN_RW_TREND_SQL),
    (adoption.rw_series_by_country, adoption.RW_SERIES_SQL),
    (adoption.rw_box_stats, adoption.RW_BOX_STATS_SQL),
    (adoption.rw_histogram, adoption.RW_HISTOGRAM_SQL),
    (adoption.irb_switch_lending_window, adoption.IRB_SWITCH_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", EVENT_TABLES, ids=[c[0].__name__ for c in EVENT_TABLES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_event_tables_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


from panelspark.plans import relationships

RELATIONSHIPS = [
    (relationships.lending_relationships, relationships.RELATIONSHIPS_SQL),
    (relationships.bilateral_lending_matrix, relationships.BILATERAL_SQL),
    (relationships.statement_restatements, relationships.RESTATEMENTS_SQL),
    (relationships.group_year_financials, relationships.GROUP_FINANCIALS_SQL),
    (relationships.suggest_lender_links, relationships.SIMILAR_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", RELATIONSHIPS, ids=[c[0].__name__ for c in RELATIONSHIPS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_relationships_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_participation_is_accepted_or_quarantined(spark, request, which):
    folder = request.getfixturevalue(which)
    key = ["source_file", "source_row"]
    accepted = quality.accept_participations(spark, folder).select(*key)
    rejected = quality.quarantine_bad_participations(spark, folder).select(*key).distinct()
    rows = spark.read.parquet(f"{folder}/lender_slices.parquet").select(*key).distinct()
    assert accepted.intersect(rejected).count() == 0
    assert sorted(accepted.union(rejected).collect()) == sorted(rows.collect())
