"""The loan panel: bank-level loans with balance sheets, risk-weights, lookups,
flags, ratios, backfills and peer means, plus the samples the models use.

Order matters and follows the analysis: loans are fully joined with bank
financials, then winsorised (so bank values are weighted by loan count), then
fully joined with risk-weights and enriched by lookups.

Scale notes: nearly all columns tell something about a bank-year, not about a
loan.  They are worked out on one row per bank-year that knows how many panel
rows it stands for, and meet the loans in a single join at the end.  Loans are
only ever shuffled with their own few columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import deflate, effective_rw, if_else, ratio, safe_log
from panelspark.functions.text import composite_key, flag_since, normalize_country
from panelspark.operators.describe import winsorize_many
from panelspark.operators.joins import attach_aggregate, broadcast_if_small
from panelspark.operators.panel import backfill, group_stats
from panelspark.plans.banks import MEASURES, ratio_columns, systemic_columns
from panelspark.plans.workspace import Workspace, stage, workspace

PANEL_KEYS = ["tranche_id", "bvdid", "name_key", "borrower_country", "year", "month"]

FINANCIAL_FEATURES = ["log_assets_gr", "log_equity_gr", "leverage", "roa", "roa_mean3", "leverage_mean3",
                      "roa_sd3", "zscore"]

# Columns of bank-years clamped to their 1st and 99th percentiles over all panel rows, as are a loan's amount and share.
WINSORIZED = [*MEASURES, *FINANCIAL_FEATURES]

# What finds the bank-year of a panel row; null keys match, and bank-years without loans stay apart.
CELL = ["bvdid", "year", "lends"]

# Up to so many bank-years, of which readers take some columns, go to all loans by broadcast.
BROADCAST_BANK_YEARS = 400_000


def bank_years(statements: DataFrame, financials: DataFrame) -> DataFrame:
    """Statements and financial features, one row per bank-year, keyed as the loans (bvdid, year)."""
    fin = financials.select("bank_id", "year", *FINANCIAL_FEATURES)
    return (statements.select("bank_id", "year", *MEASURES)
            .join(fin, ["bank_id", "year"], "left")
            .withColumnRenamed("bank_id", "bvdid"))


def risk_by_bank_year(rw: DataFrame) -> DataFrame:
    """One risk-weight row per bank-year (the smallest reporting country represents two)."""
    one = rw.groupBy("bank_id", "year").agg(
        F.min(F.struct("country", "rw", "mean_rw", "loo_rw", "n_banks", "rwa", "ead")).alias("s"))
    return one.select(F.col("bank_id").alias("bvdid"), "year",
                      F.col("s.rw").alias("rw_reported"), F.col("s.mean_rw").alias("rw_country_mean"),
                      F.col("s.loo_rw").alias("rw_loo"), F.col("s.n_banks").alias("n_banks"),
                      F.col("s.rwa").alias("rwa"), F.col("s.ead").alias("ead"))


def panel_bank_years(ws: Workspace) -> DataFrame:
    """One row per bank-year of the panel, loans without a bank or year included: joins, winsorising, lookups, flags and ratios.

    ``n_panel`` is the number of panel rows that the bank-year stands for: its loans, or one if it has none.
    """
    loans = ws.stage("loans").groupBy("bvdid", "year").agg(F.count(F.lit(1)).alias("n_panel"), F.lit(True).alias("lends"))
    banks = bank_years(ws.stage("statements"), ws.stage("financials"))
    # 1. loans fully joined with bank financials, then winsorised
    p = ws.hold(_one_row_at_least(loans.join(banks, ["bvdid", "year"], "full")))
    p, _ = winsorize_many(p, WINSORIZED, weight="n_panel")
    # 2. fully joined with risk-weights
    p = _one_row_at_least(p.join(risk_by_bank_year(ws.stage("risk_weights")), ["bvdid", "year"], "full"))
    # 3. lookups
    irb = ws.stage("irb_status").select(F.col("bank_id").alias("bvdid"), "year", "irb",
                                        F.col("country").alias("lender_iso3"), "bank_name")
    homes = ws.stage("irb_status").groupBy(F.col("bank_id").alias("bvdid")).agg(
        F.min("country").alias("home_iso3"), F.min("bank_name").alias("home_bank_name"))
    dims = ws.stage("country_dimensions").select(
        F.col("iso3").alias("lender_iso3"), F.col("country_name").alias("lender_country"), "basel_year")
    ssm = ws.stage("ssm_status").select(F.col("bank_id").alias("bvdid"), "year", "ssm")
    sup = ws.stage("supervision").withColumnRenamed("country", "lender_iso3")
    macro = ws.stage("macro").withColumnRenamed("country", "lender_iso3")
    cpi_us = ws.stage("macro").where(F.col("country") == "USA").select("year", F.col("cpi").alias("cpi_us"))
    p = (p.join(broadcast_if_small(irb), ["bvdid", "year"], "left")
         .join(broadcast_if_small(homes), "bvdid", "left")
         .withColumn("lender_iso3", F.coalesce("lender_iso3", "home_iso3"))
         .withColumn("bank_name", F.coalesce("bank_name", "home_bank_name"))
         .drop("home_iso3", "home_bank_name")
         .join(broadcast_if_small(dims), "lender_iso3", "left")
         .join(broadcast_if_small(ssm), ["bvdid", "year"], "left")
         .join(broadcast_if_small(sup), "lender_iso3", "left")
         .join(broadcast_if_small(macro), ["lender_iso3", "year"], "left")
         .join(broadcast_if_small(cpi_us), "year", "left"))
    # 4. flags and ratios; log size recomputed from the clamped inputs
    fx = F.col("exchangeratefromoriginalcurrencyusd")
    return p.withColumns({
        "rw_irb": effective_rw("rw_reported", "irb"),
        "mean_rw": effective_rw("rw_country_mean", "irb"),
        "loo_rw": effective_rw("rw_loo", "irb"),
        "basel": F.when(F.col("year").isNull(), F.lit(None))
                  .when(F.col("basel_year").isNull(), F.lit(0))
                  .otherwise(flag_since("year", "basel_year")).cast("int"),
        "ssm": F.coalesce(F.col("ssm"), F.lit(0)).cast("int"),
        "us_indicator": if_else(F.col("lender_iso3") == "USA", F.lit("US"), F.lit("Other")),
        "year_group": F.when(F.col("year") > 2006, F.col("year")).when(F.col("year").isNotNull(), F.lit(100)),
        "log_assets": safe_log(F.col("totalassetsmillcu") * fx),
        "log_equity": safe_log(F.col("equitymillcu") * fx),
        "bank_year_id": composite_key("bvdid", "year"),
    }).withColumns({**ratio_columns(), **systemic_columns()})


def _one_row_at_least(p: DataFrame) -> DataFrame:
    return p.withColumns({"n_panel": F.coalesce("n_panel", F.lit(1)), "lends": F.coalesce("lends", F.lit(False))})


@stage("panel_bank_years")
def _panel_bank_years(ws: Workspace) -> DataFrame:
    return panel_bank_years(ws)


@stage("panel_banks")
def _panel_banks(ws: Workspace) -> DataFrame:
    """All that the panel tells about a bank-year, flags, backfills and peer means included."""
    p = ws.stage("panel_bank_years")
    # 5. per-bank flags and backfills
    by_bank_year = p.where(F.col("bvdid").isNotNull()).groupBy("bvdid", "year").agg(
        F.max("rw_irb").alias("rw_irb"), F.max("n_banks").alias("n_banks_by"), F.max("irb").alias("irb_by"))
    by_bank_year = by_bank_year.withColumns({
        "rw_filled": backfill("rw_irb", ["bvdid"], ["year"]),
        "n_banks_filled": backfill("n_banks_by", ["bvdid"], ["year"]),
    })
    ever = by_bank_year.groupBy("bvdid").agg(
        if_else(F.avg("irb_by") > 0, F.lit(1), F.lit(0)).cast("int").alias("ever_irb"))
    filled = by_bank_year.select("bvdid", "year", "rw_filled", "n_banks_filled").join(ever, "bvdid", "left")
    # Country-year mean of the bank means over panel rows replaces a missing leave-one-out mean.
    known = F.when(F.col("bvdid").isNotNull() & F.col("mean_rw").isNotNull(), F.col("n_panel"))
    cy = p.groupBy("lender_iso3", "year").agg((F.sum(F.col("mean_rw") * known) / F.sum(known)).alias("__cy_mean"))
    p = (p.join(filled, ["bvdid", "year"], "left")
         .withColumn("rw", F.coalesce("rw_irb", "rw_filled"))
         .withColumn("n_banks", F.coalesce(F.col("n_banks"), F.col("n_banks_filled")))
         .drop("rw_filled", "n_banks_filled"))
    p = attach_aggregate(p, cy, ["lender_iso3", "year"])
    p = ws.hold(p.withColumn("mean_rw", F.when(F.col("bvdid").isNotNull(), F.col("__cy_mean")))
                .withColumn("loo_rw", F.coalesce("loo_rw", "mean_rw"))
                .drop("__cy_mean", "rw_irb"))
    # 6. peer means, at most one row per bank-year each
    return p.join(_loan_weighted_peers(p, ws), ["bvdid", "year"], "left").join(_bank_year_peers(p), ["bvdid", "year"], "left").drop("n_panel")


def panel_rows(ws: Workspace) -> DataFrame:
    """Loans with clamped amounts and shares, and bank-years without loans."""
    if "panel_rows" not in ws.memo:
        p = ws.stage("panel_banks")
        loans, _ = winsorize_many(ws.stage("loans").withColumn("amount_musd_raw", F.col("amount_musd")), ["amount_musd", "share"])
        ws.memo["panel_rows"] = loans.withColumn("lends", F.lit(True)).unionByName(
            p.where(~F.col("lends")).select(*CELL).distinct(), allowMissingColumns=True)
    return ws.memo["panel_rows"]


@stage("panel_loans")
def _panel_loans(ws: Workspace) -> DataFrame:
    """Panel rows with what needs other loans: the tranche's mean risk-weight (standardised banks as 1) and the loans per lender name and year."""
    rows = panel_rows(ws)
    weights = attach_aggregate(rows.select("tranche_id", "name_key", *CELL), broadcast_if_small(ws.stage("panel_banks").select(*CELL, "rw")), CELL)
    by_name = ws.hold(weights.groupBy("name_key", "year").agg(F.count(F.lit(1)).alias("n_loans_bank")))
    rows = attach_aggregate(rows, weights.groupBy("tranche_id").agg(F.avg("rw").alias("tranche_mean_rw")), ["tranche_id"])
    return attach_aggregate(rows, broadcast_if_small(by_name), ["name_key", "year"])


def loan_panel(ws: Workspace, whole: bool = False) -> DataFrame:
    """Every loan with its bank-year, and bank-years without loans.

    The panel is joined when it is read, and never stored: a bank-year's columns would be
    repeated for each of its loans, while most readers need a few of them.  With ``whole``
    it also has ``tranche_mean_rw`` and ``n_loans_bank``, for which loans are shuffled, and
    the join sorts all rows by bank and year, so that the repeated values take hardly
    any room where the panel is written.
    """
    rows, banks = ws.stage("panel_loans") if whole else panel_rows(ws), ws.stage("panel_banks")
    rates = ws.stage("policy_rates").withColumnRenamed("country", "lender_iso3")
    banks = banks.hint("merge") if whole else broadcast_if_small(banks, BROADCAST_BANK_YEARS)
    out = attach_aggregate(rows, banks, CELL).join(broadcast_if_small(rates), ["lender_iso3", "year", "month"], "left")
    out = out.withColumns({"real_amount": deflate("amount_musd", "cpi"), "log_amount": safe_log("amount_musd")})
    return out.withColumn("log_real_amount", safe_log("real_amount")).drop("lends")


def _loan_weighted_peers(p: DataFrame, ws: Workspace) -> DataFrame:
    """Peer risk-weight weighted by peers' loan counts, excluding the bank (per bank-year)."""
    reporters = ws.raw("exposure_reports").select("bvdid").distinct()
    rows = p.where(F.col("lends") & F.col("bvdid").isNotNull()).join(broadcast_if_small(reporters), "bvdid", "left_semi")
    bank = rows.groupBy("lender_iso3", "bvdid", "year").agg(
        F.avg("rw").alias("bank_mean_rw"), F.sum("n_panel").alias("bank_loans"))
    bank = bank.withColumn("bank_weight", F.col("bank_mean_rw") * F.col("bank_loans"))
    g = group_stats(bank, ["lender_iso3", "year"], {"group_loans": F.sum("bank_loans"),
                                                    "group_weight": F.sum("bank_weight")})
    den = F.col("group_loans") - F.col("bank_loans")
    loo = F.when(F.col("bank_weight").isNotNull() & (den != 0),
                 (F.coalesce(F.col("group_weight"), F.lit(0.0)) - F.col("bank_weight")) / den)
    return g.groupBy("bvdid", "year").agg(F.max(loo).alias("loo_rw_by_loans"))


def _bank_year_peers(p: DataFrame) -> DataFrame:
    """Plain and asset-weighted country-year peer means on one row per bank-year."""
    by = p.where(F.col("bvdid").isNotNull()).groupBy("bvdid", "year").agg(
        F.min("lender_iso3").alias("lender_iso3"), F.max("rw").alias("own_rw"),
        F.max("totalassetsmillcu").alias("own_assets"))
    g = group_stats(by, ["lender_iso3", "year"], {
        "group_assets": F.sum("own_assets"), "group_rw_assets": F.sum(F.col("own_rw") * F.col("own_assets")),
        "group_rows": F.count(F.lit(1)), "group_mean_rw": F.avg("own_rw")})
    A, a, x = F.col("group_assets"), F.col("own_assets"), F.col("own_rw")
    n, m = F.col("group_rows"), F.col("group_mean_rw")
    w_mean = F.coalesce(ratio(F.col("group_rw_assets"), A), F.lit(0.0))
    return g.select(
        "bvdid", "year",
        w_mean.alias("w_mean_rw"),
        F.when(x.isNotNull() & m.isNotNull() & (n != 1), (n * m - x) / (n - 1)).alias("mean_rw_with_sa"),
        F.when(x.isNotNull() & a.isNotNull() & ((A - a) != 0), (w_mean * A - x * a) / (A - a)).alias("w_mean_rw_with_sa"),
    )


def build_loan_panel(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table: loans with bank financials, risk-weights, lookups, flags and peer means."""
    return loan_panel(workspace(spark, root), whole=True)


# ----------------------------------------------------------------------------- samples

def is_cross_border() -> F.Column:
    """Borrower country differs from the lender's home country (blanks and case ignored; null drops)."""
    return normalize_country("borrower_country") != normalize_country("lender_country")


def base_sample(panel: DataFrame) -> DataFrame:
    """Cross-border loans after 2000."""
    return panel.where(is_cross_border() & (F.col("year") > 2000))


def main_sample(panel: DataFrame) -> DataFrame:
    """Cross-border loans after 2000 by banks that ever used internal models."""
    return base_sample(panel).where(F.col("ever_irb") == 1)


def sample_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of the cross-border loan sample by lender home country."""
    from panelspark.plans.loans import cross_border, home_countries

    ws = workspace(spark, root)
    homes = home_countries(ws.stage("irb_status"), ws.stage("country_dimensions"))
    xb = cross_border(ws.stage("loans"), homes)
    xb = xb.join(broadcast_if_small(homes.select("bvdid", F.col("country").alias("iso3"))), "bvdid", "left")
    sup = ws.stage("supervision").select(
        F.col("country").alias("iso3"),
        (F.col("number_supervisors").isNotNull() & F.col("freq_onsite").isNotNull()
         & F.col("cb_supervisor").isNotNull()).alias("has_supervision"))
    agg = xb.groupBy("iso3").agg(
        F.countDistinct("bvdid").alias("n_banks"),
        F.countDistinct(F.when(F.col("year").isNotNull(), F.struct("bvdid", "year"))).alias("n_bank_years"),
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("amount_musd").alias("total_musd"))
    out = agg.join(broadcast_if_small(sup), "iso3", "left")
    return out.select(F.col("iso3").alias("country"), "n_banks", "n_bank_years", "n_loans", "total_musd",
                      F.coalesce("has_supervision", F.lit(False)).alias("has_supervision"))


def bank_year_panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Bank-years with loans, per lender home country and fiscal year, and which inputs they lack.

    A bank-year counts as covered by a source when that source has a row for it
    (a balance sheet, a risk-weight value, an IRB flag).  Loans are first
    reduced to one row per bank-year by a partial aggregate, so the lookups and
    the final counts run on bank-year rows, never on loans.
    """
    from panelspark.plans.loans import home_countries
    from panelspark.plans.risk import rw_by_bank_year

    ws = workspace(spark, root)
    homes = home_countries(ws.stage("irb_status"), ws.stage("country_dimensions")).select("bvdid", "country")
    by = (ws.stage("loans").where(F.col("bvdid").isNotNull() & F.col("year").isNotNull())
          .groupBy("bvdid", "year").agg(F.count(F.lit(1)).alias("n_loans")))
    st = ws.stage("statements").select(F.col("bank_id").alias("bvdid"), "year", F.lit(True).alias("has_statement"))
    rw = (rw_by_bank_year(ws.stage("risk_weights")).where(F.col("rw").isNotNull())
          .select(F.col("bank_id").alias("bvdid"), "year", F.lit(True).alias("has_rw")))
    irb = (ws.stage("irb_status").where(F.col("irb").isNotNull())
           .select(F.col("bank_id").alias("bvdid"), "year", F.lit(True).alias("has_irb")))
    j = (by.join(broadcast_if_small(homes), "bvdid", "left")
         .join(st, ["bvdid", "year"], "left")
         .join(rw, ["bvdid", "year"], "left")
         .join(irb, ["bvdid", "year"], "left"))
    has = {c: F.coalesce(F.col(c), F.lit(False)) for c in ["has_statement", "has_rw", "has_irb"]}
    return j.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_bank_years"),
        F.sum("n_loans").alias("n_loans"),
        F.count(F.when(~has["has_statement"], 1)).alias("n_no_statement"),
        F.count(F.when(~has["has_rw"], 1)).alias("n_no_rw"),
        F.count(F.when(~has["has_irb"], 1)).alias("n_no_irb"),
        F.count(F.when(has["has_statement"] & has["has_rw"] & has["has_irb"], 1)).alias("n_complete"),
    ).select("country", F.col("year").cast("int"), "n_bank_years", "n_loans", "n_no_statement", "n_no_rw",
             "n_no_irb", "n_complete")


# Variables of the descriptive summary table of the main sample.
SUMMARY_VARIABLES = [
    "amount_musd", "log_amount", "rw", "irb", "basel", "gdp_growth", "policy_rate", "assets_usd_bn", "log_assets",
    "log_equity", "deposit_ratio", "loans_ratio", "nii_ratio", "roa", "npl_ratio", "capital_ratio", "leverage",
    "log_leverage", "asset_share_gdp", "number_supervisors", "supervisors_share_credit", "log_supervisors",
    "freq_onsite", "cb_supervisor",
]


def summary_table(spark: SparkSession, root: str) -> DataFrame:
    """N, mean, sd, min and max of the analysis variables of the main sample, each over its own non-null rows."""
    from panelspark.operators.describe import summarize

    panel = loan_panel(workspace(spark, root))
    sample = main_sample(panel).withColumns({
        "assets_usd_bn": F.col("totalassetsmillcu") * F.col("exchangeratefromoriginalcurrencyusd") / 1000,
        "log_leverage": safe_log("leverage"), "number_supervisors": F.round("number_supervisors")})
    return summarize(sample, SUMMARY_VARIABLES)


def within_tranche_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Average within-tranche mean and sd of loan amounts, with the pooled mean and sd of risk-weights."""
    panel = loan_panel(workspace(spark, root))
    rows = base_sample(panel).where(F.col("irb") == 1)
    per = rows.groupBy("tranche_id").agg(F.avg("amount_musd").alias("m"), F.stddev_samp("amount_musd").alias("s"))
    kept = per.where(F.col("s").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_tranches"), F.avg("m").alias("mean_amount"), F.avg("s").alias("sd_amount"))
    rw = rows.agg(F.count("rw").alias("n_rw"), F.avg("rw").alias("rw_mean"), F.stddev_samp("rw").alias("rw_sd"))
    one = F.lit(1).alias("__one")
    return kept.select("*", one).join(rw.select("*", one), "__one").select(
        "n_tranches", "mean_amount", "sd_amount", "n_rw", "rw_mean", "rw_sd")


CENTERED = ["rw", "log_assets", "asset_share_gdp"]


def centered_interaction_frame(spark: SparkSession, root: str) -> DataFrame:
    """Centred risk-weight and moderators with their products, squares and instrument interactions."""
    from panelspark.operators.panel import center

    panel = loan_panel(workspace(spark, root))
    c = center(panel, CENTERED)
    size_sq = F.col("c_log_assets") * F.col("c_log_assets")
    basel = F.col("basel").cast("double")
    return c.select(
        "tranche_id", "bvdid", "borrower_country", "year", "month",
        "c_rw", "c_log_assets", "c_asset_share_gdp",
        (F.col("c_rw") * F.col("c_log_assets")).alias("c_rw_x_size"),
        size_sq.alias("size_sq"),
        (F.col("c_rw") * size_sq).alias("c_rw_x_size_sq"),
        (F.col("c_rw") * F.col("c_asset_share_gdp")).alias("c_rw_x_systemic"),
        (basel * F.col("c_log_assets")).alias("basel_x_size"),
        (basel * size_sq).alias("basel_x_size_sq"),
        (basel * F.col("c_asset_share_gdp")).alias("basel_x_systemic"),
    )


def _coverage_sql() -> str:
    from panelspark.plans.banks import LATEST_STATEMENTS_SQL
    from panelspark.plans.loans import ALLOCATED_LOANS_SQL, _home_sql
    from panelspark.plans.risk import _RW_BY_BANK_YEAR_CTE

    return f"""
WITH l AS ({ALLOCATED_LOANS_SQL}), {_home_sql()}, st AS ({LATEST_STATEMENTS_SQL}), {_RW_BY_BANK_YEAR_CTE},
bk AS (SELECT bvdid, year, count(*) AS n_loans FROM l WHERE bvdid IS NOT NULL AND year IS NOT NULL
       GROUP BY bvdid, year),
j AS (SELECT bk.year, bk.n_loans, home.country,
             EXISTS (SELECT 1 FROM st WHERE st.bank_id = bk.bvdid AND st.year = bk.year) AS has_statement,
             EXISTS (SELECT 1 FROM rb WHERE rb.bank_id = bk.bvdid AND rb.year = bk.year AND rb.rw IS NOT NULL) AS has_rw,
             EXISTS (SELECT 1 FROM irb WHERE irb.bank_id = bk.bvdid AND irb.year = bk.year AND irb.irb IS NOT NULL)
               AS has_irb
      FROM bk LEFT JOIN home ON home.bvdid = bk.bvdid)
SELECT country, CAST(year AS INTEGER) AS year, count(*) AS n_bank_years, sum(n_loans) AS n_loans,
       count(*) FILTER (WHERE NOT has_statement) AS n_no_statement,
       count(*) FILTER (WHERE NOT has_rw) AS n_no_rw,
       count(*) FILTER (WHERE NOT has_irb) AS n_no_irb,
       count(*) FILTER (WHERE has_statement AND has_rw AND has_irb) AS n_complete
FROM j GROUP BY country, year
"""


BANK_YEAR_COVERAGE_SQL = _coverage_sql()
