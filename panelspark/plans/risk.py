"""Risk-weight stage tables from regulatory disclosures and the peer means built on them.

Peer means are leave-one-out statistics of a country-year.  They are computed
algebraically (group total minus own value) from one ``groupBy`` joined back,
never by a self-join, and the group aggregate is partial per partition, so a
country-year holding a third of the rows does not stall one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import effective_rw, ratio, risk_weight
from panelspark.functions.text import dayfirst_fiscal_parts, method_family
from panelspark.operators.dedup import drop_exact_repeats
from panelspark.operators.joins import broadcast_if_small, keep_members
from panelspark.operators.panel import backfill, group_stats
from panelspark.plans.workspace import Workspace, stage, workspace

DELIVERY_KEY = ["source_file", "source_row"]


def exposure_rows(reports: DataFrame, macro: DataFrame) -> DataFrame:
    """Distinct disclosure rows with fiscal year, method family and USD amounts.

    Amounts in local currency are divided by the macro exchange rate of the
    bank's country and year (a broadcast lookup on a bounded country-year table).
    """
    year, _ = dayfirst_fiscal_parts("date")
    rows = drop_exact_repeats(reports, DELIVERY_KEY).select(
        "bvdid", "country", year.alias("year"), method_family("method").alias("family"),
        "portfolio_level_1", "portfolio_level_2", "rwa", "ead")
    fx = macro.select("country", "year", "exchange_rate")
    rows = rows.join(broadcast_if_small(fx), ["country", "year"], "left")
    return rows.withColumns({
        "rwa_usd": ratio("rwa", "exchange_rate"),
        "ead_usd": ratio("ead", "exchange_rate"),
    })


def risk_weights(reports: DataFrame, irb_banks: DataFrame, macro: DataFrame) -> DataFrame:
    """Bank-year risk-weight from IRB wholesale corporate (and total) exposures in USD.

    Sums per bank, country and year; RW = RWA / EAD; a missing RW takes the
    bank's next later value; then the country-year mean, bank count and the
    leave-one-out peer mean.
    """
    rows = exposure_rows(reports, macro).where(
        (F.col("family") == "IRB") & (F.col("portfolio_level_1") == "Wholesale")
        & F.col("portfolio_level_2").isin("Corporate", "Total"))
    rows = keep_members(rows, broadcast_if_small(irb_banks), {"bvdid": "bank_id"})
    agg = rows.groupBy(F.col("bvdid").alias("bank_id"), "country", "year").agg(
        F.coalesce(F.sum("rwa_usd"), F.lit(0.0)).alias("rwa"),
        F.coalesce(F.sum("ead_usd"), F.lit(0.0)).alias("ead"))
    agg = agg.withColumn("rw", risk_weight("rwa", "ead"))
    agg = agg.withColumn("rw", backfill("rw", ["bank_id"], ["year"]))
    out = group_stats(agg, ["country", "year"], {
        "n_banks": F.count(F.lit(1)),
        "mean_rw": F.avg("rw"),
    })
    n, m, x = F.col("n_banks"), F.col("mean_rw"), F.col("rw")
    loo = F.when(x.isNotNull() & m.isNotNull() & (n != 1), (n * m - x) / (n - 1))
    return out.select("bank_id", "country", F.col("year").cast("int"), "rwa", "ead", "rw", "mean_rw",
                      F.col("n_banks").cast("long"), loo.alias("loo_rw"))


@stage("risk_weights")
def _risk_weights(ws: Workspace) -> DataFrame:
    banks = ws.stage("irb_status").select("bank_id").distinct()
    return risk_weights(ws.raw("exposure_reports"), banks, ws.stage("macro"))


def build_risk_weights(spark: SparkSession, root: str) -> DataFrame:
    """Bank-year risk-weight with the country-year mean and leave-one-out peer mean."""
    return workspace(spark, root).stage("risk_weights")


def exposure_usd_by_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """USD exposure and RWA per bank, year, method family and portfolio."""
    ws = workspace(spark, root)
    rows = exposure_rows(ws.raw("exposure_reports"), ws.stage("macro"))
    keys = ["bvdid", "country", "year", "family", "portfolio_level_1", "portfolio_level_2"]
    agg = rows.groupBy(*keys).agg(
        F.coalesce(F.sum("ead_usd"), F.lit(0.0)).alias("ead_usd"),
        F.coalesce(F.sum("rwa_usd"), F.lit(0.0)).alias("rwa_usd"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select(*keys, "ead_usd", "rwa_usd", risk_weight("rwa_usd", "ead_usd").alias("rw"), "n_rows")


def country_peer_risk_weight(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out country-year peer risk-weight, with all rows or observed values as denominator."""
    rw = workspace(spark, root).stage("risk_weights").select("bank_id", "country", "year", "rw")
    g = group_stats(rw, ["country", "year"], {
        "group_rows": F.count(F.lit(1)), "group_observed": F.count("rw"), "group_sum": F.sum("rw")})
    n, k, s, x = F.col("group_rows"), F.col("group_observed"), F.col("group_sum"), F.col("rw")
    ok = x.isNotNull() & (k > 0)
    loo_rows = F.when(ok & (n != 1), (n * (s / k) - x) / (n - 1))
    loo_obs = F.when(ok & (k != 1), (s - x) / (k - 1))
    return g.select("bank_id", "country", "year", "rw", loo_rows.alias("loo_rows"), loo_obs.alias("loo_observed"))


def rw_by_bank_year(rw: DataFrame) -> DataFrame:
    """Risk-weight and country per (bank, year); the smallest country represents a bank reporting in two."""
    one = rw.groupBy("bank_id", "year").agg(F.min(F.struct("country", "rw")).alias("__s"))
    return one.select("bank_id", "year", F.col("__s.country").alias("country"), F.col("__s.rw").alias("rw"))


def loan_weighted_peer_risk_weight(spark: SparkSession, root: str) -> DataFrame:
    """Country-year peer risk-weight weighted by the peers' loan counts, excluding the bank itself."""
    ws = workspace(spark, root)
    reporters = ws.raw("exposure_reports").select(F.col("bvdid")).distinct()
    loans = keep_members(ws.stage("loans").where(F.col("amount_musd").isNotNull()), reporters, ["bvdid"])
    rw = rw_by_bank_year(ws.stage("risk_weights")).withColumnRenamed("bank_id", "bvdid")
    j = loans.select("bvdid", "year").join(broadcast_if_small(rw), ["bvdid", "year"], "left")
    bank = j.groupBy("bvdid", "country", "year").agg(
        F.count(F.lit(1)).alias("n_loans"), F.avg("rw").alias("mean_rw"))
    bank = bank.withColumn("bank_weight", F.col("mean_rw") * F.col("n_loans"))
    g = group_stats(bank, ["country", "year"], {"group_loans": F.sum("n_loans"), "group_weight": F.sum("bank_weight")})
    den = F.col("group_loans") - F.col("n_loans")
    loo = F.when(F.col("bank_weight").isNotNull() & (den != 0),
                 (F.coalesce(F.col("group_weight"), F.lit(0.0)) - F.col("bank_weight")) / den)
    return g.select("bvdid", "country", F.col("year").cast("int"), F.col("n_loans").cast("long"), "mean_rw",
                    loo.alias("loo_rw_by_loans"))


def asset_weighted_peer_risk_weight(spark: SparkSession, root: str) -> DataFrame:
    """Asset-weighted country-year mean risk-weight and its leave-one-out version."""
    ws = workspace(spark, root)
    rw = ws.stage("risk_weights").select("bank_id", "country", "year", "rw")
    assets = ws.stage("statements").select("bank_id", "year", F.col("totalassetsmillcu").alias("assets"))
    j = rw.join(assets, ["bank_id", "year"], "left")
    g = group_stats(j, ["country", "year"], {
        "group_assets": F.sum("assets"), "group_rw_assets": F.sum(F.col("rw") * F.col("assets"))})
    A, a, x = F.col("group_assets"), F.col("assets"), F.col("rw")
    w_mean = F.coalesce(ratio(F.col("group_rw_assets"), A), F.lit(0.0))
    loo = F.when(x.isNotNull() & a.isNotNull() & ((A - a) != 0), (w_mean * A - x * a) / (A - a))
    return g.select("bank_id", "country", "year", "rw", "assets", w_mean.alias("w_mean_rw"), loo.alias("loo_rw_by_assets"))


def tranche_risk_weight_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per tranche: lenders with a known risk-weight and the syndicate's mean risk-weight
    (standardised banks count as 1) and the share of IRB lenders."""
    ws = workspace(spark, root)
    irb = ws.stage("irb_status").select(F.col("bank_id").alias("bvdid"), "year", "irb")
    rw = rw_by_bank_year(ws.stage("risk_weights")).select(F.col("bank_id").alias("bvdid"), "year", "rw")
    loans = ws.stage("loans").select("tranche_id", "bvdid", "year")
    j = (loans.join(broadcast_if_small(irb), ["bvdid", "year"], "left")
         .join(broadcast_if_small(rw), ["bvdid", "year"], "left")
         .withColumn("rw_eff", effective_rw("rw", "irb")))
    return j.groupBy("tranche_id").agg(
        F.count(F.lit(1)).alias("n_lenders"),
        F.count("rw_eff").alias("n_with_rw"),
        F.avg("rw_eff").alias("mean_rw"),
        F.avg(F.when(F.col("irb").isNotNull(), (F.col("irb") == 1).cast("double"))).alias("share_irb"),
    )


def syndicate_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per origination tranche: its lenders split by the approach their bank used that fiscal year.

    A lender is ``irb`` or ``sa`` (standardised) by the bank-year IRB flag,
    ``unknown`` when it is linked to a bank without a flag for that year, and
    ``unlinked`` when its name matched no bank.  Each class gets a lender count
    and the sum of its bank-level loan amounts, and that sum's share of the
    allocated tranche total.  Every figure is a partial aggregate per tranche,
    so a tranche with a very large syndicate still spreads over many tasks.
    """
    ws = workspace(spark, root)
    irb = ws.stage("irb_status").select(F.col("bank_id").alias("bvdid"), "year", "irb")
    loans = ws.stage("loans").select("tranche_id", "bvdid", "year", "amount_musd")
    j = loans.join(broadcast_if_small(irb), ["bvdid", "year"], "left")
    cls = (F.when(F.col("bvdid").isNull(), F.lit("unlinked"))
           .when(F.col("irb") == 1, F.lit("irb"))
           .when(F.col("irb") == 0, F.lit("sa"))
           .otherwise(F.lit("unknown")))
    j = j.withColumn("cls", cls)
    classes = ["irb", "sa", "unknown", "unlinked"]
    aggs = [F.count(F.lit(1)).alias("n_lenders"), F.sum("amount_musd").alias("total_musd")]
    for c in classes:
        aggs += [F.count(F.when(F.col("cls") == c, 1)).alias(f"n_{c}"),
                 F.coalesce(F.sum(F.when(F.col("cls") == c, F.col("amount_musd"))), F.lit(0.0)).alias(f"{c}_musd")]
    out = j.groupBy("tranche_id").agg(*aggs)
    total = F.col("total_musd")
    return out.select(
        "tranche_id", "n_lenders", *[F.col(f"n_{c}") for c in classes], "total_musd",
        *[F.when(total > 0, F.col(f"{c}_musd") / total).alias(f"share_{c}") for c in classes])


# ----------------------------------------------------------------------------- SQL restatements
# DuckDB restatements over the raw tables (views named as the tables), used to
# test the Spark jobs.

def _exposure_rows_sql() -> str:
    from panelspark.plans.dimensions import MACRO_PANEL_SQL

    return f"""
macro AS ({MACRO_PANEL_SQL}),
e AS (SELECT *, trim(date) AS t FROM exposure_reports
      QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY source_row) = 1),
p AS (
  SELECT bvdid, country, portfolio_level_1, portfolio_level_2, rwa, ead,
         CASE WHEN regexp_full_match(right(t, 4), '[0-9]{{4}}') THEN CAST(right(t, 4) AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(substr(t, 4, 2), '[0-9]{{2}}') THEN CAST(substr(t, 4, 2) AS INTEGER) END AS m,
         CASE WHEN method = 'IRB' THEN method ELSE substr(method, 2, 3) END AS family
  FROM e
),
rows AS (
  SELECT p.bvdid, p.country, CAST(CASE WHEN p.m < 6 THEN p.y - 1 ELSE p.y END AS INTEGER) AS year, p.family,
         p.portfolio_level_1, p.portfolio_level_2, p.rwa, p.ead
  FROM p
),
usd AS (
  SELECT rows.*, CASE WHEN macro.exchange_rate <> 0 THEN rows.rwa / macro.exchange_rate END AS rwa_usd,
         CASE WHEN macro.exchange_rate <> 0 THEN rows.ead / macro.exchange_rate END AS ead_usd
  FROM rows LEFT JOIN macro ON macro.country = rows.country AND macro.year = rows.year
)"""


EXPOSURE_BY_PORTFOLIO_SQL = f"""
WITH {_exposure_rows_sql()},
g AS (
  SELECT bvdid, country, year, family, portfolio_level_1, portfolio_level_2,
         coalesce(sum(ead_usd), 0.0) AS ead_usd, coalesce(sum(rwa_usd), 0.0) AS rwa_usd, count(*) AS n_rows
  FROM usd GROUP BY bvdid, country, year, family, portfolio_level_1, portfolio_level_2
)
SELECT bvdid, country, year, family, portfolio_level_1, portfolio_level_2, ead_usd, rwa_usd,
       CASE WHEN rwa_usd <> 0 AND ead_usd <> 0 THEN rwa_usd / ead_usd END AS rw, n_rows
FROM g
"""

RISK_WEIGHTS_SQL = f"""
WITH {_exposure_rows_sql()},
g AS (
  SELECT bvdid AS bank_id, country, year, coalesce(sum(rwa_usd), 0.0) AS rwa, coalesce(sum(ead_usd), 0.0) AS ead
  FROM usd
  WHERE family = 'IRB' AND portfolio_level_1 = 'Wholesale' AND portfolio_level_2 IN ('Corporate', 'Total')
    AND bvdid IN (SELECT bvdid_new FROM irb_flags)
  GROUP BY bvdid, country, year
),
f AS (
  SELECT bank_id, country, year, rwa, ead,
         last_value(CASE WHEN rwa <> 0 AND ead <> 0 THEN rwa / ead END IGNORE NULLS) OVER (
           PARTITION BY bank_id ORDER BY year DESC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rw
  FROM g
),
c AS (SELECT f.*, avg(rw) OVER (PARTITION BY country, year) AS mean_rw, count(*) OVER (PARTITION BY country, year) AS n_banks
      FROM f)
SELECT bank_id, country, year, rwa, ead, rw, mean_rw, n_banks,
       CASE WHEN rw IS NOT NULL AND mean_rw IS NOT NULL AND n_banks <> 1 THEN (n_banks * mean_rw - rw) / (n_banks - 1) END
         AS loo_rw
FROM c
"""

COUNTRY_PEER_RW_SQL = f"""
WITH r AS ({RISK_WEIGHTS_SQL}),
g AS (SELECT r.*, count(*) OVER (PARTITION BY country, year) AS n, count(rw) OVER (PARTITION BY country, year) AS k,
             sum(rw) OVER (PARTITION BY country, year) AS s FROM r)
SELECT bank_id, country, year, rw,
       CASE WHEN rw IS NOT NULL AND k > 0 AND n <> 1 THEN (n * (s / k) - rw) / (n - 1) END AS loo_rows,
       CASE WHEN rw IS NOT NULL AND k > 0 AND k <> 1 THEN (s - rw) / (k - 1) END AS loo_observed
FROM g
"""

_RW_BY_BANK_YEAR_CTE = f"""rw_all AS ({RISK_WEIGHTS_SQL}),
rb AS (SELECT bank_id, year, country, rw FROM rw_all
       QUALIFY row_number() OVER (PARTITION BY bank_id, year ORDER BY country NULLS FIRST, rw NULLS FIRST) = 1)"""


def _tranche_mix_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL
    from panelspark.plans.loans import ALLOCATED_LOANS_SQL

    return f"""
WITH l AS ({ALLOCATED_LOANS_SQL}), s AS ({IRB_STATUS_SQL}), {_RW_BY_BANK_YEAR_CTE},
j AS (SELECT l.tranche_id, s.irb, CASE WHEN s.irb = 0 THEN 1.0 WHEN s.irb IS NOT NULL THEN rb.rw END AS rw_eff
      FROM l LEFT JOIN s ON s.bank_id = l.bvdid AND s.year = l.year
      LEFT JOIN rb ON rb.bank_id = l.bvdid AND rb.year = l.year)
SELECT tranche_id, count(*) AS n_lenders, count(rw_eff) AS n_with_rw, avg(rw_eff) AS mean_rw,
       avg(CASE WHEN irb = 1 THEN 1.0 WHEN irb IS NOT NULL THEN 0.0 END) AS share_irb
FROM j GROUP BY tranche_id
"""


def _syndicate_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL
    from panelspark.plans.loans import ALLOCATED_LOANS_SQL

    classes = ["irb", "sa", "unknown", "unlinked"]
    counts = ", ".join(f"count(*) FILTER (WHERE cls = '{c}') AS n_{c}" for c in classes)
    sums = ", ".join(f"coalesce(sum(amount_musd) FILTER (WHERE cls = '{c}'), 0.0) AS {c}_musd" for c in classes)
    shares = ", ".join(f"CASE WHEN total_musd > 0 THEN {c}_musd / total_musd END AS share_{c}" for c in classes)
    return f"""
WITH l AS ({ALLOCATED_LOANS_SQL}), s AS ({IRB_STATUS_SQL}),
j AS (SELECT l.tranche_id, l.amount_musd,
             CASE WHEN l.bvdid IS NULL THEN 'unlinked' WHEN s.irb = 1 THEN 'irb' WHEN s.irb = 0 THEN 'sa'
                  ELSE 'unknown' END AS cls
      FROM l LEFT JOIN s ON s.bank_id = l.bvdid AND s.year = l.year),
a AS (SELECT tranche_id, count(*) AS n_lenders, sum(amount_musd) AS total_musd, {counts}, {sums}
      FROM j GROUP BY tranche_id)
SELECT tranche_id, n_lenders, {", ".join(f"n_{c}" for c in classes)}, total_musd, {shares} FROM a
"""


def _loan_weighted_sql() -> str:
    from panelspark.plans.loans import ALLOCATED_LOANS_SQL

    return f"""
WITH l AS ({ALLOCATED_LOANS_SQL}), {_RW_BY_BANK_YEAR_CTE},
j AS (SELECT l.bvdid, l.year, rb.country, rb.rw FROM l LEFT JOIN rb ON rb.bank_id = l.bvdid AND rb.year = l.year
      WHERE l.amount_musd IS NOT NULL AND l.bvdid IN (SELECT bvdid FROM exposure_reports)),
b AS (SELECT bvdid, country, year, count(*) AS n_loans, avg(rw) AS mean_rw FROM j GROUP BY bvdid, country, year),
g AS (SELECT b.*, mean_rw * n_loans AS w, sum(n_loans) OVER p AS nn, sum(mean_rw * n_loans) OVER p AS ss
      FROM b WINDOW p AS (PARTITION BY country, year))
SELECT bvdid, country, CAST(year AS INTEGER) AS year, n_loans, mean_rw,
       CASE WHEN w IS NOT NULL AND nn - n_loans <> 0 THEN (coalesce(ss, 0.0) - w) / (nn - n_loans) END AS loo_rw_by_loans
FROM g
"""


def _asset_weighted_sql() -> str:
    from panelspark.plans.banks import LATEST_STATEMENTS_SQL

    mean = "coalesce(CASE WHEN aa <> 0 THEN ra / aa END, 0.0)"
    return f"""
WITH r AS ({RISK_WEIGHTS_SQL}), st AS ({LATEST_STATEMENTS_SQL}),
j AS (SELECT r.bank_id, r.country, r.year, r.rw, st.totalassetsmillcu AS assets
      FROM r LEFT JOIN st ON st.bank_id = r.bank_id AND st.year = r.year),
g AS (SELECT j.*, sum(assets) OVER p AS aa, sum(rw * assets) OVER p AS ra FROM j WINDOW p AS (PARTITION BY country, year))
SELECT bank_id, country, year, rw, assets, {mean} AS w_mean_rw,
       CASE WHEN rw IS NOT NULL AND assets IS NOT NULL AND (aa - assets) <> 0
            THEN ({mean} * aa - rw * assets) / (aa - assets) END AS loo_rw_by_assets
FROM g
"""


TRANCHE_RW_MIX_SQL = _tranche_mix_sql()
SYNDICATE_COMPOSITION_SQL = _syndicate_sql()
LOAN_WEIGHTED_PEER_SQL = _loan_weighted_sql()
ASSET_WEIGHTED_PEER_SQL = _asset_weighted_sql()
