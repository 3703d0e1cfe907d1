"""All that is known about a bank in a year, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import if_else
from panelspark.operators.joins import broadcast_if_small, join_all
from panelspark.operators.reshape import to_long_years
from panelspark.plans import banks, loans, risk
from panelspark.plans.panel import risk_by_bank_year
from panelspark.plans.workspace import Workspace, stage, workspace

COLUMNS = ["bank_id", "year", "country", "n_loans", "total_musd", "log_assets", "leverage", "zscore", "deposit_ratio",
           "loans_ratio", "nii_ratio", "rw", "irb", "ssm", "basel"]


@stage("bank_year_panel")
def _bank_year_panel(ws: Workspace) -> DataFrame:
    """One row for every bank-year with lending, a balance sheet or a risk-weight."""
    key = ["bank_id", "year"]
    known = join_all([
        loans.bank_year_lending(ws.spark, ws.root).select(F.col("bvdid").alias("bank_id"), "year", "n_loans", "total_musd"),
        ws.stage("financials").select(*key, "log_assets", "leverage", "zscore"),
        banks.bank_ratios(ws.spark, ws.root).select(*key, "deposit_ratio", "loans_ratio", "nii_ratio"),
        risk_by_bank_year(ws.stage("risk_weights")).select(F.col("bvdid").alias("bank_id"), "year", "rw_reported")], key)
    known = known.where(F.col("bank_id").isNotNull() & F.col("year").isNotNull())

    sheet = ws.raw("irb_flags").withColumnRenamed("bvdid_new", "bank_id")
    flags = to_long_years(sheet, ["bank_id"], value="irb").groupBy(*key).agg(F.max("irb").cast("int").alias("irb"))
    ssm = ws.stage("ssm_status").groupBy(*key).agg(F.max("ssm").cast("int").alias("ssm"))
    homes = sheet.groupBy("bank_id").agg(F.min("country").alias("country"))
    starts = ws.stage("country_dimensions").select(F.col("iso3").alias("country"), "basel_year")
    out = known
    for lookup, on in ((flags, key), (ssm, key), (homes, "bank_id"), (starts, "country")):
        out = out.join(broadcast_if_small(lookup), on, "left")
    return out.withColumns({
        "n_loans": F.coalesce("n_loans", F.lit(0).cast("long")), "total_musd": F.coalesce("total_musd", F.lit(0.0)),
        "rw": if_else(F.col("irb") == 0, F.lit(1.0), F.col("rw_reported")), "ssm": F.coalesce("ssm", F.lit(0)),
        "basel": F.when(F.col("country").isNotNull(), F.coalesce(F.col("year") >= F.col("basel_year"), F.lit(False)).cast("int")),
    }).select(*COLUMNS)


def build_bank_year_panel(spark: SparkSession, root: str) -> DataFrame:
    """Lending, balance sheets and risk-weights per bank and year, for bank-level studies."""
    return workspace(spark, root).stage("bank_year_panel")


#: :func:`build_bank_year_panel` as a chain of full joins of what its sources state.
BANK_YEAR_PANEL_SQL = f"""
WITH lending AS ({loans.BANK_YEAR_LENDING_SQL}), financials AS ({banks.BANK_FINANCIALS_SQL}), ratios AS ({banks.BANK_RATIOS_SQL}),
reported AS ({risk.RISK_WEIGHTS_SQL}),
weights AS (SELECT bank_id, year, rw FROM reported QUALIFY row_number() OVER (PARTITION BY bank_id, year ORDER BY country) = 1),
known AS (
    SELECT coalesce(l.bvdid, f.bank_id, r.bank_id, w.bank_id) AS bank_id, coalesce(l.year, f.year, r.year, w.year) AS year,
           n_loans, total_musd, log_assets, leverage, zscore, deposit_ratio, loans_ratio, nii_ratio, w.rw
    FROM lending l FULL JOIN financials f ON l.bvdid = f.bank_id AND l.year = f.year
    FULL JOIN ratios r ON r.bank_id = coalesce(l.bvdid, f.bank_id) AND r.year = coalesce(l.year, f.year)
    FULL JOIN weights w ON w.bank_id = coalesce(l.bvdid, f.bank_id, r.bank_id) AND w.year = coalesce(l.year, f.year, r.year)),
flags AS (
    SELECT bvdid_new AS bank_id, CAST(substr(y, 2) AS INTEGER) AS year, max(irb) AS irb
    FROM (UNPIVOT irb_flags ON COLUMNS('^y[0-9]+$') INTO NAME y VALUE irb) GROUP BY ALL),
supervised AS (
    SELECT bvdid AS bank_id, CAST(substr(y, 2) AS INTEGER) AS year, max(ssm) AS ssm
    FROM (UNPIVOT ssm_flags ON COLUMNS('^y[0-9]+$') INTO NAME y VALUE ssm) GROUP BY ALL),
homes AS (SELECT bvdid_new AS bank_id, min(country) AS country FROM irb_flags GROUP BY 1)
SELECT k.bank_id, k.year, h.country, coalesce(n_loans, 0) AS n_loans, coalesce(total_musd, 0) AS total_musd, log_assets, leverage, zscore,
       deposit_ratio, loans_ratio, nii_ratio, CASE WHEN irb = 0 THEN 1.0 WHEN irb = 1 THEN rw END AS rw, irb, coalesce(ssm, 0) AS ssm,
       CASE WHEN h.country IS NOT NULL THEN CAST(coalesce(k.year >= basel_year, false) AS INTEGER) END AS basel
FROM known k LEFT JOIN flags USING (bank_id, year) LEFT JOIN supervised USING (bank_id, year) LEFT JOIN homes h USING (bank_id)
LEFT JOIN country_codes c ON c.iso3 = h.country
WHERE k.bank_id IS NOT NULL AND k.year IS NOT NULL
"""
