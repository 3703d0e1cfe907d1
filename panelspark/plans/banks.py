"""Bank stage tables: harmonised identifiers, the latest balance sheet per
bank-year, financial features, ratios and size relative to the home economy.

Balance sheets arrive in numbered deliveries; a later delivery restates a
bank-year.  The latest row is chosen with a partial ``min`` over a struct
(no window, so a bank with many rows never gathers into one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import if_else, ratio, safe_log
from panelspark.functions.text import date_fiscal_parts
from panelspark.operators.dedup import drop_exact_repeats, pick_one_per_key
from panelspark.operators.joins import broadcast_if_small, harmonize_ids, keep_members
from panelspark.operators.panel import lag_diff, rolling_mean_skipna, rolling_sd_skipna
from panelspark.plans.workspace import Workspace, stage, workspace

DELIVERY_KEY = ["source_file", "source_row"]

# Consolidation codes kept from the balance-sheet deliveries.
CONSOLIDATION_CODES = ["C1", "C2", "U1"]

# Balance-sheet measures carried by the statement table.
MEASURES = [
    "exchangeratefromoriginalcurrencyusd", "totalassetsmillcu", "equitymillcu", "plbeforetaxmillcu",
    "totalcustomerdepositsmillcu", "grossloansmillcu", "netinterestrevenuemillcu",
    "operatingrevenueturnovermillcu", "plforperiodnetincomemillcu", "subordinateddebtsmemomillcu",
    "nonperfloansgrossloans", "loanlossresgrossloans", "totalcapitalratio",
]

PLACEHOLDER_YEAR = 1969


def harmonized_statements(statements: DataFrame, irb_flags: DataFrame) -> DataFrame:
    """Distinct statement rows with ``bank_id`` mapped through the old -> new crosswalk (one hop)."""
    rows = drop_exact_repeats(statements, DELIVERY_KEY)
    cross = irb_flags.select("bvdid_new", "bvdid_old")
    return harmonize_ids(rows, "bvdid", cross, "bvdid_old", "bvdid_new", out="bank_id", mapped="mapped")


def harmonize_bank_ids(spark: SparkSession, root: str) -> DataFrame:
    """Balance-sheet bank identifiers mapped to current identifiers, one hop."""
    ws = workspace(spark, root)
    h = harmonized_statements(ws.raw("bank_statements"), ws.raw("irb_flags"))
    return h.select("source_file", "source_row", F.col("bvdid").alias("raw_bvdid"), "bank_id", "mapped")


def latest_statements(harmonized: DataFrame, irb_flags: DataFrame) -> DataFrame:
    """One statement per sample bank and fiscal year from the latest delivery.

    Rows need a closing date, a fiscal year other than the 1969 placeholder, a
    kept consolidation code and a bank in the IRB sheet.  The highest integer
    vintage wins, then the lowest delivery row.
    """
    year, _ = date_fiscal_parts("closingdate")
    rows = (harmonized.withColumn("year", year)
            .where(F.col("closingdate").isNotNull() & (F.col("year") != PLACEHOLDER_YEAR)
                   & F.col("conscode").isin(CONSOLIDATION_CODES)))
    banks = irb_flags.select(F.col("bvdid_new").alias("bank_id")).distinct()
    rows = keep_members(rows, broadcast_if_small(banks), ["bank_id"])
    rows = rows.withColumn("__neg_vintage", -F.col("vintage").cast("long"))
    keep = ["vintage", "source_file", "source_row", "conscode", *MEASURES]
    one = pick_one_per_key(rows.select("bank_id", "year", "__neg_vintage", *keep), ["bank_id", "year"],
                           ["__neg_vintage", "source_row", "source_file"])
    return one.select("bank_id", F.col("year").cast("int"), F.col("vintage").cast("int"), "source_file",
                      "source_row", "conscode", *MEASURES)


@stage("statements")
def _statements(ws: Workspace) -> DataFrame:
    return latest_statements(harmonized_statements(ws.raw("bank_statements"), ws.raw("irb_flags")), ws.raw("irb_flags"))


def latest_vintage_statements(spark: SparkSession, root: str) -> DataFrame:
    """One balance-sheet row per sample bank and fiscal year from the latest delivery."""
    return workspace(spark, root).stage("statements")


def bank_financials(statements: DataFrame) -> DataFrame:
    """USD log size and equity with growth, leverage, ROA, 3-row rolling means and sd, z-score.

    All windows are per bank in year order and count rows, not calendar years.
    """
    fx = F.col("exchangeratefromoriginalcurrencyusd")
    base = statements.select(
        "bank_id", "year",
        safe_log(F.col("totalassetsmillcu") * fx).alias("log_assets"),
        safe_log(F.col("equitymillcu") * fx).alias("log_equity"),
        ratio("equitymillcu", "totalassetsmillcu").alias("leverage"),
        ratio("plbeforetaxmillcu", "totalassetsmillcu").alias("roa"),
    )
    by, order = ["bank_id"], ["year"]
    out = base.select(
        "*",
        lag_diff("log_assets", 1, by, order).alias("log_assets_gr"),
        lag_diff("log_equity", 1, by, order).alias("log_equity_gr"),
        rolling_mean_skipna("roa", 3, by, order).alias("roa_mean3"),
        rolling_mean_skipna("leverage", 3, by, order).alias("leverage_mean3"),
        rolling_sd_skipna("roa", 3, by, order).alias("roa_sd3"),
    )
    z = ratio(F.col("roa_mean3") + F.col("leverage_mean3"), "roa_sd3")
    return out.select("bank_id", "year", "log_assets", "log_equity", "log_assets_gr", "log_equity_gr",
                      "leverage", "roa", "roa_mean3", "leverage_mean3", "roa_sd3", z.alias("zscore"))


@stage("financials")
def _financials(ws: Workspace) -> DataFrame:
    return bank_financials(ws.stage("statements"))


def build_bank_financials(spark: SparkSession, root: str) -> DataFrame:
    """Bank-year financial features and the solvency z-score."""
    return workspace(spark, root).stage("financials")


def ratio_columns() -> dict[str, F.Column]:
    """Balance-sheet ratio expressions over the statement columns."""
    return {
        "deposit_ratio": ratio("totalcustomerdepositsmillcu", "totalassetsmillcu"),
        "loans_ratio": ratio("grossloansmillcu", "totalassetsmillcu"),
        "income_ratio": ratio("plforperiodnetincomemillcu", "totalassetsmillcu"),
        "nii_ratio": ratio("netinterestrevenuemillcu", "operatingrevenueturnovermillcu"),
        "roe": ratio("plbeforetaxmillcu", "equitymillcu"),
        "subordinated": ratio("subordinateddebtsmemomillcu", F.col("totalassetsmillcu") - F.col("equitymillcu")),
        "npl_ratio": F.col("nonperfloansgrossloans") / 100.0,
        "llr_ratio": F.col("loanlossresgrossloans") / 100.0,
        "capital_ratio": F.col("totalcapitalratio") / 100.0,
    }


def bank_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Balance-sheet ratios per bank-year."""
    st = workspace(spark, root).stage("statements")
    cols = ratio_columns()
    return st.select("bank_id", "year", *[v.alias(k) for k, v in cols.items()])


def systemic_columns() -> dict[str, F.Column]:
    """Bank size relative to the home economy; assets stay in local currency, as GDP is."""
    share_gdp = ratio(F.col("totalassetsmillcu") * 1e6, "gdp")
    return {
        "asset_share_gdp": share_gdp,
        "asset_share_credit": ratio(share_gdp * 100.0, "bank_credit_pct_gdp"),
        "supervisors_share_credit": ratio(F.col("number_supervisors") * 1e11,
                                          F.col("bank_credit_pct_gdp") * F.col("gdp")),
    }


def bank_homes(irb: DataFrame) -> DataFrame:
    """Home country iso3 of each bank (one row per bank)."""
    return irb.groupBy("bank_id").agg(F.min("country").alias("country"))


def systemic_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Assets over GDP and over bank credit, and supervisors relative to bank credit."""
    ws = workspace(spark, root)
    st = ws.stage("statements").select("bank_id", "year", "totalassetsmillcu")
    homes = bank_homes(ws.stage("irb_status"))
    macro = ws.stage("macro").select("country", "year", "gdp", "bank_credit_pct_gdp")
    sup = ws.stage("supervision").select("country", "number_supervisors")
    j = (st.join(broadcast_if_small(homes), "bank_id", "left")
         .join(broadcast_if_small(macro), ["country", "year"], "left")
         .join(broadcast_if_small(sup), "country", "left"))
    cols = systemic_columns()
    return j.select("bank_id", "year", "country", *[v.alias(k) for k, v in cols.items()])


def ever_irb(irb: DataFrame) -> DataFrame:
    """Per bank: ever used internal models, its 2018 status, first IRB year, years observed."""
    return irb.groupBy("bank_id").agg(
        if_else(F.avg("irb") > 0, F.lit(1), F.lit(0)).cast("int").alias("ever_irb"),
        F.max(F.when(F.col("year") == 2018, F.col("irb"))).cast("int").alias("irb_2018"),
        F.min(F.when(F.col("irb") == 1, F.col("year"))).cast("int").alias("first_irb_year"),
        F.count("irb").alias("n_years_observed"),
    )


def ever_irb_banks(spark: SparkSession, root: str) -> DataFrame:
    """Per bank: whether it ever used internal models, its 2018 status and first IRB year."""
    return ever_irb(workspace(spark, root).stage("irb_status"))


def select_control_banks(spark: SparkSession, root: str) -> DataFrame:
    """Never-IRB banks, standardised in 2018, larger than the smallest treated lending bank."""
    ws = workspace(spark, root)
    st = ws.stage("statements").select(
        "bank_id", "year", (F.col("totalassetsmillcu") * F.col("exchangeratefromoriginalcurrencyusd")).alias("assets_usd"))
    ev = ever_irb(ws.stage("irb_status"))
    lending = (ws.stage("loans").where(F.col("amount_musd").isNotNull() & F.col("bvdid").isNotNull())
               .select(F.col("bvdid").alias("bank_id"), "year").distinct())
    treated = ev.where(F.col("ever_irb") == 1).select("bank_id")
    thr_row = (keep_members(keep_members(st, broadcast_if_small(treated), ["bank_id"]), lending, ["bank_id", "year"])
               .agg(F.min("assets_usd").alias("t")).first())
    threshold = thr_row["t"]
    controls = ev.where((F.col("ever_irb") == 0) & (F.col("irb_2018") == 0)).select("bank_id")
    sized = keep_members(st, broadcast_if_small(controls), ["bank_id"]).groupBy("bank_id").agg(
        F.max("assets_usd").alias("max_assets_usd"),
        F.max(F.col("assets_usd") > F.lit(threshold)).alias("__above"))
    return (sized.where(F.col("__above"))
            .select("bank_id", "max_assets_usd", F.lit(threshold).cast("double").alias("threshold")))


# ----------------------------------------------------------------------------- SQL restatements
# DuckDB restatements over the raw tables (views named as the tables), used to
# test the Spark jobs.

_HARMONIZED_CTE = """
s AS (SELECT * FROM bank_statements QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY source_row) = 1),
cur AS (SELECT DISTINCT bvdid_new FROM irb_flags),
hop AS (SELECT bvdid_old, min(bvdid_new) AS bvdid_new FROM irb_flags WHERE bvdid_old IS NOT NULL GROUP BY bvdid_old),
h AS (
  SELECT s.*, CASE WHEN cur.bvdid_new IS NOT NULL THEN s.bvdid WHEN hop.bvdid_new IS NOT NULL THEN hop.bvdid_new
                   ELSE s.bvdid END AS bank_id,
         (cur.bvdid_new IS NULL AND hop.bvdid_new IS NOT NULL) AS mapped
  FROM s LEFT JOIN cur ON s.bvdid = cur.bvdid_new LEFT JOIN hop ON s.bvdid = hop.bvdid_old
)"""

HARMONIZED_IDS_SQL = f"""
WITH {_HARMONIZED_CTE}
SELECT source_file, source_row, bvdid AS raw_bvdid, bank_id, mapped FROM h
"""

_MEASURE_LIST = ", ".join(MEASURES)

LATEST_STATEMENTS_SQL = f"""
WITH {_HARMONIZED_CTE},
y AS (SELECT h.*, CAST(CASE WHEN month(closingdate) < 6 THEN year(closingdate) - 1 ELSE year(closingdate) END AS INTEGER)
             AS fiscal_year FROM h)
SELECT bank_id, fiscal_year AS year, CAST(vintage AS INTEGER) AS vintage, source_file, source_row, conscode, {_MEASURE_LIST}
FROM y
WHERE closingdate IS NOT NULL AND fiscal_year <> 1969 AND conscode IN ('C1', 'C2', 'U1')
  AND bank_id IN (SELECT bvdid_new FROM irb_flags)
QUALIFY row_number() OVER (PARTITION BY bank_id, fiscal_year ORDER BY vintage DESC, source_row, source_file) = 1
"""


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) <> 0 THEN ({num}) / ({den}) END"


BANK_RATIOS_SQL = f"""
WITH st AS ({LATEST_STATEMENTS_SQL})
SELECT bank_id, year,
  {_ratio_sql('totalcustomerdepositsmillcu', 'totalassetsmillcu')} AS deposit_ratio,
  {_ratio_sql('grossloansmillcu', 'totalassetsmillcu')} AS loans_ratio,
  {_ratio_sql('plforperiodnetincomemillcu', 'totalassetsmillcu')} AS income_ratio,
  {_ratio_sql('netinterestrevenuemillcu', 'operatingrevenueturnovermillcu')} AS nii_ratio,
  {_ratio_sql('plbeforetaxmillcu', 'equitymillcu')} AS roe,
  {_ratio_sql('subordinateddebtsmemomillcu', 'totalassetsmillcu - equitymillcu')} AS subordinated,
  nonperfloansgrossloans / 100.0 AS npl_ratio, loanlossresgrossloans / 100.0 AS llr_ratio,
  totalcapitalratio / 100.0 AS capital_ratio
FROM st
"""

BANK_FINANCIALS_SQL = f"""
WITH st AS ({LATEST_STATEMENTS_SQL}),
b AS (
  SELECT bank_id, year,
    CASE WHEN totalassetsmillcu * exchangeratefromoriginalcurrencyusd > 0
         THEN ln(totalassetsmillcu * exchangeratefromoriginalcurrencyusd) END AS log_assets,
    CASE WHEN equitymillcu * exchangeratefromoriginalcurrencyusd > 0
         THEN ln(equitymillcu * exchangeratefromoriginalcurrencyusd) END AS log_equity,
    {_ratio_sql('equitymillcu', 'totalassetsmillcu')} AS leverage,
    {_ratio_sql('plbeforetaxmillcu', 'totalassetsmillcu')} AS roa
  FROM st
),
w AS (
  SELECT b.*,
    log_assets - lag(log_assets) OVER o AS log_assets_gr,
    log_equity - lag(log_equity) OVER o AS log_equity_gr,
    CASE WHEN count(*) OVER r = 3 THEN avg(roa) OVER r END AS roa_mean3,
    CASE WHEN count(*) OVER r = 3 THEN avg(leverage) OVER r END AS leverage_mean3,
    CASE WHEN count(*) OVER r = 3 AND count(roa) OVER r >= 2 THEN stddev_samp(roa) OVER r END AS roa_sd3
  FROM b
  WINDOW o AS (PARTITION BY bank_id ORDER BY year), r AS (PARTITION BY bank_id ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT bank_id, year, log_assets, log_equity, log_assets_gr, log_equity_gr, leverage, roa, roa_mean3, leverage_mean3,
       roa_sd3, {_ratio_sql('roa_mean3 + leverage_mean3', 'roa_sd3')} AS zscore
FROM w
"""


def _ever_irb_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL

    return f"""
WITH s AS ({IRB_STATUS_SQL})
SELECT bank_id,
       CAST(CASE WHEN avg(irb) > 0 THEN 1 WHEN avg(irb) IS NOT NULL THEN 0 END AS INTEGER) AS ever_irb,
       CAST(max(CASE WHEN year = 2018 THEN irb END) AS INTEGER) AS irb_2018,
       CAST(min(CASE WHEN irb = 1 THEN year END) AS INTEGER) AS first_irb_year,
       count(irb) AS n_years_observed
FROM s GROUP BY bank_id
"""


EVER_IRB_SQL = _ever_irb_sql()
