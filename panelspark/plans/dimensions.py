"""Dimension and macro stage tables: countries, macro panel, policy rates,
supervision, IRB and SSM status, and the lender name link.

These inputs are lookup tables of bounded size (countries, indicators,
banks); the jobs still run as DataFrame plans and write their stage tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import ratio, safe_log
from panelspark.functions.text import name_key
from panelspark.operators.dedup import pick_one_per_key
from panelspark.operators.joins import broadcast_if_small, keep_members
from panelspark.operators.panel import lag_diff, rolling_mean_strict
from panelspark.operators.pca import pca_index
from panelspark.operators.reshape import swap_axes, to_long_split, to_long_years, to_wide_max
from panelspark.plans.workspace import Workspace, stage, workspace

EURO_AREA_CODE = 163

# World Development Indicator codes of the macro panel and the column each becomes.
MACRO_INDICATORS = {
    "NY.GDP.MKTP.CN": "gdp",
    "NY.GDP.MKTP.KD.ZG": "gdp_growth",
    "FP.CPI.TOTL": "cpi",
    "PA.NUS.FCRF": "exchange_rate",
    "FD.AST.PRVT.GD.ZS": "bank_credit_pct_gdp",
    "FS.AST.PRVT.GD.ZS": "private_credit_pct_gdp",
    "FS.AST.DOMS.GD.ZS": "domestic_credit_pct_gdp",
    "NY.GDP.DEFL.ZS": "gdp_deflator",
    "NY.GDP.PCAP.KD": "gdp_per_capita",
    "PX.REX.REER": "reer",
}

# Interest-rate series: monetary policy rate, deposit rate, euro-area deposit facility rate.
POLICY_RATE, DEPOSIT_RATE, EURO_RATE = "FPOLM_PA", "FIDR_PA", "FIDFR_PA"

# Supervision survey variables used by the jobs.
SUPERVISION_VARIABLES = ["number_supervisors", "number_banks", "freq_onsite", "cb_supervisor"]


# ----------------------------------------------------------------------------- countries

def country_dimensions(codes: DataFrame) -> DataFrame:
    """Country codes with the rate code (163 for euro members) and Euro as the EMU currency."""
    return codes.select(
        "iso3", "country_name", "iso2", "imf_code",
        F.when(F.col("euro_member"), F.lit(EURO_AREA_CODE)).otherwise(F.col("imf_code")).cast("int").alias("rate_code"),
        F.when(F.col("iso3") == "EMU", F.lit("Euro")).otherwise(F.col("currency_unit")).alias("currency_unit"),
        F.col("basel_year").cast("int").alias("basel_year"),
    )


@stage("country_dimensions")
def _country_dimensions(ws: Workspace) -> DataFrame:
    return country_dimensions(ws.raw("country_codes"))


def build_country_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension: codes, currency, Basel II adoption year and rate code."""
    return workspace(spark, root).stage("country_dimensions")


# ----------------------------------------------------------------------------- macro

def macro_panel(series: DataFrame, countries: DataFrame) -> DataFrame:
    """Country-year panel of the macro indicators from the wide yearly series.

    Year columns are unpivoted keeping null cells, then each indicator becomes
    a column by a conditional aggregate (copies of a row agree, so ``max`` is
    the cell).  A euro country's missing exchange rate takes the EMU value.
    """
    dims = countries.select(F.col("iso3").alias("country"), "currency_unit")
    kept = keep_members(series.withColumnRenamed("country_code", "country"), dims, ["country"])
    long = to_long_years(kept.select("country", "indicator_code", *[c for c in kept.columns if re.fullmatch(r"y\d{4}", c)]),
                         ["country", "indicator_code"], value="value")
    wide = to_wide_max(long, ["country", "year"], "indicator_code", "value", list(MACRO_INDICATORS), MACRO_INDICATORS)
    emu = wide.where(F.col("country") == "EMU").select("year", F.col("exchange_rate").alias("__emu_rate"))
    out = (wide.join(broadcast_if_small(dims), "country", "left")
           .join(broadcast_if_small(emu), "year", "left")
           .withColumn("exchange_rate",
                       F.coalesce(F.col("exchange_rate"),
                                  F.when(F.col("currency_unit") == "Euro", F.col("__emu_rate")))))
    return out.select("country", F.col("year").cast("int"), *MACRO_INDICATORS.values())


@stage("macro")
def _macro(ws: Workspace) -> DataFrame:
    return macro_panel(ws.raw("macro_series"), ws.stage("country_dimensions"))


def build_macro_panel(spark: SparkSession, root: str) -> DataFrame:
    """Country-year panel of ten macro indicators, euro exchange rate imputed."""
    return workspace(spark, root).stage("macro")


# ----------------------------------------------------------------------------- policy rates

def policy_rates(series: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly policy rate per country with a trailing 3-month mean, a centred
    6-month mean and the change over two months.

    Months are integers, so windows run 1, 2, ..., 12.  Each country reads the
    series of its rate code, so euro members carry the euro-area series (a
    one-to-many join on a country table of bounded size).
    """
    codes = [POLICY_RATE, DEPOSIT_RATE, EURO_RATE]
    value_rows = series.where((F.col("attribute") == "Value") & F.col("indicator_code").isin(codes))
    months = [c for c in series.columns if re.fullmatch(r"y\d+m\d+", c)]
    long = to_long_split(value_rows.select(F.col("country_code").alias("rate_code"), "indicator_code", *months),
                         ["rate_code", "indicator_code"], r"y(\d+)m(\d+)", ("year", "month"), "value")
    wide = to_wide_max(long, ["rate_code", "year", "month"], "indicator_code", "value", codes)
    rate = (F.when(F.col("rate_code") == EURO_AREA_CODE, F.col(EURO_RATE))
            .otherwise(F.coalesce(F.col(POLICY_RATE), F.col(DEPOSIT_RATE))))
    wide = wide.select("rate_code", "year", "month", rate.alias("policy_rate"))
    dims = countries.select(F.col("iso3").alias("country"), "rate_code")
    panel = wide.join(broadcast_if_small(dims), "rate_code", "inner")
    order = ["year", "month"]
    return panel.select(
        "country", F.col("year").cast("int"), F.col("month").cast("int"), "policy_rate",
        rolling_mean_strict("policy_rate", 3, ["country"], order).alias("policy_rate_ma3"),
        rolling_mean_strict("policy_rate", 6, ["country"], order, lead=3).alias("policy_rate_cma6"),
        lag_diff("policy_rate", 2, ["country"], order).alias("policy_rate_delta3"),
    )


@stage("policy_rates")
def _policy_rates(ws: Workspace) -> DataFrame:
    return policy_rates(ws.raw("rate_series"), ws.stage("country_dimensions"))


def build_policy_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly policy rate per country with moving means and a two-month change."""
    return workspace(spark, root).stage("policy_rates")


# ----------------------------------------------------------------------------- supervision

def supervision_index(survey: DataFrame) -> DataFrame:
    """Supervision measures per country from the transposed survey, with the
    supervisors-per-bank ratio, log headcount and a first-principal-component
    index of log headcount, on-site frequency and the central-bank flag.
    """
    wide = swap_axes(survey, "variables", "country", SUPERVISION_VARIABLES, key_case=F.upper)
    wide = wide.select(
        "country", *[F.col(v).cast("double").alias(v) for v in SUPERVISION_VARIABLES],
    ).withColumns({
        "supervisors_per_bank": ratio("number_supervisors", "number_banks"),
        "log_supervisors": safe_log("number_supervisors"),
    })
    return pca_index(wide, ["log_supervisors", "freq_onsite", "cb_supervisor"], anchor="log_supervisors")


@stage("supervision")
def _supervision(ws: Workspace) -> DataFrame:
    return supervision_index(ws.raw("supervision_survey"))


def build_supervision_index(spark: SparkSession, root: str) -> DataFrame:
    """Country supervision measures and their first-principal-component index."""
    return workspace(spark, root).stage("supervision")


# ----------------------------------------------------------------------------- IRB and SSM

def irb_status(flags: DataFrame) -> DataFrame:
    """Long bank-year IRB status from the wide yearly flag sheet.

    Exact repeated rows count once; when one bank still has differing rows, the
    smallest row (by name, country, old id and flags) represents it.
    """
    years = [c for c in flags.columns if re.fullmatch(r"y\d{4}", c)]
    one = pick_one_per_key(flags.dropDuplicates(), ["bvdid_new"], ["name", "country", "bvdid_old", *years])
    long = to_long_years(one.select("bvdid_new", "bvdid_old", "name", "country", *years),
                         ["bvdid_new", "bvdid_old", "name", "country"], value="irb")
    return long.select(
        F.col("bvdid_new").alias("bank_id"), F.col("year").cast("int"), F.col("irb").cast("int"),
        F.col("bvdid_old").alias("old_bank_id"), F.col("name").alias("bank_name"), "country",
    )


@stage("irb_status")
def _irb_status(ws: Workspace) -> DataFrame:
    return irb_status(ws.raw("irb_flags"))


def build_irb_status(spark: SparkSession, root: str) -> DataFrame:
    """Long bank-year table of internal-model (IRB) status."""
    return workspace(spark, root).stage("irb_status")


def ssm_status(flags: DataFrame) -> DataFrame:
    """Long bank-year table of direct euro-area supervision flags (nulls kept)."""
    years = [c for c in flags.columns if re.fullmatch(r"y\d{4}", c)]
    one = pick_one_per_key(flags.dropDuplicates(), ["bvdid"], years)
    long = to_long_years(one.select("bvdid", *years), ["bvdid"], value="ssm")
    return long.select(F.col("bvdid").alias("bank_id"), F.col("year").cast("int"), F.col("ssm").cast("int"))


@stage("ssm_status")
def _ssm_status(ws: Workspace) -> DataFrame:
    return ssm_status(ws.raw("ssm_flags"))


def build_ssm_status(spark: SparkSession, root: str) -> DataFrame:
    """Long bank-year table of direct euro-area supervision flags."""
    return workspace(spark, root).stage("ssm_status")


# ----------------------------------------------------------------------------- lender link

def lender_link(links: DataFrame) -> DataFrame:
    """One row per normalised lender name: a linked bank id and how many distinct ids the name has.

    The smallest id represents a name linked to several.
    """
    return (links.withColumn("name_key", name_key("lender_parent_name"))
            .groupBy("name_key")
            .agg(F.min("bvdid").alias("bvdid"), F.countDistinct("bvdid").alias("n_bvdids")))


@stage("lender_link")
def _lender_link(ws: Workspace) -> DataFrame:
    return lender_link(ws.raw("lender_links"))


def build_lender_link(spark: SparkSession, root: str) -> DataFrame:
    """Entity link from normalised lender parent name to bank identifier."""
    return workspace(spark, root).stage("lender_link")


# ----------------------------------------------------------------------------- SQL restatements
# DuckDB restatements over the raw tables (views named as the tables), used to
# test the Spark jobs.

COUNTRY_DIMENSIONS_SQL = """
SELECT iso3, country_name, iso2, imf_code,
       CAST(CASE WHEN euro_member THEN 163 ELSE imf_code END AS INTEGER) AS rate_code,
       CASE WHEN iso3 = 'EMU' THEN 'Euro' ELSE currency_unit END AS currency_unit,
       CAST(basel_year AS INTEGER) AS basel_year
FROM country_codes
"""

_MACRO_CELLS = ", ".join(f"{{'year': {y}, 'value': y{y}}}" for y in range(1995, 2019))
_MACRO_PIVOT = ",\n       ".join(
    f"max(CASE WHEN indicator_code = '{code}' THEN value END) AS {name}" for code, name in MACRO_INDICATORS.items())

MACRO_PANEL_SQL = f"""
WITH dims AS (
  SELECT iso3, CASE WHEN iso3 = 'EMU' THEN 'Euro' ELSE currency_unit END AS currency_unit FROM country_codes
), cells AS (
  SELECT country_code AS country, indicator_code, unnest([{_MACRO_CELLS}], recursive := true)
  FROM macro_series WHERE country_code IN (SELECT iso3 FROM dims)
), wide AS (
  SELECT country, CAST(year AS INTEGER) AS year,
       {_MACRO_PIVOT}
  FROM cells GROUP BY country, year
), emu AS (SELECT year, exchange_rate AS emu_rate FROM wide WHERE country = 'EMU')
SELECT w.country, w.year, w.gdp, w.gdp_growth, w.cpi,
       coalesce(w.exchange_rate, CASE WHEN d.currency_unit = 'Euro' THEN e.emu_rate END) AS exchange_rate,
       w.bank_credit_pct_gdp, w.private_credit_pct_gdp, w.domestic_credit_pct_gdp, w.gdp_deflator,
       w.gdp_per_capita, w.reer
FROM wide w LEFT JOIN dims d ON d.iso3 = w.country LEFT JOIN emu e ON e.year = w.year
"""

_RATE_CELLS = ", ".join(f"{{'year': {y}, 'month': {m}, 'value': y{y}m{m}}}" for y in range(1995, 2019) for m in range(1, 13))

POLICY_RATES_SQL = f"""
WITH cells AS (
  SELECT country_code AS rate_code, indicator_code, unnest([{_RATE_CELLS}], recursive := true)
  FROM rate_series WHERE attribute = 'Value' AND indicator_code IN ('FPOLM_PA', 'FIDR_PA', 'FIDFR_PA')
), wide AS (
  SELECT rate_code, year, month,
         max(CASE WHEN indicator_code = 'FPOLM_PA' THEN value END) AS fpolm,
         max(CASE WHEN indicator_code = 'FIDR_PA' THEN value END) AS fidr,
         max(CASE WHEN indicator_code = 'FIDFR_PA' THEN value END) AS fidfr
  FROM cells GROUP BY rate_code, year, month
), rates AS (
  SELECT d.iso3 AS country, CAST(w.year AS INTEGER) AS year, CAST(w.month AS INTEGER) AS month,
         CASE WHEN w.rate_code = 163 THEN w.fidfr ELSE coalesce(w.fpolm, w.fidr) END AS policy_rate
  FROM wide w JOIN (SELECT iso3, CASE WHEN euro_member THEN 163 ELSE imf_code END AS rate_code FROM country_codes) d
    ON d.rate_code = w.rate_code
)
SELECT country, year, month, policy_rate,
  CASE WHEN count(policy_rate) OVER w3 = 3 THEN avg(policy_rate) OVER w3 END AS policy_rate_ma3,
  CASE WHEN count(policy_rate) OVER w6 = 6 THEN avg(policy_rate) OVER w6 END AS policy_rate_cma6,
  policy_rate - lag(policy_rate, 2) OVER (PARTITION BY country ORDER BY year, month) AS policy_rate_delta3
FROM rates
WINDOW w3 AS (PARTITION BY country ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY country ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND 3 FOLLOWING)
"""

# Unicode white space for the name key: separators plus the control blanks.
NAME_KEY_SQL_PATTERN = r"[\s\pZ\x{0085}]"

LENDER_LINK_SQL = rf"""
SELECT name_key, min(bvdid) AS bvdid, count(DISTINCT bvdid) AS n_bvdids
FROM (SELECT lower(regexp_replace(lender_parent_name, '{NAME_KEY_SQL_PATTERN}', '', 'g')) AS name_key, bvdid
      FROM lender_links)
GROUP BY name_key
"""

_IRB_YEARS = [f"y{y}" for y in range(1995, 2019)]
_IRB_ORDER = ", ".join(["name NULLS FIRST", "country NULLS FIRST", "bvdid_old NULLS FIRST",
                        *[f"{c} NULLS FIRST" for c in _IRB_YEARS]])
_IRB_CELLS = ", ".join(f"{{'year': {y}, 'irb': y{y}}}" for y in range(1995, 2019))

IRB_STATUS_SQL = f"""
WITH one AS (
  SELECT * FROM (SELECT DISTINCT * FROM irb_flags)
  QUALIFY row_number() OVER (PARTITION BY bvdid_new ORDER BY {_IRB_ORDER}) = 1
)
SELECT bank_id, CAST(year AS INTEGER) AS year, CAST(irb AS INTEGER) AS irb, old_bank_id, bank_name, country
FROM (SELECT bvdid_new AS bank_id, bvdid_old AS old_bank_id, name AS bank_name, country,
             unnest([{_IRB_CELLS}], recursive := true) FROM one)
"""

_SSM_CELLS = ", ".join(f"{{'year': {y}, 'ssm': y{y}}}" for y in range(2014, 2019))
_SSM_ORDER = ", ".join(f"y{y} NULLS FIRST" for y in range(2014, 2019))

SSM_STATUS_SQL = f"""
WITH one AS (
  SELECT * FROM (SELECT DISTINCT * FROM ssm_flags)
  QUALIFY row_number() OVER (PARTITION BY bvdid ORDER BY {_SSM_ORDER}) = 1
)
SELECT bank_id, CAST(year AS INTEGER) AS year, CAST(ssm AS INTEGER) AS ssm
FROM (SELECT bvdid AS bank_id, unnest([{_SSM_CELLS}], recursive := true) FROM one)
"""
