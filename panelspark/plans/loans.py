"""Loan stage tables: tranches, deals, participations and bank-level loans.

The participation extract is the largest input.  Its jobs shuffle on
fine-grained keys (delivery row, tranche) and look names up in the link table
by broadcast, so the most active lender (a tenth of all rows) never lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import allocate, deflate, safe_log
from panelspark.functions.text import date_fiscal_parts, name_key, normalize_country, parse_amount, parse_share
from panelspark.operators.dedup import drop_exact_repeats
from panelspark.operators.describe import approx_quantiles, clamp, exact_quantiles
from panelspark.operators.joins import broadcast_if_small, join_by_occurrence
from panelspark.plans.workspace import Workspace, stage, workspace

DELIVERY_KEY = ["source_file", "source_row"]

# Quantile probabilities reported by the approximate loan-amount quantile table.
LOAN_AMOUNT_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


# ----------------------------------------------------------------------------- tranches

def tranches(tranche_slices: DataFrame, borrower_slices: DataFrame) -> DataFrame:
    """Origination tranches with their borrower, paired by occurrence position.

    Within a (tranche, deal) each extract numbers its rows from the highest
    delivery row down; the two sides pair on that number, so m and n rows give
    max(m, n) pairs.  Only origination rows are kept; the year is fiscal
    (January-May belong to the previous year).
    """
    keys = ["tranche_id", "deal_id"]
    t = drop_exact_repeats(tranche_slices, DELIVERY_KEY).select(
        *keys, "tranche_o_a", "tranche_active_date", "tranche_amount_converted_musd", "tranche_type",
        F.col("source_row").alias("t_row"), F.col("source_file").alias("t_file"))
    b = drop_exact_repeats(borrower_slices, DELIVERY_KEY).select(
        *keys, "borrower_id", F.col("country").alias("borrower_country"),
        F.col("source_row").alias("b_row"), F.col("source_file").alias("b_file"))
    paired = join_by_occurrence(t, b, keys,
                                [F.col("t_row").desc(), F.col("t_file").desc()],
                                [F.col("b_row").desc(), F.col("b_file").desc()])
    year, month = date_fiscal_parts("tranche_active_date")
    return (paired.where(F.col("tranche_o_a") == "Origination")
            .select(*keys, "occurrence", "borrower_id", "borrower_country", "tranche_active_date",
                    year.alias("year"), month.alias("month"),
                    F.col("tranche_amount_converted_musd").alias("amount_musd"), "tranche_type"))


@stage("tranches")
def _tranches(ws: Workspace) -> DataFrame:
    return tranches(ws.raw("tranche_slices"), ws.raw("borrower_slices"))


def build_tranches(spark: SparkSession, root: str) -> DataFrame:
    """Origination tranches paired with borrowers by occurrence, with fiscal year and amount."""
    return workspace(spark, root).stage("tranches")


def deals(tranche_slices: DataFrame) -> DataFrame:
    """One row per deal: tranche count, row count, origination amount, first activation date."""
    t = drop_exact_repeats(tranche_slices, DELIVERY_KEY)
    orig = F.col("tranche_o_a") == "Origination"
    return t.groupBy("deal_id").agg(
        F.countDistinct("tranche_id").alias("n_tranches"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.when(orig, F.col("tranche_amount_converted_musd"))), F.lit(0.0)).alias("origination_musd"),
        F.min("tranche_active_date").alias("first_active_date"),
        F.max(F.col("tranche_o_a") == "Amendment").alias("has_amendment"),
    )


def build_deals(spark: SparkSession, root: str) -> DataFrame:
    """One row per deal with tranche count, origination amount and earliest activation date."""
    return deals(workspace(spark, root).raw("tranche_slices"))


# ----------------------------------------------------------------------------- participations

def participations(lender_slices: DataFrame, link: DataFrame) -> DataFrame:
    """Clean participations: numeric share and commitment, name key and linked bank id.

    The link table has one row per name key and is broadcast behind a size check.
    """
    lp = drop_exact_repeats(lender_slices, DELIVERY_KEY).select(
        "source_file", "source_row", "tranche_id",
        name_key("lender_parent_name").alias("name_key"),
        parse_share("lender_share").alias("share"),
        parse_amount("lender_commit").alias("commit"),
        "primary_role", "extracted_at")
    lk = broadcast_if_small(link.select("name_key", "bvdid"))
    out = lp.join(lk, "name_key", "left")
    return out.select("source_file", "source_row", "tranche_id", "name_key", "share", "commit",
                      "primary_role", "bvdid", "extracted_at")


@stage("participations")
def _participations(ws: Workspace) -> DataFrame:
    return participations(ws.raw("lender_slices"), ws.stage("lender_link"))


def build_participations(spark: SparkSession, root: str) -> DataFrame:
    """Clean lender participations with numeric share, commitment and linked bank id."""
    return workspace(spark, root).stage("participations")


# ----------------------------------------------------------------------------- bank-level loans

LOAN_KEYS = ["tranche_id", "bvdid", "name_key", "borrower_country", "year", "month"]


def allocate_loans(parts: DataFrame, tranche_table: DataFrame) -> DataFrame:
    """Each lender's part of each origination tranche in USD millions, summed per loan key.

    Shares must lie in [0, 100].  The inner join on tranche id drops
    participations of tranches absent from the tranche table.  Null key values
    group together.  Both sides shuffle on tranche id and the aggregate reuses
    that partitioning.
    """
    p = parts.where(F.col("share").between(0, 100)).select("tranche_id", "bvdid", "name_key", "share")
    t = tranche_table.select("tranche_id", "borrower_country", "year", "month", "amount_musd")
    j = p.join(t, "tranche_id", "inner").withColumn("loan", allocate("amount_musd", "share"))
    return j.groupBy(*LOAN_KEYS).agg(
        F.coalesce(F.sum("loan"), F.lit(0.0)).alias("amount_musd"),
        F.sum("share").alias("share"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def lender_shares(lender_slices: DataFrame, link: DataFrame) -> DataFrame:
    """The columns of :func:`participations` that allocation reads; the others are neither shuffled nor parsed."""
    rows = drop_exact_repeats(lender_slices.select(*DELIVERY_KEY, "tranche_id", "lender_parent_name", "lender_share"), DELIVERY_KEY)
    rows = rows.select("tranche_id", name_key("lender_parent_name").alias("name_key"), parse_share("lender_share").alias("share"))
    return rows.join(broadcast_if_small(link.select("name_key", "bvdid")), "name_key", "left")


@stage("loans")
def _loans(ws: Workspace) -> DataFrame:
    return allocate_loans(lender_shares(ws.raw("lender_slices"), ws.stage("lender_link")), ws.stage("tranches"))


def build_allocated_loans(spark: SparkSession, root: str) -> DataFrame:
    """Bank-level loans: lender shares of origination tranches in USD, per loan key."""
    return workspace(spark, root).stage("loans")


def winsorize_loan_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Bank-level loan amounts clamped to their global exact 1st and 99th percentiles."""
    loans = workspace(spark, root).stage("loans")
    q, _ = exact_quantiles(loans, "amount_musd", [0.01, 0.99])
    lo, hi = q[0.01], q[0.99]
    return loans.select(
        "tranche_id", "name_key", "borrower_country", "year", "month", "amount_musd",
        clamp(F.col("amount_musd"), lo, hi).alias("amount_w"),
        F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"))


def approx_loan_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of bank-level loan amounts (rank error within 0.001 n) and the exact n."""
    loans = workspace(spark, root).stage("loans")
    return approx_quantiles(loans, "amount_musd", LOAN_AMOUNT_PROBS, rel_error=1e-4)


def home_countries(irb: DataFrame, countries: DataFrame) -> DataFrame:
    """Each bank's home country (iso3 and name), one row per bank."""
    home = irb.groupBy("bank_id").agg(F.min("country").alias("country"))
    names = countries.select(F.col("iso3").alias("country"), F.col("country_name").alias("lender_country"))
    return home.join(broadcast_if_small(names), "country", "left").withColumnRenamed("bank_id", "bvdid")


def cross_border(loans: DataFrame, homes: DataFrame) -> DataFrame:
    """Loans whose borrower country differs from the lender's home country (blanks and case ignored).

    A null on either side drops the row.
    """
    j = loans.join(broadcast_if_small(homes.select("bvdid", "lender_country")), "bvdid", "inner")
    return j.where(normalize_country("borrower_country") != normalize_country("lender_country"))


def cross_border_loans(spark: SparkSession, root: str) -> DataFrame:
    """Bank-level loans to borrowers outside the lending bank's home country."""
    ws = workspace(spark, root)
    homes = home_countries(ws.stage("irb_status"), ws.stage("country_dimensions"))
    out = cross_border(ws.stage("loans"), homes)
    return out.select("tranche_id", "bvdid", "name_key", "borrower_country", "lender_country", "year", "month",
                      "amount_musd")


def deflate_loan_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Real loan amounts deflated by the lender's home-country CPI, and log amounts."""
    ws = workspace(spark, root)
    homes = home_countries(ws.stage("irb_status"), ws.stage("country_dimensions")).select("bvdid", "country")
    cpi = ws.stage("macro").select("country", "year", "cpi")
    loans = ws.stage("loans").where(F.col("bvdid").isNotNull())
    j = (loans.join(broadcast_if_small(homes), "bvdid", "left")
         .join(broadcast_if_small(cpi), ["country", "year"], "left"))
    real = deflate("amount_musd", "cpi")
    return j.select("tranche_id", "bvdid", "name_key", "borrower_country", "year", "month", "amount_musd",
                    real.alias("real_amount"), safe_log("amount_musd").alias("log_amount"),
                    safe_log(real).alias("log_real_amount"))


def bank_year_lending(spark: SparkSession, root: str) -> DataFrame:
    """Lending volume per bank and fiscal year: loan count, total and mean amount, tranches, borrower countries."""
    loans = workspace(spark, root).stage("loans").where(F.col("bvdid").isNotNull() & F.col("year").isNotNull())
    return loans.groupBy("bvdid", "year").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.coalesce(F.sum("amount_musd"), F.lit(0.0)).alias("total_musd"),
        F.avg("amount_musd").alias("mean_musd"),
        F.countDistinct("tranche_id").alias("n_tranches"),
        F.countDistinct(normalize_country("borrower_country")).alias("n_borrower_countries"),
    )


def attach_policy_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each loan with its lender's home-country policy rate for the loan's fiscal year and calendar month."""
    ws = workspace(spark, root)
    homes = home_countries(ws.stage("irb_status"), ws.stage("country_dimensions")).select("bvdid", "country")
    rates = ws.stage("policy_rates")
    loans = ws.stage("loans")
    j = (loans.join(broadcast_if_small(homes), "bvdid", "left")
         .join(broadcast_if_small(rates), ["country", "year", "month"], "left"))
    return j.select("tranche_id", "name_key", "borrower_country", "year", "month", "bvdid", "policy_rate",
                    "policy_rate_ma3", "policy_rate_cma6", "policy_rate_delta3")


def lender_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Entity-resolution report per normalised lender name: raw spellings, rows, tranches and linked ids.

    Names seen only in the link table appear with zero counts.  Distinct counts
    are planned as a two-phase aggregate (by name and value first), so the most
    active lender's rows spread over many tasks.
    """
    ws = workspace(spark, root)
    parts = ws.raw("lender_slices").withColumn("name_key", name_key("lender_parent_name"))
    usage = parts.groupBy("name_key").agg(
        F.countDistinct("lender_parent_name").alias("n_spellings"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("tranche_id").alias("n_tranches"))
    links = (ws.raw("lender_links").withColumn("name_key", name_key("lender_parent_name"))
             .groupBy("name_key").agg(F.countDistinct("bvdid").alias("n_bvdids")))
    j = usage.join(links, "name_key", "full")
    zero = F.lit(0).cast("long")
    return j.select(
        "name_key",
        F.coalesce("n_spellings", zero).alias("n_spellings"),
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_tranches", zero).alias("n_tranches"),
        F.coalesce("n_bvdids", zero).alias("n_bvdids"),
        (F.coalesce("n_bvdids", zero) > 0).alias("linked"))


# ----------------------------------------------------------------------------- SQL restatements
# DuckDB restatements over the raw tables (views named as the tables), used to
# test the Spark jobs.

_KEY = r"lower(regexp_replace({c}, '[\s\pZ\x{{0085}}]', '', 'g'))"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_STRIP = r"regexp_replace({c}, '[\pL\t\pZs]', '', 'g')"


def _distinct_rows(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY source_row) = 1)"


PARTICIPATIONS_SQL = f"""
WITH lp AS {_distinct_rows('lender_slices')},
link AS (SELECT {_KEY.format(c='lender_parent_name')} AS name_key, min(bvdid) AS bvdid FROM lender_links GROUP BY 1)
SELECT lp.source_file, lp.source_row, lp.tranche_id, {_KEY.format(c='lp.lender_parent_name')} AS name_key,
       CASE WHEN regexp_full_match(trim(lp.lender_share), '{_DEC}') THEN TRY_CAST(trim(lp.lender_share) AS DOUBLE) END AS share,
       CASE WHEN regexp_full_match({_STRIP.format(c='lp.lender_commit')}, '{_DEC}')
            THEN TRY_CAST({_STRIP.format(c='lp.lender_commit')} AS DOUBLE) END AS commit,
       lp.primary_role, link.bvdid, lp.extracted_at
FROM lp LEFT JOIN link ON link.name_key = {_KEY.format(c='lp.lender_parent_name')}
"""

TRANCHES_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY tranche_id, deal_id ORDER BY source_row DESC, source_file DESC) AS occurrence
  FROM {_distinct_rows('tranche_slices')}
), b AS (
  SELECT *, row_number() OVER (PARTITION BY tranche_id, deal_id ORDER BY source_row DESC, source_file DESC) AS occurrence
  FROM {_distinct_rows('borrower_slices')}
)
SELECT coalesce(t.tranche_id, b.tranche_id) AS tranche_id, coalesce(t.deal_id, b.deal_id) AS deal_id,
       CAST(coalesce(t.occurrence, b.occurrence) AS INTEGER) AS occurrence, b.borrower_id,
       b.country AS borrower_country, t.tranche_active_date,
       CAST(CASE WHEN month(t.tranche_active_date) < 6 THEN year(t.tranche_active_date) - 1
                 ELSE year(t.tranche_active_date) END AS INTEGER) AS year,
       CAST(month(t.tranche_active_date) AS INTEGER) AS month,
       t.tranche_amount_converted_musd AS amount_musd, t.tranche_type
FROM t FULL JOIN b ON t.tranche_id = b.tranche_id AND t.deal_id = b.deal_id AND t.occurrence = b.occurrence
WHERE t.tranche_o_a = 'Origination'
"""

DEALS_SQL = f"""
SELECT deal_id, count(DISTINCT tranche_id) AS n_tranches, count(*) AS n_rows,
       coalesce(sum(CASE WHEN tranche_o_a = 'Origination' THEN tranche_amount_converted_musd END), 0.0) AS origination_musd,
       min(tranche_active_date) AS first_active_date, bool_or(tranche_o_a = 'Amendment') AS has_amendment
FROM {_distinct_rows('tranche_slices')} GROUP BY deal_id
"""

ALLOCATED_LOANS_SQL = f"""
WITH p AS ({PARTICIPATIONS_SQL}), t AS ({TRANCHES_SQL})
SELECT p.tranche_id, p.bvdid, p.name_key, t.borrower_country, t.year, t.month,
       coalesce(sum(t.amount_musd * p.share / 100.0), 0.0) AS amount_musd, sum(p.share) AS share, count(*) AS n_rows
FROM p JOIN t ON p.tranche_id = t.tranche_id
WHERE p.share BETWEEN 0 AND 100
GROUP BY p.tranche_id, p.bvdid, p.name_key, t.borrower_country, t.year, t.month
"""

WINSORIZED_LOANS_SQL = f"""
WITH l AS ({ALLOCATED_LOANS_SQL}),
q AS (SELECT quantile_cont(amount_musd, 0.01) AS lo, quantile_cont(amount_musd, 0.99) AS hi FROM l)
SELECT tranche_id, name_key, borrower_country, year, month, amount_musd,
       CASE WHEN amount_musd IS NULL THEN NULL WHEN amount_musd < lo THEN lo WHEN amount_musd > hi THEN hi
            ELSE amount_musd END AS amount_w, lo, hi
FROM l, q
"""

BANK_YEAR_LENDING_SQL = f"""
WITH l AS ({ALLOCATED_LOANS_SQL})
SELECT bvdid, year, count(*) AS n_loans, coalesce(sum(amount_musd), 0.0) AS total_musd, avg(amount_musd) AS mean_musd,
       count(DISTINCT tranche_id) AS n_tranches, count(DISTINCT upper(trim(borrower_country))) AS n_borrower_countries
FROM l WHERE bvdid IS NOT NULL AND year IS NOT NULL GROUP BY bvdid, year
"""

LENDER_NAME_VARIANTS_SQL = f"""
WITH u AS (
  SELECT {_KEY.format(c='lender_parent_name')} AS name_key, count(DISTINCT lender_parent_name) AS n_spellings,
         count(*) AS n_rows, count(DISTINCT tranche_id) AS n_tranches
  FROM lender_slices GROUP BY 1
), k AS (
  SELECT {_KEY.format(c='lender_parent_name')} AS name_key, count(DISTINCT bvdid) AS n_bvdids FROM lender_links GROUP BY 1
)
SELECT coalesce(u.name_key, k.name_key) AS name_key, coalesce(u.n_spellings, 0) AS n_spellings,
       coalesce(u.n_rows, 0) AS n_rows, coalesce(u.n_tranches, 0) AS n_tranches, coalesce(k.n_bvdids, 0) AS n_bvdids,
       coalesce(k.n_bvdids, 0) > 0 AS linked
FROM u FULL JOIN k ON u.name_key = k.name_key
"""


def _home_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL

    return f"""irb AS ({IRB_STATUS_SQL}),
home AS (SELECT h.bvdid, h.country, c.country_name AS lender_country
         FROM (SELECT bank_id AS bvdid, min(country) AS country FROM irb GROUP BY bank_id) h
         LEFT JOIN country_codes c ON c.iso3 = h.country)"""


CROSS_BORDER_SQL = f"""
WITH l AS ({ALLOCATED_LOANS_SQL}), {_home_sql()}
SELECT l.tranche_id, l.bvdid, l.name_key, l.borrower_country, home.lender_country, l.year, l.month, l.amount_musd
FROM l JOIN home ON home.bvdid = l.bvdid
WHERE upper(trim(l.borrower_country)) <> upper(trim(home.lender_country))
"""


def _deflated_sql() -> str:
    from panelspark.plans.dimensions import MACRO_PANEL_SQL

    real = "CASE WHEN m.cpi <> 0 THEN 100.0 * l.amount_musd / m.cpi END"
    return f"""
WITH l AS ({ALLOCATED_LOANS_SQL}), {_home_sql()}, m AS ({MACRO_PANEL_SQL})
SELECT l.tranche_id, l.bvdid, l.name_key, l.borrower_country, l.year, l.month, l.amount_musd,
       {real} AS real_amount,
       CASE WHEN l.amount_musd > 0 THEN ln(l.amount_musd) END AS log_amount,
       CASE WHEN {real} > 0 THEN ln({real}) END AS log_real_amount
FROM l LEFT JOIN home ON home.bvdid = l.bvdid LEFT JOIN m ON m.country = home.country AND m.year = l.year
WHERE l.bvdid IS NOT NULL
"""


def _attached_rates_sql() -> str:
    from panelspark.plans.dimensions import POLICY_RATES_SQL

    return f"""
WITH l AS ({ALLOCATED_LOANS_SQL}), {_home_sql()}, r AS ({POLICY_RATES_SQL})
SELECT l.tranche_id, l.name_key, l.borrower_country, l.year, l.month, l.bvdid, r.policy_rate, r.policy_rate_ma3,
       r.policy_rate_cma6, r.policy_rate_delta3
FROM l LEFT JOIN home ON home.bvdid = l.bvdid
LEFT JOIN r ON r.country = home.country AND r.year = l.year AND r.month = l.month
"""


DEFLATED_LOANS_SQL = _deflated_sql()
ATTACHED_RATES_SQL = _attached_rates_sql()
