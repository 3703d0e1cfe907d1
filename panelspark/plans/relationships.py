"""Who lends to whom, and how accounts of banking groups hang together over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.text import date_fiscal_parts, name_key, normalize_country
from panelspark.operators.dedup import drop_exact_repeats, pick_one_per_key
from panelspark.operators.joins import broadcast_if_small
from panelspark.plans.banks import (CONSOLIDATION_CODES, DELIVERY_KEY, HARMONIZED_IDS_SQL, MEASURES, PLACEHOLDER_YEAR,
                                    harmonized_statements)
from panelspark.plans.dimensions import NAME_KEY_SQL_PATTERN
from panelspark.plans.loans import ALLOCATED_LOANS_SQL, PARTICIPATIONS_SQL, TRANCHES_SQL
from panelspark.plans.workspace import workspace


def relationships(tranches: DataFrame, participations: DataFrame) -> DataFrame:
    """For each lender of a dated tranche, its earlier loans to the same borrower.

    Both histories, that of the borrower and that of borrower and lender, are counted
    per day first and then summed up in order, so no pair of loans is ever formed.
    """
    dated = (tranches.where(F.col("borrower_id").isNotNull() & F.col("tranche_active_date").isNotNull())
             .groupBy("tranche_id", "borrower_id").agg(F.min("tranche_active_date").alias("active_date")))
    before = Window.orderBy("active_date").rowsBetween(Window.unboundedPreceding, -1)
    borrower_days = dated.groupBy("borrower_id", "active_date").agg(F.count(F.lit(1)).alias("n")).select(
        "borrower_id", "active_date",
        F.coalesce(F.sum("n").over(before.partitionBy("borrower_id")), F.lit(0)).alias("borrower_tranches"))
    lenders = participations.where(F.col("name_key").isNotNull()).select("tranche_id", "name_key").distinct()
    loans = dated.join(lenders, "tranche_id")
    pair = ["borrower_id", "name_key"]
    pair_days = loans.groupBy(*pair, "active_date").agg(F.count(F.lit(1)).alias("n")).select(
        *pair, "active_date", F.coalesce(F.sum("n").over(before.partitionBy(*pair)), F.lit(0)).alias("prior_loans"),
        F.max("active_date").over(before.partitionBy(*pair)).alias("last_date"))
    found = loans.join(pair_days, [*pair, "active_date"]).join(borrower_days, ["borrower_id", "active_date"])
    return found.select(
        "tranche_id", "borrower_id", "name_key", "active_date", "borrower_tranches", "prior_loans",
        F.try_divide(F.col("prior_loans").cast("double"), F.col("borrower_tranches")).alias("intensity"),
        F.date_diff("active_date", "last_date").alias("days_since_last"))


def lending_relationships(spark: SparkSession, root: str) -> DataFrame:
    """How often and how recently each lender of a tranche had lent to its borrower before."""
    ws = workspace(spark, root)
    return relationships(ws.stage("tranches"), ws.stage("participations"))


def bilateral_lending_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Lending between every pair of countries in every year, with zeros where nothing was lent.

    The grid grows with countries and years only.
    """
    ws = workspace(spark, root)
    countries = ws.raw("country_codes").where(F.col("iso3") != "EMU")
    homes = (ws.raw("lender_links").select(name_key("lender_parent_name").alias("name_key"), F.col("bvdid").alias("bank"))
             .join(ws.raw("irb_flags").select(F.col("bvdid_new").alias("bank"), "country"), "bank")
             .groupBy("name_key").agg(F.min("country").alias("lender_country")))
    names = countries.select(normalize_country("country_name").alias("borrower"), F.col("iso3").alias("borrower_country"))
    loans = (ws.stage("loans").where(F.col("year").isNotNull())
             .select("name_key", "year", "amount_musd", normalize_country("borrower_country").alias("borrower"))
             .join(broadcast_if_small(homes), "name_key").join(F.broadcast(names), "borrower"))
    pair = ["lender_country", "borrower_country", "year"]
    lent = loans.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_distinct("name_key").alias("n_lenders"), F.sum("amount_musd").alias("total_musd"))
    years = lent.agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    grid = lent.select("lender_country").distinct().join(countries.select(F.col("iso3").alias("borrower_country"))).join(years)
    total = F.coalesce("total_musd", F.lit(0.0))
    by_lender = Window.partitionBy("lender_country", "year")
    return grid.join(lent, pair, "left").select(
        *pair, F.coalesce("n_loans", F.lit(0)).cast("long").alias("n_loans"),
        F.coalesce("n_lenders", F.lit(0)).cast("long").alias("n_lenders"), total.alias("total_musd"),
        F.try_divide(total, F.sum(total).over(by_lender)).alias("share_of_lender"))


def restatements(harmonized: DataFrame, irb_flags: DataFrame) -> DataFrame:
    """First and last value of every measure that two or more deliveries give for a bank-year."""
    year, _ = date_fiscal_parts("closingdate")
    rows = (harmonized.withColumn("year", year.cast("int"))
            .where(F.col("closingdate").isNotNull() & (F.col("year") != PLACEHOLDER_YEAR)
                   & F.col("conscode").isin(CONSOLIDATION_CODES)))
    banks = irb_flags.select(F.col("bvdid_new").alias("bank_id")).distinct()
    rows = rows.join(broadcast_if_small(banks), "bank_id", "left_semi")
    key = ["bank_id", "year", "vintage"]
    one = pick_one_per_key(rows.select(*key, "source_row", "source_file", *MEASURES), key, ["source_row", "source_file"])
    long = one.unpivot(key, MEASURES, "measure", "value").where(F.col("value").isNotNull())
    ends = long.groupBy("bank_id", "year", "measure").agg(
        F.count(F.lit(1)).alias("n_vintages"), F.min("vintage").cast("int").alias("first_vintage"),
        F.max("vintage").cast("int").alias("last_vintage"), F.min_by("value", "vintage").alias("first_value"),
        F.max_by("value", "vintage").alias("last_value"))
    return ends.where(F.col("n_vintages") > 1).withColumn("revision", F.try_divide("last_value", "first_value") - 1)


def statement_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How far later balance-sheet deliveries restate earlier ones."""
    ws = workspace(spark, root)
    return restatements(harmonized_statements(ws.raw("bank_statements"), ws.raw("irb_flags")), ws.raw("irb_flags"))


def group_financials(statements: DataFrame, groups: DataFrame) -> DataFrame:
    """Assets, equity and income in USD per banking group and fiscal year, whatever identifier reported them."""
    year, _ = date_fiscal_parts("closingdate")
    rows = drop_exact_repeats(statements, DELIVERY_KEY).withColumn("year", year.cast("int"))
    rows = rows.where((F.col("year") != PLACEHOLDER_YEAR) & F.col("conscode").isin(CONSOLIDATION_CODES))
    rows = rows.join(broadcast_if_small(groups.select("bvdid", "group_id", "valid_to")), "bvdid").where(
        F.col("valid_to").isNull() | (F.col("closingdate") <= F.col("valid_to")))
    fx, values = F.col("exchangeratefromoriginalcurrencyusd"), {
        "assets_usd": "totalassetsmillcu", "equity_usd": "equitymillcu", "income_usd": "plforperiodnetincomemillcu"}
    rows = rows.select("bvdid", "year", "group_id", "source_row", "source_file", (-F.col("vintage").cast("long")).alias("age"),
                       *[(F.col(c) * fx).alias(name) for name, c in values.items()])
    latest = pick_one_per_key(rows, ["bvdid", "year"], ["age", "source_row", "source_file"])
    sums = latest.groupBy("group_id", "year").agg(
        F.count(F.lit(1)).alias("n_statements"), *[F.sum(name).alias(name) for name in values])
    by_year = Window.partitionBy("group_id").orderBy("year")
    last = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("assets_usd").over(by_year))
    return sums.withColumn("assets_growth", F.try_divide(F.col("assets_usd"), last) - 1)


def group_year_financials(spark: SparkSession, root: str) -> DataFrame:
    """Continuous balance-sheet history per banking group across identifier changes and mergers."""
    ws = workspace(spark, root)
    return group_financials(ws.raw("bank_statements"), ws.raw("bank_groups"))


def shortened(text: str, most: int) -> Column:
    """All strings that ``most`` or fewer deletions make of the column ``text``."""
    def drop_one(c):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
                           lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)))

    found = level = F.array(F.col(text))
    for _ in range(most):
        level = F.array_distinct(F.flatten(F.transform(level, drop_one)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def similar_names(names: DataFrame, candidates: DataFrame, most: int = 2) -> DataFrame:
    """Pairs (name_key, candidate_key, distance) of different names at edit distance ``most`` or less.

    Two such names share a string that ``most`` deletions make of either, so names
    meet on those strings and only then are compared.
    """
    left = names.select("name_key", F.explode(shortened("name_key", most)).alias("common"))
    right = candidates.select(F.col("name_key").alias("candidate_key")).select(
        "candidate_key", F.explode(shortened("candidate_key", most)).alias("common"))
    met = left.join(right, "common").where(F.col("name_key") != F.col("candidate_key")).drop("common").distinct()
    return met.withColumn("distance", F.levenshtein("name_key", "candidate_key")).where(F.col("distance") <= most)


def suggest_lender_links(spark: SparkSession, root: str) -> DataFrame:
    """For each lender name, names in the link table that look like another spelling of it."""
    ws = workspace(spark, root)
    rows = drop_exact_repeats(ws.raw("lender_slices"), DELIVERY_KEY)
    names = rows.groupBy(name_key("lender_parent_name").alias("name_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    links = ws.raw("lender_links").select(name_key("lender_parent_name").alias("name_key")).distinct()
    known = links.withColumn("linked", F.lit(True))
    return (similar_names(names.select("name_key"), links).join(names, "name_key").join(known, "name_key", "left")
            .select("name_key", "candidate_key", "distance", F.coalesce("linked", F.lit(False)).alias("linked"), "n_rows"))



def _name_sql(column: str) -> str:
    return f"lower(regexp_replace({column}, '{NAME_KEY_SQL_PATTERN}', '', 'g'))"


_YEAR = "(year(closingdate) - CASE WHEN month(closingdate) < 6 THEN 1 ELSE 0 END)"

RELATIONSHIPS_SQL = f"""
WITH tranches AS ({TRANCHES_SQL}), participations AS ({PARTICIPATIONS_SQL}),
     dated AS (SELECT tranche_id, borrower_id, min(tranche_active_date) AS active_date FROM tranches
               WHERE borrower_id IS NOT NULL AND tranche_active_date IS NOT NULL GROUP BY ALL),
     loans AS (SELECT DISTINCT d.*, p.name_key FROM dated d JOIN participations p USING (tranche_id) WHERE name_key IS NOT NULL),
     borrowers AS (SELECT l.tranche_id, l.borrower_id, count(DISTINCT d.tranche_id) AS n
                   FROM dated l JOIN dated d ON d.borrower_id = l.borrower_id AND d.active_date < l.active_date GROUP BY ALL),
     pairs AS (SELECT l.tranche_id, l.borrower_id, l.name_key, count(*) AS n, max(o.active_date) AS last_date
               FROM loans l JOIN loans o ON o.borrower_id = l.borrower_id AND o.name_key = l.name_key
                                        AND o.active_date < l.active_date GROUP BY ALL)
SELECT l.*, coalesce(b.n, 0) AS borrower_tranches, coalesce(p.n, 0) AS prior_loans, coalesce(p.n, 0) / b.n AS intensity,
       date_diff('day', p.last_date, l.active_date) AS days_since_last
FROM loans l LEFT JOIN borrowers b USING (tranche_id, borrower_id) LEFT JOIN pairs p USING (tranche_id, borrower_id, name_key)
"""

RESTATEMENTS_SQL = f"""
WITH ids AS ({HARMONIZED_IDS_SQL}), latest AS (
  SELECT DISTINCT ON (i.bank_id, year, vintage) i.bank_id, {_YEAR} AS year, s.* EXCLUDE (bvdid)
  FROM bank_statements s JOIN ids i USING (source_file, source_row)
  WHERE closingdate IS NOT NULL AND {_YEAR} <> {PLACEHOLDER_YEAR} AND conscode IN ('C1', 'C2', 'U1')
    AND i.bank_id IN (SELECT bvdid_new FROM irb_flags)
  ORDER BY i.bank_id, year, vintage, source_row, source_file),
long AS (UNPIVOT latest ON {", ".join(MEASURES)} INTO NAME measure VALUE v)
SELECT bank_id, year, measure, count(*) AS n_vintages, min(vintage) AS first_vintage, max(vintage) AS last_vintage,
       arg_min(v, vintage) AS first_value, arg_max(v, vintage) AS last_value,
       CASE WHEN arg_min(v, vintage) <> 0 THEN arg_max(v, vintage) / arg_min(v, vintage) - 1 END AS revision
FROM long GROUP BY ALL HAVING count(*) > 1
"""

GROUP_FINANCIALS_SQL = f"""
WITH kept AS (
  SELECT DISTINCT ON (s.bvdid, year) g.group_id, {_YEAR} AS year, s.*
  FROM bank_statements s JOIN bank_groups g USING (bvdid)
  WHERE {_YEAR} <> {PLACEHOLDER_YEAR} AND conscode IN ('C1', 'C2', 'U1') AND (valid_to IS NULL OR closingdate <= valid_to)
  ORDER BY s.bvdid, year, vintage DESC, source_row, source_file),
sums AS (SELECT group_id, year, count(*) AS n_statements,
                sum(totalassetsmillcu * exchangeratefromoriginalcurrencyusd) AS assets_usd,
                sum(equitymillcu * exchangeratefromoriginalcurrencyusd) AS equity_usd,
                sum(plforperiodnetincomemillcu * exchangeratefromoriginalcurrencyusd) AS income_usd FROM kept GROUP BY ALL)
SELECT a.*, CASE WHEN b.assets_usd <> 0 THEN a.assets_usd / b.assets_usd - 1 END AS assets_growth
FROM sums a LEFT JOIN sums b ON b.group_id = a.group_id AND b.year = a.year - 1
"""

BILATERAL_SQL = f"""
WITH loans AS ({ALLOCATED_LOANS_SQL}),
     homes AS (SELECT {_name_sql("lender_parent_name")} AS name_key, min(i.country) AS lender_country
               FROM lender_links l JOIN irb_flags i ON i.bvdid_new = l.bvdid GROUP BY 1),
     kept AS (SELECT h.lender_country, c.iso3 AS borrower_country, l.year, l.name_key, l.amount_musd
              FROM loans l JOIN homes h USING (name_key)
              JOIN country_codes c ON upper(trim(c.country_name)) = upper(trim(l.borrower_country)) AND c.iso3 <> 'EMU'
              WHERE l.year IS NOT NULL),
     grid AS (SELECT * FROM (SELECT DISTINCT lender_country FROM kept),
                            (SELECT iso3 AS borrower_country FROM country_codes WHERE iso3 <> 'EMU'),
                            (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM kept)),
     lent AS (SELECT lender_country, borrower_country, year, count(*) AS n_loans, count(DISTINCT name_key) AS n_lenders,
                     coalesce(sum(amount_musd), 0) AS total_musd FROM kept GROUP BY ALL)
SELECT g.*, coalesce(n_loans, 0) AS n_loans, coalesce(n_lenders, 0) AS n_lenders, coalesce(total_musd, 0) AS total_musd,
       coalesce(total_musd, 0) / nullif(sum(total_musd) OVER (PARTITION BY g.lender_country, g.year), 0) AS share_of_lender
FROM grid g LEFT JOIN lent l USING (lender_country, borrower_country, year)
"""

SIMILAR_NAMES_SQL = f"""
WITH names AS (SELECT {_name_sql("lender_parent_name")} AS name_key, count(DISTINCT (source_file, source_row)) AS n_rows
               FROM lender_slices GROUP BY 1),
     links AS (SELECT DISTINCT {_name_sql("lender_parent_name")} AS candidate_key FROM lender_links)
SELECT name_key, candidate_key, levenshtein(name_key, candidate_key) AS distance,
       name_key IN (SELECT candidate_key FROM links) AS linked, n_rows
FROM names JOIN links ON levenshtein(name_key, candidate_key) BETWEEN 1 AND 2
"""
