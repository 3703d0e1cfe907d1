"""Validation of the raw extracts: a quarantine of bad participation rows and a
per-load report of row counts and typical defects.

All checks of one table run in one pass: each row yields an array of failed
checks, exploded to one row per failure, so no check rescans the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.text import DECIMAL_PATTERN, dayfirst_readable, strip_amount_text
from panelspark.operators.dedup import drop_exact_repeats
from panelspark.plans.workspace import Workspace, stage, workspace

DELIVERY_KEY = ["source_file", "source_row"]
LATE_DAYS = 365


def _known_tranche(rows: DataFrame, tranche_slices: DataFrame) -> DataFrame:
    """Adds ``__known``: whether the row's tranche id appears in the tranche extract."""
    ids = tranche_slices.select("tranche_id").distinct().withColumn("__known", F.lit(True))
    return rows.join(ids, "tranche_id", "left").withColumn("__known", F.coalesce("__known", F.lit(False)))


def participation_checks(lender_slices: DataFrame, tranche_slices: DataFrame) -> DataFrame:
    """Distinct participation rows with an array of failed checks (reason, raw value)."""
    rows = _known_tranche(drop_exact_repeats(lender_slices, DELIVERY_KEY), tranche_slices)
    share = F.trim("lender_share")
    share_num = F.when(share.rlike(DECIMAL_PATTERN), share.try_cast("double"))
    commit = strip_amount_text("lender_commit")

    def fail(cond: Column, reason: str, raw: Column | None) -> Column:
        raw = raw if raw is not None else F.lit(None).cast("string")
        return F.when(cond, F.struct(F.lit(reason).alias("reason"), raw.alias("raw_value")))

    checks = F.array(
        fail(~F.col("__known"), "unknown_tranche", None),
        fail(F.col("lender_share").isNotNull() & (share != "N/A") & ~share.rlike(DECIMAL_PATTERN),
             "share_unreadable", F.col("lender_share")),
        fail((share_num < 0) | (share_num > 100), "share_out_of_range", F.col("lender_share")),
        fail(F.col("lender_commit").isNotNull() & ~commit.rlike(DECIMAL_PATTERN), "commit_unreadable",
             F.col("lender_commit")),
    )
    return rows.withColumn("__failed", F.filter(checks, lambda c: c.isNotNull()))


def quarantine(lender_slices: DataFrame, tranche_slices: DataFrame) -> DataFrame:
    """One row per failed check of a distinct participation row."""
    checked = participation_checks(lender_slices, tranche_slices)
    return checked.select("source_file", "source_row", "tranche_id", F.explode("__failed").alias("f")).select(
        "source_file", "source_row", F.col("f.reason").alias("reason"), "tranche_id",
        F.col("f.raw_value").alias("raw_value"))


def passed_participations(lender_slices: DataFrame, tranche_slices: DataFrame) -> DataFrame:
    """Distinct participation rows without any failed check, unchanged."""
    checked = participation_checks(lender_slices, tranche_slices)
    return checked.where(F.size("__failed") == 0).select(*lender_slices.columns)


@stage("quarantine")
def _quarantine(ws: Workspace) -> DataFrame:
    return quarantine(ws.raw("lender_slices"), ws.raw("tranche_slices"))


def quarantine_bad_participations(spark: SparkSession, root: str) -> DataFrame:
    """Participation rows set aside for an unknown tranche or an unreadable or impossible share or commitment."""
    return workspace(spark, root).stage("quarantine")


@stage("accepted_participations")
def _accepted(ws: Workspace) -> DataFrame:
    rows = passed_participations(ws.raw("lender_slices"), ws.raw("tranche_slices"))
    return rows.select("source_file", "source_row", "tranche_id", "lender_parent_name",
                       F.nullif(F.trim("lender_share"), F.lit("N/A")).try_cast("double").alias("share"),
                       strip_amount_text("lender_commit").try_cast("double").alias("commit"),
                       "primary_role", "extracted_at")


def accept_participations(spark: SparkSession, root: str) -> DataFrame:
    """Typed participations that pass every check, written beside the quarantine that holds the rest."""
    ws = workspace(spark, root)
    ws.stage("quarantine")
    return ws.stage("accepted_participations")


def _table_checks(df: DataFrame, name: str, checks: dict[str, Column], key: list[str]) -> DataFrame:
    """One row per check: table name, check, total rows and failing rows (one pass)."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*[F.col(k) for k in key]).alias("__distinct")]
    aggs += [F.count(F.when(c, 1)).alias(f"__c_{k}") for k, c in checks.items()]
    row = df.agg(*aggs)
    items = [F.struct(F.lit("exact_repeat").alias("check"), (F.col("n_rows") - F.col("__distinct")).alias("n_failing"))]
    items += [F.struct(F.lit(k).alias("check"), F.col(f"__c_{k}").alias("n_failing")) for k in checks]
    return row.select(F.lit(name).alias("table_name"), "n_rows", F.inline(F.array(*items))).select(
        "table_name", "check", F.col("n_rows").cast("long"), F.col("n_failing").cast("long"),
        (F.col("n_failing") / F.col("n_rows")).alias("share"))


def quality_report(ws: Workspace) -> DataFrame:
    """Row counts and defect counts of the lender, tranche, balance-sheet and disclosure extracts."""
    lenders = _known_tranche(ws.raw("lender_slices"), ws.raw("tranche_slices"))
    tranches = ws.raw("tranche_slices")
    ts_type = tranches.schema["extracted_at"].dataType.simpleString()
    due = F.date_add("tranche_active_date", LATE_DAYS).cast(ts_type)
    statements = ws.raw("bank_statements")
    reports = ws.raw("exposure_reports")
    parts = [
        _table_checks(lenders, "lender_slices", {"unknown_tranche": ~F.col("__known")}, DELIVERY_KEY),
        _table_checks(tranches, "tranche_slices", {
            "amount_missing": F.coalesce(F.col("tranche_amount_converted_musd") == 0, F.lit(True)),
            "late_row": F.col("extracted_at") > due,
        }, DELIVERY_KEY),
        _table_checks(statements, "bank_statements", {
            "placeholder_date": F.coalesce(F.col("closingdate") == F.lit("1969-12-31").cast("date"), F.lit(True)),
            "zero_assets": F.col("totalassetsmillcu") == 0,
        }, DELIVERY_KEY),
        _table_checks(reports, "exposure_reports", {"date_unreadable": ~dayfirst_readable("date")}, DELIVERY_KEY),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@stage("quality_report")
def _quality_report(ws: Workspace) -> DataFrame:
    return quality_report(ws)


def extract_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and typical defect counts per raw extract, written at every load."""
    return workspace(spark, root).stage("quality_report")


# ----------------------------------------------------------------------------- SQL restatements
# DuckDB restatements over the raw tables (views named as the tables), used to
# test the Spark jobs.

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_STRIP = r"regexp_replace(lender_commit, '[\pL\t\pZs]', '', 'g')"

QUARANTINE_SQL = f"""
WITH lp AS (SELECT * FROM lender_slices
            QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY source_row) = 1),
known AS (SELECT DISTINCT tranche_id, true AS known FROM tranche_slices),
c AS (SELECT lp.*, coalesce(known.known, false) AS known, trim(lp.lender_share) AS s, {_STRIP} AS cm
      FROM lp LEFT JOIN known ON known.tranche_id = lp.tranche_id)
SELECT source_file, source_row, 'unknown_tranche' AS reason, tranche_id, CAST(NULL AS VARCHAR) AS raw_value
FROM c WHERE NOT known
UNION ALL
SELECT source_file, source_row, 'share_unreadable', tranche_id, lender_share
FROM c WHERE lender_share IS NOT NULL AND s <> 'N/A' AND NOT regexp_full_match(s, '{_DEC}')
UNION ALL
SELECT source_file, source_row, 'share_out_of_range', tranche_id, lender_share
FROM c WHERE regexp_full_match(s, '{_DEC}') AND (TRY_CAST(s AS DOUBLE) < 0 OR TRY_CAST(s AS DOUBLE) > 100)
UNION ALL
SELECT source_file, source_row, 'commit_unreadable', tranche_id, lender_commit
FROM c WHERE lender_commit IS NOT NULL AND NOT regexp_full_match(cm, '{_DEC}')
"""


def _repeat_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'exact_repeat' AS \"check\", count(*) AS n_rows, "
            f"count(*) - count(DISTINCT (source_file, source_row)) AS n_failing FROM {table}")


QUALITY_REPORT_SQL = f"""
WITH r AS (
  {_repeat_sql('lender_slices')}
  UNION ALL
  SELECT 'lender_slices', 'unknown_tranche', count(*),
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tranche_slices t WHERE t.tranche_id = l.tranche_id))
  FROM lender_slices l
  UNION ALL {_repeat_sql('tranche_slices')}
  UNION ALL
  SELECT 'tranche_slices', 'amount_missing', count(*),
         count(*) FILTER (WHERE tranche_amount_converted_musd IS NULL OR tranche_amount_converted_musd = 0)
  FROM tranche_slices
  UNION ALL
  SELECT 'tranche_slices', 'late_row', count(*),
         count(*) FILTER (WHERE extracted_at > tranche_active_date + INTERVAL {LATE_DAYS} DAY)
  FROM tranche_slices
  UNION ALL {_repeat_sql('bank_statements')}
  UNION ALL
  SELECT 'bank_statements', 'placeholder_date', count(*),
         count(*) FILTER (WHERE closingdate IS NULL OR closingdate = DATE '1969-12-31')
  FROM bank_statements
  UNION ALL
  SELECT 'bank_statements', 'zero_assets', count(*), count(*) FILTER (WHERE totalassetsmillcu = 0) FROM bank_statements
  UNION ALL {_repeat_sql('exposure_reports')}
  UNION ALL
  SELECT 'exposure_reports', 'date_unreadable', count(*),
         count(*) FILTER (WHERE date IS NULL OR NOT (regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                                                     OR regexp_full_match(date, '[0-9]{{4}}')))
  FROM exposure_reports
)
SELECT table_name, "check", n_rows, n_failing, CAST(n_failing AS DOUBLE) / n_rows AS share FROM r
"""
