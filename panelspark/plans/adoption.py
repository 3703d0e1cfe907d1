"""The balanced adoption panel of lending banks and the event-study tables on it.

Bank-year tables here are small (banks x years); per-bank windows run over a
bank's years only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import effective_rw, safe_log
from panelspark.operators import panel as ops
from panelspark.operators.describe import box_stats, exact_quantiles, histogram
from panelspark.operators.joins import broadcast_if_small, keep_members
from panelspark.operators.panel import group_stats
from panelspark.plans.risk import rw_by_bank_year
from panelspark.plans.workspace import Workspace, stage, workspace

FIRST_YEAR, LAST_YEAR = 2001, 2018
HISTOGRAM_BINS = 30


def candidate_bank_years(ws: Workspace, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Loan rows with an amount, of banks that file risk disclosures, in years lo..hi."""
    reporters = ws.raw("exposure_reports").select("bvdid").distinct()
    loans = ws.stage("loans").where(F.col("amount_musd").isNotNull() & F.col("bvdid").isNotNull()
                                    & F.col("year").between(lo, hi))
    return keep_members(loans, broadcast_if_small(reporters), ["bvdid"])


def balanced_banks(ws: Workspace, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Banks observed in every year lo..hi, with their loan count and volume in those years."""
    agg = candidate_bank_years(ws, lo, hi).groupBy("bvdid").agg(
        F.countDistinct("year").alias("n_years"), F.count(F.lit(1)).alias("n_loans"),
        F.sum("amount_musd").alias("total_musd"))
    return agg.where(F.col("n_years") == hi - lo + 1)


def balanced_bank_panel(spark: SparkSession, root: str) -> DataFrame:
    """Lending banks with risk-weight disclosures observed in every year 2001-2018."""
    return balanced_banks(workspace(spark, root))


def adoption_panel(ws: Workspace, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """One row per kept bank-year with IRB status and risk-weight (1 for standardised banks)."""
    banks = balanced_banks(ws, lo, hi).select("bvdid")
    years = candidate_bank_years(ws, lo, hi).select("bvdid", "year").distinct()
    rows = keep_members(years, broadcast_if_small(banks), ["bvdid"])
    irb = ws.stage("irb_status").select(F.col("bank_id").alias("bvdid"), "year", "irb")
    rw = rw_by_bank_year(ws.stage("risk_weights")).select(F.col("bank_id").alias("bvdid"), "year", "rw")
    j = rows.join(broadcast_if_small(irb), ["bvdid", "year"], "left").join(broadcast_if_small(rw), ["bvdid", "year"], "left")
    return j.select("bvdid", F.col("year").cast("int"), F.col("irb").cast("int"),
                    effective_rw("rw", "irb").alias("rw"))


@stage("adoption_panel")
def _adoption_panel(ws: Workspace) -> DataFrame:
    return adoption_panel(ws)


def build_adoption_panel(spark: SparkSession, root: str) -> DataFrame:
    """Balanced 2001-2018 panel of lending banks with IRB status and risk-weight."""
    return workspace(spark, root).stage("adoption_panel")


def transition_flags(spark: SparkSession, root: str) -> DataFrame:
    """Change, introduction, post- and pre-adoption flags around each bank's switch to IRB."""
    p = workspace(spark, root).stage("adoption_panel")
    out = ops.transition_flags(p, "irb", "bvdid", "year")
    return out.select("bvdid", "year", "irb", "change", "introduction", "post", "pre")


def rw_decomposition_table(ws: Workspace) -> DataFrame:
    p = ws.stage("adoption_panel")
    flags = ops.transition_flags(p, "irb", "bvdid", "year")
    switch = flags.groupBy("bvdid").agg(F.min(F.when(F.col("change") == 1, F.col("year"))).alias("__switch"))
    at_switch = (flags.join(switch, "bvdid").where(F.col("year") == F.col("__switch"))
                 .select("bvdid", F.col("rw").alias("__anchor_rw")))
    j = flags.join(switch, "bvdid", "left").join(at_switch, "bvdid", "left")
    anchor = F.when(F.col("irb") == 0, F.lit(1.0)).when(F.col("irb") == 1, F.col("__anchor_rw"))
    j = j.withColumn("anchor", anchor).withColumn("drift", F.col("rw") - F.col("anchor") + 1)
    j = group_stats(j, ["bvdid", "irb"], {"mean_rw_regime": F.avg("rw")})
    return j.select("bvdid", "year", "rw", "anchor", "drift", "mean_rw_regime")


def rw_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Each adopting bank's risk-weight split into the level at adoption and the later drift."""
    return rw_decomposition_table(workspace(spark, root))


def event_time_bins_table(ws: Workspace) -> DataFrame:
    irb = ws.stage("irb_status").where(F.col("irb").isNotNull()).select("bank_id", "year", "irb")
    out = ops.event_time_bins(irb, "irb", "bank_id", "year")
    return out.select("bank_id", "year", "irb", "k", "bin1", "bin2", "bin3", "bin4")


def event_time_bins(spark: SparkSession, root: str) -> DataFrame:
    """Dummies for rows 0-2, 3-5, 6-8 and 9-11 after each bank's switch to IRB."""
    return event_time_bins_table(workspace(spark, root))


def _irb_rw(ws: Workspace) -> DataFrame:
    return ws.stage("adoption_panel").where((F.col("irb") == 1) & F.col("rw").isNotNull())


def rw_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Lower and upper quartile and mean of IRB bank-year risk-weights of the balanced panel."""
    ws = workspace(spark, root)
    rows = _irb_rw(ws)
    q, n = exact_quantiles(rows, "rw", [0.25, 0.75])
    schema = "p double, value double, mean double, n bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    stats = rows.agg(F.avg("rw").alias("mean"), F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(q[p]).cast("double").alias("value")) for p in (0.25, 0.75)])
    return stats.select(F.inline(qs), "mean", F.col("n").cast("long")).select("p", "value", "mean", "n")


def rw_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin histogram of IRB bank-year risk-weights of the balanced panel."""
    return histogram(_irb_rw(workspace(spark, root)), "rw", HISTOGRAM_BINS)


def rw_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of IRB bank-year risk-weights of the balanced panel."""
    return box_stats(_irb_rw(workspace(spark, root)), "rw")


def mean_rw_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cross-bank yearly mean of the risk-weight, its adoption anchor and drift."""
    d = rw_decomposition_table(workspace(spark, root))
    long = d.unpivot(["bvdid", "year"], ["rw", "anchor", "drift"], "series", "value")
    return long.groupBy("year", "series").agg(F.avg("value").alias("mean_value"), F.count("value").alias("n"))


def irb_adoption_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of balanced-panel banks switching to IRB in each year."""
    flags = transition_flags(spark, root)
    return flags.where(F.col("change") == 1).groupBy("year").agg(F.count(F.lit(1)).alias("n_switches"))


def rw_series_by_country(spark: SparkSession, root: str, countries: list[str] | None = None) -> DataFrame:
    """Risk-weight path of each balanced-panel bank with name and home country, and the
    country's yearly mean; ``countries`` (iso3) restricts the output, empty means all."""
    ws = workspace(spark, root)
    p = ws.stage("adoption_panel")
    homes = ws.stage("irb_status").groupBy(F.col("bank_id").alias("bvdid")).agg(
        F.min("bank_name").alias("bank_name"), F.min("country").alias("country"))
    j = p.join(broadcast_if_small(homes), "bvdid", "left")
    if countries:
        j = j.where(F.col("country").isin(countries))
    j = group_stats(j, ["country", "year"], {"country_mean_rw": F.avg("rw")})
    return j.select("bvdid", "year", "bank_name", "country", "irb", "rw", "country_mean_rw")


# ----------------------------------------------------------------------------- SQL restatements
# DuckDB restatements over the raw tables (views named as the tables), used to
# test the Spark jobs.

def _candidates_sql() -> str:
    from panelspark.plans.loans import ALLOCATED_LOANS_SQL

    return f"""l AS ({ALLOCATED_LOANS_SQL}),
c AS (SELECT * FROM l WHERE amount_musd IS NOT NULL AND bvdid IS NOT NULL AND year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
      AND bvdid IN (SELECT bvdid FROM exposure_reports)),
keep AS (SELECT bvdid, count(DISTINCT year) AS n_years, count(*) AS n_loans, sum(amount_musd) AS total_musd
         FROM c GROUP BY bvdid HAVING count(DISTINCT year) = {LAST_YEAR - FIRST_YEAR + 1})"""


def _adoption_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL
    from panelspark.plans.risk import _RW_BY_BANK_YEAR_CTE

    return f"""
WITH {_candidates_sql()}, s AS ({IRB_STATUS_SQL}), {_RW_BY_BANK_YEAR_CTE},
bank_years AS (SELECT DISTINCT bvdid, year FROM c WHERE bvdid IN (SELECT bvdid FROM keep))
SELECT y.bvdid, CAST(y.year AS INTEGER) AS year, s.irb,
       CASE WHEN s.irb = 0 THEN 1.0 WHEN s.irb IS NOT NULL THEN rb.rw END AS rw
FROM bank_years y LEFT JOIN s ON s.bank_id = y.bvdid AND s.year = y.year
LEFT JOIN rb ON rb.bank_id = y.bvdid AND rb.year = y.year
"""


BALANCED_BANKS_SQL = f"WITH {_candidates_sql()} SELECT bvdid, n_years, n_loans, total_musd FROM keep"
ADOPTION_PANEL_SQL = _adoption_sql()

TRANSITION_FLAGS_SQL = f"""
WITH p AS ({ADOPTION_PANEL_SQL}),
a AS (SELECT p.*, irb - lag(irb) OVER (PARTITION BY bvdid ORDER BY year) AS change FROM p),
b AS (SELECT a.*, lag(change) OVER (PARTITION BY bvdid ORDER BY year) AS prev_change FROM a),
c AS (SELECT b.*, CASE WHEN prev_change = 1 THEN 1 WHEN prev_change <> 1 THEN change END AS introduction FROM b)
SELECT bvdid, year, irb, CAST(change AS INTEGER) AS change, CAST(introduction AS INTEGER) AS introduction,
       CAST(CASE WHEN irb = 1 AND introduction = 0 THEN 1 WHEN irb = 0 OR introduction = 1 THEN 0 END AS INTEGER) AS post,
       CAST(CASE WHEN irb = 1 THEN 0 WHEN irb = 0 THEN 1 END AS INTEGER) AS pre
FROM c
"""

IRB_ADOPTION_COUNTS_SQL = f"""
SELECT year, count(*) AS n_switches FROM ({TRANSITION_FLAGS_SQL}) WHERE change = 1 GROUP BY year
"""

RW_QUANTILES_SQL = f"""
WITH r AS (SELECT rw FROM ({ADOPTION_PANEL_SQL}) WHERE irb = 1 AND rw IS NOT NULL),
s AS (SELECT quantile_cont(rw, 0.25) AS q1, quantile_cont(rw, 0.75) AS q3, avg(rw) AS mean, count(*) AS n FROM r)
SELECT 0.25 AS p, q1 AS value, mean, n FROM s WHERE n > 0
UNION ALL SELECT 0.75, q3, mean, n FROM s WHERE n > 0
"""


def _event_bins_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL

    bins = []
    for i in range(4):
        lo, hi = 3 * i, 3 * i + 2
        bins.append(f"CAST(CASE WHEN sw IS NOT NULL THEN CASE WHEN pos - sw BETWEEN {lo} AND {hi} THEN 1 ELSE 0 END "
                    f"WHEN first_flag = 1 THEN NULL ELSE 0 END AS INTEGER) AS bin{i + 1}")
    return f"""
WITH s AS ({IRB_STATUS_SQL}),
t AS (SELECT bank_id, year, irb, row_number() OVER w AS pos, lag(irb) OVER w AS prev
      FROM s WHERE irb IS NOT NULL WINDOW w AS (PARTITION BY bank_id ORDER BY year)),
u AS (SELECT t.*, min(CASE WHEN irb = 1 AND prev = 0 THEN pos END) OVER (PARTITION BY bank_id) AS sw,
             min(CASE WHEN pos = 1 THEN irb END) OVER (PARTITION BY bank_id) AS first_flag FROM t)
SELECT bank_id, year, irb, CAST(pos - sw AS INTEGER) AS k, {", ".join(bins)}
FROM u
"""


EVENT_TIME_BINS_SQL = _event_bins_sql()

RW_DECOMPOSITION_SQL = f"""
WITH p AS ({ADOPTION_PANEL_SQL}),
a AS (SELECT p.*, irb - lag(irb) OVER (PARTITION BY bvdid ORDER BY year) AS change FROM p),
sw AS (SELECT bvdid, min(CASE WHEN change = 1 THEN year END) AS switch_year FROM a GROUP BY bvdid),
an AS (SELECT a.bvdid, a.rw AS anchor_rw FROM a JOIN sw ON sw.bvdid = a.bvdid AND a.year = sw.switch_year),
j AS (SELECT a.*, CASE WHEN a.irb = 0 THEN 1.0 WHEN a.irb = 1 THEN an.anchor_rw END AS anchor
      FROM a LEFT JOIN an ON an.bvdid = a.bvdid)
SELECT bvdid, year, rw, anchor, rw - anchor + 1 AS drift, avg(rw) OVER (PARTITION BY bvdid, irb) AS mean_rw_regime
FROM j
"""

MEAN_RW_TREND_SQL = f"""
WITH d AS ({RW_DECOMPOSITION_SQL}),
l AS (SELECT year, 'rw' AS series, rw AS value FROM d
      UNION ALL SELECT year, 'anchor', anchor FROM d
      UNION ALL SELECT year, 'drift', drift FROM d)
SELECT year, series, avg(value) AS mean_value, count(value) AS n FROM l GROUP BY year, series
"""


def _series_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL

    return f"""
WITH p AS ({ADOPTION_PANEL_SQL}), s AS ({IRB_STATUS_SQL}),
h AS (SELECT bank_id AS bvdid, min(bank_name) AS bank_name, min(country) AS country FROM s GROUP BY bank_id),
j AS (SELECT p.bvdid, p.year, h.bank_name, h.country, p.irb, p.rw FROM p LEFT JOIN h ON h.bvdid = p.bvdid)
SELECT j.*, avg(rw) OVER (PARTITION BY country, year) AS country_mean_rw FROM j
"""


RW_SERIES_SQL = _series_sql()

_IRB_RW = f"(SELECT rw FROM ({ADOPTION_PANEL_SQL}) WHERE irb = 1 AND rw IS NOT NULL)"

RW_BOX_STATS_SQL = f"""
WITH r AS {_IRB_RW},
q AS (SELECT count(*) AS n, quantile_cont(rw, 0.25) AS q1, quantile_cont(rw, 0.5) AS median,
             quantile_cont(rw, 0.75) AS q3 FROM r),
f AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE n > 0)
SELECT f.n, f.q1, f.median, f.q3, min(CASE WHEN r.rw >= f.lo THEN r.rw END) AS lower_whisker,
       max(CASE WHEN r.rw <= f.hi THEN r.rw END) AS upper_whisker,
       count(CASE WHEN r.rw < f.lo OR r.rw > f.hi THEN 1 END) AS n_outliers
FROM f, r GROUP BY f.n, f.q1, f.median, f.q3
"""

RW_HISTOGRAM_SQL = f"""
WITH r AS {_IRB_RW},
mm AS (SELECT min(rw) AS lo, max(rw) AS hi, count(*) AS n FROM r),
w AS (SELECT (hi - lo) / {HISTOGRAM_BINS - 1} AS w, lo, hi FROM mm WHERE n > 0 AND hi > lo),
grid AS (SELECT unnest(range(CAST(ceil(lo / w - 0.5) AS BIGINT), CAST(ceil(hi / w - 0.5) AS BIGINT) + 1)) AS j FROM w),
c AS (SELECT CAST(ceil(r.rw / w.w - 0.5) AS BIGINT) AS j, count(*) AS cnt FROM r, w GROUP BY 1)
SELECT grid.j, grid.j * w.w AS center, (grid.j - 0.5) * w.w AS lower, (grid.j + 0.5) * w.w AS upper,
       coalesce(c.cnt, 0) AS count
FROM grid CROSS JOIN w LEFT JOIN c ON c.j = grid.j
UNION ALL
SELECT 0, lo, lo, lo, n FROM mm WHERE n > 0 AND hi = lo
"""


# Fiscal years before and after a bank's switch to internal models in the lending window.
SWITCH_WINDOW = 3


def irb_switch_lending_window(spark: SparkSession, root: str) -> DataFrame:
    """Lending of each bank around its switch from the standardised approach to internal models.

    The switch year is a bank's first year flagged IRB whose previous year is
    flagged standardised.  Loans are first reduced to bank-year counts and mean
    log amounts by a partial aggregate; the switch years (one row per bank) are
    then attached and the fiscal years within ``SWITCH_WINDOW`` of the switch
    kept, one row per bank and year with loans.
    """
    ws = workspace(spark, root)
    irb = ws.stage("irb_status").select("bank_id", "year", "irb")
    prev = irb.select("bank_id", (F.col("year") + 1).alias("year"), F.col("irb").alias("prev_irb"))
    switches = (irb.join(prev, ["bank_id", "year"], "inner")
                .where((F.col("irb") == 1) & (F.col("prev_irb") == 0))
                .groupBy(F.col("bank_id").alias("bvdid")).agg(F.min("year").alias("switch_year")))
    lending = (ws.stage("loans").where(F.col("bvdid").isNotNull() & F.col("year").isNotNull())
               .groupBy("bvdid", "year").agg(F.count(F.lit(1)).alias("n_loans"),
                                              F.avg(safe_log("amount_musd")).alias("mean_log_amount")))
    rel = F.col("year") - F.col("switch_year")
    return (lending.join(broadcast_if_small(switches), "bvdid", "inner")
            .where(F.abs(rel) <= SWITCH_WINDOW)
            .select("bvdid", "switch_year", rel.cast("int").alias("rel_year"), F.col("year").cast("int"),
                    "n_loans", "mean_log_amount"))


def _switch_window_sql() -> str:
    from panelspark.plans.dimensions import IRB_STATUS_SQL
    from panelspark.plans.loans import ALLOCATED_LOANS_SQL

    return f"""
WITH s AS ({IRB_STATUS_SQL}), l AS ({ALLOCATED_LOANS_SQL}),
sw AS (SELECT a.bank_id AS bvdid, min(a.year) AS switch_year
       FROM s a JOIN s b ON b.bank_id = a.bank_id AND b.year = a.year - 1
       WHERE a.irb = 1 AND b.irb = 0 GROUP BY a.bank_id),
bl AS (SELECT bvdid, year, count(*) AS n_loans,
              avg(CASE WHEN amount_musd > 0 THEN ln(amount_musd) END) AS mean_log_amount
       FROM l WHERE bvdid IS NOT NULL AND year IS NOT NULL GROUP BY bvdid, year)
SELECT bl.bvdid, sw.switch_year, CAST(bl.year - sw.switch_year AS INTEGER) AS rel_year,
       CAST(bl.year AS INTEGER) AS year, bl.n_loans, bl.mean_log_amount
FROM bl JOIN sw ON sw.bvdid = bl.bvdid
WHERE abs(bl.year - sw.switch_year) <= {SWITCH_WINDOW}
"""


IRB_SWITCH_WINDOW_SQL = _switch_window_sql()
