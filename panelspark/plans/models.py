"""The lending and bank model catalogue, and the tables built from its fits.

Each query fits one or more specifications of ``ModelSpec`` on a sample of
the loan panel.  Fits are memoised per workspace, so the diagnostic,
fit-statistic and comparison tables reuse the estimates instead of refitting.
Result tables are small (one row per coefficient) and are assembled from the
fits; all passes over loan rows run inside ``fit``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import safe_log
from panelspark.operators.dedup import pick_one_per_key
from panelspark.operators.joins import broadcast_if_small, keep_members
from panelspark.operators.panel import lag_diff
from panelspark.operators.regress import FitResult, ModelSpec, complete_rows, fit_many
from panelspark.operators.terms import moderated, term, with_terms
from panelspark.plans.panel import base_sample, loan_panel, main_sample
from panelspark.plans.workspace import Workspace, workspace

Y = "log_amount"
X7 = ["deposit_ratio", "loans_ratio", "nii_ratio", "gdp_growth", "policy_rate", "log_assets", "leverage"]
X6 = [c for c in X7 if c != "leverage"]
X5 = [c for c in X6 if c != "log_assets"]
LOAN_FE = ["bvdid", "tranche_id"]

# Columns centred over the whole panel (non-null rows) before any sample filter.
CENTRED = ["rw", "log_assets", "asset_share_gdp", "log_supervisors", "supervisors_share_credit", "freq_onsite",
           "roa", "npl_ratio", "capital_ratio"]

# What the effect of the risk-weight may vary with, centred.
MODERATORS = [
    term("size", c_log_assets=1), term("size_sq", c_log_assets=2), term("systemic", c_asset_share_gdp=1),
    term("systemic_sq", c_asset_share_gdp=2), term("size_x_systemic", c_log_assets=1, c_asset_share_gdp=1),
    *[term(v, **{f"c_{v}": 1}) for v in ("log_supervisors", "supervisors_share_credit", "freq_onsite", "roa", "npl_ratio", "capital_ratio")]]

COEF_SCHEMA = ("model string, term string, estimate double, std_error double, t_value double, "
               "p_value double, n_obs bigint, n_clusters bigint")


# ----------------------------------------------------------------------------- frames

def _frame(ws: Workspace, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The sample ``name`` as one object, by which models that share it are known."""
    if f"frame:{name}" not in ws.memo:
        ws.memo[f"frame:{name}"] = build()
    return ws.memo[f"frame:{name}"]


def _centred_panel(ws: Workspace) -> DataFrame:
    """The panel with centred columns and the interaction terms the moderated models use."""
    memo = ws.memo
    if "centred_panel" in memo:
        return memo["centred_panel"]
    panel = loan_panel(ws)
    means = panel.agg(*[F.avg(c).alias(c) for c in CENTRED]).first()
    p = panel.withColumns({f"c_{c}": F.col(c) - F.lit(means[c]).cast("double") for c in CENTRED})
    terms = [t for t in MODERATORS if len(t.factors) > 1]  # squares and cross terms are controls too
    terms += [t for m in MODERATORS for t in moderated(m, "c_rw", "basel")]
    terms += moderated(term("cb_supervisor", cb_supervisor=1), "rw", "basel")
    p = with_terms(p, terms)
    memo["centred_panel"] = p
    return p


def _event_bin_frame(ws: Workspace, sample: DataFrame) -> DataFrame:
    from panelspark.plans.adoption import event_time_bins_table

    bins = event_time_bins_table(ws).select(F.col("bank_id").alias("bvdid"), "year", "bin1", "bin2", "bin3", "bin4")
    j = sample.join(broadcast_if_small(bins), ["bvdid", "year"], "left")
    return j.withColumns({f"rw_bin{i}": F.col("rw") * F.col(f"bin{i}") for i in range(1, 5)}) \
        .dropna(subset=[f"bin{i}" for i in range(1, 5)])


def _bank_year_frame(ws: Workspace) -> DataFrame:
    """First panel row per bank-year (by tranche, borrower country, month; nulls last), taken
    before filtering; then the main sample, restricted to bank-years with a risk-weight row."""
    used = {c for y, x in BANK_OUTCOMES for c in (y, *x)} - {"log_zscore", "log_leverage"}
    panel = loan_panel(ws).where(F.col("bvdid").isNotNull() & F.col("year").isNotNull()).select(
        "bvdid", "year", "tranche_id", "borrower_country", "month", "lender_country", "ever_irb", "rw", "basel", "zscore", *sorted(used | {"leverage"}))
    # Tranches are numbers, so the first one of each bank-year takes no sorting; few rows are left for the other keys.
    least = panel.groupBy("bvdid", "year").agg(F.min("tranche_id").alias("least"))
    panel = panel.join(broadcast_if_small(least), ["bvdid", "year"]).where(F.col("tranche_id").eqNullSafe(F.col("least"))).drop("least")
    keyed = panel.withColumns({"__o2": F.col("borrower_country").isNull(), "__o3": F.col("month").isNull()})
    first = pick_one_per_key(keyed, ["bvdid", "year"], ["tranche_id", "__o2", "borrower_country", "__o3", "month"])
    sample = main_sample(first)
    rw_years = ws.stage("risk_weights").select(F.col("bank_id").alias("bvdid"), "year")
    sample = keep_members(sample, rw_years, ["bvdid", "year"])
    return sample.withColumns({"log_zscore": safe_log("zscore"), "log_leverage": safe_log("leverage")})


# ----------------------------------------------------------------------------- specifications

def _iv(endog: list[str], instruments: list[str], exog: list[str], **kw) -> ModelSpec:
    return ModelSpec(y=kw.pop("y", Y), endog=endog, instruments=instruments, exog=exog,
                     fe=kw.pop("fe", LOAN_FE), cluster=kw.pop("cluster", "tranche_id"), **kw)


def _ols(terms: list[str], exog: list[str], **kw) -> ModelSpec:
    return ModelSpec(y=kw.pop("y", Y), exog=[*terms, *exog], fe=kw.pop("fe", LOAN_FE),
                     cluster=kw.pop("cluster", "tranche_id"), **kw)


def _moderated(c_rw: str, inter: str, basel_inter: str, exog: list[str]) -> ModelSpec:
    return _iv([c_rw, inter], ["basel", basel_inter], exog)


BANK_OUTCOMES = [("log_zscore", X6), ("roa_mean3", X6), ("roa_sd3", X6), ("leverage_mean3", X6),
                 ("log_assets", X5), ("log_equity", X5), ("log_leverage", X5)]


def catalogue() -> dict[str, Callable[[Workspace], list[tuple[str, DataFrame, ModelSpec]]]]:
    """Each query's (model name, frame, specification) list."""

    def main(ws):
        return _frame(ws, "main", lambda: main_sample(_centred_panel(ws)))

    def base(ws):
        return _frame(ws, "base", lambda: base_sample(_centred_panel(ws)))

    def internal(ws):
        return _frame(ws, "internal", lambda: base(ws).where(F.col("irb") == 1))

    a_controls_q = [c for c in X7 if c != "log_assets"] + ["asset_share_gdp", "systemic_sq"]
    return {
        "fe_iv_risk_weight_loans": lambda ws: [("", main(ws), _iv(["rw"], ["basel"], X7))],
        "fe_ols_risk_weight_loans": lambda ws: [("", main(ws), _ols(["rw"], X7))],
        "fe_iv_irb_lending": lambda ws: [("", main(ws), _iv(["irb"], ["basel"], X7))],
        "fe_ols_rw_irb_banks": lambda ws: [("", internal(ws), _ols(["rw"], X7))],
        "event_bin_risk_weight_loans": lambda ws: [(
            "", _frame(ws, "event bins", lambda: _event_bin_frame(ws, internal(ws))),
            _ols([f"rw_bin{i}" for i in range(1, 5)], X7))],
        "moderated_iv_bank_size": lambda ws: [
            ("linear", main(ws), _moderated("c_rw", "c_rw_x_size", "basel_x_size", X7)),
            ("quadratic", main(ws), _iv(["c_rw", "c_rw_x_size", "c_rw_x_size_sq"],
                                        ["basel", "basel_x_size", "basel_x_size_sq"], [*X7, "size_sq"])),
        ],
        "moderated_iv_systemic_size": lambda ws: [
            ("linear", main(ws), _moderated("c_rw", "c_rw_x_systemic", "basel_x_systemic", [*X7, "asset_share_gdp"])),
            ("quadratic", main(ws), _iv(["c_rw", "c_rw_x_systemic", "c_rw_x_systemic_sq"],
                                        ["basel", "basel_x_systemic", "basel_x_systemic_sq"], a_controls_q)),
        ],
        "moderated_iv_supervision": lambda ws: [
            *[(v, main(ws), _moderated("c_rw", f"c_rw_x_{v}", f"basel_x_{v}", X7))
              for v in ["log_supervisors", "supervisors_share_credit", "freq_onsite"]],
            ("cb_supervisor", main(ws), _moderated("rw", "rw_x_cb_supervisor", "basel_x_cb_supervisor", X7)),
        ],
        "bank_level_iv_outcomes": lambda ws: [
            (y, _frame(ws, "bank years", lambda: _bank_year_frame(ws)), _iv(["rw"], ["basel"], x, y=y, fe=["bvdid", "year"], cluster="bvdid"))
            for y, x in BANK_OUTCOMES],
        "fe_iv_bank_clusters": lambda ws: [("", main(ws), _iv(["rw"], ["basel"], X7, cluster="bvdid"))],
        "fe_iv_all_banks": lambda ws: [("", base(ws), _iv(["rw"], ["basel"], X7))],
        "fe_ladder_iv": lambda ws: _ladder(base(ws)),
        "backup_specifications": lambda ws: _backup(ws, base(ws), internal(ws)),
    }


def _ladder(frame: DataFrame, prefix: str = "") -> list[tuple[str, DataFrame, ModelSpec]]:
    return [
        (f"{prefix}none", frame, _iv(["rw"], ["basel"], [], fe=[], intercept=True)),
        (f"{prefix}bank", frame, _iv(["rw"], ["basel"], [], fe=["bvdid"])),
        (f"{prefix}tranche", frame, _iv(["rw"], ["basel"], [], fe=["tranche_id"])),
        (f"{prefix}none_x6", frame, _iv(["rw"], ["basel"], X6, fe=[], intercept=True)),
    ]


def _with_capital_change(ws: Workspace, frame: DataFrame) -> DataFrame:
    """Adds the first difference of the capital ratio per bank (bank-year rows, joined back)."""
    by = (loan_panel(ws).where(F.col("bvdid").isNotNull() & F.col("year").isNotNull())
          .groupBy("bvdid", "year").agg(F.max("capital_ratio").alias("capital_ratio")))
    by = by.select("bvdid", "year", lag_diff("capital_ratio", 1, ["bvdid"], ["year"]).alias("capital_ratio_gr"))
    f = frame.join(broadcast_if_small(by), ["bvdid", "year"], "left")
    basel = F.col("basel").cast("double")
    return f.withColumns({"c_rw_x_capital_ratio_gr": F.col("c_rw") * F.col("capital_ratio_gr"),
                          "basel_x_capital_ratio_gr": basel * F.col("capital_ratio_gr")})


def _backup(ws: Workspace, base: DataFrame, irb1: DataFrame) -> list[tuple[str, DataFrame, ModelSpec]]:
    """Earlier specifications on the base sample, never controlling for leverage."""
    out = [
        ("ols_no_controls", base, _ols(["rw"], [])),
        ("iv_no_controls", base, _iv(["rw"], ["basel"], [])),
        ("iv_x6", base, _iv(["rw"], ["basel"], X6)),
        ("iv_x6_profit_capital", base, _iv(["rw"], ["basel"], [*X6, "roa", "npl_ratio", "capital_ratio"])),
        *[(f"moderated_{v}", base, _moderated("c_rw", f"c_rw_x_{v}", f"basel_x_{v}", [*X6, v]))
          for v in ["roa", "npl_ratio", "capital_ratio"]],
        ("moderated_capital_ratio_gr", _with_capital_change(ws, base),
         _moderated("c_rw", "c_rw_x_capital_ratio_gr", "basel_x_capital_ratio_gr", [*X6, "capital_ratio_gr"])),
        ("size_x_systemic", base, _iv(["c_rw", "c_rw_x_size", "c_rw_x_systemic", "c_rw_x_size_x_systemic"],
                                      ["basel", "basel_x_size", "basel_x_systemic", "basel_x_size_x_systemic"],
                                      [*X6, "asset_share_gdp", "size_x_systemic"])),
        *_ladder(base, prefix="ladder_"),
        ("irb_iv", base, _iv(["irb"], ["basel"], X6)),
        ("ols_rw_irb_banks", irb1, _ols(["rw"], X6)),
        ("event_bins", _frame(ws, "event bins", lambda: _event_bin_frame(ws, irb1)), _ols([f"rw_bin{i}" for i in range(1, 5)], X6)),
        ("size_linear", base, _moderated("c_rw", "c_rw_x_size", "basel_x_size", X6)),
        ("size_quadratic", base, _iv(["c_rw", "c_rw_x_size", "c_rw_x_size_sq"],
                                     ["basel", "basel_x_size", "basel_x_size_sq"], [*X6, "size_sq"])),
        ("systemic_linear", base, _moderated("c_rw", "c_rw_x_systemic", "basel_x_systemic", [*X6, "asset_share_gdp"])),
        ("systemic_quadratic", base, _iv(["c_rw", "c_rw_x_systemic", "c_rw_x_systemic_sq"],
                                         ["basel", "basel_x_systemic", "basel_x_systemic_sq"],
                                         [*X5, "asset_share_gdp", "systemic_sq"])),
        ("supervisors", base, _moderated("c_rw", "c_rw_x_log_supervisors", "basel_x_log_supervisors", X6)),
        ("inspections", base, _moderated("c_rw", "c_rw_x_freq_onsite", "basel_x_freq_onsite", X6)),
        ("central_bank", base, _moderated("rw", "rw_x_cb_supervisor", "basel_x_cb_supervisor", X6)),
    ]
    return out


# ----------------------------------------------------------------------------- fitting and tables

IV_QUERIES = ["fe_iv_risk_weight_loans", "fe_iv_irb_lending", "moderated_iv_bank_size", "moderated_iv_systemic_size",
              "moderated_iv_supervision", "bank_level_iv_outcomes", "fe_iv_bank_clusters", "fe_iv_all_banks",
              "fe_ladder_iv"]
ALL_QUERIES = [*IV_QUERIES, "fe_ols_risk_weight_loans", "fe_ols_rw_irb_banks", "event_bin_risk_weight_loans"]


def fit_queries(ws: Workspace, queries: list[str]) -> None:
    """Fits the models of all ``queries`` that are still open, those on one sample together."""
    models = [(query, *model) for query in queries if f"fits:{query}" not in ws.memo for model in catalogue()[query](ws)]
    samples = {id(frame): frame for _, _, frame, _ in models}
    found = {}
    for key, frame in samples.items():
        own = [(query, name, spec) for query, name, sample, spec in models if id(sample) == key]
        found |= {(query, name): (spec, result) for (query, name, spec), result in zip(own, fit_many(frame, [spec for *_, spec in own]))}
    for query in dict.fromkeys(query for query, *_ in models):
        ws.memo[f"fits:{query}"] = [(name, *found[query, name]) for of, name, *_ in models if of == query]


def fits(ws: Workspace, query: str) -> list[tuple[str, ModelSpec, FitResult]]:
    """The (model, spec, fit) list of a query, fitted once per workspace."""
    fit_queries(ws, [query])
    return ws.memo[f"fits:{query}"]


def coefficient_rows(ws: Workspace, query: str) -> list[tuple]:
    rows = []
    for name, _spec, r in fits(ws, query):
        for i, t in enumerate(r.terms):
            rows.append((name, t, r.estimate[i], r.std_error[i], r.t_value[i], r.p_value[i], r.n_obs, r.n_clusters))
    return rows


def coefficient_table(spark: SparkSession, root: str, query: str, with_model: bool) -> DataFrame:
    ws = workspace(spark, root)
    df = spark.createDataFrame(coefficient_rows(ws, query), COEF_SCHEMA)
    return df if with_model else df.drop("model")


def fe_iv_risk_weight_loans(spark: SparkSession, root: str) -> DataFrame:
    """Headline model: risk-weight on lending, instrumented by Basel II adoption; bank and tranche effects."""
    return coefficient_table(spark, root, "fe_iv_risk_weight_loans", False)


def fe_ols_risk_weight_loans(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares counterpart of the headline model."""
    return coefficient_table(spark, root, "fe_ols_risk_weight_loans", False)


def fe_iv_irb_lending(spark: SparkSession, root: str) -> DataFrame:
    """Effect of internal-model use on lending, instrumented by Basel II adoption."""
    return coefficient_table(spark, root, "fe_iv_irb_lending", False)


def fe_ols_rw_irb_banks(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of lending on the risk-weight among IRB bank-years."""
    return coefficient_table(spark, root, "fe_ols_rw_irb_banks", False)


def event_bin_risk_weight_loans(spark: SparkSession, root: str) -> DataFrame:
    """Risk-weight effect by event-time bin after the switch to internal models."""
    return coefficient_table(spark, root, "event_bin_risk_weight_loans", False)


def moderated_iv_bank_size(spark: SparkSession, root: str) -> DataFrame:
    """Risk-weight effect moderated by bank size, linear and quadratic."""
    return coefficient_table(spark, root, "moderated_iv_bank_size", True)


def moderated_iv_systemic_size(spark: SparkSession, root: str) -> DataFrame:
    """Risk-weight effect moderated by assets relative to home GDP, linear and quadratic."""
    return coefficient_table(spark, root, "moderated_iv_systemic_size", True)


def moderated_iv_supervision(spark: SparkSession, root: str) -> DataFrame:
    """Risk-weight effect moderated by supervisory resources, inspections and central-bank role."""
    return coefficient_table(spark, root, "moderated_iv_supervision", True)


def bank_level_iv_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Risk-weight effect on bank risk and size outcomes at bank-year level."""
    return coefficient_table(spark, root, "bank_level_iv_outcomes", True)


def fe_iv_bank_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Headline model with errors clustered by bank."""
    return coefficient_table(spark, root, "fe_iv_bank_clusters", False)


def fe_iv_all_banks(spark: SparkSession, root: str) -> DataFrame:
    """Headline model including banks that never use internal models."""
    return coefficient_table(spark, root, "fe_iv_all_banks", False)


def fe_ladder_iv(spark: SparkSession, root: str) -> DataFrame:
    """Headline two-stage model under a ladder of fixed effects."""
    return coefficient_table(spark, root, "fe_ladder_iv", True)


def backup_specifications(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-three earlier specifications on the base sample."""
    return coefficient_table(spark, root, "backup_specifications", True)


def first_stage_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """First-stage coefficients and excluded-instrument F statistics of every two-stage model."""
    ws = workspace(spark, root)
    fit_queries(ws, IV_QUERIES)
    rows = []
    for q in IV_QUERIES:
        for name, _spec, r in fits(ws, q):
            for fs in r.first_stages:
                for inst, c, se in zip(fs.instruments, fs.coefficient, fs.std_error):
                    rows.append((q, name, fs.endogenous, inst, c, se, fs.f_stat, r.n_obs))
    return spark.createDataFrame(rows, "source_query string, model string, endogenous string, instrument string, "
                                       "coefficient double, std_error double, f_stat double, n_obs bigint")


def fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Observations, residual sum of squares, design rank and adjusted R-squared of every model."""
    ws = workspace(spark, root)
    fit_queries(ws, ALL_QUERIES)
    rows = [(q, name, r.n_obs, r.rss, r.rank, r.adj_r2) for q in ALL_QUERIES for name, _s, r in fits(ws, q)]
    return spark.createDataFrame(rows, "source_query string, model string, n_obs bigint, rss double, p bigint, adj_r2 double")


def control_subset_effects(spark: SparkSession, root: str) -> DataFrame:
    """The headline effect under every subset of its controls, all on the same loans.

    The fits share one table of cross-products; ``n_complete`` tells how many loans a
    subset could have used.
    """
    ws = workspace(spark, root)
    sample = catalogue()["fe_iv_risk_weight_loans"](ws)[0][1]
    subsets = [[c for i, c in enumerate(X7) if number >> i & 1] for number in range(1 << len(X7))]
    needed = [Y, "rw", "basel", *LOAN_FE]
    counts = complete_rows(sample, [*needed, *X7])
    place = {c: i for i, c in enumerate([*needed, *X7])}
    rows = []
    for subset, r in zip(subsets, fit_many(sample, [_iv(["rw"], ["basel"], subset, complete=X7) for subset in subsets])):
        usable = sum(n for marks, n in counts.items() if all(marks[place[c]] == "1" for c in [*needed, *subset]))
        rows.append(("+".join(subset), len(subset), r.estimate[0], r.std_error[0], r.n_obs, usable))
    return spark.createDataFrame(rows, "controls string, n_controls int, estimate double, std_error double, n_obs bigint, n_complete bigint")


def _stars(p: float | None) -> str:
    if p is None:
        return ""
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.1 else ""


def model_comparison_table(spark: SparkSession, root: str) -> DataFrame:
    """All model results in one tidy table aligned by term, with fit and first-stage rows."""
    ws = workspace(spark, root)
    fit_queries(ws, ALL_QUERIES)
    rows = []
    for q in ALL_QUERIES:
        for name, _s, r in fits(ws, q):
            for i, t in enumerate(r.terms):
                rows.append((q, name, t, r.estimate[i], r.std_error[i], _stars(r.p_value[i])))
            rows.append((q, name, "n_obs", float(r.n_obs), None, ""))
            rows.append((q, name, "adj_r2", r.adj_r2, None, ""))
            for fs in r.first_stages:
                rows.append((q, name, f"f_stat:{fs.endogenous}", fs.f_stat, None, ""))
    return spark.createDataFrame(rows, "source_query string, model string, term string, estimate double, "
                                       "std_error double, stars string")


def lending_effect_size(spark: SparkSession, root: str) -> DataFrame:
    """Loan-amount change from a one-sd risk-weight move, against within-tranche dispersion."""
    import math

    from panelspark.plans.panel import within_tranche_dispersion

    ws = workspace(spark, root)
    coef = None
    for _name, _s, r in fits(ws, "fe_iv_risk_weight_loans"):
        coef = r.estimate[r.terms.index("rw")]
    disp = within_tranche_dispersion(spark, root).first()
    rw_sd, mean_amount, sd_amount = disp["rw_sd"], disp["mean_amount"], disp["sd_amount"]
    effect = coef * rw_sd if coef is not None and rw_sd is not None else None
    pct = math.exp(effect) - 1 if effect is not None else None
    change = pct * mean_amount if pct is not None and mean_amount is not None else None
    share = change / sd_amount if change is not None and sd_amount else None
    return spark.createDataFrame(
        [(coef, rw_sd, effect, pct, mean_amount, sd_amount, change, share)],
        "coefficient double, rw_sd double, effect_log double, pct_change double, mean_amount double, "
        "sd_amount double, amount_change double, share_of_dispersion double")
