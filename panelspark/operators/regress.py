"""Fixed-effects least squares and two-stage least squares with one-way
cluster-robust standard errors.

Every pass over rows runs on Spark:

1. one scan tells which columns each row lacks; models that use the same rows go together;
2. fixed effects are absorbed from all their columns together (``absorb``);
3. one ``groupBy(cluster)`` returns each cluster's cross-products of the absorbed columns;
4. their sum gives all estimates, and one more pass over the clusters the outer
   products of all scores.

The driver sees only k x k matrices.  With X = [endogenous, controls] and
Z = [instruments, controls]: Pi = (Z'Z)^-1 Z'X, Xhat = Z Pi,
beta = (Xhat'Xhat)^-1 Xhat'y.  Residuals use the actual X.  The clustered
covariance is c (Xhat'Xhat)^-1 Pi' (sum_c s_c s_c') Pi (Xhat'Xhat)^-1 with
c = G/(G-1) (N-1)/(N-K), K the number of estimated (non-absorbed) slopes.
Least squares is the case Z = X.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.absorb import absorb
from panelspark.operators.blocks import Blocks, packed

COLLINEAR_TOL = 1e-9
# A column whose sum of squares falls below this share when the effects are absorbed is absorbed itself.
ABSORBED_TOL = 1e-16
# Columns, besides the constant, whose cross-products go into one table.
PACK_COLUMNS = 12
# Fits over the same blocks that run side by side.
FITS_AT_ONCE = 4


@dataclass
class ModelSpec:
    """A model: outcome, endogenous terms with excluded instruments, controls, effects, clusters."""

    y: str
    exog: list[str]
    endog: list[str] = field(default_factory=list)
    instruments: list[str] = field(default_factory=list)
    fe: list[str] = field(default_factory=list)
    cluster: str = "tranche_id"
    intercept: bool = False
    #: Further columns that must not be null in the rows used.
    complete: list[str] = field(default_factory=list)


@dataclass
class FirstStage:
    endogenous: str
    instruments: list[str]
    coefficient: list[float | None]
    std_error: list[float | None]
    f_stat: float | None


@dataclass
class FitResult:
    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    n_obs: int
    n_clusters: int
    rss: float | None
    tss: float | None
    rank: int
    adj_r2: float | None
    first_stages: list[FirstStage]


# ----------------------------------------------------------------------------- distributions

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or not math.isfinite(t) or df is None or df <= 0:
        return None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


# ----------------------------------------------------------------------------- linear algebra

def _scaled_inv(m: np.ndarray) -> np.ndarray:
    d = np.sqrt(np.abs(np.diag(m)))
    d[d == 0] = 1.0
    return np.linalg.inv(m / np.outer(d, d)) / np.outer(d, d)


def _independent(s: np.ndarray, idx: list[int], force: list[int] | None = None) -> list[int]:
    """Indices of ``idx`` kept in order after dropping columns collinear with earlier ones."""
    kept: list[int] = []
    for i in idx:
        sii = s[i, i]
        if sii <= 0:
            continue
        if kept:
            k = np.array(kept)
            skk = s[np.ix_(k, k)]
            ski = s[k, i]
            resid = sii - ski @ _scaled_inv(skk) @ ski
        else:
            resid = sii
        if resid / sii > COLLINEAR_TOL:
            kept.append(i)
    return kept


# ----------------------------------------------------------------------------- fitting

def fit(df: DataFrame, spec: ModelSpec) -> FitResult:
    """Fits ``spec`` on the rows of ``df`` that are complete in every model column."""
    return fit_many(df, [spec])[0]


def _needs(spec: ModelSpec) -> list[str]:
    return [spec.y, *spec.endog, *spec.exog, *spec.instruments, *spec.complete, *spec.fe, spec.cluster]


def _columns_in_order(spec: ModelSpec) -> list[str]:
    return [spec.y, *spec.endog, *spec.exog, *spec.instruments]


def _columns(spec: ModelSpec) -> set[str]:
    return set(_columns_in_order(spec))


def _packs(specs: list[ModelSpec]) -> list[list[int]]:
    """Places of models that share a table of cross-products: same clusters, and few enough columns in all.

    The table has a sum for each pair of columns; Spark compiles at most 100 of them.
    """
    packs: list[tuple[str, set[str], list[int]]] = []
    for i, spec in enumerate(specs):
        for cluster, columns, pack in packs:
            if cluster == spec.cluster and len(columns | _columns(spec)) <= PACK_COLUMNS:
                columns |= _columns(spec)
                pack.append(i)
                break
        else:
            packs.append((spec.cluster, _columns(spec), [i]))
    return [pack for *_, pack in packs]


def complete_rows(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """How many rows have which of ``columns``: a mark for each column (1 or 0) and the count, from one scan."""
    marks = df.groupBy(F.concat(*[F.when(F.col(c).isNotNull(), "1").otherwise("0") for c in columns]).alias("marks")).count()
    return {r["marks"]: r["count"] for r in marks.collect()}


def fit_many(df: DataFrame, specs: list[ModelSpec]) -> list[FitResult]:
    """Fits all ``specs``, each on the rows of ``df`` that are complete in its own columns.

    One scan tells for every row which columns it lacks, and so which models use the
    same rows.  Those with the same effects too share everything that reads rows: the
    effects are absorbed once, and all models take their estimates and errors from
    one table of cross-products by cluster.
    """
    keys = list(dict.fromkeys(k for spec in specs for k in [*spec.fe, spec.cluster]))
    cols = list(dict.fromkeys(c for spec in specs for c in [spec.y, *spec.endog, *spec.exog, *spec.instruments, *spec.complete]))
    alias = {("key", k): f"k{i}" for i, k in enumerate(keys)} | {("column", c): f"v{i}" for i, c in enumerate(cols)}
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    frame = df.select(*[F.col(k).alias(alias["key", k]) for k in keys], *[number(c).alias(alias["column", c]) for c in cols])
    order = frame.columns
    shared = [alias["key", k] for k in keys if all(k in [*spec.fe, spec.cluster] for spec in specs)]
    blocks = packed(frame, order[:len(keys)], shared, order[len(keys):])
    if blocks:
        order = [blocks.group, blocks.level or "", *blocks.columns]
        counts = {"1" + marks: n for marks, n in blocks.marks().items()}
    else:
        frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
        counts = complete_rows(frame, order)

    groups: dict[tuple, list[int]] = {}
    for i, spec in enumerate(specs):
        needed = {alias["key", k] for k in [*spec.fe, spec.cluster]} | {alias["column", c] for c in _needs(spec)[:-1 - len(spec.fe)]}
        rows = frozenset(m for m in counts if all(mark == "1" for c, mark in zip(order, m) if c in needed))
        groups.setdefault((rows, tuple(spec.fe)), []).append(i)
    out: dict[int, FitResult] = {}
    if blocks:  # the passes of a fit are short, so several fits share the cores
        sizes = {key: sum(counts[m] for m in key[0]) for key in groups}
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            fitted = {key: pool.submit(_fit_packed, blocks, [specs[i] for i in members], alias, sizes[key])
                      for key, members in groups.items() if sizes[key]}
        for key, found in fitted.items():
            out.update(zip(groups.pop(key), found.result()))
    for (rows, _), members in groups.items():
        some = [specs[i] for i in members]
        n = sum(counts[m] for m in rows)
        if n:
            filled = [c for place, c in enumerate(order) if all(m[place] == "1" for m in rows)]
            out.update(zip(members, _fit_group(frame.dropna(subset=filled), some, alias, n)))
        else:
            out.update((i, _unidentified(_terms(spec), spec, 0, 0, None, 0)) for i, spec in zip(members, some))
    (blocks.table if blocks else frame).unpersist()
    return [out[i] for i in range(len(specs))]


def _terms(spec: ModelSpec) -> list[str]:
    constant = ["intercept"] if spec.intercept and not spec.fe else []
    return [*constant, *dict.fromkeys([*spec.endog, *spec.exog])]


def _fit_packed(blocks: Blocks, specs: list[ModelSpec], alias: dict, n: int) -> list[FitResult]:
    """Models with the same effects on the same rows of ``blocks``, those that are complete in the columns of any of them."""
    one = specs[0]
    names = list(dict.fromkeys(c for spec in specs for c in _columns_in_order(spec)))
    sample = blocks.sample([alias["column", c] for c in names], [alias["column", c] for c in [*_columns_in_order(one), *one.complete]],
                           [alias["key", f] for f in one.fe], blocks.level in [alias["key", k] for k in [*one.fe, one.cluster]])
    s, square = sample.products(), sample.squares
    if not one.fe:
        names, square = [*names, "intercept"], np.append(square, n)
    gone = np.diag(s) <= ABSORBED_TOL * square
    s[gone, :] = s[:, gone] = 0.0  # nothing but rounding is left of them
    places = {c: i for i, c in enumerate(names)}
    solved = [_solve(spec, s, places) for spec in specs]
    meats = iter(sample.meats([(alias["key", spec.cluster], found.z, w) for spec, found in zip(specs, solved) for w in found.weights]))
    out = []
    for spec, found in zip(specs, solved):
        y, clusters = places[spec.y], sample.groups if alias["key", spec.cluster] == blocks.group else sample.met
        tss = float(sample.squares[y] - sample.sums[y] ** 2 / n)
        out.append(_result(spec, found, [next(meats) for _ in found.weights], s, n, clusters, tss, sample.rank, places))
    return out


def _fit_group(frame: DataFrame, specs: list[ModelSpec], alias: dict, n: int) -> list[FitResult]:
    """Models with the same effects on the same rows, ``frame``, all of which are complete."""
    fe = [alias["key", f] for f in specs[0].fe]
    names = list(dict.fromkeys(c for spec in specs for c in [spec.y, *spec.endog, *spec.exog, *spec.instruments]))
    vcols = [alias["column", c] for c in names]
    packs = _packs(specs)
    frame = frame.select(*dict.fromkeys([*fe, *(alias["key", specs[pack[0]].cluster] for pack in packs)]), *vcols)
    raw = frame.agg(*[F.sum(c).alias(f"s_{c}") for c in vcols], *[F.sum(F.col(c) * F.col(c)).alias(f"ss_{c}") for c in vcols],
                    *[(F.countDistinct if len(fe) == 1 else F.approx_count_distinct)(k).alias(f"lv_{k}") for k in fe]).first()
    ab = absorb(frame, vcols, fe, {k: int(raw[f"lv_{k}"]) for k in fe})
    af, square = ab.frame, {c: raw[f"ss_{c}"] for c in vcols}
    if not fe:
        af, names, vcols, square = af.withColumn("v_const", F.lit(1.0)), [*names, "intercept"], [*vcols, "v_const"], square | {"v_const": n}
    af = af.persist(StorageLevel.MEMORY_AND_DISK) if len(packs) > 1 else af
    out: dict[int, FitResult] = {}
    for pack in packs:
        own, cluster = {i: specs[i] for i in pack}, alias["key", specs[pack[0]].cluster]
        used = {c for spec in own.values() for c in _columns(spec)} | {"intercept"}
        places = {c: i for i, c in enumerate(c for c in names if c in used)}
        columns = [v for c, v in zip(names, vcols) if c in used]
        d = len(columns)
        pairs = [(i, j) for i in range(d) for j in range(i, d)]
        table = af.groupBy(cluster).agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"m{i}_{j}") for i, j in pairs])
        table = table.select(F.array(*[f"m{i}_{j}" for i, j in pairs]).alias("m")).persist(StorageLevel.MEMORY_AND_DISK)
        total = table.agg(F.count(F.lit(1)), *[F.sum(F.get("m", F.lit(p))) for p in range(len(pairs))]).first()
        s = np.zeros((d, d))
        for (i, j), value in zip(pairs, total[1:]):
            s[i, j] = s[j, i] = value
        for i, c in enumerate(columns):
            if s[i, i] <= ABSORBED_TOL * square[c]:
                s[i, :] = s[:, i] = 0.0  # nothing but rounding is left of it
        solved = {i: _solve(spec, s, places) for i, spec in own.items()}
        asked = [(solution.z, w) for solution in solved.values() if solution.beta is not None for w in solution.weights]
        meats = iter(_meats(table, asked, d))
        for i, spec in own.items():
            y = alias["column", spec.y]
            tss = float(raw[f"ss_{y}"] - raw[f"s_{y}"] ** 2 / n)
            found = [next(meats) for _ in solved[i].weights] if solved[i].beta is not None else []
            out[i] = _result(spec, solved[i], found, s, n, int(total[0]), tss, ab.fe_rank, places)
        table.unpersist()
    af.unpersist()
    ab.release()
    return [out[i] for i in range(len(specs))]


@dataclass
class _Solution:
    """Estimates from cross-products.  ``weights`` turn a row into its residuals: the model's, then each first stage's."""

    x: list[int]
    z: list[int]
    endog: list[int]
    excluded: list[int]
    beta: np.ndarray | None = None
    pi: np.ndarray | None = None
    zz_inv: np.ndarray | None = None
    a_inv: np.ndarray | None = None
    first: dict[int, np.ndarray] = field(default_factory=dict)
    weights: list[np.ndarray] = field(default_factory=list)


def _solve(spec: ModelSpec, s: np.ndarray, pos: dict[str, int]) -> _Solution:
    constant = ["intercept"] if spec.intercept and not spec.fe else []
    x = _independent(s, [pos[t] for t in _terms(spec)])
    z = x if not spec.endog else _independent(s, [pos[c] for c in [*constant, *dict.fromkeys([*spec.instruments, *spec.exog])]])
    out = _Solution(x, z, [pos[e] for e in spec.endog if pos[e] in x], [pos[c] for c in spec.instruments if pos[c] in z])
    if spec.endog and len(out.excluded) < len(out.endog):
        return out  # the instruments are absorbed or collinear on these rows
    zz = s[np.ix_(z, z)]
    out.zz_inv = _scaled_inv(zz)
    out.pi = out.zz_inv @ s[np.ix_(z, x)]                     # q x k
    out.a_inv = _scaled_inv(out.pi.T @ zz @ out.pi)           # (Xhat'Xhat)^-1
    out.beta = out.a_inv @ (out.pi.T @ s[z, pos[spec.y]])
    out.first = {e: out.zz_inv @ s[z, e] for e in out.endog}  # each endogenous term on all instruments and controls
    for target, places, slopes in [(pos[spec.y], x, out.beta), *[(e, z, out.first[e]) for e in out.endog]]:
        w = np.zeros(len(s))
        w[places] -= slopes
        w[target] += 1.0
        out.weights.append(w)
    return out


def _meats(table: DataFrame, asked: list[tuple[list[int], np.ndarray]], d: int) -> list[np.ndarray]:
    """For each (instruments, weights): the outer products of the clusters' scores, summed over clusters.

    A cluster's score is its cross-products times the weights, so one pass over
    ``table`` serves all models.  Every task returns one row.
    """
    if not asked:
        return []
    upper = np.triu_indices(d)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(z), len(z))) for z, _ in asked]
        for batch in batches:
            flat = batch.column("m").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for start in range(0, len(flat), 2000):
                part = flat[start:start + 2000]
                products = np.zeros((len(part), d, d))
                products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = part
                for total, (z, w) in zip(sums, asked):
                    scores = products[:, z] @ w
                    total += scores.T @ scores
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([t.ravel() for t in sums])]}, pa.schema([("sums", pa.list_(pa.float64()))]))

    whole = np.sum([r["sums"] for r in table.mapInArrow(partial, "sums array<double>").collect()], axis=0)
    ends = np.cumsum([len(z) ** 2 for z, _ in asked])
    return [whole[end - len(z) ** 2:end].reshape(len(z), len(z)) for end, (z, _) in zip(ends, asked)]


def _result(spec: ModelSpec, found: _Solution, meats: list[np.ndarray], s: np.ndarray, n: int, g: int, tss: float,
            fe_rank: int, pos: dict[str, int]) -> FitResult:
    terms, k, q = _terms(spec), len(found.x), len(found.z)
    if found.beta is None:
        return _unidentified(terms, spec, n, g, tss, k + fe_rank)

    def factor(kk: int) -> float:
        if g <= 1 or n - kk <= 0:
            return float("nan")
        return g / (g - 1) * (n - 1) / (n - kk)

    v = factor(k) * found.a_inv @ found.pi.T @ meats[0] @ found.pi @ found.a_inv
    errors = np.sqrt(np.maximum(np.diag(v), 0.0))
    estimates = {i: (float(b), float(e)) for i, b, e in zip(found.x, found.beta, errors)}
    est, ses, tv, pv = [], [], [], []
    for term in terms:
        b, e = estimates.get(pos[term], (None, None))
        t = b / e if e and e > 0 else None
        est.append(b)
        ses.append(e if e is not None and math.isfinite(e) else None)
        tv.append(t)
        pv.append(t_two_sided(t, g - 1) if t is not None else None)
    name = {pos[c]: c for c in [*spec.exog, *spec.instruments, *spec.endog]}
    stages = []
    for e, meat in zip(found.endog, meats[1:]):
        vm = factor(q) * found.zz_inv @ meat @ found.zz_inv
        ex = [found.z.index(i) for i in found.excluded]
        coef, cov = found.first[e][ex], vm[np.ix_(ex, ex)]
        try:
            f_stat = float(coef @ np.linalg.solve(cov, coef) / len(ex))
        except np.linalg.LinAlgError:
            f_stat = None
        stages.append(FirstStage(endogenous=name[e], instruments=[name[i] for i in found.excluded], coefficient=[float(c) for c in coef],
                                 std_error=[float(math.sqrt(max(vm[j, j], 0.0))) for j in ex], f_stat=f_stat))
    reported = {fs.endogenous for fs in stages}
    stages += [fs for fs in _unidentified(terms, spec, n, g, tss, 0).first_stages if fs.endogenous not in reported]
    for fs in stages:
        for instrument in spec.instruments:
            if instrument not in fs.instruments:
                fs.instruments.append(instrument)
                fs.coefficient.append(None)
                fs.std_error.append(None)
    rss, rank = float(found.weights[0] @ s @ found.weights[0]), k + fe_rank
    adj = 1.0 - (rss / (n - rank)) / (tss / (n - 1)) if n - rank > 0 and n > 1 and tss > 0 else None
    return FitResult(terms, est, ses, tv, pv, n, g, rss, tss, rank, adj, stages)


def _unidentified(terms: list[str], spec: ModelSpec, n: int, n_clusters: int, tss: float | None, rank: int) -> FitResult:
    """A result without estimates; its first stages list every instrument with null coefficients."""
    nones = [None] * len(terms)
    stages = [FirstStage(e, list(spec.instruments), [None] * len(spec.instruments), [None] * len(spec.instruments), None)
              for e in spec.endog]
    return FitResult(terms, nones, nones, nones, nones, n, n_clusters, None, tss, rank, None, stages)
