"""First principal component index over standardised columns.

One aggregate returns means, sample sds and pairwise correlations (k x k
numbers); the eigenvector is found on the driver and the score is a column
expression evaluated on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pca_loadings(df: DataFrame, cols: list[str], anchor: str) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """(means, sds, unit loadings of the first component) over rows complete in ``cols``.

    The sign makes ``anchor``'s loading positive (an eigenvector's sign is arbitrary).
    Returns None when fewer than two complete rows exist or a column is constant.
    """
    complete = df.dropna(subset=cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    aggs += [F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(cols)]
    k = len(cols)
    for i in range(k):
        for j in range(i + 1, k):
            aggs.append(F.corr(cols[i], cols[j]).alias(f"r_{i}_{j}"))
    row = complete.agg(*aggs).first()
    if row is None or row["n"] is None or row["n"] < 2:
        return None
    means = np.array([row[f"m_{i}"] for i in range(k)], dtype=float)
    sds = np.array([row[f"s_{i}"] if row[f"s_{i}"] is not None else np.nan for i in range(k)], dtype=float)
    if not np.all(np.isfinite(sds)) or np.any(sds == 0):
        return None
    corr = np.eye(k)
    for i in range(k):
        for j in range(i + 1, k):
            v = row[f"r_{i}_{j}"]
            corr[i, j] = corr[j, i] = np.nan if v is None else v
    if not np.all(np.isfinite(corr)):
        return None
    vals, vecs = np.linalg.eigh(corr)
    load = vecs[:, int(np.argmax(vals))]
    a = cols.index(anchor)
    if load[a] < 0:
        load = -load
    return means, sds, load


def pca_index(df: DataFrame, cols: list[str], anchor: str, out: str = "pc1") -> DataFrame:
    """Adds the first-component score; rows with a null in ``cols`` get null."""
    fit = pca_loadings(df, cols, anchor)
    if fit is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    means, sds, load = fit
    score = None
    for c, m, s, w in zip(cols, means, sds, load):
        term = (F.col(c) - F.lit(float(m))) / F.lit(float(s)) * F.lit(float(w))
        score = term if score is None else score + term
    return df.withColumn(out, score.cast("double"))
