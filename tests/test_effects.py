"""Connected sets and two-way effects against brute force and dense regressions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators.components import connected_sets
from panelspark.operators.effects import two_way_effects


def test_sets_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(1)
    chain = rng.permutation(200).tolist()
    links = list(zip(chain, chain[1:])) + [(500, i) for i in range(501, 560)] + [(i, 700) for i in range(600, 640)]
    links += [(800, 801), (801, 800), (900, 900), (None, 5), (500, None)]
    found = {r.node: r.root for r in connected_sets(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(200), 0), **dict.fromkeys(range(500, 560), 500),
                     **dict.fromkeys([*range(600, 640), 700], 600), 800: 800, 801: 800, 900: 900}
    assert connected_sets(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_effects_match_a_dense_regression_in_every_connected_set(spark):
    rng = np.random.default_rng(2)
    rows = [(g, f"bank{rng.integers(0, 12)}", 2000 + g % 3, rng.normal()) for g in range(150) for _ in range(rng.integers(1, 5))]
    rows += [(1000 + i, f"chain{i + j}", 1990, rng.normal()) for i in range(30) for j in (0, 1)]  # a long chain
    rows += [(2000, "alone", 2000, 1.0), (2001, "alone", 2000, 2.0), (2000, "alone", 2000, None), (None, None, 2000, 1.5), (None, "x", None, 2.5)]
    table = spark.createDataFrame(rows, "g long, bank string, year int, y double")
    found = {(r.bank, r.year): r for r in two_way_effects(table, "y", "g", ["bank", "year"]).collect()}

    df = pd.DataFrame(rows, columns=["g", "bank", "year", "y"]).dropna(subset="y").reset_index(drop=True)
    df["b"] = [(b, None if pd.isna(y) else int(y)) for b, y in zip(df.bank, df.year)]
    g, b = pd.factorize(df.g.fillna(-1))[0], pd.factorize(df.b)[0]
    dense = np.concatenate([np.eye(g.max() + 1)[g], np.eye(b.max() + 1)[b]], 1)
    effects = np.linalg.lstsq(dense, df.y, rcond=None)[0][g.max() + 1:]
    near = np.eye(b.max() + 1, dtype=bool)
    for members in df.groupby(g).indices.values():
        near[np.ix_(b[members], b[members])] = True
    for _ in range(8):
        near = (near.astype(int) @ near) > 0
    counts = np.bincount(b)
    assert len(found) == len(counts)
    for i, key in enumerate(pd.factorize(df.b)[1]):
        own = near[i]
        assert (found[key].n_rows, found[key].n_connected) == (counts[i], own.sum())
        if own.sum() == 1:
            assert found[key].effect is None
        else:
            assert found[key].effect == pytest.approx(effects[i] - np.average(effects[own], weights=counts[own]), abs=1e-7)
    assert found[("alone", 2000)].effect is None and found[(None, 2000)].n_connected == 2
    assert two_way_effects(table.where(F.lit(False)), "y", "g", ["bank", "year"]).count() == 0
