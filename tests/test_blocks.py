"""Models fitted over packed blocks: whole groups in each block, and the same results as from tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from panelspark.operators import blocks
from panelspark.operators.regress import ModelSpec, fit_many


def test_groups_stay_whole_in_blocks():
    groups = np.repeat(np.arange(900), np.arange(900) % 60 + 1)
    rows = pa.RecordBatch.from_pydict({"g": groups, "place": np.zeros(len(groups), "int32"), "v": groups.astype(float)})
    found = list(blocks._packer(["v"])(rows.slice(i, 700) for i in range(0, len(groups), 700)))
    values = [np.frombuffer(b["v"][0].as_py()) for b in found]
    assert len(found) > 1 and (np.concatenate(values) == groups).all()
    assert sum(len(np.unique(v)) for v in values) == 900
    assert all((v[np.frombuffer(b["starts"][0].as_py(), "int32")] == np.unique(v)).all() for b, v in zip(found, values))


def test_blocks_and_tables_give_the_same_fits(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(150):
        for b in rng.integers(0, 12, rng.integers(1, 6)):
            z, w, u, y = rng.normal(size=4)
            rows.append((g if g % 40 else None, f"b{b}" if rng.random() > 0.03 else None, float(y + z + u), float(z + u), float(z), float(w) if rng.random() > 0.1 else None))
    df = spark.createDataFrame(rows, "g long, b string, y double, x double, z double, w double")
    specs = [ModelSpec("y", exog, ["x"], ["z"], fe=fe, cluster=cluster, intercept=not fe)
             for fe, cluster, exog in [(["g", "b"], "g", []), (["g", "b"], "b", ["w"]), (["b"], "g", ["w"]), (["g"], "g", []), ([], "g", ["w"])]]
    packed = fit_many(df, specs)
    monkeypatch.setattr(blocks, "LARGEST_GROUP", 0)
    for a, b in zip(packed, fit_many(df, specs)):
        assert (a.n_obs, a.n_clusters, a.rank) == (b.n_obs, b.n_clusters, b.rank)
        assert [*a.estimate, *a.std_error, a.rss, a.tss, a.first_stages[0].f_stat] == pytest.approx(
            [*b.estimate, *b.std_error, b.rss, b.tss, b.first_stages[0].f_stat], rel=1e-8)
