"""Steps that large tables depend on: what is sorted, stored and solved."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelspark.operators.dedup import drop_exact_repeats


def test_repeats_are_dropped_without_sorting_whole_files(spark):
    rows = spark.range(50).select((F.col("id") % 20).alias("k"), F.concat(F.lit("t"), F.col("id") % 20).alias("text"))
    found = drop_exact_repeats(rows, ["k"])
    assert sorted((r.k, r.text) for r in found.collect()) == [(k, f"t{k}") for k in range(20)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Aggregate" not in plan.split("Exchange hashpartitioning", 1)[1]


def test_the_panel_is_not_stored_with_all_bank_columns_on_every_loan(spark, small_dir):
    from panelspark.plans.panel import build_loan_panel
    from panelspark.plans.workspace import workspace

    panel = build_loan_panel(spark, small_dir)
    assert {"tranche_id", "totalassetsmillcu", "loo_rw_by_loans"} <= set(panel.columns)
    ws = workspace(spark, small_dir)
    stored = {name: set(spark.read.parquet(path).columns) for name, path in ws._stages.items()}
    assert not [name for name, columns in stored.items() if {"tranche_id", "totalassetsmillcu"} <= columns]


def test_effects_of_many_levels_take_few_passes(spark, monkeypatch):
    from panelspark.operators import levels as at

    rng = np.random.default_rng(3)
    groups, count = 3000, 400
    cells = sorted({(int(g), int(b)) for g, b in zip(rng.integers(0, groups, 12_000), rng.integers(0, count - 1, 12_000))} | {(groups, count - 1)})
    n = rng.integers(1, 4, len(cells))
    rows = [(i == 0 or cells[i - 1][0] != g, b, int(n[i])) for i, (g, b) in enumerate(cells)]
    packed = at.PackedCells(spark.createDataFrame(rows, "first boolean, level int, n long").coalesce(1), count)
    weight = np.zeros((groups + 1, count))
    for (g, b), w in zip(cells, n):
        weight[g, b] = w
    weight = weight[weight.sum(axis=1) > 0]
    lmat = np.diag(weight.sum(axis=0)) - weight.T @ (weight / weight.sum(axis=1, keepdims=True))
    r = lmat @ rng.normal(size=(count, 3))
    passes, times = [], packed.times
    monkeypatch.setattr(packed, "times", lambda u: passes.append(1) or times(u))
    found = at.solve(packed, r, np.diag(lmat))
    assert np.abs(lmat @ found - r).max() < 1e-8 and len(passes) < 60
    assert packed.groups_and_sets() == (len(weight), 2)  # the last level shares no group
    packed.table.unpersist()


def test_packed_rows_hold_whole_groups():
    from panelspark.operators.levels import PACK_CELLS, _pack

    first = np.arange(3 * PACK_CELLS) % 7 == 0
    batch = pa.RecordBatch.from_arrays([pa.array(first), pa.array(np.arange(len(first)), pa.int32()), pa.array(np.ones(len(first)))], names=["f", "l", "n"])
    out = [row for b in _pack(iter([batch.slice(0, 10), batch.slice(10)])) for row in b.to_pylist()]
    levels = [np.frombuffer(r["level"], "int32") for r in out]
    assert len(out) > 1 and (np.concatenate(levels) == np.arange(len(first))).all() and all(v[0] % 7 == 0 for v in levels)


def test_models_read_loans_without_the_columns_of_the_whole_panel(spark, small_dir):
    from panelspark.plans.panel import loan_panel
    from panelspark.plans.workspace import Workspace

    ws = Workspace(spark, small_dir, "panel-readers")
    some = loan_panel(ws)
    assert not {"participations", "panel_loans"} & set(ws._stages)
    whole = loan_panel(ws, whole=True)
    assert set(whole.columns) - set(some.columns) == {"tranche_mean_rw", "n_loans_bank"}
    assert whole.select(*some.columns).exceptAll(some).count() == 0 == some.count() - whole.count()


def test_a_pass_over_packed_rows_is_one_job(spark):
    from panelspark.operators.blocks import Blocks

    packed = Blocks(spark.range(4000).select((F.col("id") % 500).alias("g"), F.col("id").cast("double").alias("v")), "g", None, [], ["v"])
    packed.marks()
    spark.sparkContext.setJobGroup("pass over packed rows", "")
    try:
        sample = packed.sample(["v"], ["v"], ["g"], False)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("pass over packed rows")) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (sample.groups, sample.sums[0]) == (500, 3999 * 2000)
    packed.table.unpersist()


def test_later_rounds_of_quantiles_count_only_the_values_still_in_question(spark, monkeypatch):
    from panelspark.operators import describe

    rng = np.random.default_rng(5)
    v, w = rng.normal(size=20_000), np.round(rng.normal(size=20_000), 2)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(v, w)], "v double, w double")
    counted, count = [], describe._counts
    monkeypatch.setattr(describe, "_counts", lambda values, cuts: counted.append(values.count()) or count(values, cuts))
    monkeypatch.setattr(describe, "STEPS", 20)
    probs = [0.0, 0.01, 0.49, 0.5, 0.99, 1.0]
    found = describe.exact_quantiles_multi(df, ["v", "w"], probs)
    assert np.allclose([[found[c][p] for p in probs] for c in "vw"], [np.quantile(v, probs), np.quantile(w, probs)], rtol=1e-12, atol=0)
    assert counted[0] == 40_000 and len(counted) > 2 and max(counted[1:]) < 20_000 and counted[-1] < 1_000
