"""Streaming jobs: restarts, re-deliveries and arrival order leave the final table unchanged."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from panelspark.plans.banks import harmonized_statements, latest_statements
from panelspark.streaming.deliveries import (TRANCHE_COLUMNS, UPSERT_COLUMNS, merge_deliveries, tally_participations,
                                             upsert_statements)
from panelspark.functions.text import name_key
from panelspark.streaming import deliveries
from panelspark.streaming.buckets import BucketedTable
from tests.oracle import assert_same


def _deliver(spark, df, folder, prefix, parts, seed):
    """Writes ``df`` as ``parts`` single-file deliveries named <prefix>_<i>.parquet in shuffled order."""
    pieces = df.randomSplit([1.0] * parts, seed=seed)
    names = []
    for i, piece in enumerate(pieces):
        tmp = os.path.join(folder, f"_tmp_{prefix}_{i}")
        piece.coalesce(1).write.parquet(tmp)
        (f,) = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
        name = os.path.join(folder, f"{prefix}_{i:03d}.parquet")
        os.rename(os.path.join(tmp, f), name)
        names.append(name)
    return names


def _same(a, b):
    cols = a.columns
    got = sorted((tuple(r) for r in a.select(*cols).collect()), key=repr)
    want = sorted((tuple(r) for r in b.select(*cols).collect()), key=repr)
    assert got == want


def test_statement_upserts_survive_restarts_and_order(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "bank_statements.parquet"))
    flags = spark.read.parquet(os.path.join(small_dir, "irb_flags.parquet"))
    expected = latest_statements(harmonized_statements(raw, flags), flags).select(*UPSERT_COLUMNS)
    base = tempfile.mkdtemp(prefix="upsert-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    # later vintages arrive first in this delivery order; the copy repeats every row
    _deliver(spark, raw.orderBy(F.col("vintage").desc()), src, "b", 3, seed=1)
    target, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    upsert_statements(spark, src, "b_*.parquet", flags, target, ckpt, max_files=1)
    _deliver(spark, raw, src, "c", 2, seed=2)  # re-delivery after a restart
    out = upsert_statements(spark, src, "[bc]_*.parquet", flags, target, ckpt, max_files=1)
    _same(out, expected)


def test_participation_tally_counts_each_delivery_once(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "lender_slices.parquet"))
    base = tempfile.mkdtemp(prefix="tally-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    _deliver(spark, raw, src, "a", 3, seed=3)
    target, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    tally_participations(spark, src, "*.parquet", target, ckpt, max_files=1)
    _deliver(spark, raw.limit(50), src, "r", 1, seed=4)  # late re-delivery of rows already counted
    out = tally_participations(spark, src, "*.parquet", target, ckpt, max_files=1)
    distinct = raw.dropDuplicates(["source_file", "source_row"]).withColumn("k", name_key("lender_parent_name"))
    expected = distinct.groupBy("tranche_id").agg(
        F.count(F.lit(1)).alias("n_participations"), F.countDistinct("k").alias("n_lenders"),
        F.max("extracted_at").alias("last_extracted_at"))
    _same(out, expected)


def test_tranche_merge_is_idempotent(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "tranche_slices.parquet"))
    base = tempfile.mkdtemp(prefix="merge-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    _deliver(spark, raw.orderBy("extracted_at"), src, "t", 3, seed=5)
    target, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    merge_deliveries(spark, src, "*.parquet", target, ckpt, max_files=1)
    _deliver(spark, raw, src, "u", 2, seed=6)
    out = merge_deliveries(spark, src, "*.parquet", target, ckpt, max_files=1)
    _same(out, raw.select(*TRANCHE_COLUMNS).distinct())


def test_tables_of_several_part_files_are_read_and_resumed(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "tranche_slices.parquet"))
    base = tempfile.mkdtemp(prefix="parts-")
    source = os.path.join(base, "in")
    table = os.path.join(source, "tranche_slices.parquet")
    half = raw.where(F.col("source_row") % 2 == 0)
    half.repartition(3).write.parquet(table)
    target, progress = os.path.join(base, "table"), os.path.join(base, "progress")
    _same(merge_deliveries(spark, source, "tranche_slices.parquet", target, progress), half.select(*TRANCHE_COLUMNS).distinct())
    raw.repartition(2).write.mode("append").parquet(table)
    _same(merge_deliveries(spark, source, "tranche_slices.parquet", target, progress), raw.select(*TRANCHE_COLUMNS).distinct())


def test_small_batches_leave_most_buckets_alone(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="buckets-"), ["key"], buckets=16)
    largest = lambda rows: rows.groupBy("key").agg(F.max("value").alias("value"))
    table.update(spark.range(200).select(F.col("id").alias("key"), F.lit(1).alias("value")), 0, largest)
    first = table.folders()
    change = spark.createDataFrame([(5, 7), (5, 3), (900, 2)], "key long, value int")
    for _ in range(2):  # the second time stands for a replay after a failure
        table.update(change, 1, largest)
        now = table.folders()
        assert sum(now[b] != folder for b, folder in first.items()) <= 2
        assert {r.key: r.value for r in table.read().collect()} == {**dict.fromkeys(range(200), 1), 5: 7, 900: 2}
    other = BucketedTable(spark, table.path, ["key"], buckets=16)  # as in another process
    other.update(change.where("key = 5").withColumn("value", F.lit(9)), 2, largest)
    assert {r.value for r in other.read().where("key = 5").collect()} == {9} and other.read().count() == 201


def test_registered_jobs_on_files_and_folders_and_after_an_input_was_replaced(spark, small_dir):
    for name in ("bank_statements", "lender_slices", "tranche_slices"):
        assert os.path.isfile(os.path.join(small_dir, f"{name}.parquet"))
    assert_same(deliveries.stream_tranche_terms(spark, small_dir), deliveries.TRANCHE_TERMS_SQL, small_dir)
    flags = spark.read.parquet(os.path.join(small_dir, "irb_flags.parquet"))
    statements = spark.read.parquet(os.path.join(small_dir, "bank_statements.parquet"))
    expected = latest_statements(harmonized_statements(statements, flags), flags).select(*UPSERT_COLUMNS)
    for _ in range(2):
        _same(deliveries.stream_bank_statement_upserts(spark, small_dir), expected)
    tally = deliveries.stream_participation_counts(spark, small_dir)
    lenders = spark.read.parquet(os.path.join(small_dir, "lender_slices.parquet"))
    assert tally.agg(F.sum("n_participations")).first()[0] == lenders.dropDuplicates(["source_file", "source_row"]).count()

    raw = spark.read.parquet(os.path.join(small_dir, "tranche_slices.parquet"))
    folder = tempfile.mkdtemp(prefix="replaced-")
    for table, keep in (("file", "source_row % 2 = 0"), ("file", "source_row % 3 = 0"), ("folder", "true"), ("folder", "source_row % 3 = 1")):
        part, own = raw.where(keep), os.path.join(folder, table)
        if table == "file":
            os.makedirs(own, exist_ok=True)
            part.toPandas().to_parquet(os.path.join(own, "tranche_slices.parquet"), coerce_timestamps="us")
            part = spark.read.parquet(os.path.join(own, "tranche_slices.parquet"))
        else:
            part.repartition(2).write.mode("overwrite").parquet(os.path.join(own, "tranche_slices.parquet"))
        _same(deliveries.merge_tranche_deliveries(spark, own), part.select(*TRANCHE_COLUMNS).distinct())


def test_late_terms_split_the_period_they_fall_into(spark):
    day = lambda d: datetime.date(2010, 1, d)
    rows = [(1, day(1), 100.0, 1), (1, day(20), None, 2), (1, day(10), 80.0, 3), (1, day(10), 70.0, 4), (1, None, 5.0, 5), (2, day(3), None, 6)]
    base = tempfile.mkdtemp(prefix="terms-")
    for i, (tranche, date, amount, row) in enumerate(rows):
        spark.createDataFrame([(tranche, date, amount, "Origination", "Loan", "f", row)],
                              "tranche_id long, tranche_active_date date, tranche_amount_converted_musd double, tranche_o_a string, "
                              "tranche_type string, source_file string, source_row long").coalesce(1).write.mode("append").parquet(f"{base}/in/t")
    found = deliveries.track_terms(spark, f"{base}/in", "t", f"{base}/table", f"{base}/progress", max_files=1).drop("tranche_o_a", "tranche_type")
    assert sorted(map(tuple, found.collect())) == [
        (1, day(1), day(10), 100.0, None), (1, day(10), day(20), 70.0, -30.0), (1, day(20), None, 70.0, 0.0), (2, day(3), None, None, None)]
