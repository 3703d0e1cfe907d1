"""Row numbering inside groups that stays balanced when one group is huge.

``row_number() over (partition by key order by ...)`` sorts each key inside one
task, so a key that holds a third of all rows would make one task sort a third
of the data.  ``number_within`` first measures the largest group with a partial
aggregate (map-side combine, so the hot key itself never gathers).  When every
group is small the plain window runs; otherwise the rows are range-partitioned
on (key, order), which spreads a hot key over several partitions, each
partition numbers its rows in one sorted Arrow pass, and a key continued from
earlier partitions adds the rows it had there.  Those offsets come from a
summary of one row per partition, so what reaches the driver and the broadcast
is bounded by the partition count, never by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.sizes import estimated_bytes
from panelspark.session import checkpoint_root

# Largest group the plain window may sort inside one task.
MAX_GROUP_ROWS = 2_000_000
# An input planned at no more than this many bytes is small enough for one task whole.
MAX_GROUP_BYTES = 256 << 20

_PID = "__num_pid"
_SEQ = "__num_seq"
_LEAD = "__num_lead"


def _same_as_previous(arrays: list[pa.Array], carried: list[pa.Array] | None) -> np.ndarray:
    """Whether each row has the same key as the row before it (nulls equal nulls)."""
    n = len(arrays[0])
    same = np.ones(n, dtype=bool)
    for i, arr in enumerate(arrays):
        prev = pa.concat_arrays([carried[i], arr.slice(0, n - 1)]) if carried is not None else None
        if prev is None:
            prev = pa.concat_arrays([arr.slice(0, 1), arr.slice(0, n - 1)])
        eq = pc.fill_null(pc.equal(arr, prev), False)
        both_null = pc.and_(pc.is_null(arr), pc.is_null(prev))
        same &= pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    if carried is None:
        same[0] = False
    return same


def _local_numbers(by: list[str], name: str):
    """Arrow pass over one sorted partition: number rows per key run, mark the first run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[pa.Array] | None = None
        count = 0
        seq = 0
        runs = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(batch.schema.get_field_index(c)) for c in by]
            same = _same_as_previous(keys, carried)
            idx = np.arange(n)
            starts = ~same
            last_start = np.maximum.accumulate(np.where(starts, idx, -1))
            local = np.where(last_start < 0, count + idx + 1, idx - last_start + 1)
            run_id = runs + np.cumsum(starts)
            lead = run_id == 1
            runs = int(run_id[-1])
            count = int(local[-1])
            carried = [k.slice(n - 1, 1) for k in keys]
            extra = {
                name: pa.array(local, type=pa.int32()),
                _SEQ: pa.array(seq + idx, type=pa.int64()),
                _LEAD: pa.array(lead, type=pa.bool_()),
            }
            seq += n
            yield pa.RecordBatch.from_arrays(list(batch.columns) + list(extra.values()),
                                             names=list(batch.schema.names) + list(extra))

    return run


def _offsets(summary: list, by: list[str]) -> list[tuple[int, int]]:
    """Rows a partition's first key had in earlier partitions, from one summary row per partition."""
    out = []
    prev_last_key = None
    prev_total = 0
    for row in sorted(summary, key=lambda r: r["pid"]):
        first_key = tuple(row["first"][c] for c in by)
        last_key = tuple(row["last"][c] for c in by)
        offset = prev_total if prev_last_key is not None and first_key == prev_last_key else 0
        if offset:
            out.append((row["pid"], offset))
        prev_total = row["last"]["n"] + (offset if first_key == last_key else 0)
        prev_last_key = last_key
    return out


def _split_numbering(df: DataFrame, by: list[str], order_by: list[Column], name: str,
                     partitions: int) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (df.repartitionByRange(partitions, *[F.col(c) for c in by], *order_by)
               .sortWithinPartitions(*[F.col(c) for c in by], *order_by)
               .withColumn(_PID, F.spark_partition_id()))
    schema = T.StructType(ordered.schema.fields + [
        T.StructField(name, T.IntegerType(), False),
        T.StructField(_SEQ, T.LongType(), False),
        T.StructField(_LEAD, T.BooleanType(), False),
    ])
    # The partition assignment of a range shuffle depends on its sample, so the
    # numbered rows are checkpointed once: offsets and rows then come from the
    # same partitions, and a lost executor rereads the checkpoint.
    numbered = ordered.mapInArrow(_local_numbers(by, name), schema).checkpoint(eager=True)
    summary = (numbered.groupBy(_PID).agg(
        F.min_by(F.struct(*by), F.col(_SEQ)).alias("first"),
        F.max_by(F.struct(*by, F.col(name).alias("n")), F.col(_SEQ)).alias("last"))
        .withColumnRenamed(_PID, "pid").collect())
    offsets = _offsets(summary, by)
    if not offsets:
        return numbered.drop(_PID, _SEQ, _LEAD)
    off = spark.createDataFrame(offsets, f"{_PID} int, __num_offset long")
    return (numbered.join(F.broadcast(off), _PID, "left")
            .withColumn(name, (F.col(name) + F.when(F.col(_LEAD), F.coalesce(F.col("__num_offset"), F.lit(0)))
                               .otherwise(F.lit(0))).cast("int"))
            .drop(_PID, _SEQ, _LEAD, "__num_offset"))


def number_within(df: DataFrame, by: list[str], order_by: list[Column], name: str = "occurrence",
                  max_group_rows: int = MAX_GROUP_ROWS, partitions: int | None = None) -> DataFrame:
    """Numbers each group's rows 1, 2, ... under ``order_by`` (a total order within the group).

    Groups of at most ``max_group_rows`` rows are numbered by a window; if any
    group is larger, every row goes through the range-partitioned path, which
    gives the same numbers without sorting a group inside one task.  An input
    whose planned size is under ``MAX_GROUP_BYTES`` needs no measuring job: no
    group can outgrow the whole input.
    """
    est = estimated_bytes(df)
    if est is not None and est <= MAX_GROUP_BYTES and max_group_rows >= MAX_GROUP_ROWS:
        largest = None
    else:
        largest = df.groupBy(*by).count().agg(F.max("count")).first()[0]
    if largest is None or largest <= max_group_rows:
        w = Window.partitionBy(*by).orderBy(*order_by)
        return df.withColumn(name, F.row_number().over(w).cast("int"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _split_numbering(df, by, order_by, name, n)
