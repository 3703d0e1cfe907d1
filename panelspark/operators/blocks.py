"""Model rows packed into blocks of whole groups, over which any number of models is fitted.

Rows are shuffled once, by the effect with the most levels (a tranche, say).  From then on
a group's rows stand in one block, so its means, its cells and its clusters' scores need no
shuffle and no join: a task works them out from arrays and returns sums.  Each column is
stored apart, and a pass reads those it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators import absorb
from panelspark.operators.levels import CELLS, PackedCells, solve

# Rows of a block; it is longer if its last group is.
BLOCK_ROWS = 10_000
# A larger group doesn't have to fit into a block: its models are fitted from tables.
LARGEST_GROUP = 200_000
# Up to so many numbers from all tasks reach the driver at once; more come one task after another.
GATHERED = 1 << 25


def _packer(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs rows (group, level, columns), sorted by group."""
    def block(rows: list[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
        parts = [starts.astype("int32"), rows[1].astype("int32"), *[c.astype("float64") for c in rows[2:]]]
        return pa.RecordBatch.from_pydict({name: [part.tobytes()] for name, part in zip(["starts", "level", *columns], parts)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
                starts = np.flatnonzero(np.append(True, held[0][1:] != held[0][:-1]))
                if len(held[0]) >= BLOCK_ROWS and len(starts) > 1:
                    yield block([c[:starts[-1]] for c in held], starts[:-1])
                    held = [c[starts[-1]:] for c in held]
        if held is not None:
            yield block(held, np.flatnonzero(np.append(True, held[0][1:] != held[0][:-1])))

    return pack


@dataclass
class Rows:
    """Rows of a block that are complete in some columns: where groups start, levels and values."""

    starts: np.ndarray
    level: np.ndarray
    values: np.ndarray

    def by_group(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=0)

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.level)))

    def apart(self, values: np.ndarray) -> np.ndarray:
        """``values`` without their group's mean."""
        sizes = self.sizes()
        return values - np.repeat(self.by_group(values) / sizes[:, None], sizes, axis=0)

    def cells(self, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where groups start among the cells of a group and a level, the cells' levels and their numbers of rows."""
        groups = np.repeat(np.arange(len(self.starts)), self.sizes())
        cell, n = np.unique(groups * levels + self.level, return_counts=True)
        return np.flatnonzero(np.diff(cell // levels, prepend=-1)), cell % levels, n


def by_level(level: np.ndarray, values: np.ndarray, levels: int) -> np.ndarray:
    """Sums of the columns of ``values`` for each level."""
    return np.column_stack([np.bincount(level, column, levels) for column in values.T]) if values.shape[1] else np.zeros((levels, 0))


class Blocks:
    """The rows of ``frame`` that have a ``group``, packed; ``level`` is the other key, if there is one."""

    def __init__(self, frame: DataFrame, group: str, level: str | None, names: list, columns: list[str]):
        self.group, self.level, self.columns, self.levels = group, level, columns, max(1, len(names))
        rows, place = frame.where(F.col(group).isNotNull()), F.lit(0 if level is None else -1)
        if names:
            kind = frame.schema[level].dataType.simpleString()
            places = frame.sparkSession.createDataFrame([(name, i) for i, name in enumerate(names)], f"{level} {kind}, place int")
            rows, place = rows.join(F.broadcast(places), level, "left"), F.coalesce("place", F.lit(-1))
        # A given number of partitions stays: passes are work for all cores even where rows are few bytes.
        spark = frame.sparkSession
        self.tasks = spark.sparkContext.defaultParallelism
        parts = max(self.tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        rows = rows.select(group, place.alias("place"), *columns).repartition(parts, group).sortWithinPartitions(group)
        schema = ", ".join(f"{c} binary" for c in ["starts", "level", *columns])
        self.table = rows.mapInArrow(_packer(columns), schema).persist(StorageLevel.MEMORY_AND_DISK)

    def marks(self) -> dict[str, int]:
        """How many rows have which of the level and the columns: a mark for each (1 or 0) and the count."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, level, *values in zip(*batch.columns):
                    known = [np.frombuffer(level.as_py(), "int32") >= 0, *[~np.isnan(np.frombuffer(v.as_py())) for v in values]]
                    bits = np.packbits(np.column_stack(known), axis=1)
                    found, n = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"bits": [f.tobytes() for f in found], "n": n.astype("int64")})

        counts = self.table.mapInArrow(run, "bits binary, n long").groupBy("bits").agg(F.sum("n").alias("n")).collect()
        return {"".join(map(str, np.unpackbits(np.frombuffer(r["bits"], "uint8"))[:1 + len(self.columns)])): r["n"] for r in counts}

    def _read(self, columns: list[str], needed: list[str], whole: bool) -> tuple[DataFrame, Callable[[pa.RecordBatch], Iterator[Rows]]]:
        """What a pass reads, and what turns it into the rows complete in ``needed`` and, if ``whole``, in their level."""
        more = [c for c in needed if c not in columns]
        width = len(columns)

        def rows(batch: pa.RecordBatch) -> Iterator[Rows]:
            for starts, level, *values in zip(*batch.columns):
                starts, level = np.frombuffer(starts.as_py(), "int32"), np.frombuffer(level.as_py(), "int32")
                values = np.column_stack([np.frombuffer(v.as_py()) for v in values])
                keep = ~np.isnan(values).any(axis=1) & (level >= 0 if whole else True)
                if keep.any():
                    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(level))))[keep]
                    yield Rows(np.flatnonzero(np.diff(group, prepend=-1)), level[keep], values[keep, :width])

        return self.table.select("starts", "level", *columns, *more), rows

    def sample(self, columns: list[str], needed: list[str], effects: list[str], whole: bool) -> Sample:
        return Sample(self, columns, needed, effects, whole)


class Sample:
    """``columns`` of the rows that are complete in ``needed``, without their ``effects``."""

    def __init__(self, blocks: Blocks, columns: list[str], needed: list[str], effects: list[str], whole: bool):
        self.blocks, self.effects, self.k = blocks, effects, len(columns)
        self.table, self.rows = blocks._read(columns, needed, whole)
        in_groups, in_levels, levels, k = blocks.group in effects, blocks.level in effects, blocks.levels, self.k

        def first(rows: Rows) -> list[np.ndarray]:
            left = rows.apart(rows.values) if in_groups else rows.values
            known = rows.level >= 0
            return [rows.values.sum(axis=0), (rows.values ** 2).sum(axis=0), np.array([len(rows.starts)]),
                    np.bincount(rows.level[known], minlength=levels), by_level(rows.level[known], left[known], levels) if in_levels else np.zeros(0)]

        self.sums, self.squares, groups, n, r = self._sum(first, [(k,), (k,), (1,), (levels,), (levels, k) if in_levels else (0,)])
        self.groups, self.met = int(groups[0]), int((n > 0).sum())
        self.rank, self.effect = self.groups if in_groups else self.met if in_levels else 0, None
        if in_groups and in_levels:
            cells = PackedCells(self._cells(), levels, packed=True)
            self.rank += levels - cells.groups_and_sets()[1]
            self.effect = solve(cells, r, cells.diagonal())
            cells.table.unpersist()
        elif in_levels:
            self.effect = r / np.maximum(n, 1)[:, None]

    def _sum(self, work: Callable[[Rows], list[np.ndarray]], shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
        """The arrays that ``work`` returns, summed over all blocks."""
        read = self.rows

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = [np.zeros(shape) for shape in shapes]
            for batch in batches:
                for rows in read(batch):
                    for whole, part in zip(total, work(rows)):
                        whole += part
            yield pa.RecordBatch.from_pydict({"out": [np.concatenate([t.ravel() for t in total]).tobytes()]})

        sums, size = self.table.coalesce(self.blocks.tasks).mapInArrow(run, "out binary"), sum(int(np.prod(shape)) for shape in shapes)
        found = sums.collect() if size * self.blocks.tasks <= GATHERED else sums.toLocalIterator()
        total = sum((np.frombuffer(r["out"]) for r in found), np.zeros(size))
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(total, ends[:-1]), shapes)]

    def _cells(self) -> DataFrame:
        read, levels = self.rows, self.blocks.levels

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in read(batch):
                    starts, level, n = rows.cells(levels)
                    yield pa.RecordBatch.from_pydict({"starts": [starts.astype("int32").tobytes()], "level": [level.astype("int32").tobytes()],
                                                      "n": [n.astype("float64").tobytes()]})

        return self.table.mapInArrow(run, CELLS)

    def _left(self) -> Callable[[Rows], np.ndarray]:
        """Values once the effects are taken off; without effects, a constant follows them."""
        effect, in_groups, none = self.effect, self.blocks.group in self.effects, not self.effects

        def left(rows: Rows) -> np.ndarray:
            values = rows.values if effect is None else rows.values - effect[rows.level]
            values = rows.apart(values) if in_groups else values
            return np.column_stack([values, np.ones(len(values))]) if none else values

        return left

    def products(self) -> np.ndarray:
        """Cross-products of all columns."""
        left, d = self._left(), self.k + (not self.effects)

        def work(rows: Rows) -> list[np.ndarray]:
            values = left(rows)
            return [values.T @ values]

        return self._sum(work, [(d, d)])[0]

    def meats(self, asked: list[tuple[str, list[int], np.ndarray]]) -> list[np.ndarray]:
        """For each (cluster, instruments, weights): the outer products of the clusters' scores, summed over clusters.

        A row's score is its instruments times its residual, the product of its values and the weights.
        """
        if not asked:
            return []
        left, group, levels = self._left(), self.blocks.group, self.blocks.levels

        def work(rows: Rows) -> list[np.ndarray]:
            values, out = left(rows), []
            for cluster, z, w in asked:
                scores = values[:, z] * (values @ w)[:, None]
                if cluster == group:
                    scores = rows.by_group(scores)
                    out.append(scores.T @ scores)
                else:
                    out.append(by_level(rows.level, scores, levels))
            return out

        found = self._sum(work, [(len(z) if cluster == group else levels, len(z)) for cluster, z, _ in asked])
        return [part if cluster == group else part.T @ part for part, (cluster, *_) in zip(found, asked)]


def packed(frame: DataFrame, keys: list[str], shared: list[str], columns: list[str]) -> Blocks | None:
    """``frame`` in blocks by the largest of the ``shared`` keys, which all models need.

    None if there are more than two keys, a group that no block should hold, or
    too many levels of the other key for arrays.
    """
    if len(keys) > 2 or not shared:
        return None
    cells = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {k: cells.where(F.col(k).isNotNull()).groupBy(k).agg(F.sum("n").alias("n")).agg(F.count("n"), F.max("n")).first() for k in keys}
    group = max(shared, key=lambda k: sizes[k][0])
    level = next((k for k in keys if k != group), None)
    fits = (sizes[group][1] or 0) <= LARGEST_GROUP and (level is None or sizes[level][0] <= absorb.DIRECT_LIMIT)
    names = [r[0] for r in cells.where(F.col(level).isNotNull()).select(level).distinct().collect()] if fits and level else []
    cells.unpersist()
    return Blocks(frame, group, level, names, columns) if fits else None
