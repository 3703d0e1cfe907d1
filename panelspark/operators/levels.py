"""The effects of up to some hundred thousand levels, with their vectors on the driver and all cells in tasks.

The effects solve ``L x = r`` with ``L = D_b' M_g D_b``.  ``L`` is not built: its product
with any number of vectors is one pass over packed cells, in which each group takes its
mean off its own cells.  A conjugate gradient takes a few dozen such passes, and no
rows are shuffled between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Cells of a packed row; a larger group is a row of its own.
PACK_CELLS = 20_000
# Up to so many levels L itself is one product, and solved directly.
DENSE_LEVELS = 200
TOLERANCE = 1e-13
MOST_STEPS = 2_000
# Packed cells: where groups start, each cell's level and its number of rows.
CELLS = "starts binary, level binary, n binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs cells (first of its group, level, n), sorted by group, into rows of whole groups."""
    parts = [[b.column(i).to_numpy(zero_copy_only=False) for i in range(3)] for b in batches if b.num_rows]
    if parts:
        first, level, n = (np.concatenate(c) for c in zip(*parts))
        starts = np.flatnonzero(first)
        cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, starts[-1] + 1, PACK_CELLS))])
        for a, b in zip(cuts, [*cuts[1:], len(n)]):
            own = starts[(starts >= a) & (starts < b)] - a
            yield pa.RecordBatch.from_pydict({"starts": [own.astype("int32").tobytes()], "level": [level[a:b].astype("int32").tobytes()],
                                              "n": [n[a:b].astype("float64").tobytes()]})


class PackedCells:
    """Cells (first, level, n) of groups and levels 0, 1, ..., ``levels`` - 1; ``first`` marks where a group begins.

    With ``packed``, ``cells`` are ``CELLS`` already.
    """

    def __init__(self, cells: DataFrame, levels: int, packed: bool = False):
        self.levels = levels
        self.table = (cells if packed else cells.mapInArrow(_pack, CELLS)).persist(StorageLevel.MEMORY_AND_DISK)
        self.tasks = cells.sparkSession.sparkContext.defaultParallelism

    def _each_task(self, work: Callable[[Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]], np.ndarray]) -> list[np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = ((np.frombuffer(s.as_py(), "int32"), np.frombuffer(b.as_py(), "int32"), np.frombuffer(n.as_py(), "float64"))
                    for batch in batches for s, b, n in zip(*batch.columns))
            yield pa.RecordBatch.from_pydict({"out": [work(rows).astype("float64").tobytes()]})

        return [np.frombuffer(r["out"], "float64") for r in self.table.coalesce(self.tasks).mapInArrow(run, "out binary").collect()]

    def times(self, u: np.ndarray) -> np.ndarray:
        """``L`` times the columns of ``u``."""
        levels = self.levels

        def work(rows) -> np.ndarray:
            total = np.zeros(u.shape)
            for starts, level, n in rows:
                own = u[level]
                sizes = np.diff(np.append(starts, len(level)))
                means = np.add.reduceat(own * n[:, None], starts) / np.add.reduceat(n, starts)[:, None]
                apart = (own - np.repeat(means, sizes, axis=0)) * n[:, None]
                for j in range(u.shape[1]):
                    total[:, j] += np.bincount(level, apart[:, j], levels)
            return total

        return np.sum(self._each_task(work), axis=0).reshape(u.shape) if levels else np.zeros(u.shape)

    def diagonal(self) -> np.ndarray:
        """The diagonal of ``L``."""
        levels = self.levels

        def work(rows) -> np.ndarray:
            total = np.zeros(levels)
            for starts, level, n in rows:
                of_group = np.repeat(np.add.reduceat(n, starts), np.diff(np.append(starts, len(level))))
                total += np.bincount(level, n * (1 - n / of_group), levels)
            return total

        return np.sum(self._each_task(work), axis=0)

    def groups_and_sets(self) -> tuple[int, int]:
        """The number of groups, and of sets of levels that groups connect."""
        levels = self.levels

        def work(rows) -> np.ndarray:
            root, groups = np.arange(levels), 0
            for starts, level, _ in rows:
                groups += len(starts)
                root = joined(root, np.repeat(level[starts], np.diff(np.append(starts, len(level)))), level)
            return np.append(root, groups)

        found, root = self._each_task(work), np.arange(levels)
        for part in found:
            root = joined(root, np.arange(levels), part[:-1].astype(int))
        return int(sum(part[-1] for part in found)), len(np.unique(root))


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each one's set once all ``a`` are tied to their ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        root = root.copy()
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def solve(cells: PackedCells, r: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solves ``L x = r`` for each column of ``r``; ``diagonal`` is that of ``L``."""
    if cells.levels <= DENSE_LEVELS:
        lmat = cells.times(np.eye(cells.levels))
        vals, vecs = np.linalg.eigh((lmat + lmat.T) / 2.0)
        keep = vals > max(vals.max(), 1.0) * 1e-10
        return (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T @ r
    linked = diagonal > 1e-9  # other levels never share a group, so nothing tells their effect
    scale = np.where(linked, 1 / np.where(linked, diagonal, 1.0), 0.0)[:, None]
    r = np.where(linked[:, None], r, 0.0)
    x, z = np.zeros(r.shape), scale * r
    p, gamma, first = z, (r * z).sum(axis=0), np.abs(z).max(axis=0)
    for _ in range(MOST_STEPS):
        going = np.abs(z).max(axis=0) > TOLERANCE * first
        if not going.any():
            return x
        lp = np.zeros(r.shape)
        lp[:, going] = cells.times(p[:, going])
        along = (p * lp).sum(axis=0)
        going &= along > 0
        if not going.any():
            return x
        alpha = np.where(going, gamma / np.where(going, along, 1.0), 0.0)
        x, r = x + alpha * p, r - alpha * lp
        z = scale * r
        now = (r * z).sum(axis=0)
        p = z + np.where(going & (gamma > 0), now / np.where(gamma > 0, gamma, 1.0), 0.0) * p
        gamma = now
    raise RuntimeError("the effects did not converge")
