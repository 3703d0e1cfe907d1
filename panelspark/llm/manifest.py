"""A Merkle manifest: one digest for a whole dataset, and a proof for each of its rows.

Rows are the leaves of one tree for each source, and the sources' roots are the
leaves of a last tree.  Up to sixteen nodes in a row share a parent, whose digest
covers theirs.

Trees are cut into lots of 4,096 leaves, which tasks work on alone.  A task goes
through its nodes in order of their labels (level, lot, place), which puts
children before parents.  A priority queue that spills to disk carries digests to
the parents; a second sweep in reverse order carries the way to the root back to
the leaves.  What remains of the lots, one node each, is solved in the same way,
so a tree of any size takes a few passes, and no task ever holds one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.common import read_table, written

FAN, LEVELS = 16, 3
LOT = FAN ** LEVELS
PROOF = "array<struct<before:string,after:string>>"


class Messages:
    """Values in order of their labels, which differ; more than ``most`` waiting ones go to disk in sorted runs."""

    def __init__(self, most: int = 200_000) -> None:
        self.most, self.near, self.runs = most, [], []

    def put(self, label: tuple, value: object) -> None:
        heappush(self.near, (label, value))
        if len(self.near) > self.most:
            file = TemporaryFile()
            self.near.sort()
            for start in range(0, len(self.near), 1000):
                pickle.dump(self.near[start:start + 1000], file)
            file.seek(0)
            self.near = []
            self._advance(self._read(file))

    def _read(self, file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _advance(self, run: Iterator[tuple]) -> None:
        if head := next(run, None):
            heappush(self.runs, (*head, run))

    def first(self) -> tuple | None:
        """The smallest label, or None if nothing waits."""
        heads = [queue[0][0] for queue in (self.near, self.runs) if queue]
        return min(heads) if heads else None

    def take(self) -> object:
        """The value with the smallest label."""
        if not self.runs or self.near and self.near[0][0] < self.runs[0][0]:
            return heappop(self.near)[1]
        _, value, run = heappop(self.runs)
        self._advance(run)
        return value


class Journal:
    """Records that are written once and read backwards."""

    def __init__(self, lot: int = 1000) -> None:
        self.file, self.places, self.open, self.lot = TemporaryFile(), [], [], lot

    def add(self, record: object) -> None:
        self.open.append(record)
        if len(self.open) == self.lot:
            self.places.append(self.file.tell())
            pickle.dump(self.open, self.file)
            self.open = []

    def backwards(self) -> Iterator[object]:
        with self.file:
            yield from reversed(self.open)
            for place in reversed(self.places):
                self.file.seek(place)
                yield from reversed(pickle.load(self.file))


def height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves, within one lot."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FAN), levels + 1
    return levels


class Sweep:
    """Lots of one task on their way up: :attr:`nodes` keeps inner nodes in order of their labels."""

    def __init__(self, nodes: Journal | None = None) -> None:
        self.digests, self.lots, self.nodes = Messages(), [], nodes

    def enter(self, tree: str | None, lot: int, size: int) -> int:
        """The number of a lot in this task; lots arrive one after the other."""
        if not self.lots or self.lots[-1][:2] != (tree, lot):
            self.lots.append((tree, lot, size, height(size)))
        return len(self.lots) - 1

    def send(self, level: int, lot: int, place: int, digest: str) -> None:
        self.digests.put((level + 1, lot, place // FAN, place), digest)

    def climb(self) -> Iterator[tuple[int, str]]:
        """Digests all inner nodes; gives each lot's number and its last digest."""
        while (label := self.digests.first()) is not None:
            level, lot, place, child = label
            children = []
            while label is not None and label[:3] == (level, lot, place):
                children.append(self.digests.take())
                label = self.digests.first()
            if self.nodes:
                self.nodes.add((level, lot, child, children))
            digest = sha256("".join(children).encode()).hexdigest()
            if level < self.lots[lot][3]:
                self.send(level, lot, place, digest)
            else:
                yield lot, digest


def lot_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node for each lot, as leaves of the next storey."""
    sweep, done = Sweep(), []
    for batch in batches:
        for tree, lot, place, size, digest in zip(*(batch.column(c).to_pylist() for c in ("tree", "lot", "place", "size", "digest"))):
            number = sweep.enter(tree, lot, size)
            if sweep.lots[number][3]:
                sweep.send(0, number, place, digest)
            else:
                done.append((number, digest))
    for number, digest in [*done, *sweep.climb()]:
        tree, lot, size, _ = sweep.lots[number]
        yield pa.RecordBatch.from_pylist([{"tree": tree, "place": lot, "size": -(-size // LOT), "digest": digest}], pa.schema(
            [("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))


def way_up(path: tuple) -> Iterator[tuple[str, str]]:
    """The digests before and after a node at each level, from a chain of (siblings, place, chain of the parent)."""
    while len(path) == 3:
        siblings, place, path = path
        yield "".join(siblings[:place]), "".join(siblings[place + 1:])
    yield from ((step["before"], step["after"]) for step in path[0]["proof"])


def leaf_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All leaves with what their lot's row from the storey above says and the rest of their proofs."""
    nodes, leaves, paths = Journal(), Journal(1), Messages()
    sweep = Sweep(nodes)
    for batch in batches:
        own, labels = [], []
        columns = (batch.column(c).to_pylist() for c in ("tree", "lot", "place", "size", "digest", "above"))
        for row, (tree, lot, place, size, digest, above) in enumerate(zip(*columns)):
            number = sweep.enter(tree, lot, size)
            level = sweep.lots[number][3]
            if above:
                paths.put((-level, -number, -lot), (above,))
            else:
                own.append(row)
                if level:
                    sweep.send(0, number, place, digest)
        leaves.add(batch.take(pa.array(own, pa.int64())).select(["row", "digest"]))
    for _ in sweep.climb():
        pass
    for level, lot, first, children in nodes.backwards():
        path = paths.take()
        for place in range(len(children)):
            paths.put((1 - level, -lot, -first - place), (children, place, path))
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    for batch in leaves.backwards():
        for end in range(batch.num_rows, 0, -1000):
            rows = batch.slice(max(0, end - 1000), min(end, 1000))
            chains = [paths.take() for _ in range(rows.num_rows)][::-1]
            steps = [list(way_up(chain)) for chain in chains]
            offsets = [0]
            for found in steps:
                offsets.append(offsets[-1] + len(found))
            before, after = ([pair[side] for found in steps for pair in found] for side in (0, 1))
            pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(step))
            tops = []
            for chain in chains:
                while len(chain) == 3:
                    chain = chain[2]
                tops.append(chain[0])
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("digest"), pa.array([t["subroot"] for t in tops], pa.string()),
                 pa.array([t["root"] for t in tops], pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
                ["row", "digest", "subroot", "root", "proof"])


def with_places(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, the ``size`` of their tree and their ``place`` in it, from 0, in the given order.

    Rows are sorted over all tasks, so a tree may fill any number of them.  Places come
    from counts of each tree's rows in each task.
    """
    placed = rows.withColumn("tree", tree)
    placed = placed.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(placed.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    by_tree = Window.partitionBy("tree")
    counts = placed.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("start")).select(
        F.col("tree").alias("same_tree"), F.col("task").alias("same_task"), F.sum("n").over(by_tree).alias("size"),
        (F.sum("n").over(by_tree.orderBy("task")) - F.col("n") - F.col("start")).alias("shift"))
    same = F.col("tree").eqNullSafe(F.col("same_tree")) & (F.col("task") == F.col("same_task"))
    return placed.join(counts, same).withColumn("place", F.col("at") + F.col("shift")).drop(
        "same_tree", "same_task", "shift", "task", "at")


def in_lots(nodes: DataFrame) -> DataFrame:
    """``nodes`` dealt by lot, each lot in order; rows from the storey above come first."""
    return nodes.repartition("tree", "lot").sortWithinPartitions("tree", "lot", "place")


def proved(nodes: DataFrame, last: bool) -> DataFrame:
    """(row, digest, subroot, root, proof) of ``nodes`` (row, tree, size, place, digest); ``last`` marks the tree of sources."""
    nodes = written(nodes.withColumn("lot", F.floor(F.col("place") / LOT)))
    roots = written(in_lots(nodes.drop("row")).mapInArrow(lot_roots, "tree string, place long, size long, digest string"))
    packed = roots.withColumn("row", F.struct("tree", "place"))
    if (roots.agg(F.max("size")).first()[0] or 1) > 1:
        above = proved(packed, last)
    elif last:
        above = packed.select("row", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                              F.array().cast(PROOF).alias("proof"))
    else:
        ordered = with_places(packed.select("row", "digest", F.col("tree").alias("source")), F.lit(None).cast("string"), ["source"])
        above = proved(ordered.drop("source"), True).withColumn("subroot", F.col("digest"))
    sizes = nodes.groupBy("tree", "lot").agg(F.first("size").alias("size"))
    above = above.select(F.col("row.tree").alias("of"), F.col("row.place").alias("at"), F.struct("subroot", "root", "proof").alias("above"))
    above = sizes.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("lot") == F.col("at"))).select(
        "tree", "lot", F.lit(-1).cast("long").alias("place"), "size", "above")
    both = nodes.unionByName(above, allowMissingColumns=True)
    schema = f"row {nodes.schema['row'].dataType.simpleString()}, digest string, subroot string, root string, proof {PROOF}"
    return in_lots(both).mapInArrow(leaf_proofs, schema)


def manifest(leaves: DataFrame, key: str = "doc_id", source: str = "source", leaf: str = "leaf") -> DataFrame:
    """``leaves`` as ``row`` with ``subroot`` (of its source), ``root`` and ``proof``.

    A proof lists, from the leaf to the root, the digests before and after the node at
    each level; :func:`folded` gives the root that it leads to.  Leaves of a source
    are ordered by ``key`` (null first), equal keys by digest; sources by code point,
    null first.  Repeated rows are leaves of their own.  A lone leaf is its own root.
    An empty table has no root and gives no row.
    """
    packed = leaves.select(F.struct("*").alias("row"), F.col(source).alias("of"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    placed = with_places(packed, F.col("of"), ["key", "digest"])
    return proved(placed.select("row", "tree", "size", "place", "digest"), False).drop("digest")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value with its length in bytes, so no two records read alike; ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Root, proof and a check of every document; a fifth of the documents is checked with altered text."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    docs = read_table(spark, sf_dir, "documents")
    digest = lambda text: record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    altered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(
        altered, digest(F.translate("text", capitals, capitals.lower()))).alias("altered"))
    shown = F.coalesce("row.altered", "row.leaf")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    checked = manifest(leaves).select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                                      folded(shown, F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
