"""Near-duplicate documents by SimHash, searched with a generalised pigeonhole rule.

A fingerprint has 64 bits.  The bits are grouped into partitions, correlated
bits together.  If two fingerprints differ in at most ``r`` bits and a budget of
``r + 1`` units is dealt to the partitions in any way, then some partition with
``u > 0`` units differs in at most ``u - 1`` bits.  So each fingerprint may deal
its own budget: none to partitions where its value is frequent, more where it is
rare.  Dynamic programming finds the cheapest deal, with numbers of candidates
estimated on a sample.  The sample only steers the cost; every link is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.common import checkpointed, read_table
from panelspark.llm.components import connected_components

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space.  Fewer words than a
    shingle has form one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[words - 1:] or ends[-1:])],
                      dtype=np.uint64)
    # Bit b of every byte is counted in eight lanes at once; 255 hashes fit a lane.
    starts = np.arange(0, len(hashes), 255)
    counts = np.stack([np.add.reduceat((hashes >> np.uint64(b)) & _LANES, starts).view(np.uint8)
                       .reshape(-1, 8).sum(0, dtype=np.int64) for b in range(8)], axis=1)
    return int(np.packbits((2 * counts > len(hashes)).reshape(-1), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` without ``text``, with ``fingerprint`` as a long (the same 64 bits, signed)."""
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "fingerprint")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(v.as_py(), words) for v in batch.column(text)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(prints.view(np.int64))],
                                             [*kept, "fingerprint"])

    return docs.mapInArrow(convert, docs.select(*[docs[c] for c in kept]).schema.add("fingerprint", "long"))


def group_bits(sample: np.ndarray, partitions: int) -> list[np.ndarray]:
    """The 64 bits in ``partitions`` groups of near equal size, correlated bits together."""
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    centred = bits - bits.mean(0) if len(bits) else np.zeros((1, 64))
    spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
    related = np.abs(centred.T @ centred) / spread / spread[:, None]
    free, groups = list(range(64)), []
    for k in range(partitions):
        group = [max(free, key=lambda b: related[b, free].sum())]
        free.remove(group[0])
        while len(group) < (64 + k) // partitions:
            group.append(max(free, key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        groups.append(np.array(sorted(group), dtype=np.uint64))
    return groups


def part_of(prints: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The bits of ``group``, moved together."""
    out = np.zeros(len(prints), dtype=np.uint64)
    for place, bit in enumerate(group):
        out |= ((prints >> bit) & np.uint64(1)) << np.uint64(place)
    return out


def deal_units(costs: np.ndarray, units: int) -> np.ndarray:
    """The cheapest way to deal ``units`` to partitions, per row: ``costs[row, partition, units]``."""
    rows, parts, _ = costs.shape
    best = np.full((rows, units + 1), np.inf)
    best[:, 0] = 0
    chosen = np.zeros((parts, rows, units + 1), dtype=int)
    for p in range(parts):
        options = np.full((rows, units + 1, units + 1), np.inf)
        for total in range(units + 1):
            for u in range(total + 1):
                options[:, total, u] = best[:, total - u] + costs[:, p, u]
        chosen[p], best = options.argmin(2), options.min(2)
    dealt, left = np.zeros((rows, parts), dtype=int), np.full(rows, units)
    for p in reversed(range(parts)):
        dealt[:, p] = chosen[p][np.arange(rows), left]
        left -= dealt[:, p]
    return dealt


def link_fingerprints(prints: DataFrame, most_bits: int = 3, partitions: int = 3, sample_rows: int = 4096) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct longs in ``prints`` that differ in ``most_bits`` bits or fewer.

    ``sample_rows`` fingerprints, the first by hash, reach the driver to group the
    bits and to estimate costs.
    """
    column, units = prints.columns[0], most_bits + 1
    rows = prints.count()
    drawn = prints.orderBy(F.xxhash64(column), column).limit(sample_rows).collect()
    sample = np.array([r[0] for r in drawn], dtype=np.int64).view(np.uint64)
    groups = group_bits(sample, partitions)
    masks = [[np.array([sum(1 << b for b in flips) for k in range(u) for flips in combinations(range(len(g)), k)],
                       dtype=np.uint64) for u in range(units + 1)] for g in groups]
    sampled = [part_of(sample, g) for g in groups]

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        own = np.asarray(batch.column(0)).view(np.uint64)
        return own, [part_of(own, g) for g in groups]

    def table(part: int, values: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        key = values.astype(np.int64) * partitions + part
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(own.view(np.int64))], ["key", "print"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, parts = keys(batch)
            for p, values in enumerate(parts):
                yield table(p, values, own)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                own, parts = keys(whole.slice(start, 1024))
                costs = np.zeros((len(own), partitions, units + 1))
                for p, values in enumerate(parts):
                    apart = np.bitwise_count(values[:, None] ^ sampled[p][None, :])
                    for u in range(1, units + 1):
                        ball = sum(comb(len(groups[p]), k) for k in range(u))
                        near = (apart < u).sum(1) / max(1, len(sample)) + ball / 2.0 ** len(groups[p])
                        costs[:, p, u] = ball + rows * near
                dealt = deal_units(costs, units)
                for p, values in enumerate(parts):
                    for u in range(1, units + 1):
                        who = dealt[:, p] == u
                        if who.any():
                            yield table(p, (values[who][:, None] ^ masks[p][u]).ravel(),
                                        np.repeat(own[who], len(masks[p][u])))

    indexed = prints.mapInArrow(index, "key long, print long").alias("x")
    probes = prints.mapInArrow(probe, "key long, print long").alias("q")
    close = F.bit_count(F.col("q.print").bitwiseXOR(F.col("x.print"))) <= most_bits
    on = (F.col("q.key") == F.col("x.key")) & (F.col("q.print") < F.col("x.print")) & close
    return probes.join(indexed, on).select(F.col("q.print").alias("a"), F.col("x.print").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                          most_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every row.

    Two documents are linked if their fingerprints differ in ``most_bits`` bits or
    fewer; ``component_id`` is the smallest key reachable by links.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other.  Copies share
    a fingerprint, which is searched once.  A null key is never the smallest.
    """
    marked = checkpointed(add_fingerprints(docs.select(F.col(key), F.col(text)), text, words))
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), most_bits))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` count as one document.  Rows without one stay.
    """
    groups = near_duplicate_groups(docs)
    dropped = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
