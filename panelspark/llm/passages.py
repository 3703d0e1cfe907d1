"""Removing passages that repeat across documents, found with suffix arrays.

A string of ``length`` bytes is a repeat in a document if a document with a
smaller id holds it too; every byte that a repeat covers goes.

Suffix arrays of a whole corpus would move many times its size, so the corpus is
thinned and dealt out first.  Each string has a key, the smallest hash of the
short strings in it, and equal strings have equal keys.  Neighbouring strings
mostly share a key and form one piece of text.  Keys that occur in one text only
can't repeat.  The other pieces are merged where they are equal and dealt out by
key, and the suffix array of each shard finds the smallest document of every
string in it.  A shard has to fit in memory, so a key with more text than that, such
as a common phrase amid different words, is dealt out string by string instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.common import read_table, release_shuffles, written
from panelspark.llm.suffixes import eight_bytes, least_owners

GRAM, MOST_STARTS = 16, 64


def string_keys(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one key: the keys, first starts and numbers of starts."""
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = eight_bytes(np.frombuffer(text, np.uint8))[:len(text) - 7]
    keys = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] + np.uint64(0x7F4A7C15))
    keys ^= keys >> np.uint64(31)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < width:
        keys = np.minimum(keys[:span - width], keys[width - span:])
    new = np.nonzero(np.r_[True, keys[1:] != keys[:-1]])[0]
    counts = np.diff(np.r_[new, len(keys)])
    if counts.max() > MOST_STARTS:  # a short pattern over and over
        parts = -(-counts // MOST_STARTS)
        inner = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
        new, counts = np.repeat(new, parts) + inner * MOST_STARTS, np.repeat(counts, parts) - inner * MOST_STARTS
        counts = np.minimum(counts, MOST_STARTS)
    return keys[new], new, counts


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys // np.uint64(buckets)).astype(np.uint32)


def _codes(short: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return short.astype(np.uint64) << np.uint64(24) | bucket.astype(np.uint64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal neighbours start, and how long they are."""
    starts = np.nonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])[0]
    return starts, np.diff(np.r_[starts, len(values)])


def shared_keys(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """(digest, keys) with the packed keys of each text that occur in other texts as well.

    ``texts`` has the columns digest and body.  A key meets its like in a bucket, sent
    once by each batch of texts however many of them hold it.  A bucket answers with one
    row for each lot of texts, and a lot puts the answers for each of its texts together.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 4000):
                batch = whole.slice(begin, 4000)
                digests, which = np.unique(np.asarray(batch.column(0)), return_index=True)
                bodies = batch.column(1)
                found = [np.unique(string_keys(bodies[int(i)].as_py(), length)[0]) for i in which]
                keys = np.concatenate([*found, np.zeros(0, np.uint64)])
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found]).astype(np.uint16)
                order = np.argsort(keys, kind="stable")
                keys, owner = keys[order], owner[order]
                first = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
                several = ~first
                several[:-1] |= ~first[1:]
                bucket = (keys % np.uint64(buckets)).astype(np.int32)
                rows = []
                for known, chosen in ((False, np.nonzero(first)[0]), (True, np.nonzero(several)[0])):
                    chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
                    edges = np.searchsorted(bucket[chosen], np.arange(buckets + 1))
                    for b in range(buckets):
                        part = chosen[edges[b]:edges[b + 1]]
                        if len(part):  # what is known to be shared needs no meeting, so it goes anywhere
                            to = (b + int(digests[0])) % buckets if known else b
                            used = np.bincount(owner[part], minlength=len(digests)) > 0
                            place = (used.cumsum() - 1).astype(np.uint16)[owner[part]]
                            rows.append((to, b, known, _short(keys[part], buckets).tobytes(),
                                         place.tobytes(), digests[used].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["at", "bucket", "known", "keys", "owners", "digests"])

    def meet(table: pa.Table) -> pa.Table:
        fresh, shared = [], [(np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for bucket, known, keys, owners, digests in zip(*[table.column(c).to_pylist() for c in (
                "bucket", "known", "keys", "owners", "digests")]):
            short = np.frombuffer(keys, np.uint32)
            (shared if known else fresh).append((short, np.frombuffer(digests, np.int64)[np.frombuffer(owners, np.uint16)],
                                                 np.full(len(short), bucket, np.uint32)))
        if fresh:
            keys, owner, bucket = (np.concatenate(c) for c in zip(*fresh))
            order = np.lexsort([owner, keys])
            keys, owner = keys[order], owner[order]
            new, size = _runs(keys)
            varied = np.repeat(owner[new] != owner[new + size - 1], size)
            shared.append((keys[varied], owner[varied], bucket[varied]))
        keys, owner, bucket = (np.concatenate(c) for c in zip(*shared))
        order = np.lexsort([owner, owner % buckets])
        keys, owner, bucket = keys[order], owner[order], bucket[order]
        rows = []
        for begin, size in zip(*_runs(owner % buckets)):
            part = slice(begin, begin + size)
            new, counts = _runs(owner[part])
            rows.append((int(owner[begin] % buckets), keys[part].tobytes(), bucket[part].tobytes(),
                         owner[part][new].tobytes(), counts.astype(np.uint32).tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        return pa.table([pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                        ["lot", "keys", "buckets", "digests", "counts"])

    def gather(table: pa.Table) -> pa.Table:
        keys, bucket, digests, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (
            ("keys", np.uint32), ("buckets", np.uint32), ("digests", np.int64), ("counts", np.uint32)))
        owner, codes = np.repeat(digests, counts), _codes(keys, bucket)
        order = np.lexsort([codes, owner])
        owner, codes = owner[order], codes[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (codes[1:] != codes[:-1])]  # copies of a text ask more than once
        owner, codes = owner[new], codes[new]
        starts, sizes = _runs(owner)
        return pa.table([pa.array(owner[starts]), pa.array([codes[a:a + n].tobytes() for a, n in zip(starts, sizes)],
                                                           pa.binary())], ["digest", "keys"])

    sent = texts.mapInArrow(send, "at long, bucket long, known boolean, keys binary, owners binary, digests binary")
    answers = sent.groupBy("at").applyInArrow(meet, "lot long, keys binary, buckets binary, digests binary, counts binary")
    return answers.groupBy("lot").applyInArrow(gather, "digest long, keys binary")


def crowded_keys(pieces: DataFrame, most: int, lots: int) -> DataFrame:
    """A table of the keys whose different pieces have more than ``most`` bytes together.

    Only the few of the ``lots`` of keys that are as large as that are looked into.
    """
    lot, size = F.pmod(F.xxhash64("key"), F.lit(lots)), F.octet_length("piece")
    large = written(pieces.groupBy(lot.alias("lot")).agg(F.sum(size).alias("size")).filter(F.col("size") > most).select("lot"))
    if large.isEmpty():
        return pieces.select("key").limit(0)
    different = pieces.withColumn("lot", lot).join(large, "lot", "left_semi").groupBy("key", F.xxhash64("piece", size)).agg(
        F.max(size).alias("size"))
    return written(different.groupBy("key").agg(F.sum("size").alias("size")).filter(F.col("size") > most).select("key"))


def least_by_string(pieces: DataFrame, length: int) -> DataFrame:
    """What ``least_owners`` finds, as (key, print, from, count, least), for keys of any size.

    ``pieces`` has the columns key, print, piece, least and last.  Each string travels by itself.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 2000):
                batch = whole.slice(begin, 2000)
                texts = batch.column(2).to_pylist()
                counts = [len(t) - length + 1 for t in texts]
                rows = batch.take(pa.array(np.repeat(np.arange(len(texts)), counts)))
                starts = [s for n in counts for s in range(n)]
                strings = [t[s:s + length] for t, n in zip(texts, counts) for s in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(strings, pa.binary()), rows.column(3), rows.column(4),
                     pa.array(starts, pa.int64())], ["key", "print", "string", "owner", "last", "from"])

    strings = written(pieces.select("key", "print", "piece", "least", "last").mapInArrow(
        cut, "key long, print long, string binary, owner long, last long, from long"))
    owners = strings.groupBy("string").agg(F.min("owner").alias("least"), F.max("last").alias("final"))
    found = strings.join(owners.filter(F.col("least") < F.col("final")), "string").filter(F.col("least") < F.col("last"))
    return found.select("key", "print", "from", F.lit(1).cast("long").alias("count"), "least")


def repeated_spans(docs: DataFrame, length: int = 50, bucket_bytes: int = 1 << 25, shard_bytes: int = 1 << 22) -> DataFrame:
    """(digest, first, spans) for every distinct text of ``docs`` (doc, digest, body).

    ``first`` is the smallest document with that text, and ``spans`` the parts
    (start, end) of it that repeat strings of smaller documents, maybe overlapping.
    """
    facts = docs.agg(F.sum(F.octet_length("body"))).first()
    buckets = ceil((facts[0] or 0) / bucket_bytes) or 1
    firsts = docs.groupBy("digest").agg(F.min("doc").alias("first"))
    hits = shared_keys(docs.select("digest", "body"), length, buckets).withColumnRenamed("keys", "hits")
    chosen = docs.join(hits.join(firsts, "digest"), "digest").filter(F.col("doc") == F.col("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                rows: list[tuple] = []
                for digest, doc, body, hit in zip(*[batch.column(c).to_pylist() for c in ("digest", "doc", "body", "hits")]):
                    keys, starts, counts = string_keys(body, length)
                    own = _codes(_short(keys, buckets), keys % np.uint64(buckets))
                    shared = np.isin(own, np.frombuffer(hit, np.uint64))
                    rows += [(digest, doc, s, k, body[s:s + n + length - 1]) for s, n, k in
                             zip(starts[shared].tolist(), counts[shared].tolist(), keys[shared].view(np.int64).tolist())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["digest", "doc", "start", "key", "piece"])

    pieces = written(chosen.select("digest", "doc", "body", "hits").mapInArrow(
        cut, "digest long, doc long, start long, key long, piece binary"))
    del hits, chosen
    release_shuffles(docs.sparkSession)
    same = pieces.groupBy("key", "piece").agg(F.min("doc").alias("least"), F.max("doc").alias("last"))
    shards = ceil((pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0) / shard_bytes) or 1
    crowded = crowded_keys(pieces, shard_bytes, 16 * shards)

    def solve(table: pa.Table) -> pa.Table:
        piece, start, count, least = least_owners(table["piece"].to_pylist(), np.asarray(table["least"]), length)
        useful = least < np.asarray(table["last"])[piece]  # otherwise no document with the piece comes later
        piece, start, count, least = piece[useful], start[useful], count[useful], least[useful]
        rows = table.select(["key", "print"]).take(pa.array(piece))
        return pa.table([*rows.columns, pa.array(start, pa.int64()), pa.array(count, pa.int64()),
                         pa.array(least, pa.int64())], ["key", "print", "from", "count", "least"])

    piece_print = F.xxhash64("piece", F.length("piece")).alias("print")  # stands for the piece among those of its key
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    same = same.select("key", "piece", "least", "last", piece_print, shard)
    some = not crowded.isEmpty()
    solved = written((same.join(crowded, "key", "left_anti") if some else same).groupBy("shard").applyInArrow(
        solve, "key long, print long, from long, count long, least long"))
    if some:
        solved = solved.unionByName(written(least_by_string(same.join(crowded, "key", "left_semi"), length)))
    del same
    release_shuffles(docs.sparkSession)
    begin = F.col("start") + F.col("from")
    places = pieces.select("digest", "doc", "start", "key", piece_print)
    spans = places.join(solved, ["key", "print"]).filter(F.col("least") < F.col("doc")).groupBy("digest").agg(
        F.collect_list(F.struct(begin.alias("start"), (begin + F.col("count") + length - 1).alias("end"))).alias("spans"))
    found = written(spans)
    del solved, places, spans
    release_shuffles(docs.sparkSession)
    return firsts.join(found, "digest", "left")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``.

    Strings are judged on the input, bytes are those of the text in UTF-8, and
    matches never cross documents.  A copy of a smaller document's whole text loses
    everything, unless it is shorter than ``length``.  Null counts as an empty text.
    Rows that share a ``key`` don't remove each other's text; rows without one come
    last.  ``length`` is between 24 and 56 bytes.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(key), F.lit((1 << 63) - 1)).cast("long").alias("doc"),
                         F.xxhash64(body, F.length(body)).alias("digest"), body.alias("body"))
    spans = repeated_spans(packed.select("doc", "digest", "body"), length)
    joined = packed.select("row", "doc", "digest").join(spans, "digest")  # the text moves once, inside its row
    body = F.encode(F.coalesce(F.col("row").getField(text), F.lit("")), "UTF-8")

    def strike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(begin, 500), []
                for doc, first, body, found in zip(*[batch.column(c).to_pylist() for c in ("doc", "first", "body", "spans")]):
                    if doc > first and len(body) >= length:
                        rows.append((b"", len(body), 1))
                        continue
                    kept, at, runs = [], 0, 0
                    for span in sorted(found or [], key=lambda s: s["start"]):
                        if span["start"] > at or not runs:
                            kept.append(body[at:span["start"]])
                            runs += 1
                        at = max(at, span["end"])
                    kept = b"".join([*kept, body[at:]])
                    rows.append((kept, len(body) - len(kept), runs))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64())], ["row", "kept", "n_removed", "n_spans"])

    out = joined.select("row", "doc", "first", body.alias("body"), "spans")
    schema = out.select("row").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    return out.mapInArrow(strike, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts; documents left without text go.

    A cut may split a character; what remains of it becomes a replacement character.
    """
    struck = remove_repeats(docs)
    kept = struck.filter((F.length("kept") > 0) | (F.col("n_removed") == 0))
    return kept.select(*[F.make_valid_utf8(F.col("kept").cast("string")).alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                         for c in docs.columns])


def passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats smaller documents, and a digest of the rest."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        F.col("row.doc_id").alias("doc_id"), (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
