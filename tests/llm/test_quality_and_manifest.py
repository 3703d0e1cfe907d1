"""Repetition, manifests and hard negatives against plain restatements, on small rows made for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelspark.llm import manifest, negatives, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_repetition(text):
    """The counts of one text, window by window."""
    words = WORD.findall(text or "")

    def covered(width, first_too):
        windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
        times, seen, hit = Counter(windows), set(), set()
        for i, window in enumerate(windows):
            if (times[window] > 1) if first_too else (window in seen):
                hit.update(range(i, i + width))
            seen.add(window)
        return hit

    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    again = [line for i, line in enumerate(lines) if line in lines[:i]]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_lines": len(lines), "n_dup_lines": len(again),
            "dup_line_chars": sum(len("".join(WORD.findall(line))) for line in again), "n_repeat_words": len(covered(3, True)),
            **{f"covered_{n}": sum(len(words[i]) for i in covered(n, False)) for n in repetition.MOST_COVERED}}


def test_repetition_matches_a_plain_count(spark, odd_docs):
    draw = random.Random(8)
    texts = ["".join(draw.choice(["a", "b", "ñandú", "日本", "x"]) + draw.choice([" ", " ", "\t", "\n", " ", "\r\n"])
                     for _ in range(draw.randint(0, 60))) for _ in range(300)] + ["", "one", "\n\n"]
    found = repetition.measure(pa.array(texts))
    for i, text in enumerate(texts):
        assert {name: int(counts[i]) for name, counts in found.items()} == slow_repetition(text)
    measured = repetition.with_repetition(odd_docs, result="SCORE")
    assert measured.columns == ["doc_id", "text", "source", "size", "SCORE"] and measured.count() == odd_docs.count()
    for r in measured.collect():
        if len(r.text or "") < 1000:
            assert r.SCORE.asDict() == slow_repetition(r.text)
        else:
            assert r.SCORE.n_repeat_words == r.SCORE.n_words == 30_000 and r.SCORE.covered_10 == 4 * 29_999
    assert repetition.with_repetition(odd_docs.limit(0)).count() == 0


def test_texts_that_repeat_themselves_fail(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {"clean": " ".join(words), "passage": " ".join(words[:100] + words[:30]),
             "lines": "\n".join(["home | news | contact"] * 5 + words[:8]), "empty": None}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    kept = repetition.with_repetition(docs).select("name", repetition.repeats_little(F.col("repetition")).alias("kept"))
    assert {r.name: r.kept for r in kept.collect()} == {"clean": True, "passage": False, "lines": False, "empty": True}


def slow_tree(digests):
    """The root of a list of digests, and for each the digests beside its way up, in order."""
    at, beside = list(range(len(digests))), [""] * len(digests)
    while len(digests) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            beside[i] += "".join(digests[start:place] + digests[place + 1:start + 16])
            at[i] = place // 16
        digests = [sha256("".join(digests[s:s + 16]).encode()).hexdigest() for s in range(0, len(digests), 16)]
    return digests[0], beside


def test_manifest_matches_trees_built_in_memory(spark):
    sizes = {None: 1, "": 17, "a": 4_097, "b": 300, "ß": 16, "é": 2, **{f"s{i:02}": 1 for i in range(14)}}
    rows = [(source, i // 2 if source == "b" else i, sha256(f"{source}/{i}".encode()).hexdigest())
            for source, size in sizes.items() for i in range(size)]
    rows += [("b", None, rows[-1][2]), ("b", None, rows[-1][2])]  # null keys and a repeated row
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("ROOT", F.lit("own"))
    found = manifest.manifest(leaves).withColumn("folded", manifest.folded(F.col("row.leaf"), F.col("proof"))).collect()
    trees, own = {}, {}
    for source in sizes:
        own[source] = sorted((key is not None, key or 0, leaf) for of, key, leaf in rows if of == source)
        trees[source] = slow_tree([leaf for *_, leaf in own[source]])
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, beside = slow_tree([trees[s][0] for s in order])
    expected = sorted((leaf, trees[s][0], root, path + upper) for s, upper in zip(order, beside)
                      for (*_, leaf), path in zip(own[s], trees[s][1]))
    assert sorted((r.row.leaf, r.subroot, r.root, "".join(p.before + p.after for p in r.proof)) for r in found) == expected
    assert all(r.folded == r.root and r.row.ROOT == "own" for r in found)
    assert manifest.manifest(leaves.limit(0)).count() == 0
    lone = manifest.manifest(leaves.limit(1)).first()
    assert lone.root == lone.subroot == lone.row.leaf and lone.proof == []


def test_messages_and_records_survive_the_way_over_disk():
    draw, queue, journal = random.Random(2), manifest.Messages(most=50), manifest.Journal(lot=7)
    waiting, seen = [], []
    for i in range(1000):
        label = (draw.randint(0, 9), i)
        queue.put(label, str(label))
        waiting.append(label)
        if i % 3 == 0:
            assert queue.first() == min(waiting) and queue.take() == str(min(waiting))
            waiting.remove(min(waiting))
        journal.add(i)
    while queue.first():
        seen.append(queue.take())
    assert seen == [str(label) for label in sorted(waiting)]
    assert list(journal.backwards()) == list(range(999, -1, -1))


def test_records_differ_where_their_texts_run_together(spark):
    row = spark.range(1).select(*[manifest.record_digest(*[F.lit(v) for v in values]).alias(f"c{i}") for i, values in enumerate(
        [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)])]).first()
    assert len(set(row)) == 4 and row.c0 == sha256(b"2:ab1:c").hexdigest() and row.c2 == sha256(b"-1:-").hexdigest()


def test_hard_negatives_match_a_full_search(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-3, 12, (300, 6)).astype(float)  # few values, so many scores tie
    vectors[200:260] = vectors[0]
    labels = np.where(np.arange(300) < 150, 1, draw.integers(0, 4, 300))  # one label holds half of the rows
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [rows[10], rows[10], (900, None, [1.0] * 6), (910, 1, None), (920, 1, [float("nan")] * 6), (930, 1, [None] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label long, vector array<double>").withColumn("score", F.lit("own"))
    scores, expected = (vectors @ vectors.T).astype(int), []
    for a in range(0, 300, 10):
        order = sorted(range(300), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fitting = [i for i in order if labels[i] != labels[a] and 50 * scores[a, p] <= 100 * scores[a, i] <= 95 * scores[a, p]]
            expected += [(a, p, rank + 1, n, scores[a, p], scores[a, n]) for rank, n in enumerate(fitting[:3])]
    for block, slice_rows in ((2048, 25_000), (7, 40)):
        found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, block=block, slice_rows=slice_rows)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    alone = table.filter("vec_id = 0 or label = 0")
    assert negatives.hard_negatives(alone.filter("vec_id = 0"), F.col("vec_id") == 0).count() == 0
