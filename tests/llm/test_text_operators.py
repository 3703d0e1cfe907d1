"""Operators on texts against brute force and exact round trips, on small rows made for the test."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from panelspark.llm import bpe, chat, hmm, mixing, passages, sharding, simhash, suffixes, toxicity


def test_tokens_equal_those_of_the_reference_library_and_decode(spark, odd_docs):
    ranks = bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    own, draw = bpe.encoder(ranks), random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choice("abcdet ’éñ日本\n\t 0'!") for _ in range(draw.randint(0, 40)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == public.encode_ordinary(text)
    done = bpe.decode_ids(bpe.encode_texts(odd_docs, ranks), ranks).collect()
    assert len(done) == odd_docs.count()
    for r in done:
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()


def test_fingerprints_and_groups_match_brute_force(spark, odd_docs):
    def slow(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = odd_docs.select("doc_id", "text").collect()
    assert all(simhash.fingerprint(r.text) == slow(r.text) for r in rows)
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (8, 8), (9, 9)} <= found
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_every_fingerprint_link_is_found(spark):
    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 62, 60)
    flips = [int(b) ^ sum(1 << int(p) for p in draw.choice(62, k, replace=False)) for b in base for k in (1, 2, 3, 4)]
    prints = sorted({*map(int, base), *flips})
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "p long"))
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in links.collect()} == expected


def test_suffixes_are_sorted_even_when_the_queue_spills():
    draw = np.random.default_rng(3)
    for letters, size in ((1, 300), (2, 500), (4, 900), (200, 900)):
        text = np.append(draw.integers(1, letters + 1, size), 0).astype(np.uint8)
        order = suffixes.sorted_suffixes(text, suffixes.eight_bytes(text), most=40)
        whole = text.tobytes()
        cut = [whole[i:i + suffixes.DEPTH].ljust(suffixes.DEPTH, b"\0") for i in order]
        assert cut == sorted(cut) and set(range(size)) <= set(order.tolist())


def test_repeated_passages_match_brute_force(spark, odd_docs):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    shared = [" ".join(word() for _ in range(draw.randint(8, 20))) for _ in range(5)]
    texts = [" ".join(draw.choice([word(), word(), draw.choice(shared)]) for _ in range(40)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen: dict = {}
    expected = {}
    for doc, text in enumerate(texts):
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], doc) < doc:
                gone[at:at + 50] = True
        expected[doc] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), gone.sum(), (np.diff(np.r_[0, gone]) == 1).sum())
    for r in passages.remove_repeats(docs).collect():
        assert (r.kept, r.n_removed, r.n_spans) == expected[r.row.doc_id]
    odd = {(r.row.doc_id, len(r.kept)) for r in passages.remove_repeats(odd_docs).collect()}
    assert {(2, 0), (4, 0), (5, 0), (6, 3), (7, 150_000)} <= odd
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_common_phrases_amid_different_text_stay_out_of_large_shards(spark, monkeypatch):
    draw, phrase, most = random.Random(6), b"a phrase that many texts have in common", 6000
    noise = lambda n: bytes(draw.choices(b"abcdefghijklmnopqrstuvwxyz ", k=n))
    texts = [noise(80) + phrase + (b" and here it goes on" if i % 3 == 0 else noise(20)) + noise(60) for i in range(400)]

    def bounded(pieces, owners, length):
        assert sum(map(len, pieces)) < 4 * most
        return suffixes.least_owners(pieces, owners, length)

    monkeypatch.setattr(passages, "least_owners", bounded)
    docs = spark.createDataFrame([(i, i, bytearray(t)) for i, t in enumerate(texts)], "doc long, digest long, body binary")
    found = {r.first: {p for s in r.spans or [] for p in range(s.start, s.end)}
             for r in passages.repeated_spans(docs, shard_bytes=most).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        strings = [text[s:s + 50] for s in range(len(text) - 49)]
        assert found[i] == {p for s, string in enumerate(strings) if string in seen for p in range(s, s + 50)}
        seen.update(strings)


def test_forward_recursion_and_word_counts(spark, odd_docs):
    train = F.col("doc_id").isNull() | (F.col("doc_id") != 9)
    counts: Counter = Counter()
    for r in odd_docs.filter(train).collect():
        counts.update(hmm.tokens_of(r.text))
    total, words = sum(counts.values()), len(counts)
    rows = hmm.score_texts(odd_docs, train).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: hmm.tokens_of(r.text) for r in odd_docs.collect()}
    for r in rows:
        tokens = texts[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (words + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score < 0


def test_expected_counts_match_an_enumeration_of_all_paths(spark):
    draw = np.random.default_rng(2)
    share = lambda *shape: (x := draw.random(shape)) / x.sum(-1, keepdims=True)
    chain = hmm.Chain(share(2), share(2, 2), share(2, 4).T)
    texts = [[0, 1, 3, 1, 2], [2], [3, 3, 0]]
    counts, likelihood = np.zeros((1 + 2 + 4, 2)), 0.0
    for text in texts:
        found, total = np.zeros_like(counts), 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            chance = chain.start[path[0]] * math.prod(chain.emit[c, s] for c, s in zip(text, path))
            chance *= math.prod(chain.move[pair] for pair in itertools.pairwise(path))
            total += chance
            found[0, path[0]] += chance
            for before, after in itertools.pairwise(path):
                found[1 + before, after] += chance
            for c, s in zip(text, path):
                found[3 + c, s] += chance
        counts += found / total
        likelihood += math.log(total)
    rows = spark.createDataFrame([(bytearray(np.array(t, np.uint16).tobytes()),) for t in texts], "ids binary").repartition(2)
    found = hmm.expected_counts(rows, chain)
    assert np.allclose(found[0], counts, atol=1e-5) and found[1] == pytest.approx(likelihood, abs=1e-5)


def test_training_reads_every_text_and_raises_the_likelihood(spark, monkeypatch):
    draw = random.Random(4)  # words follow words of their own half of the alphabet
    texts = [" ".join(draw.choice("abcd" if i % 2 else "wxyz") for _ in range(30)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    read, likelihoods, counted = [], [], hmm.expected_counts

    def watched(rows, chain):
        result = counted(rows, chain)
        read.append(rows.count())
        likelihoods.append(result[1])
        return result

    monkeypatch.setattr(hmm, "expected_counts", watched)
    scores = hmm.score_texts(docs, F.lit(True)).collect()
    assert sum(read[:4]) == 60 and len(read) > 5 and set(read[4:]) == {60}
    assert likelihoods[4:] == sorted(likelihoods[4:])
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores) + 100


def test_toxicity_on_unseen_forms(spark, odd_docs):
    # Made up for the test: toxic texts hold a word that starts with "grob".
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("aeioulnrst", k=draw.randint(3, 8)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(draw.randint(5, 150))]
        if toxic := i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "grob" + word())
        rows.append((" ".join(words), toxic))
    model = toxicity.Model(rows[:300], rounds=3)
    right = (model.score([t for t, _ in rows[300:]]) >= 0.7) == np.array([y for _, y in rows[300:]])
    assert right.mean() > 0.95
    scored = toxicity.score_documents(odd_docs, model)
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert scored.columns.count("score") == 1 and scores[4] == scores[5] == 0 and 0 <= scores[7] <= 1
    assert toxicity.Model([("only clean", False)]).score(["x", None]).tolist() == [0, 0]


def test_network_gradients_match_differences():
    network, draw = toxicity.Network(), np.random.default_rng(0)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    x, y = draw.standard_normal((5, 12, toxicity.INPUTS)), np.array([1, 0, 1, 0, 1.0])
    x[..., -1] = 1
    x[0, 7:] = 0

    def loss():
        score = network.forward(x)[0]
        return -(y * np.log(score) + (1 - y) * np.log(1 - score)).mean()

    for name, gradient in network.gradients(x, y).items():
        at = (0,) * gradient.ndim
        network.p[name][at] += 1e-3
        up = loss()
        network.p[name][at] -= 2e-3
        assert gradient[at] == pytest.approx((up - loss()) / 2e-3, rel=0.02, abs=1e-6)
        network.p[name][at] += 1e-3


def test_chats_read_back_exactly(spark):
    # Made up for the test: turns that imitate the template's control strings.
    tricky = ["<|end|>", "\\", "<", "|>", "<\\|", "a<|text|>b\\\\", "", None, "<|", "\n"]
    rows = [(c, t, ("user", "assistant", "assistant")[(t + c) % 3], tricky[(3 * c + t) % len(tricky)])
            for c in range(6) for t in range(7)] + [(None, 1, None, "x"), (7, None, "user", "y"), (7, None, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in chat.format_chats(turns).withColumn("read", chat.read_turns(F.col("formatted"))).collect():
        own = sorted([x for x in rows if x[0] == r.conv_id], key=lambda x: (x[1] is not None, x[1] or 0))
        assert [(t.role, t.text) for t in r.read] == [(x[2] or "", x[3] or "") for x in own]
        assert "".join(s.text for s in r.segments) == r.formatted
        assert r.formatted.count("<|role|>") == 1 + sum(a[2] != b[2] for a, b in zip(own, own[1:]))
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_mix_meets_its_budgets(spark, odd_docs):
    assert mixing.water_fill([10, 100, 0], [1, 1, 1], 3) == [30, 80, 0]
    rows = [(i, "w " * (1 + i % 7), "abc"[min(2, i % 10)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, ranges=8)
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                       F.max("copies").alias("most")).collect()
    assert sum(r.target for r in sums) == pytest.approx(sum(1 + i % 7 for i in range(3000)))
    assert all(abs(r.taken - r.target) <= 7 and r.most <= 3 for r in sums)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(5), ranges=8).collect())
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count() and mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns


def test_shards_are_even_and_move_little(spark, odd_docs):
    docs = spark.range(5000).withColumn("shard", F.lit("an old column"))
    now, more = (sharding.shard_rows(docs, n, "id") for n in (10, 11))
    for shards, n in ((now, 10), (more, 11)):
        sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("slot").alias("slots"),
                                            F.max("slot").alias("last")).collect()
        assert len(sizes) == n and max(r.n for r in sizes) - min(r.n for r in sizes) <= 1
        assert all(r.n == r.slots == r.last + 1 for r in sizes)
    moved = now.alias("a").join(more.alias("b"), "id").filter(F.col("a.shard") != F.col("b.shard")).count()
    assert moved < 5000 * 0.4
    assert sharding.shard_rows(odd_docs, 3, "doc_id").count() == odd_docs.count()
    assert sharding.shard_rows(docs.limit(0), 3, "id").count() == 0


def test_vocabulary_holds_the_most_frequent_words_only(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), 1 + 2000 // (i + 1)) for i in range(2000)], "word binary, n long")
    vocabulary = hmm.read_vocabulary(counts, most=50)
    assert 40 <= len(vocabulary.words) <= 51 and list(vocabulary.words)[:2] == [b"w0", b"w1"]
    assert vocabulary.tokens == vocabulary.class_tokens.sum() and vocabulary.distinct == vocabulary.class_words.sum() == 2000
