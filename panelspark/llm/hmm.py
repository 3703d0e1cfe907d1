"""A hidden Markov language model, trained and applied on the whole corpus.

Words fall into a bounded number of classes: frequent words are classes of
their own, all others are classed by their last bytes.  Latent states emit
classes, and a class emits its words by their corpus counts::

    P(word | state) = P(class | state) * P(word | class)

So the model that every task needs has a bounded size, while the counts of all
words stay a distributed table and reach the rare words of a document by a join.

Texts are split into words once and kept as class numbers.  Baum-Welch then runs
on Spark over all of them: each partition sums its expected counts, Spark adds
them up, and the driver turns the small totals into the next model.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.llm.common import checkpointed, read_table, written

END = b""  # no word is empty
SMOOTHING = 0.1
STATES, OWN, ENDINGS, ENDING_BYTES = 6, 4096, 2048, 4


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, split at ASCII white space, then one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending(word: bytes) -> int:
    return OWN + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all tokens of all documents; the end counts as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()))],
                                              ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(tokens_of(value.as_py()))
                if len(found) > 300_000:
                    yield table()
                    found = Counter()
        yield table()

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words with their counts and classes, and totals of all classes."""

    words: dict[bytes, int]
    counts: np.ndarray
    kinds: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    distinct: int

    def classes(self, ids: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Classes of tokens; ``ids`` -1 stands for a word outside the vocabulary."""
        found = self.kinds[ids]
        for i in np.nonzero(ids < 0)[0]:
            found[i] = ending(words[i])
        return found


def read_vocabulary(counts: DataFrame, most: int = 200_000) -> Vocabulary:
    """About ``most`` of the frequent words reach the driver, and one total for each class.

    A count that only so many words exceed is looked up first, so no task sends
    words that aren't among the most frequent of all.
    """
    distinct = counts.count()
    least = 0
    if distinct > most:
        least = counts.agg(F.percentile_approx("n", 1 - most / distinct, 100_000)).first()[0]
    top = sorted(counts.filter(F.col("n") > least).collect(), key=lambda r: (-r["n"], bytes(r["word"])))
    words = {bytes(r["word"]): i for i, r in enumerate(top)}
    number = np.array([r["n"] for r in top], float)
    kinds = np.array([i if i < OWN else ending(word) for word, i in words.items()] + [0], np.uint16)  # the last one is for rare words
    rare = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    totals = counts.groupBy(rare.alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    tokens, distinct = np.zeros(OWN + ENDINGS), np.zeros(OWN + ENDINGS)
    for r in totals:
        tokens[OWN + r["class"]], distinct[OWN + r["class"]] = r["n"], r["words"]
    for r, word in zip(top[:OWN], list(words)[:OWN]):  # frequent words leave the class of their ending
        tokens[words[word]], distinct[words[word]] = r["n"], 1
        tokens[ending(word)] -= r["n"]
        distinct[ending(word)] -= 1
    return Vocabulary(words, number, kinds, tokens, distinct, int(sum(r["n"] for r in totals)), sum(r["words"] for r in totals))


@dataclass
class Chain:
    """Start, transition and emission probabilities; emission is (classes, states)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def forward(self, texts: list[np.ndarray], keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Natural log likelihood of whole class sequences, by the scaled forward recursion.

        All texts advance together.  They are sorted by length, so those that still
        run are always the first ones.
        """
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat, first = np.concatenate(texts), np.concatenate([[0], lengths.cumsum()[:-1]])[order]
        running = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
        begins = np.concatenate([[0], running.cumsum()])
        at = np.empty(begins[-1], np.int64)
        for t, n in enumerate(running):
            at[begins[t]:begins[t + 1]] = first[:n] + t
        ids = flat[at]
        scale = np.empty(len(ids), np.float32)
        states = np.empty((len(ids), len(self.start)), np.float32) if keep else None
        now = np.broadcast_to(self.start, (len(texts), len(self.start)))
        for t, n in enumerate(running):
            span = slice(begins[t], begins[t + 1])
            now = (now[:n] @ self.move if t else now[:n]) * self.emit[ids[span]]
            total = now @ np.ones(now.shape[1], np.float32)
            now = now / total[:, None]
            scale[span] = total
            if keep:
                states[span] = now
        text = np.concatenate([np.arange(n) for n in running])
        score = np.empty(len(texts))
        score[order] = np.bincount(text, np.log(scale.astype(float)), len(texts))
        return score, (ids, running, begins, scale, states)

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, moves and emissions of the texts (forward-backward), and their log likelihood."""
        score, (ids, running, begins, scale, states) = self.forward(texts, keep=True)
        moves, after = np.zeros_like(self.move, float), None
        for t in reversed(range(len(running))):
            span = slice(begins[t], begins[t + 1])
            here = states[span]
            back = np.ones_like(here)
            if after is not None:
                moves += here[:len(after)].T @ after
                back[:len(after)] = after @ self.move.T
            after = self.emit[ids[span]] * back / scale[span, None]
            states[span] = here * back
        emits = np.stack([np.bincount(ids, states[:, k], len(self.emit)) for k in range(len(self.start))], 1)
        return states[:running[0]].sum(0, dtype=float), moves * self.move, emits, score.sum()


def _groups(texts: list[np.ndarray], most: int = 1_000_000) -> Iterator[list[int]]:
    """Texts of similar length in groups of about ``most`` tokens, which bounds memory."""
    group, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        group.append(i)
        size += len(texts[i])
        if size > most:
            yield group
            group, size = [], 0
    if group:
        yield group


def _read(vocabulary: Vocabulary, text: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    words = tokens_of(text)
    ids = np.fromiter(map(vocabulary.words.get, words, repeat(-1)), np.int64, len(words))
    return words, ids, vocabulary.classes(ids, words)


def class_table(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The texts of ``docs`` (key, text, train) as class numbers, written once for all rounds.

    Besides key, train and ids (16 bits a token), a row holds its number of tokens, the sums of its
    words' and classes' log counts, and the words that the vocabulary lacks.
    """
    known = vocabulary.value
    log_class = np.log10(known.class_tokens + SMOOTHING * (known.class_words + 1))
    log_count = np.append(np.log10(known.counts + SMOOTHING), 0.0)  # the last one is for rare words

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 2000):
                batch, rows = whole.slice(begin, 2000), []
                for value in batch.column("text"):
                    words, ids, classes = _read(vocabulary.value, value.as_py())
                    rows.append((classes.tobytes(), len(words), log_count[ids].sum(), log_class[classes].sum(),
                                 [words[i] for i in np.nonzero(ids < 0)[0]]))
                kinds = (pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("train"), *[pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]],
                    ["key", "train", "ids", "n_tokens", "counted", "classed", "rare"])

    schema = docs.select("key", "train").schema.add("ids", "binary").add("n_tokens", "long").add("counted", "double")
    schema = schema.add("classed", "double").add("rare", T.ArrayType(T.BinaryType()))
    return written(docs.select("key", "train", "text").mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()))


def expected_counts(texts: DataFrame, chain: Chain) -> tuple[np.ndarray, float]:
    """Expected counts of all texts, added up over partitions, and the log likelihood of the texts.

    ``texts`` has the column ids.  Row 0 of the counts holds the starts, the rows after it the moves
    from each state, the others the emissions of each class.
    """
    names = [f"s{k}" for k in range(len(chain.start))]
    shape = 1 + len(names) + len(chain.emit), len(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, likelihood = np.zeros(shape), 0.0
        for batch in batches:
            read = [np.frombuffer(ids, np.uint16) for ids in batch.column(0).to_pylist()]
            for group in _groups(read):
                *parts, score = chain.expected([read[i] for i in group])
                total += np.concatenate([np.atleast_2d(part) for part in parts])
                likelihood += score
        used = np.nonzero(total.any(1))[0]
        columns = np.r_[total[used], np.full((1, len(names)), likelihood)].T.copy()  # the last row is the likelihood
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[used, shape[0]])] + [pa.array(c) for c in columns], ["row", *names])

    partial = texts.select("ids").mapInArrow(count, "row long, " + ", ".join(f"{n} double" for n in names))
    total = np.zeros((shape[0] + 1, shape[1]))
    for r in partial.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():  # as many rows as classes, at most
        total[r["row"]] = r[1:]
    return total[:-1], float(total[-1, 0])


def next_chain(total: np.ndarray, classes: np.ndarray) -> Chain:
    """The model that expected counts give; every class keeps a little of its overall share in each state."""
    states = total.shape[1]
    share = (classes + 0.1) / (classes + 0.1).sum()
    start, move, emit = total[0] + 1e-3, total[1:1 + states] + 1e-3, total[1 + states:] + share[:, None]
    return Chain(*[x.astype(np.float32) for x in (start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))])


def train_chain(texts: DataFrame, vocabulary: Vocabulary, blocks: int = 4, rounds: int = 4, settled: float = 0.01) -> Chain:
    """Baum-Welch over all of ``texts`` (row, ids).

    In the first pass the texts come in ``blocks``, and the model moves on after each of them while
    older counts fade.  Every round after it reads all texts, until the log likelihood of
    a token grows by less than ``settled``, or ``rounds`` are done.
    """
    draw = np.random.default_rng(3)
    share = (vocabulary.class_tokens + 0.1)[:, None] * np.exp(draw.normal(0, 0.5, (OWN + ENDINGS, STATES)))
    move = np.full((STATES, STATES), 0.5 / STATES) + 0.5 * np.eye(STATES)
    chain = Chain(*[x.astype(np.float32) for x in (np.full(STATES, 1 / STATES), move, share / share.sum(0))])
    if not vocabulary.tokens:
        return chain
    block, total = F.pmod(F.xxhash64("row"), F.lit(blocks)), 0
    for b in range(blocks):
        total = total / 2 + expected_counts(texts.filter(block == b), chain)[0]
        if total.any():  # few texts may leave a block empty
            chain = next_chain(total, vocabulary.class_tokens)
    before = -np.inf
    for _ in range(rounds):
        total, likelihood = expected_counts(texts, chain)
        chain = next_chain(total, vocabulary.class_tokens)
        if likelihood - before < settled * vocabulary.tokens:
            break
        before = likelihood
    return chain


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under the model and under word counts alone.

    The model learns from the rows where ``train`` is true.  Returns ``key``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``, a row for
    each row of ``docs``, repeated or not.  A null or empty text is one end token.
    With nothing to learn from, every word is unknown.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counts = checkpointed(count_words(texts.filter("train")))
    vocabulary = read_vocabulary(counts)
    classed = class_table(texts, docs.sparkSession.sparkContext.broadcast(vocabulary))  # bounded by its number of words
    chain = train_chain(classed.filter("train").select("row", "ids"), vocabulary)
    kept = ["key", "row", "n_tokens", "counted", "classed"]
    log_all = float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [np.frombuffer(ids, np.uint16) for ids in batch.column("ids").to_pylist()]
            chained = np.empty(len(read))
            for group in _groups(read):
                chained[group] = chain.forward([read[i] for i in group])[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(chained)], [*kept, "chained"])

    scored = classed.select(*kept, "ids").mapInArrow(score, classed.select(*kept).schema.add("chained", "double"))
    words = classed.select("row", F.explode("rare").alias("word"))
    known = F.coalesce(F.col("n"), F.lit(0))
    rare = words.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(known + SMOOTHING)).alias("more"), F.sum((known == 0).cast("long")).alias("unknown"))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * log_all).alias("base_score"), (counted + F.col("chained") - F.col("classed")).alias("score"))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, by a hash of its key."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scores = score_texts(docs, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
