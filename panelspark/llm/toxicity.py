"""Toxicity of whole texts: a small recurrent network over character and word inputs.

Each word enters the network as a few numbers: how much more often the word, and
the character sequences in it, occur in toxic than in clean training texts.  Two
gated recurrent layers read a window of words in either direction, attention
weighs their states, and a logistic unit scores the window.  A text scores as its
worst window, and windows overlap, so nothing hides behind a long clean text.

The network is trained in numpy on a bounded sample of labelled texts.  A label
belongs to a whole text; each round therefore trains on the windows that the
network currently finds worst.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.common import read_table

WINDOW, STEP = 64, 48
GRAMS = (3, 4, 5)
INPUTS, HIDDEN, ATTENTION = 4, 8, 8


def grams(word: str) -> set[str]:
    """The character sequences of a word, with marks for its start and end."""
    marked = f"^{word}$"
    return {marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)}


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


class Lexicon:
    """Log odds of words and character sequences between toxic and clean texts, and the inputs made from them.

    Every text counts a name once.  ``SMOOTHING`` texts are added to each count, in
    proportion to the classes, so a name never seen has odds of zero.
    """

    SMOOTHING = 0.3

    def __init__(self, texts: Iterable[tuple[list[str], bool]]) -> None:
        self.texts, words, parts = [0, 0], (Counter(), Counter()), (Counter(), Counter())
        for read, toxic in texts:
            found = {w.strip(string.punctuation) for w in read}
            self.texts[toxic] += 1
            words[toxic].update(found)
            parts[toxic].update({g for w in found for g in grams(w)})
        # By class of the text being read, which is left out of the counts; None for a new text.
        self.words = {who: self._odds(words, who) for who in (None, False, True)}
        self.grams = {who: self._odds(parts, who) for who in (None, False, True)}

    def _odds(self, counts: tuple[Counter, Counter], who: bool | None) -> dict[str, float]:
        clean, toxic = counts
        share = (self.texts[1] + 1) / (self.texts[0] + 1)
        names = [n for n in clean.keys() | toxic.keys() if toxic[n] or clean[n] > 3]
        seen = np.array([(clean[n], toxic[n]) for n in names], float).reshape(-1, 2)
        if who is not None:
            seen[:, int(who)] = np.maximum(0, seen[:, int(who)] - 1)
        odds = np.log((seen[:, 1] + self.SMOOTHING * share) / (seen[:, 0] + self.SMOOTHING) / share) / 4
        return dict(zip(names, odds.astype(np.float32).tolist()))

    def trained(self) -> None:
        """Drops the odds that only training texts need."""
        self.words, self.grams = {None: self.words[None]}, {None: self.grams[None]}

    def inputs(self, word: str, who: bool | None = None) -> tuple[float, ...]:
        bare = word.strip(string.punctuation)
        known = self.grams[who]
        scores = [known[g] for g in grams(bare) if g in known] or [0.0]
        return self.words[who].get(bare, 0.0), max(scores), sum(scores) / len(scores), 1.0


def windows(length: int) -> list[int]:
    """Where the windows of a text start; the last one ends with the text."""
    if length <= WINDOW:
        return [0]
    return [*range(0, length - WINDOW, STEP), length - WINDOW]


def cut(vectors: np.ndarray) -> np.ndarray:
    """All windows of a text, (windows, WINDOW, INPUTS); short texts are filled up with zeros."""
    if len(vectors) < WINDOW:
        vectors = np.concatenate([vectors, np.zeros((WINDOW - len(vectors), INPUTS), np.float32)])
    return vectors[np.array(windows(len(vectors)))[:, None] + np.arange(WINDOW)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, attention over their states, one logistic unit.

    The last input of a word is 1 and that of padding 0, so it serves as the bias
    and tells which places count.
    """

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        scaled = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.p = {"gates": scaled(2, HIDDEN + INPUTS, 2 * HIDDEN), "state": scaled(2, HIDDEN + INPUTS, HIDDEN),
                  "look": scaled(2 * HIDDEN, ATTENTION), "focus": scaled(ATTENTION, 1),
                  "out": scaled(2 * HIDDEN, 1), "bias": np.full(1, -1, np.float32)}

    def forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Probabilities of windows (rows, places, inputs); ``keep`` also returns what :meth:`gradients` needs."""
        rows, places, _ = x.shape
        both = np.stack([x, x[:, ::-1]]).transpose(2, 0, 1, 3).copy()  # place, direction, row, input
        states = np.zeros((places, 2, rows, HIDDEN), np.float32)
        h, steps = np.zeros((2, rows, HIDDEN), np.float32), []
        for t in range(places):
            there = both[t, :, :, -1:]
            gates = sigmoid(np.concatenate([h, both[t]], 2) @ self.p["gates"])
            update, reset = gates[..., :HIDDEN] * there, gates[..., HIDDEN:]
            new = np.tanh(np.concatenate([reset * h, both[t]], 2) @ self.p["state"])
            if keep:
                steps.append((h, update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        joined = np.concatenate([states[:, 0], states[::-1, 1]], 2)  # place, row, both directions
        looked = np.tanh(joined @ self.p["look"])
        weight = np.exp((looked @ self.p["focus"])[..., 0]) * x[:, :, -1].T + 1e-9
        weight /= weight.sum(0)
        pooled = (weight[..., None] * joined).sum(0)
        score = sigmoid((pooled @ self.p["out"])[:, 0] + self.p["bias"])
        return score, (both, steps, joined, looked, weight, pooled) if keep else ()

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        score, (both, steps, joined, looked, weight, pooled) = self.forward(x, keep=True)
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items()}
        error = ((score - y) / len(y)).astype(np.float32)
        g["bias"][0] = error.sum()
        g["out"] = pooled.T @ error[:, None]
        to_pooled = error[:, None] * p["out"][:, 0]
        to_weight = (joined * to_pooled).sum(2)
        to_focus = weight * (to_weight - (weight * to_weight).sum(0))
        to_joined = weight[..., None] * to_pooled
        g["focus"] = np.einsum("tra,tr->a", looked, to_focus)[:, None]
        to_look = to_focus[..., None] * p["focus"][:, 0] * (1 - looked ** 2)
        g["look"] = np.einsum("trh,tra->ha", joined, to_look)
        to_joined = to_joined + to_look @ p["look"].T
        to_states = np.stack([to_joined[..., :HIDDEN], to_joined[::-1, :, HIDDEN:]], 1)
        back = np.zeros_like(to_states[0])
        for t in reversed(range(len(steps))):
            h, update, reset, new = steps[t]
            back = back + to_states[t]
            to_new = back * update * (1 - new ** 2)
            g["state"] += np.concatenate([reset * h, both[t]], 2).transpose(0, 2, 1) @ to_new
            to_held = (to_new @ p["state"].transpose(0, 2, 1))[..., :HIDDEN]
            # A place that doesn't count has update 0, so nothing flows through its gate.
            to_gates = np.concatenate([back * (new - h) * update * (1 - update), to_held * h * reset * (1 - reset)], 2)
            g["gates"] += np.concatenate([h, both[t]], 2).transpose(0, 2, 1) @ to_gates
            back = (back * (1 - update) + to_held * reset
                    + (to_gates @ p["gates"].transpose(0, 2, 1))[..., :HIDDEN])
        return g

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 1) -> None:
        """Adam over shuffled batches."""
        draw, mean, square, t = np.random.default_rng(seed), {}, {}, 0
        for _ in range(epochs):
            order = draw.permutation(len(y))
            for start in range(0, len(y), 128):
                t += 1
                rows = order[start:start + 128]
                for k, g in self.gradients(x[rows], y[rows]).items():
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    square[k] = 0.99 * square.get(k, 0) + 0.01 * g * g
                    step = mean[k] / (1 - 0.9 ** t) / (np.sqrt(square[k] / (1 - 0.99 ** t)) + 1e-7)
                    self.p[k] = (self.p[k] - rate * step).astype(np.float32)


class Model:
    """A trained lexicon and network.

    ``score`` reads whole texts.  It remembers up to about ``remember`` words; beyond
    that, only those stay that have come up again.
    """

    def __init__(self, texts: list[tuple[str, bool]], rounds: int = 4, remember: int = 400_000) -> None:
        read = [(words_of(text), bool(toxic)) for text, toxic in texts]
        self.lexicon, self.network = Lexicon(read), Network()
        self.remember = remember
        self.known: dict[str, int] = {}
        self.table, self.uses = np.zeros((1, INPUTS), np.float32), np.zeros(1, np.int32)
        if len({toxic for _, toxic in read}) < 2:
            self.network = None  # nothing to tell apart
            return
        inputs: tuple[dict, dict] = ({}, {})
        parts = []
        for words, toxic in read:
            for w in set(words).difference(inputs[toxic]):
                inputs[toxic][w] = self.lexicon.inputs(w, toxic)
            parts.append(cut(np.array([inputs[toxic][w] for w in words], np.float32).reshape(-1, INPUTS)))
        x, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
        starts, y = np.concatenate([[0], sizes.cumsum()[:-1]]), np.array([t for _, t in read], np.float32)
        scores = x[:, :, :2].max((1, 2))
        repeat = max(1, min(8, round((y == 0).sum() / (y == 1).sum())))
        for k in range(rounds):
            worst = np.array([s + scores[s:s + n].argmax() for s, n in zip(starts, sizes)])
            rows = np.concatenate([worst, *[worst[y == 1]] * (repeat - 1)])
            labels = np.concatenate([y, np.ones(len(rows) - len(y), np.float32)])
            self.network.train(x[rows], labels, epochs=max(3, min(40, 30_000 // len(rows))), rate=0.01 / (1 + k))
            if k < rounds - 1:
                scores = self.windows(x)
        self.lexicon.trained()

    def forget(self) -> None:
        """Frees the words that only one lot of texts has used since the last time."""
        often = [word for word, place in self.known.items() if self.uses[place] > 1]
        often = often if len(often) < self.remember / 2 else []
        self.table = self.table[[0, *map(self.known.__getitem__, often)]]
        self.known = dict(zip(often, range(1, len(self.table))))
        self.uses = np.zeros(len(self.table), np.int32)

    def windows(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.forward(x[i:i + 2048])[0] for i in range(0, len(x), 2048)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without words."""
        out = np.zeros(len(texts))
        if self.network is None:
            return out
        if len(self.known) > self.remember:
            self.forget()
        read = [words_of(text) for text in texts]
        new = set().union(*read).difference(self.known)
        if new:
            self.known.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, np.array([self.lexicon.inputs(w) for w in new], np.float32)])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        places, owner = [], []  # place 0 of the table is padding
        for i, words in enumerate(read):
            if words:
                ids = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
                ids = np.concatenate([ids, np.zeros(max(0, WINDOW - len(ids)), np.int32)])
                starts = np.array(windows(len(ids)))
                places.append(ids[starts[:, None] + np.arange(WINDOW)])
                owner.append(np.full(len(starts), i))
        if places:
            ids = np.concatenate(places)
            self.uses[np.unique(ids)] += 1
            scores = np.concatenate([self.network.forward(self.table[ids[i:i + 2048]])[0]
                                     for i in range(0, len(ids), 2048)])
            np.maximum.at(out, np.concatenate(owner), scores)
        return out


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, by a hash of its key."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, toxic_texts: int = 1200, clean_texts: int = 2400) -> Model:
    """A model of ``labels`` (doc_id, toxic) on the texts in ``docs`` (doc_id, text).

    At most ``toxic_texts`` and ``clean_texts`` labelled documents, the first by a hash
    of their key, reach the driver.  Held-out documents and null labels take no part.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    usable = usable.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    drawn = [usable.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for kind, most in ((True, toxic_texts), (False, clean_texts))]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))  # bounded by the two limits
    rows = docs.select("doc_id", "text").join(sample, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return Model([(r["text"], r["toxic"]) for r in rows])


def score_documents(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the toxicity ``score`` (0 to 1) of every whole text.

    Null and empty texts score 0.  A column named like the result is replaced;
    all rows and all other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the training sample
    kept = [c for c in docs.columns if c.lower() != score.lower()]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                scores = pa.array(shared.value.score(rows.column(text).to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + [scores], [*kept, score])

    return docs.mapInArrow(convert, docs.select(*[docs[c] for c in kept]).schema.add(score, "double"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more.

    Texts without words stay.  Columns, repeated rows and an empty table stay as they are.
    """
    score = "toxicity"
    while score in {c.lower() for c in docs.columns}:
        score += "_"
    return score_documents(docs, train(docs, labels), score=score).filter(F.col(score) < threshold).drop(score)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether the document was kept from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
