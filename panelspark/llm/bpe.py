"""Byte-level BPE: encoding whole texts into token ids and decoding them again.

A vocabulary is a list of byte strings with ranks; encoding merges the pair of
lowest rank, again and again.  Merging is quadratic in a long word, so a piece
of text is encoded by search instead.  A sequence of tokens is the result of
merging exactly if every two neighbours are, and at most one such sequence
exists for each prefix of a piece.  So the search takes the longest token that
starts at a position, steps back to shorter ones where neighbours don't fit,
and never visits a position twice.  Which neighbours fit is found by merging
the two tokens' few bytes once, and remembered.

The automaton that lists a piece's tokens works on characters, so every byte is
written as the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.common import read_table

#: The split pattern that belongs to the rank files: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"


class Encoder:
    """Encodes texts with one vocabulary; :attr:`pieces` remembers up to ``remember`` pieces."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN, remember: int = 400_000) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, (len(token), rank))
        self.automaton.make_automaton()
        self.split = regex.compile(pattern).findall
        self.remember = remember
        self.pieces: dict[str, bytes] = {}
        self.merged: dict[str, list[int]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}

    def merge(self, piece: str) -> list[int]:
        """The ids of a short piece, by merging the pair of lowest rank until none is left."""
        parts, unknown = list(piece), len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, unknown) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == unknown:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two; ``left`` -1 asks for ``right`` alone."""
        known = self.fitting.get((left, right))
        if known is None:
            expected = [right] if left < 0 else [left, right]
            known = self.merge("".join(self.tokens[t] for t in expected)) == expected
            self.fitting[left, right] = known
        return known

    def search(self, piece: str) -> list[int]:
        """The ids of a piece of any length, equal to :meth:`merge`."""
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, (length, token) in self.automaton.iter(piece):
            starting[last - length + 1].append((length, token))  # in order of length
        found: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, end = 0, len(piece)
        while at < end:
            options, before = starting[at], found[-1] if found else -1
            while options:
                length, token = options.pop()
                if not dead[at + length] and self.fits(-1, token) and (before < 0 or self.fits(before, token)):
                    found.append(token)
                    at += length
                    break
            else:
                dead[at] = 1
                at -= len(self.tokens[found.pop()])
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        pieces = self.pieces
        if len(pieces) > self.remember:
            pieces.clear()
            self.fitting.clear()
        split = self.split(text)
        try:
            return b"".join([pieces[piece] for piece in split])
        except KeyError:
            for piece in set(split).difference(pieces):
                plain = piece.encode("utf-8", "surrogatepass").decode("latin-1")
                whole = self.ranks.get(plain)
                ids = self.search(plain) if whole is None else [whole]
                pieces[piece] = np.array(ids, dtype="<u4").tobytes()
            return b"".join([pieces[piece] for piece in split])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str = PATTERN) -> Encoder:
    """The encoder of a vocabulary, built once per process."""
    return Encoder(rank_file, pattern)


def _by_column(df: DataFrame, rank_file: bytes, source: str, target: str, method: str) -> DataFrame:
    """``df`` with the binary column ``target``: ``method`` of the encoder applied to ``source``."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)  # the vocabulary, under a megabyte
    kept = [c for c in df.columns if c.lower() != target.lower()]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(encoder(shared.value), method)
        empty = "" if method == "encode" else b""
        for batch in batches:
            values = batch.column(source)
            for start in range(0, batch.num_rows, 500):  # long texts leave in small batches
                part = pa.array([apply(v.as_py() or empty) for v in values.slice(start, 500)], pa.binary())
                rows = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + [part], [*kept, target])

    schema = df.select(*[df[c] for c in kept]).schema.add(target, "binary")
    return df.mapInArrow(convert, schema)


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text as packed 32-bit integers.

    A null or empty text has no tokens.  Strings that look like special tokens are
    ordinary text.  A column named like the result is replaced; all other columns
    and all rows, repeated ones too, stay.
    """
    return _by_column(docs, rank_file, text, ids, "encode")


def decode_ids(docs: DataFrame, rank_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes its packed token ids stand for; null ids stand for nothing."""
    return _by_column(docs, rank_file, ids, decoded, "decode")


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """The rank file ``name`` of a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode and decode every document; number of tokens and digests of both results."""
    encoded = encode_texts(docs.select("doc_id", "text"), rank_file).select("doc_id", "ids")
    return decode_ids(encoded, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return token_digests(read_table(spark, sf_dir, "documents"), read_ranks())
