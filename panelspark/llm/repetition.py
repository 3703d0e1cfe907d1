"""Repetition in texts: how much of a text stands in word sequences and lines that it has had before.

Rolling hashes give every window of one to ten words a number; windows of the
same text with the same number are copies.  What counts is not how many windows
repeat but how many characters they cover, so overlapping copies count once.

A text fails if copies cover more of it than ``MOST_COVERED`` allows for any
length of window, or if too many of its lines repeat earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.llm.common import read_table

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
#: Largest share of a text's word characters inside repeated windows, by words in the window.  These and the
#: two shares of lines are the limits published for the MassiveText corpus (Rae et al. 2021, table A1).
MOST_COVERED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines that repeat earlier ones, and of word characters in them.
MOST_LINES, MOST_LINE_CHARS = 0.30, 0.20
#: Words in the windows that ``n_repeat_words`` counts.
SHORT = 3

COUNTS = ["n_words", "word_chars", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
COVERED = [f"covered_{n}" for n in MOST_COVERED]


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers, different for different ``numbers`` (the finaliser of SplitMix64)."""
    x = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(texts: pa.Array, pattern: str, regex: bool) -> tuple[np.ndarray, pa.Array]:
    """The non-empty parts between matches of ``pattern`` in all texts, and the text that each belongs to."""
    split = (pc.split_pattern_regex if regex else pc.split_pattern)(texts, pattern)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    parts = split.flatten()
    filled = pc.not_equal(parts, "")
    return owner[filled.to_numpy(zero_copy_only=False)], parts.filter(filled)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it has occurred before."""
    _, first, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(len(keys), bool)
    before[first] = False
    return times[place] > 1, before


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that begins at a marked place."""
    open_windows = np.cumsum(starts, dtype=np.int64)
    open_windows[width:] -= open_windows[:-width].copy()
    return open_windows > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` and :data:`COVERED` (characters in windows seen before) of every text."""
    size = len(texts)

    def total(owner: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner, amounts, size).astype(np.int64)

    owner, words = pieces(texts, SPACE, True)
    coded = words.dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)[ids]
    found = {"n_words": total(owner), "word_chars": total(owner, lengths)}

    single, texts_apart = scrambled(ids), scrambled(owner + (1 << 40))
    rolling, starts = single.copy(), np.arange(len(ids))
    for width in range(2, max(MOST_COVERED) + 1):
        # A window grows by the word after it; those that would leave their text drop out.
        rolling = rolling[:-1] * np.uint64(0x5851F42D4C957F2D) + single[width - 1:]
        if width != SHORT and width not in MOST_COVERED:
            continue
        starts = starts[starts < len(rolling)]
        starts = starts[owner[starts] == owner[starts + width - 1]]
        often, before = repeats(rolling[starts] ^ texts_apart[starts])
        marks = np.zeros(len(owner), bool)
        marks[starts[often if width == SHORT else before]] = True
        hit = covered(marks, width)
        if width == SHORT:
            found["n_repeat_words"] = total(owner[hit])
        else:
            found[f"covered_{width}"] = total(owner[hit], lengths[hit])
        starts = starts[often]  # a longer window can only repeat where this one does

    owner, lines = pieces(texts, "\n", False)
    worded = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    owner, lines = owner[worded], lines.filter(pa.array(worded))
    ids = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    _, before = repeats(ids * size + owner)
    again = lines.filter(pa.array(before))
    inked = pc.utf8_length(pc.replace_substring_regex(again, SPACE, "")).to_numpy(zero_copy_only=False)
    return found | {"n_lines": total(owner), "n_dup_lines": total(owner[before]), "dup_line_chars": total(owner[before], inked)}


def with_repetition(docs: DataFrame, text: str = "text", result: str = "repetition") -> DataFrame:
    """``docs`` with a struct of how much of every whole text repeats within that text.

    It holds the number of words and of their characters, of lines with a word, of
    such lines that equal an earlier one and of the word characters in these, of words
    in windows of three that occur twice or more (``n_repeat_words``, the first
    occurrence included), and for five to ten words the characters covered by windows
    seen before (``covered_<n>``).  All are 0 for null, empty and blank texts.  Rows and
    other columns stay as they are; a column named like the result is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != result.lower()]
    names = COUNTS + COVERED

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                rows = batch.slice(start, 250)
                while rows.num_rows > 1 and rows.column(text).nbytes > 4 << 20:  # long texts go in smaller lots
                    rows = rows.slice(0, rows.num_rows // 2)
                start += rows.num_rows
                found = measure(pc.fill_null(rows.column(text), ""))
                counts = pa.StructArray.from_arrays([pa.array(found[n], pa.int64()) for n in names], names)
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + [counts], [*kept, result])

    counts = T.StructType([T.StructField(n, T.LongType()) for n in names])
    return docs.mapInArrow(convert, docs.select(*[docs[c] for c in kept]).schema.add(result, counts))


def repeats_little(found: Column) -> Column:
    """Whether a text with the counts ``found`` stays within all limits; true for texts without words."""
    limits = [found[f"covered_{n}"] <= most * found["word_chars"] for n, most in MOST_COVERED.items()]
    fine = (found["n_dup_lines"] <= MOST_LINES * found["n_lines"]) & (
        found["dup_line_chars"] <= MOST_LINE_CHARS * found["word_chars"])
    for limit in limits:
        fine = fine & limit
    return fine


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition in every document and whether the document is kept.

    Texts of under 50 words, and those with over half of their words in repeated
    windows of three, fail before the finer limits are looked at.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
    found = F.col("repetition")
    measured = with_repetition(docs).select("doc_id", "n_symbols", found).withColumn(
        "base_failed", (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"]))
    return measured.select("doc_id", found["n_words"].alias("n_words"), found["word_chars"].alias("word_chars"), "n_symbols",
                           found["n_dup_lines"].alias("n_dup_lines"), found["n_repeat_words"].alias("n_repeat_words"),
                           "base_failed", (~F.col("base_failed") & repeats_little(found)).alias("kept"))
