"""Suffix arrays by induced sorting, with bucket queues that spill to disk."""

from __future__ import annotations

from tempfile import TemporaryFile

import numpy as np

#: Suffixes are told apart by this many bytes at least; it bounds the matches that can be looked for.
DEPTH = 56


class BucketQueue:
    """First-in-first-out queues of suffixes, one for each leading byte.

    Induced sorting adds suffixes to a bucket in their final order, so the buckets
    together work as a priority queue.  More than ``most`` waiting suffixes go to a
    temporary file, which vanishes with the queue.
    """

    def __init__(self, most: int) -> None:
        self.parts: list[list] = [[] for _ in range(256)]
        self.most, self.held, self.file = most, 0, None

    def put(self, suffixes: np.ndarray, leading: np.ndarray) -> None:
        order = np.argsort(leading, kind="stable")
        suffixes, leading = suffixes[order], leading[order]
        starts = np.nonzero(np.r_[True, leading[1:] != leading[:-1]])[0] if len(leading) else []
        for part in np.split(suffixes, starts[1:]) if len(starts) else []:
            self.parts[leading[starts[0]]].append(self._keep(part))
            starts = starts[1:]

    def _keep(self, part: np.ndarray) -> np.ndarray | tuple[int, int]:
        if self.held + len(part) <= self.most:
            self.held += len(part)
            return part.copy()
        self.file = self.file or TemporaryFile()
        place = self.file.seek(0, 2)
        self.file.write(part.tobytes())
        return place, len(part)

    def take(self, byte: int) -> np.ndarray:
        parts, self.parts[byte] = self.parts[byte], []
        found = [np.zeros(0, np.int64)]
        for part in parts:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                found.append(np.frombuffer(self.file.read(part[1] * 8), np.int64))
            else:
                self.held -= len(part)
                found.append(part)
        return np.concatenate(found)


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as one number that sorts like them; zeros follow the text."""
    word = np.concatenate([text, np.zeros(DEPTH + 8, np.uint8)]).astype(np.uint64)
    for n in (1, 2, 4):
        word = (word[:-n] << np.uint64(8 * n)) | word[n:]
    return word


def sorted_suffixes(text: np.ndarray, words: np.ndarray, most: int = 1 << 24) -> np.ndarray:
    """All suffixes of ``text`` (bytes, 0 last) in order of their first ``DEPTH`` bytes.

    A suffix is of the rising kind if it is smaller than the one after it.  Rising
    suffixes that follow a falling one are sorted by their bytes; they induce the
    order of the falling suffixes, which induces that of all rising ones.
    """
    change = np.nonzero(text[:-1] != text[1:])[0]
    rising = np.ones(len(text), bool)
    if len(change):
        rising[:change[-1] + 1] = np.repeat(text[change] < text[change + 1], np.diff(np.r_[-1, change]))
    seeds = np.nonzero(rising[1:] & ~rising[:-1])[0] + 1
    seeds = seeds[np.lexsort([words[seeds + offset] for offset in range(DEPTH - 8, -1, -8)])]
    first = np.searchsorted(text[seeds], np.arange(257))

    def induce(queue: BucketQueue, byte: int, kind: bool) -> np.ndarray:
        """Suffixes of ``kind`` in the bucket, in order of arrival; each hands on the suffix before it."""
        wave, found = queue.take(byte), []
        while len(wave):
            found.append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before] == kind]
            own = text[before] == byte
            queue.put(before[~own], text[before[~own]])
            wave = before[own]
        return np.concatenate(found) if found else wave

    falling, queue = [], BucketQueue(most)
    for byte in range(256):
        falling.append(induce(queue, byte, kind=False))
        before = seeds[first[byte]:first[byte + 1]] - 1
        queue.put(before, text[before])
    buckets, queue = [], BucketQueue(most)
    for byte in reversed(range(256)):
        up = induce(queue, byte, kind=True)
        before = falling[byte][::-1]
        before = before[before > 0] - 1
        before = before[rising[before]]
        queue.put(before, text[before])
        buckets += [up[::-1], falling[byte]]
    return np.concatenate(buckets[::-1])


def least_owners(pieces: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For every ``length``-byte string in ``pieces``, the smallest owner of a piece that holds it.

    Returned as runs (piece, first start, number of starts, owner) of neighbouring
    strings with the same answer.  Pieces may hold any bytes.
    """
    sizes = np.array([len(p) for p in pieces])
    ends = (sizes + 1).cumsum()
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    words = eight_bytes(text)
    order = sorted_suffixes(text, words)
    piece_of = np.repeat(np.arange(len(pieces)), sizes + 1)
    whole = order[order + length < ends[piece_of[order]]]
    if not len(whole):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    same = np.ones(len(whole) - 1, bool)
    for offset in [*range(0, length - 8, 8), length - 8]:  # common prefixes of neighbours, as far as they matter
        at = words[whole + offset]
        same &= at[1:] == at[:-1]
    starts = np.nonzero(np.r_[True, ~same])[0]
    least = np.repeat(np.minimum.reduceat(owners[piece_of[whole]], starts), np.diff(np.r_[starts, len(whole)]))
    back = np.argsort(whole)
    whole, least = whole[back], least[back]
    piece = piece_of[whole]
    new = np.nonzero(np.r_[True, (piece[1:] != piece[:-1]) | (least[1:] != least[:-1])])[0]
    begins = ends[piece[new]] - sizes[piece[new]] - 1
    return piece[new], whole[new] - begins, np.diff(np.r_[new, len(whole)]), least[new]
