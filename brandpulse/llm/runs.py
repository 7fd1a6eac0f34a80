"""Periodic runs: stretches of a text that repeat the same words again and again.

A run has a smallest period q (words q apart are the same), is at least three
periods and 24 words long, and can't be made longer on either side.

Runs are found by internal pattern matching. A text is cut into blocks of 8, 16,
32, ... words. In a run of period q, some block of the power of two below q comes
again q words later. So each block asks for its occurrences in the windows behind
it: the suffix array lists them in one range, and a wavelet tree over that array
gives those in a window in order. Three or more such occurrences form an
arithmetic progression, whose ends give the candidate periods. Each candidate is
stretched as far as its period holds, which decides whether it is a run.

Blocks that occur once ask nothing, and texts without a repeated block of 8 words
don't get a suffix array at all.

Words are runs of characters other than ASCII white space. Null and empty texts
have no run. Repeated rows each get their own result. The work for a text grows
in proportion to n log² n for n words; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from brandpulse.llm.common import ragged, slices

LEAST_LENGTH = 24
LEAST_PERIODS = 3
BLOCK = 8  # the smallest; a run of 24 words holds a block and its next occurrence for any period up to 8
SLICE_CHARS = 500_000


class SuffixOrder:
    """Suffixes of a sequence of numbers in order, with the ranks of all stretches of 1, 2, 4, ... items."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        _, rank, count = np.unique(codes, return_inverse=True, return_counts=True)
        rank = (np.cumsum(count) - count)[rank]
        self.ranks = [rank]  # a rank is the number of smaller stretches: where its equals begin in the suffix order
        length = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-length] = rank[length:] + 1
            key = rank * (n + 1) + after
            order = np.argsort(key)
            first = np.r_[True, np.diff(key[order]) != 0]
            rank = np.empty(n, np.int64)
            rank[order] = np.flatnonzero(first)[np.cumsum(first) - 1]
            self.ranks.append(rank)
            length *= 2
            if first.all():
                self.order = order
                return

    def equals(self, level: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of the suffix order that begins with the same 2**level items as each start."""
        rank = self.ranks[min(level, len(self.ranks) - 1)]
        sizes = np.bincount(rank, minlength=len(rank))
        return rank[starts], rank[starts] + sizes[rank[starts]]

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many items from ``a`` and ``b`` on are the same; with ``back``, before them."""
        a, b = a.copy(), b.copy()
        total = np.zeros(len(a), np.int64)
        n = len(self.order)
        for level in range(len(self.ranks) - 1, -1, -1):
            step = 1 << level
            x, y = (a - step, b - step) if back else (a, b)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + step <= n)
            same = np.zeros(len(a), bool)
            same[inside] = self.ranks[level][x[inside]] == self.ranks[level][y[inside]]
            move = np.where(same, step, 0)
            total += move
            a, b = (a - move, b - move) if back else (a + move, b + move)
        return total


class WaveletTree:
    """Answers, for ranges of a permutation of 0..n-1, how many values are small and which is the k-th."""

    def __init__(self, values: np.ndarray):
        self.levels = []  # per bit, from the highest: its number, zeros before each place, zeros in all
        for bit in range(max(int(len(values) - 1).bit_length(), 1) - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            before = np.r_[0, np.cumsum(zero)]
            self.levels.append((bit, before, before[-1]))
            values = np.r_[values[zero], values[~zero]]

    def below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in places [start, end) are smaller than ``limit``."""
        count = np.where(limit >> len(self.levels) > 0, end - start, 0)  # a limit above all values
        open_ = limit >> len(self.levels) == 0
        for bit, before, zeros in self.levels:
            a, b = before[start], before[end]
            one = (limit >> bit) & 1 == 1
            count += np.where(open_ & one, b - a, 0)
            start, end = np.where(one, zeros + start - a, a), np.where(one, zeros + end - b, b)
        return count

    def smallest(self, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest value, from 0, in places [start, end)."""
        value = np.zeros(len(start), np.int64)
        for bit, before, zeros in self.levels:
            a, b = before[start], before[end]
            one = k >= b - a
            value += np.where(one, 1 << bit, 0)
            k = np.where(one, k - (b - a), k)
            start, end = np.where(one, zeros + start - a, a), np.where(one, zeros + end - b, b)
        return value


def _candidates(order: SuffixOrder, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that any run must show at least once."""
    tree = WaveletTree(order.order)
    level = BLOCK.bit_length() - 1
    while 2 << level <= n:
        size = 1 << level
        at = np.arange(0, n - size + 1, size)
        low, high = order.equals(level, at)
        again = high - low > 1
        at, low, high = at[again], low[again], high[again]
        if not len(at):  # longer blocks occur once, too
            return
        if size == BLOCK:  # periods up to the block: the next occurrence is one period away
            k = tree.below(low, high, at + 1)
            some = k < high - low
            yield at[some], tree.smallest(low[some], high[some], k[some]) - at[some]
        k, end = tree.below(low, high, at + size), tree.below(low, high, at + 2 * size)
        found = end - k
        for some, place in ((found > 0, k), (found == 2, k + 1)):
            yield at[some], tree.smallest(low[some], high[some], place[some]) - at[some]
        # Three or more: the block itself repeats with a shorter period, in one stretch around the
        # block and in another around its occurrences. A run moves one stretch onto the other.
        many = found > 2
        at, low, high, k = at[many], low[many], high[many], k[many]
        first = tree.smallest(low, high, k)
        step = tree.smallest(low, high, k + 1) - first
        for back in (False, True):
            way = -1 if back else 1
            yield at, first - at + way * (order.common(first, first + step, back) - order.common(at, at + step, back))
        level += 1


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers as rows of (start, length, period), by start and period."""
    n = len(codes)
    if n < LEAST_LENGTH:
        return np.zeros((0, 3), np.int64)
    order = SuffixOrder(codes)
    pairs = [np.stack(p) for p in _candidates(order, n)]
    at, period = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    some = (period > 0) & (at + period < n)
    at, period = at[some], period[some]
    start = at - order.common(at, at + period, back=True)
    length = at + period + order.common(at, at + period) - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(LEAST_LENGTH, LEAST_PERIODS * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a period give the same stretch; the smallest comes first.
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats_block(codes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Which texts may hold a block of ``BLOCK`` words twice, judged by the blocks' hashes."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    length = 1
    while length < BLOCK:
        mixed = mixed[:-length] * np.uint64(0xBF58476D1CE4E5B9) + mixed[length:]
        mixed ^= mixed >> np.uint64(31)
        length *= 2
    by_hash = np.argsort(mixed)
    same = np.flatnonzero(np.diff(mixed[by_hash]) == 0)
    found = np.zeros(n_texts, bool)
    found[owner[by_hash[same]]] = True
    return found


def runs_of_texts(texts: list[str | None]) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """The words of every text, and its runs."""
    words = [(t or "").encode().split() for t in texts]  # bytes split at ASCII white space only
    counts = np.array([len(w) for w in words])
    known: dict[bytes, int] = {}
    flat = np.fromiter((known.setdefault(w, len(known)) for ws in words for w in ws), np.int64, counts.sum())
    codes = flat + np.repeat(np.arange(len(texts)), counts) * len(known)  # no word occurs in two texts
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if len(codes) < LEAST_LENGTH:
        return words, runs
    chosen = np.flatnonzero(_repeats_block(codes, np.repeat(np.arange(len(texts)), counts), len(texts)))
    ends = np.cumsum(counts)
    starts = np.cumsum(counts[chosen]) - counts[chosen]
    found = find_runs(codes[ragged((ends - counts)[chosen], counts[chosen])])
    of = np.searchsorted(starts, found[:, 0], side="right") - 1 if len(found) else np.zeros(0, np.int64)
    for i, text in enumerate(chosen):
        runs[text] = found[of == i] - [starts[i], 0, 0]
    return words, runs


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with one period left of each run, words joined by a blank."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0))


def periodic_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, ``runs`` by start and period, and the ``collapsed`` text."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                words, runs = runs_of_texts(texts[a:b])
                yield pd.DataFrame({
                    id_column: frame[id_column].iloc[a:b],
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in found.tolist()] for found in runs],
                    "collapsed": [collapsed(w, r).decode() for w, r in zip(words, runs)],
                })

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(id_column, "text").mapInPandas(search, schema)
