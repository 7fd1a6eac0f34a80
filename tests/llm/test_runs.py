"""Periodic runs against a direct search of all periods."""

import numpy as np
import pytest

from brandpulse.llm.runs import SuffixOrder, WaveletTree, collapsed, find_runs, periodic_runs, runs_of_texts


def plain_runs(words):
    """Every maximal stretch of every period; the smallest period of a stretch counts."""
    found = {}
    n = len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(24, 3 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(random):
    """Few different words, with planted repeats inside repeats."""
    words = random.integers(0, random.integers(1, 6), random.integers(0, 120)).tolist()
    for _ in range(random.integers(0, 4)):
        unit = random.integers(0, 3, random.integers(1, 25)).tolist()
        if random.random() < 0.5:
            unit = unit[:3] * int(random.integers(1, 12)) + unit
        at = int(random.integers(0, len(words) + 1))
        words[at:at] = (unit * 8)[: int(random.integers(1, 6 * len(unit) + 1))]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_finds_the_same_runs(seed):
    random = np.random.default_rng(seed)
    for _ in range(150):
        words = made_up_words(random)
        assert list(map(tuple, find_runs(np.array(words, np.int64)).tolist())) == plain_runs(words), words


def test_texts_searched_together_are_apart():
    random = np.random.default_rng(50)
    lists = [made_up_words(random) for _ in range(200)]
    _, runs = runs_of_texts([" ".join(map(str, words)) for words in lists])
    assert [list(map(tuple, r.tolist())) for r in runs] == [plain_runs(words) for words in lists]


def test_wavelet_tree():
    random = np.random.default_rng(1)
    values = random.permutation(100)
    tree = WaveletTree(values)
    start = random.integers(0, 100, 500)
    end = start + 1 + (random.random(500) * (100 - start)).astype(int)
    limit = random.integers(0, 200, 500)
    k = (random.random(500) * (end - start)).astype(int)
    assert tree.below(start, end, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(start, end, limit)]
    assert tree.smallest(start, end, k).tolist() == [np.sort(values[a:b])[x] for a, b, x in zip(start, end, k)]


def test_suffix_order_of_one_item():
    assert SuffixOrder(np.array([5, 5])).order.tolist() == [1, 0]


def test_rows(spark):
    # Made-up texts: null, empty, white space only, a repeated row, a null id, Unicode blanks, a very long run.
    unit = "a b c d e f g h".split()
    texts = {1: None, 2: "", 3: " \n\t", 4: "x " + "a b c d e f g h\n" * 3 + "y", 5: "no break " * 23, 6: "w " * 200_000}
    rows = [*texts.items(), (4, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    once = ([(1, 24, 8)], "x a b c d e f g h y")
    assert got == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: once, None: once, 5: ([], " ".join(["no break"] * 23)), 6: ([(0, 200_000, 1)], "w")}
    assert periodic_runs(docs).count() == 8 and periodic_runs(docs.limit(0)).count() == 0
    assert collapsed([w.encode() for w in unit], np.zeros((0, 3), np.int64)) == b"a b c d e f g h"
