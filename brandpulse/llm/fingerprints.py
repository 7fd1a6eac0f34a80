"""Fingerprints of texts that add up: a homomorphic hash of a text's paragraphs.

Each paragraph (line) is hashed to a wide vector of whole numbers, and a text's
fingerprint is their sum, modulo powers of two. So the order of paragraphs doesn't
matter, and a paragraph can be added or taken out without reading the rest:
``merged`` and ``parted`` add and subtract fingerprints.

The vector has two parts. Four numbers modulo 2**64 come from the whole paragraph
and tell equal texts from different ones. 256 numbers modulo 2**16 come from its
pairs of neighbouring words: each different pair adds 1 to a place of its own, or takes
1 away. Texts that share many pairs have similar vectors there, and the cosine
of the vectors says how alike the texts are, with an error of about 0.06.

Words are runs of characters other than ASCII white space. Null counts as empty. Two
empty texts are alike (1); an empty one and another are not (0). Repeated rows
have equal fingerprints. Texts of any length are read whole.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from brandpulse.llm.common import slices

EXACT, CELLS = 4, 256
REMEMBERED = 300_000  # words whose hashes a worker keeps
_words: dict[bytes, int] = {}


def _word_hash(word: bytes) -> int:
    found = _words.get(word)
    if found is None:
        if len(_words) >= REMEMBERED:
            _words.clear()
        found = _words[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def vectors(texts: list[str | None]) -> list[bytes]:
    """The fingerprint of every text."""
    lines = [(t or "").encode().split(b"\n") for t in texts]
    n_lines = np.array([len(x) for x in lines])
    flat = [line for x in lines for line in x]
    whole = np.frombuffer(b"".join(blake2b(line, digest_size=8 * EXACT).digest() for line in flat), np.uint64).reshape(-1, EXACT)
    exact = np.add.reduceat(whole, np.cumsum(n_lines) - n_lines, axis=0)

    words = [line.split() for line in flat]
    n_words = np.array([len(w) for w in words])
    hashes = np.fromiter((_word_hash(w) for ws in words for w in ws), np.uint64, n_words.sum())
    line = np.repeat(np.arange(len(flat)), n_words)
    before = np.r_[np.uint64(0), hashes[:-1]][: len(hashes)]
    before[np.r_[True, np.diff(line) != 0][: len(line)]] = 0  # the first word of a line has none before it
    pairs = _mixed(_mixed(before) + hashes)
    _, once = np.unique(_mixed(pairs + line.astype(np.uint64)), return_index=True)
    pairs, text = pairs[once], np.repeat(np.arange(len(texts)), n_lines)[line[once]]
    sign = np.where(pairs >> np.uint64(63), 1, -1)
    place = text * CELLS + (pairs % np.uint64(CELLS)).astype(np.int64)
    cells = np.bincount(place, sign, len(texts) * CELLS).astype(np.int64).astype(np.int16).reshape(-1, CELLS)
    return [e.tobytes() + c.tobytes() for e, c in zip(exact, cells)]


def _numbers(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(prints), np.uint8).reshape(len(prints), -1)
    return np.ascontiguousarray(raw[:, : 8 * EXACT]).view(np.uint64), np.ascontiguousarray(raw[:, 8 * EXACT :]).view(np.int16)


@F.pandas_udf(BinaryType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of a text."""
    texts = text.tolist()
    return pd.Series([v for a, b in slices(texts) for v in vectors(texts[a:b])], dtype=object)


@F.pandas_udf(BinaryType())
def merged(a: pd.Series, b: pd.Series) -> pd.Series:
    """The fingerprint of all paragraphs of two texts together."""
    return pd.Series([x.tobytes() + y.tobytes() for x, y in zip(*(p + q for p, q in zip(_numbers(a), _numbers(b))))], dtype=object)


@F.pandas_udf(BinaryType())
def parted(a: pd.Series, b: pd.Series) -> pd.Series:
    """The fingerprint of the first text without the paragraphs of the second, which it must hold."""
    return pd.Series([x.tobytes() + y.tobytes() for x, y in zip(*(p - q for p, q in zip(_numbers(a), _numbers(b))))], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two texts are by their fingerprints, from 0 to 1; exactly 1 for equal ones."""
    x, y = (_numbers(p)[1].astype(np.float64) for p in (a, b))
    lengths = np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), lengths, out=np.zeros(len(x)), where=lengths > 0)
    return pd.Series(np.where(a.to_numpy() == b.to_numpy(), 1.0, np.clip(cosine, 0, 1)))
