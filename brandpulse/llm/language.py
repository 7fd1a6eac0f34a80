"""Language identification by unigram piece models.

Each language has a probability for every piece of a public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass adds up. A text goes to the language under which its words are
likeliest. The piece probabilities are learned by expectation maximisation
over the words of labelled texts.

Words are runs of letters in lower case. Runs over 64 letters are scored in
parts of 64. A text that is null or has no letter gets ``und`` and score 0; numerals
such as ½ or ② are no letters. So does every text if there is none to learn from.
Of equally likely languages the first in code point order counts. Repeated rows get
equal results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import held_out, read, slices
from brandpulse.sources.storage import materialize

LETTERS = re.compile(r"[^\W\d_]+")
PART = 64
# Texts to learn from, per language (on average; they are drawn by hash).
SAMPLE = 2_000
PASSES = 3
SMOOTHING = 0.1
REMEMBERED = 300_000
STRIDE = 8  # characters after which running products are rescaled
BLANK = "▁"


class PieceTrie:
    """The vocabulary as a prefix tree in sorted arrays."""

    def __init__(self, pieces: list[str]):
        nodes = {"": 0}
        steps = {}
        piece_at = {}
        for i, piece in enumerate(pieces):
            for end in range(1, len(piece) + 1):
                key = (nodes[piece[: end - 1]] << 21) + ord(piece[end - 1])
                if key not in steps:
                    steps[key] = nodes[piece[:end]] = len(nodes)
            piece_at[nodes[piece]] = i
        self.unknown = len(pieces)  # stands for any character without a piece
        self.size = len(pieces) + 1
        self.longest = max(map(len, pieces), default=0)
        self.keys = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[k] for k in sorted(steps)], np.int64)
        self.piece = np.full(len(nodes), -1, np.int64)
        self.piece[list(piece_at)] = list(piece_at.values())

    def edges(self, codes: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Pieces from ``start`` on in words of one length: (rows, end, pieces)."""
        rows, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for end in range(start + 1, min(start + self.longest, codes.shape[1]) + 1):
            keys = (node << 21) + codes[rows, end - 1]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[at] == keys
            piece = np.where(found, self.piece[self.next[at]], -1)
            if end == start + 1:  # a single character always has a way
                yield rows, end, np.where(piece < 0, self.unknown, piece)
            elif (piece >= 0).any():
                yield rows[piece >= 0], end, piece[piece >= 0]
            rows, node = rows[found], self.next[at][found]
            if not len(rows):
                return

    def log_likelihood(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log probability of every word under every column of ``chances``."""
        out = np.zeros((len(words), chances.shape[1]))
        for at, codes in _by_length(words):
            total, shift = self._forward(codes, chances)
            out[at] = np.log(total[:, -1]) + shift[:, -1]
        return out

    def _forward(self, codes: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every beginning of the words, as ``total`` and the log of its scale.

        The scale changes every ``STRIDE`` characters, because the probability of a
        long word is too small for a float. ``shift`` has one entry per stride.
        """
        total = np.zeros((len(codes), codes.shape[1] + 1, chances.shape[1]))
        total[:, 0] = 1
        shift = np.zeros((len(codes), codes.shape[1] // STRIDE + 1, chances.shape[1]))
        for start in range(codes.shape[1]):
            if start and start % STRIDE == 0:
                reached = total[:, start : start + self.longest + 1]
                most = reached.max(axis=1, keepdims=True)
                reached /= most
                shift[:, start // STRIDE :] += np.log(most)
            for rows, end, piece in self.edges(codes, start):
                total[rows, end] += total[rows, start] * chances[piece]
        return total, shift

    def expected_counts(self, words: list[str], weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all cuts of all words, under one model."""
        counts = np.zeros(self.size)
        for at, codes in _by_length(words):
            total, shift = (x[:, :, 0] for x in self._forward(codes, chances[:, None]))
            visits = np.zeros_like(total)  # how often a cut is at each place
            visits[:, -1] = weights[at]
            for start in range(codes.shape[1] - 1, -1, -1):
                for rows, end, piece in self.edges(codes, start):
                    scale = np.exp(shift[rows, start // STRIDE] - shift[rows, end // STRIDE])
                    use = visits[rows, end] * (total[rows, start] * chances[piece] / total[rows, end] * scale)
                    visits[rows, start] += use
                    counts += np.bincount(piece, use, self.size)
        return counts


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as a matrix of code points, a blank first."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        for at in np.array_split(np.flatnonzero(lengths == n), (lengths == n).sum() // 20_000 + 1):
            joined = "".join(BLANK + words[i] for i in at)
            yield at, np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64).reshape(len(at), n + 1)


def words_in(text: str | None) -> list[str]:
    words = LETTERS.findall(text.lower()) if text else []
    if not all(map(str.isalpha, words)):  # numerals that are not decimal digits
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if any(len(w) > PART for w in words):
        words = [w[i : i + PART] for w in words for i in range(0, len(w), PART)]
    return words


def default_pieces() -> list[str]:
    """Pieces of the public vocabulary that are text, not bytes or marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i) for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


def learn(docs: DataFrame, pieces: list[str], sample: int = SAMPLE) -> tuple[list[str], PieceTrie, np.ndarray]:
    """Languages, prefix tree and piece probabilities (one column per language).

    Learns from about ``sample`` texts of each ``lang`` value; other rows only
    count for how many a language has. Rows without text or language are left out.
    """
    spark = docs.sparkSession
    known = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], PieceTrie(pieces), np.zeros((len(pieces) + 1, 0))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))]), F.col("lang"))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, end in slices(frame["text"].tolist()):
                part = frame.iloc[start:end]
                words = part.assign(word=part["text"].map(words_in)).explode("word").dropna(subset="word")
                yield words.groupby(["lang", "word"]).size().reset_index(name="n")

    words = drawn.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    words = materialize(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages, trie = sorted(sizes), PieceTrie(pieces)
    chances = np.full((trie.size, len(languages)), 1 / trie.size)
    tree = spark.sparkContext.broadcast(trie)  # of the vocabulary's size
    for _ in range(PASSES):

        def expect(frames: Iterator[pd.DataFrame], chances: np.ndarray = chances) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for lang, part in frame.groupby("lang"):
                    counts = tree.value.expected_counts(part["word"].tolist(), part["n"].to_numpy(), chances[:, languages.index(lang)])
                    used = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": lang, "piece": used, "n": counts[used]})

        # At most one row for each piece and language comes back.
        found = words.mapInPandas(expect, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(chances.shape, SMOOTHING)
        np.add.at(counts, (found["piece"].to_numpy(), [languages.index(x) for x in found["lang"]]), found["n"].to_numpy())
        chances = counts / counts.sum(axis=0)
    return languages, trie, chances


def identify(docs: DataFrame, model: tuple[list[str], PieceTrie, np.ndarray], id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred`` and ``score``, the chosen language's posterior."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, trie, chances = shared.value
        places: dict[str, int] = {}
        likelihood = np.zeros((0, len(languages)))
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in slices(texts):
                found = [words_in(t) if languages else [] for t in texts[start:end]]
                words = [w for ws in found for w in ws]
                if len(places) > REMEMBERED:
                    places, likelihood = {}, likelihood[:0]
                new = [w for w in dict.fromkeys(words) if w not in places]
                places.update(zip(new, range(len(places), len(places) + len(new))))
                likelihood = np.r_[likelihood, trie.log_likelihood(new, chances)]
                at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                lengths = np.array([len(ws) for ws in found])
                some = lengths > 0
                sums = np.zeros((len(found), len(languages)))
                if some.any():
                    sums[some] = np.add.reduceat(likelihood[at], (np.cumsum(lengths) - lengths)[some], axis=0)
                if not some.any():
                    yield pd.DataFrame({id_column: frame[id_column].iloc[start:end], "lang_pred": "und", "score": 0.0})
                    continue
                best = sums.argmax(axis=1)
                score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                yield pd.DataFrame({
                    id_column: frame[id_column].iloc[start:end],
                    "lang_pred": np.where(some, np.array(languages, object)[best], "und"),
                    "score": np.where(some, score, 0.0),
                })

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInPandas(predict, f"`{id_column}` {id_type}, lang_pred string, score double")


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    model = learn(docs.where(~held_out()), default_pieces())
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
