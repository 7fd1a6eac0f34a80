"""Toxic passages by maximum-scoring segments.

Words that toxic texts use more than others get their log-odds as a score,
smoothed by a Dirichlet prior in proportion to the overall word counts. A word
counts once for each labelled text. Every other word costs a little. A linear scan finds all segments of a text whose
sum cannot be raised by making them longer or shorter. How likely a clean text
of the same length would hold such a segment by chance follows from
extreme-value statistics, and gives the text's score.

Words are runs of letters and digits in lower case. A text without any
toxic word, such as a null or empty one, gets the share of toxic texts as its
score. Repeated rows get equal scores. Texts of any length are scanned whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import held_out, labelled_sample, read

TOKEN = re.compile(r"\w+")
# Labelled texts to learn from, at most.
SAMPLE = 20_000
PRIOR_WORDS = 1_000.0  # weight of the prior that follows the overall counts, in words
PRIOR_EACH = 0.5  # and of the even prior, for each word
TELLING = 3.0  # least log-odds in standard errors
PAUSE = 0.1  # cost of a word that is not in the lexicon


@dataclass
class ToxicityModel:
    words: dict[str, float]  # log-odds by word
    decay: float  # how fast chance segments get rarer with their score
    share: float  # of toxic texts


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Lexicon and chance statistics from at most ``sample`` labelled texts."""
    drawn = F.broadcast(labelled_sample(labels, "toxic", sample))  # bounded by ``sample``
    texts = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "label")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = frame.assign(word=frame["text"].map(lambda t: list(set(TOKEN.findall((t or "").lower()))))).explode("word")
            yield words.dropna(subset="word").groupby(["label", "word"]).size().reset_index(name="n")

    words = texts.mapInPandas(count, "label int, word string, n long").groupBy("word").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("label"))).alias("clean")
    )
    totals = words.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    share = labelled_sample(labels, "toxic", sample).agg(F.avg("label")).first()[0] or 0.0
    prior = PRIOR_EACH + PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / (F.col("all_toxic") + F.col("all_clean"))

    def log_odds(n: str, total: str):
        return F.log((F.col(n) + prior) / (F.col(total) + PRIOR_WORDS - F.col(n)))

    scored = words.crossJoin(F.broadcast(totals)).select(  # one row of totals
        "word",
        ((F.col("clean") + prior) / (F.col("all_clean") + PRIOR_WORDS)).alias("chance"),
        (log_odds("toxic", "all_toxic") - log_odds("clean", "all_clean")).alias("score"),
        F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error"),
    )
    telling = scored.where(F.col("score") > TELLING * F.col("error")).orderBy((F.col("error") / F.col("score")), "word")
    # A word scores what its log-odds are at least likely to be.
    # The sample bounds how many there are.
    rows = [(r.word, r.chance, r.score - r.error) for r in telling.collect()]
    return ToxicityModel({word: score for word, _, score in rows}, _decay([(chance, score) for _, chance, score in rows]), share)


def _decay(words: list[tuple[float, float]]) -> float:
    """The rate at which a clean text's words, by (chance, score), balance out to 1."""
    rest = 1 - sum(p for p, _ in words)

    def excess(rate: float) -> float:
        return sum(p * math.exp(rate * s) for p, s in words) + rest * math.exp(-rate * PAUSE) - 1

    low, high = 1e-6, 1.0
    while excess(high) < 0 and high < 8:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def segments(hits: list[tuple[int, float]], pause: float = PAUSE) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score).

    ``hits`` are (place, positive score) in order; every word between costs
    ``pause``. Keeps a stack of candidates and joins each new one to those before it
    for as long as that raises the sum.
    """
    stack: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    total, last = 0.0, -1
    for place, score in hits:
        before = total - pause * (place - last - 1)
        total, last = before + score, place
        first = place
        k = len(stack) - 1
        while k >= 0:
            if stack[k][2] >= before:
                k -= 1
            elif stack[k][3] >= total:
                break
            else:
                first, before = stack[k][0], stack[k][2]
                del stack[k:]
                k = len(stack) - 1
        stack.append((first, place, before, total))
    return [(a, b, after - before) for a, b, before, after in stack]


def score_text(text: str | None, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Probability that a text is toxic, and its significant segments."""
    words = TOKEN.findall((text or "").lower())
    if model.words.keys().isdisjoint(words):
        return model.share, []
    found = segments([(i, model.words[w]) for i, w in enumerate(words) if w in model.words])
    expected = {s: len(words) * math.exp(-model.decay * s[2]) for s in found}  # such segments by chance
    chance = -math.expm1(-min(expected.values()))
    score = model.share / (model.share + (1 - model.share) * chance) if model.share else 0.0
    return score, [s for s, n in expected.items() if n < 1]


def score_documents(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, ``score`` and ``passages``.

    Passages are the significant segments as first word, last word (counted from
    0) and sum of log-odds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # words of the labelled sample

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            results = [score_text(text, shared.value) for text in frame["text"]]
            yield pd.DataFrame({
                id_column: frame[id_column],
                "score": [r[0] for r in results],
                "passages": [[{"first": a, "last": b, "log_odds": s} for a, b, s in r[1]] for r in results],
            })

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInPandas(
        score, f"`{id_column}` {id_type}, score double, passages array<struct<first: int, last: int, log_odds: double>>"
    )


def documents_by_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them."""
    docs = read(spark, folder, "documents")
    model = learn(docs, read(spark, folder, "labels"))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
