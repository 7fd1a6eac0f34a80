"""Near-duplicate texts: a Jaccard join of word five-grams.

1. Every text gets MinHash values of its five-word shingles. Texts that agree in
   all values of a band are candidates. Texts with the same words in the same order
   count as one.
2. Candidates that hang together meet in one place. In a place, pairs are compared a
   few MinHash values at a time. A pair is dropped once the posterior probability
   that its similarity reaches the threshold is below a tolerance.
3. The similarity of the pairs that remain is computed exactly.

Shared boilerplate can chain texts that have little else in common. Where that is
cheaper, candidates of a large chain meet only with those they share a band with:
the place is then the largest text of the band. A pair that could meet in several
places is compared in the first.

A pair right at the threshold is missed about once in 12,000: the bands miss one in
14,000 and the pruning one in 120,000. More similar pairs are missed less often.

Only link counts and a tree of links leave a place, never all its pairs. Places
with too many texts for one task are cut into tiles, and every two tiles meet
once, so no link is lost.

Words are runs of characters other than white space and ASCII punctuation, in lower
case. A text of one to four words is a single shingle. Texts without a word are
similar to none.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import bucket_of, grouped, numbered, ragged, read, slices, spread_join, without
from brandpulse.llm.components import components
from brandpulse.sources.storage import materialize

THRESHOLD = 0.8
SHINGLE = 5
BANDS, ROWS = 24, 5
TOLERANCE = 1e-6
STEP = 12  # MinHash values compared at a time
# A tile's texts weigh at most about this much: characters, and 4,000 more each.
TILE_WEIGHT = 3_000_000

_TO_SPACE = bytes(32 if chr(i) in string.punctuation + string.whitespace or i < 32 else i for i in range(256))
_random = np.random.default_rng(20)
_BASE, _STEP_1, _STEP_2, *_FACTORS = (int(x) | 1 for x in _random.integers(1 << 62, 1 << 63, BANDS * ROWS + 3, dtype=np.uint64))
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts one after another, their number in each text, and
    two hashes of each text's words in order.
    """
    raw = [b" " + (t or "").lower().encode().translate(_TO_SPACE) for t in texts]
    data = np.frombuffer(b"".join(raw) + b" ", np.uint8)
    letter = data != 32
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    first, end = edge[::2], edge[1::2]
    # A word's hash is a difference of prefix sums, moved to the word's start.
    sums = np.r_[np.uint64(0), np.cumsum(data * _powers(_BASE, len(data)), dtype=np.uint64)]
    word = _mixed((sums[end] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[first])
    text_ends = np.cumsum([len(r) for r in raw])
    last_word = np.searchsorted(first, text_ends)
    n_words = np.diff(np.r_[0, last_word])
    first_word = last_word - n_words

    place = np.arange(len(word)) - np.repeat(first_word, n_words)
    order = []
    for step in (_STEP_1, _STEP_2):
        total = np.r_[np.uint64(0), np.cumsum(word * _powers(step, int(n_words.max(initial=0)) + 1)[place + 1], dtype=np.uint64)]
        order.append((total[last_word] - total[first_word]).view(np.int64))

    counts = np.where(n_words == 0, 0, np.maximum(n_words - SHINGLE + 1, 1))
    at = ragged(first_word, counts)
    stop = np.repeat(last_word, counts)
    found = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = at + k < stop
        found += np.where(inside, word[np.minimum(at + k, len(word) - 1)], np.uint64(0)) * np.uint64(pow(_STEP_1, k, 1 << 64))
    return _mixed(found), counts, np.array(order).T


def min_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text; texts must have a shingle."""
    starts = np.cumsum(counts) - counts
    values = np.empty((len(counts), BANDS * ROWS), np.uint32)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        values[:, k] = np.minimum.reduceat(hashes * np.uint64(factor) + shift, starts) >> np.uint64(32)
    return values


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, least matches) below which a pair is dropped.

    With an even prior, the posterior after m matches in n values is a beta
    distribution; its part above the threshold is a binomial sum.
    """
    table = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        part, m = (1 - threshold) ** (n + 1), 0
        while part < tolerance:
            m += 1
            part += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        table.append((n, m))
    return table


def _as_table(lists: list[np.ndarray]) -> np.ndarray:
    """One row per list, with its values as numbers from 1 on, filled up with 0."""
    lengths = np.array([len(x) for x in lists])
    table = np.zeros((len(lists), lengths.max(initial=0)), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.unique(np.concatenate(lists), return_inverse=True)[1] + 1
    return table


def compare_texts(
    texts: list[str], sizes: np.ndarray, side: np.ndarray | None = None, earlier: list[np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Links between texts: the index of each text's group leader, and how many
    documents it is linked to, with ``sizes`` documents behind each text.

    With ``side``, only texts of different sides are compared. Texts that have one of
    their ``earlier`` places in common are not compared.
    """
    met = _as_table(earlier or [np.empty(0, np.int64)] * len(texts))
    there = np.zeros(met.max(initial=0) + 1, bool)
    parts = [shingles(texts[a:b])[:2] for a, b in slices(texts)]
    values = np.concatenate([min_hashes(h, c) for h, c in parts])
    owner = np.repeat(np.arange(len(texts)), np.concatenate([c for _, c in parts]))
    _, code = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
    both = np.unique(owner * (code.max() + 1) + code)  # each shingle once per text
    owner, code = both // (code.max() + 1), both % (code.max() + 1)
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    marked = np.zeros(code.max() + 1, bool)
    leader, links = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    steps = least_matches()
    for i in range(len(texts) - 1):
        rest = np.arange(i + 1, len(texts)) if side is None else np.flatnonzero((side != side[i]) & (np.arange(len(texts)) > i))
        if met[i].any():
            there[met[i]] = True
            there[0] = False
            rest = rest[~there[met[rest]].any(axis=1)]
            there[met[i]] = False
        matches = np.zeros(len(rest), np.int64)
        for n, least in steps:
            matches += (values[rest, n - STEP : n] == values[i, n - STEP : n]).sum(axis=1)
            rest, matches = rest[matches >= least], matches[matches >= least]
            if not len(rest):
                break
        if not len(rest):
            continue
        marked[code[starts[i] : starts[i] + counts[i]]] = True
        common = np.add.reduceat(marked[code[ragged(starts[rest], counts[rest])]].astype(np.int64), np.cumsum(counts[rest]) - counts[rest])
        marked[code[starts[i] : starts[i] + counts[i]]] = False
        found = rest[common >= THRESHOLD * (counts[i] + counts[rest] - common) - 1e-9]
        if len(found):
            links[i] += sizes[found].sum()
            links[found] += sizes[i]
            joined = np.isin(leader, leader[np.r_[i, found]])
            leader[joined] = leader[joined].min()
    return leader, links


def _bands(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (row, text): hashes of its word order and of its bands."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.array(_FACTORS[:ROWS], np.uint64)
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in slices(texts):
                hashes, counts, order = shingles(texts[start:end])
                some = counts > 0
                keys = np.zeros((end - start, BANDS), np.int64)
                if some.any():
                    values = min_hashes(hashes, counts[some]).reshape(-1, BANDS, ROWS).astype(np.uint64)
                    keys[some] = _mixed((values * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                yield pd.DataFrame({
                    "id": frame["row"].iloc[start:end], "words_1": order[:, 0], "words_2": order[:, 1],
                    "weight": [4000 + len(t or "") for t in texts[start:end]],
                    "bands": [k if s else None for k, s in zip(keys, some)],
                })

    return docs.select("row", "text").mapInPandas(hashed, "id long, words_1 long, words_2 long, weight long, bands array<long>")


def meetings(near: DataFrame) -> DataFrame:
    """Where candidates meet: (place, tile_a, tile_b, tile, id, size, earlier).

    ``near`` has a row (id, size, weight, block, places) per candidate. ``block`` joins
    all that hang together, ``places`` holds the largest candidate of each band. A
    block meets as a whole, or by places if fewer characters have to be moved then.
    ``earlier`` lists the smaller places of a text, where it has met others before.
    """
    moved = F.col("weight") * F.ceil(F.col("weight") / TILE_WEIGHT)
    whole = near.groupBy("block").agg(F.sum("weight").alias("weight")).where(F.col("weight") > TILE_WEIGHT)
    parts = near.select("block", "weight", F.explode("places").alias("place")).groupBy("block", "place").agg(F.sum("weight").alias("weight"))
    chained = parts.groupBy("block").agg(F.sum(moved).alias("by_place")).join(whole, "block").where(F.col("by_place") < moved)

    dealt = spread_join(near, chained.select("block", "by_place"), ["block"], F.col("id"))
    places = F.when(F.col("by_place").isNull(), F.array("block")).otherwise(F.array_sort("places"))
    dealt = dealt.select("id", "size", "weight", places.alias("places"))
    dealt = dealt.select("*", F.posexplode("places").alias("before", "place")).withColumn("earlier", F.slice("places", F.lit(1), F.col("before")))

    tiles = dealt.groupBy("place").agg(F.ceil(F.sum("weight") / TILE_WEIGHT).cast("int").alias("tiles")).where("tiles > 1")
    dealt = spread_join(dealt, tiles, ["place"], F.col("id")).withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.hash("id"), F.col("tiles"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return dealt.select("place", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"), "tile", "id", "size", "earlier")


def _compared(met: DataFrame) -> DataFrame:
    """Leaders and links from :func:`meetings` with texts, one meeting at a time."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        key = None
        for frame in frames:
            for at, part in frame.groupby(keys, sort=False):
                if key is not None and at != key:
                    yield result(waiting)
                    waiting = []
                key = at
                waiting.append(part)
        if waiting:
            yield result(waiting)

    def result(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts)
        tiles = rows["tile"].to_numpy() if rows["tile_a"].iloc[0] != rows["tile_b"].iloc[0] else None
        leader, links = compare_texts(rows["text"].tolist(), rows["size"].to_numpy(), tiles, rows["earlier"].tolist())
        return pd.DataFrame({"node": rows["id"].to_numpy(), "id": rows["id"].to_numpy()[leader], "links": links})

    keys = ["place", "tile_a", "tile_b"]
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "node long, id long, links long")


def near_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (row, text): row, group (a row number) and links.

    ``row`` must be unique, and the same whenever ``docs`` is computed again.
    """
    hashed = materialize(_bands(docs).withColumn("bucket", bucket_of(F.col("id"))))
    worded = hashed.where("bands is not null")
    order = ["words_1", "words_2"]
    members = materialize(grouped(worded.select("id", "bucket", *order), order).drop(*order))
    texts = members.where("id = keep_id").select("id", F.col("group_size").alias("size"))
    bands = worded.join(texts, "id").select("id", "bucket", F.explode("bands").alias("band"))
    shared = grouped(bands, ["band"]).where("group_size > 1")
    near = materialize(shared.groupBy("id").agg(F.collect_set("keep_id").alias("places")))
    blocks = components(near.select(F.col("id").alias("node"), F.explode("places").alias("id")))
    near = near.join(blocks.withColumnRenamed("node", "id"), "id", "left").withColumn("block", F.coalesce("root", "id"))
    near = materialize(near.join(hashed.select("id", "weight"), "id").join(texts, "id").select("id", "size", "weight", "block", "places"))
    compared = materialize(_compared(meetings(near).join(docs.select(F.col("row").alias("id"), "text"), "id")))

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(compared.select("node", "id")).withColumnRenamed("node", "of")
    found = links.join(roots, F.col("node") == F.col("of"), "left").select(F.col("node").alias("keep_id"), "links", F.coalesce("root", "node").alias("root"))
    held = members.where("id = keep_id").select("keep_id", F.explode("buckets").alias("bucket"))
    known = members.join(found.join(held, "keep_id"), ["keep_id", "bucket"], "left").select(
        "id", F.coalesce("root", "keep_id").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("group_size") - 1).alias("links")
    )
    alone = hashed.where("bands is null").select("id", F.col("id").alias("group"), F.lit(0).cast("long").alias("links"))
    return known.union(alone).withColumnRenamed("id", "row")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, class_id, class_size, n_links and kept.

    ``n_links`` counts the other documents at or above the threshold, copies
    included. A class is all documents that links join; ``class_id`` is its largest
    doc_id, and one of its documents is kept. A row with a null or repeated doc_id
    is a document like any other.
    """
    texts = numbered(docs.select("doc_id", "text")).select("row", "doc.*")
    groups = near_groups(texts).join(texts.select("row", "doc_id"), "row")
    rows = groups.select(F.col("doc_id").alias("id"), "group", "links", "row", bucket_of(F.col("row")).alias("bucket"))
    return grouped(rows, ["group"]).select(
        F.col("id").alias("doc_id"), F.col("keep_id").alias("class_id"), F.col("group_size").alias("class_size"),
        F.col("links").alias("n_links"), (F.col("row") == F.col("group")).alias("kept"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates."""
    rows = numbered(docs)
    return without(rows, near_groups(rows.select("row", "doc.text")).where("row <> group"))


def documents_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read(spark, folder, "documents"))
