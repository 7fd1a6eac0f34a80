"""Which licence every file is under.

A file states its licence in a notice, or is a licence text itself. Both are found
by the cosine of TF-IDF vectors. A notice is compared with as many words of the
file as it has itself, so line breaks and words beside it don't matter. Texts that
disclaim a warranty, as licence texts do, are compared as a whole with the texts
in ``licence_texts``. Word weights come from those notices and texts, not from the
table, so a file's licence doesn't depend on the other files.

A file without a licence of its own takes that of the nearest directory above it
that holds a licence file: a licence text, or a file that is little more than a
notice. Null texts count as empty; a file with a null path inherits nothing. Of
equally near notices, the first in the list counts. Equal files in several rows are
judged each. Files of any length are read whole. An empty table has no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import once, read, spread_join
from brandpulse.sources.storage import materialize

# Public notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
NOTICES += [(licence, f"SPDX-License-Identifier: {licence}") for licence in dict(NOTICES)]
TEXTS = Path(__file__).parent / "licence_texts"
DISCLAIMS = r"(?i)warrant"
LEAST_COSINE = 0.8
# Words common in any prose hardly count in notices.
COMMON = set("a all and any are as be by code for form free from has in is may names nor of or possible products person program public source terms the this to under use used v version with without work".split())
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"


def terms(text: Column) -> Column:
    """Lower-case runs of letters and digits; dots inside numbers stay."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _weights(texts: list[list[str]]) -> tuple[dict[str, float], float]:
    """Inverse document frequencies of all words of ``texts``, and the weight of other words."""
    counts = Counter(t for words in texts for t in set(words))
    return {t: math.log(1 + len(texts) / n) for t, n in counts.items()}, math.log(1 + len(texts))


def _telling(words: list[str], weights: dict[str, float], least: float) -> list[str]:
    """Words of which any text near a notice has at least one.

    Taken by falling weight until the rest is too light to reach the cosine
    ``least`` alone.
    """
    square = {t: (n * weights[t]) ** 2 for t, n in Counter(words).items()}
    rest = total = sum(square.values())
    chosen = []
    for t in sorted(square, key=lambda t: (-square[t], t)):
        if rest < least**2 * total:
            break
        chosen.append(t)
        rest -= square[t]
    return chosen


def _parts(found: Column, places: Column, words: list[str], tells: list[str]) -> Column:
    """Parts of a file where a notice may stand, as long as the notice, and the whole file last (empty if far longer)."""

    def laid(t: str) -> Column:  # the notice over the text so that the word t matches
        at = F.filter(places, lambda i: F.get(found, i) == t)
        return F.transform(at, lambda i: F.slice(found, F.greatest(i - words.index(t), F.lit(0)) + 1, F.lit(len(words))))

    whole = F.slice(found, F.lit(1), F.when(F.size(found) <= 3 * len(words), F.size(found)).otherwise(0))
    return F.array_append(F.flatten(F.array(*map(laid, tells))), whole)


def _cosine(part: Column, words: list[str], weights: dict[str, float], squares: Column, other: float) -> Column:
    """Cosine of a notice and an array of terms; ``squares`` maps words to squared weights."""
    counts = Counter(words)
    length = math.sqrt(sum((n * weights[t]) ** 2 for t, n in counts.items()))
    values = F.create_map(*[F.lit(x) for t, n in counts.items() for x in (t, n * weights[t] ** 2 / length)])
    dot = F.aggregate(part, F.lit(0.0), lambda a, t: a + F.coalesce(F.try_element_at(values, t), F.lit(0.0)))

    def square(t: Column) -> Column:
        return F.coalesce(F.try_element_at(squares, t), F.lit(other**2)) * F.pow(F.size(F.filter(part, lambda u: u == t)), F.lit(2))

    norm = F.sqrt(F.aggregate(F.array_distinct(part), F.lit(0.0), lambda a, t: a + square(t)))
    # One word is no notice, however telling: "mit" is also German.
    telling = F.array(*[F.lit(t) for t in sorted(set(words) - COMMON)])
    several = F.size(F.array_intersect(part, telling)) > 1
    return F.when(several, F.round(F.coalesce(F.try_divide(dot, norm), F.lit(0.0)), 9)).otherwise(0.0)


def _noticed(text: Column, least: float) -> Column:
    """The best (cosine, order, licence) of a part of ``text``, ``own``, and of all of it, ``whole``."""
    notices = [(licence, re.findall(TERM, notice.lower())) for licence, notice in NOTICES]
    weights, other = _weights([words for _, words in notices])
    weights |= dict.fromkeys(COMMON, 0.1)
    telling = [_telling(words, weights, least) for _, words in notices]
    every = sorted({t for tells in telling for t in tells})

    def scored(found: Column, places: Column, squares: Column) -> Column:
        def one(order: int, licence: str, words: list[str]) -> Column:
            return F.transform(
                _parts(found, places, words, telling[order]),
                lambda part: F.struct(_cosine(part, words, weights, squares, other).alias("cosine"), F.lit(-order).alias("order"), F.lit(licence).alias("licence")),
            )

        return F.array(*[one(order, *notice) for order, notice in enumerate(notices)])

    def best(found: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.get(found, i).isin(every))
        squares = F.create_map(*[F.lit(x) for t, w in weights.items() for x in (t, w**2)])
        scores = once(places, lambda places: once(squares, lambda squares: scored(found, places, squares)))
        return once(scores, lambda s: F.struct(F.array_max(F.flatten(s)).alias("own"), F.array_max(F.transform(s, lambda x: F.element_at(x, -1))).alias("whole")))

    pattern = r"(?i)(?<![a-z])(?:" + "|".join(map(re.escape, every)) + ")(?![a-z])"
    return F.when(text.rlike(pattern), once(terms(text), best))


def licence_texts(files: DataFrame) -> DataFrame:
    """(key, text_cosine, text_licence) of the texts of ``files`` (key, text) nearest to a licence text.

    Words count by one plus the logarithm of their number, so that the many small
    words of a long text don't decide.
    """
    texts = {p.stem: Counter(re.findall(TERM, p.read_text().lower())) for p in sorted(TEXTS.glob("*.txt"))}
    weights, other = _weights([list(c) for c in texts.values()])
    vectors = [{t: (1 + math.log(n)) * weights[t] for t, n in c.items()} for c in texts.values()]
    lengths = [math.sqrt(sum(x**2 for x in v.values())) for v in vectors]
    table = [(t, w, [v.get(t, 0.0) / n for v, n in zip(vectors, lengths)]) for t, w in weights.items()]
    known = files.sparkSession.createDataFrame(table, "term string, weight double, shares array<double>")
    words = files.distinct().select("key", F.explode(terms(F.col("text"))).alias("term")).groupBy("key", "term").count()
    value = (1 + F.log("count")) * F.coalesce("weight", F.lit(other))
    dots = [F.sum(value * F.coalesce(F.get("shares", F.lit(i)), F.lit(0.0))).alias(f"dot_{i}") for i in range(len(texts))]
    sums = words.join(known, "term", "left").groupBy("key").agg(F.sqrt(F.sum(value**2)).alias("norm"), *dots)
    best = F.array_max(F.array(*[F.struct(F.round(F.col(f"dot_{i}") / F.col("norm"), 9).alias("cosine"), F.lit(name).alias("licence")) for i, name in enumerate(texts)]))
    return sums.select("key", best.alias("best")).select("key", F.col("best.cosine").alias("text_cosine"), F.col("best.licence").alias("text_licence"))


def scan_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Per row of ``files`` (id, path, text): id, path, licence, cosine and inherited_from."""
    files = files.withColumn("text", F.coalesce("text", F.lit("")))
    key = F.when(F.col("text").rlike(DISCLAIMS), F.sha2("text", 256))
    read_once = files.withColumn("best", _noticed(F.col("text"), least)).select(
        "id", "path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory"), "best.own", "best.whole", key.alias("key"),
    )
    texts = licence_texts(files.select(key.alias("key"), "text").where("key is not null")).where(F.col("text_cosine") >= least)
    # A licence text may name other licences, so it counts before any notice in it.
    text = F.when(F.col("text_cosine").isNotNull(), F.struct(F.col("text_cosine").alias("cosine"), F.lit(1).alias("order"), F.col("text_licence").alias("licence")))
    scanned = materialize(
        spread_join(read_once, texts, ["key"], F.col("id")).select("id", "path", "directory", F.coalesce(text, "own").alias("own"), F.coalesce(text, "whole").alias("whole"))
    )
    above = _inherited(scanned, least)
    own = F.col("own.cosine") >= least
    return spread_join(scanned, above, ["directory"], F.col("id")).select(
        "id", "path",
        F.when(own, F.col("own.licence")).otherwise(F.col("from.licence")).alias("licence"),
        F.when(own, F.col("own.cosine")).alias("cosine"),
        F.when(~F.coalesce(own, F.lit(False)), F.col("from.holder")).alias("inherited_from"),
    )


def _inherited(scanned: DataFrame, least: float) -> DataFrame:
    """Per directory, ``from``: the nearest directory at or above it with a licence file.

    The root is above all, whether paths begin with a slash or not.
    """
    holders = scanned.where(F.col("whole.cosine") >= least).groupBy(F.col("directory").alias("holder")).agg(F.max("whole")["licence"].alias("licence"))
    parts = F.split("directory", "/")
    above = scanned.where("directory is not null").select("directory").distinct().select(
        "directory", F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))).alias("holder")
    )
    nearest = F.max(F.struct(F.length("holder").alias("depth"), "holder", "licence")).alias("from")
    return above.join(holders, "holder").groupBy("directory").agg(nearest)


def documents_by_licence(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every document, filed by source and language."""
    path = F.concat_ws("/", F.coalesce("source", F.lit("-")), F.coalesce("lang", F.lit("-")), F.col("doc_id").cast("string"))
    docs = read(spark, folder, "documents")
    return scan_licences(docs.select(F.col("doc_id").alias("id"), path.alias("path"), "text")).withColumnRenamed("id", "doc_id")
