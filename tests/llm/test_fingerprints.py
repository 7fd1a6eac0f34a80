"""Fingerprints add up by paragraph and tell how alike texts are."""

import numpy as np
from pyspark.sql import functions as F

from brandpulse.llm.fingerprints import fingerprint, likeness, merged, parted


def made_up_text(random, n):
    return "\n".join(" ".join(f"w{i}" for i in random.integers(0, 500, 12)) for _ in range(n))


def test_paragraphs_add_up(spark):
    random = np.random.default_rng(2)
    rows = [(made_up_text(random, i), made_up_text(random, 5)) for i in range(1, 8)] + [("a", "a"), ("", "b\n\nb")]
    docs = spark.createDataFrame(rows, "a string, b string")
    got = docs.select(
        (fingerprint(F.concat_ws("\n", "a", "b")) == fingerprint(F.concat_ws("\n", "b", "a"))).alias("in_any_order"),
        (merged(fingerprint("a"), fingerprint("b")) == fingerprint(F.concat_ws("\n", "a", "b"))).alias("added"),
        (parted(fingerprint(F.concat_ws("\n", "a", "b")), fingerprint("b")) == fingerprint("a")).alias("taken"),
    )
    assert all(all(r) for r in got.collect())


def test_likeness_follows_shared_pairs(spark):
    random = np.random.default_rng(3)
    rows = []
    for _ in range(100):
        text, other = made_up_text(random, 20), made_up_text(random, 20)
        for kept in (0, 5, 10, 15, 20):
            rows.append((text, "\n".join(text.split("\n")[:kept] + other.split("\n")[kept:]), kept / 20))
    got = spark.createDataFrame(rows, "a string, b string, share double").select("share", likeness(fingerprint("a"), fingerprint("b")).alias("x")).collect()
    errors = np.array([r.x - r.share for r in got])
    assert np.abs(errors).max() < 0.3 and np.sqrt((errors**2).mean()) < 0.07
    assert all(r.x == 1 for r in got if r.share == 1)


def test_odd_texts(spark):
    # Made-up texts: null, empty, blank, lines in another order, one very long line and a repeated row.
    texts = {1: None, 2: "", 3: " ", 4: "a b\nc", 5: "c\na b", 6: "w " * 300_000, 7: "w " * 299_999 + "v "}
    docs = spark.createDataFrame([*texts.items(), (None, "a b\nc"), (4, "a b\nc")], "doc_id long, text string")
    prints = {r.doc_id: bytes(r.p) for r in docs.select("doc_id", fingerprint("text").alias("p")).collect()}
    assert prints[1] == prints[2] and prints[4] == prints[5] == prints[None]
    assert len({prints[i] for i in (2, 3, 4, 6, 7)}) == 5
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id < b.doc_id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness(fingerprint("a.text"), fingerprint("b.text"))).collect()}
    assert near[1, 2] == 1 and near[2, 4] == 0 and near[4, 5] == 1 and near[6, 7] > 0.5
    assert docs.limit(0).select(fingerprint("text")).count() == 0
