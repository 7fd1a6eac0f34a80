"""The manifest against a plain recursive computation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brandpulse.llm.manifest import digest, folded, manifest, siblings

SCHEMA = "doc_id long, source string, text string, node string, leaf_row long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and each node's siblings from the bottom up."""
    proofs, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    parts = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        parts[source].append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, text), doc_id))
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf, _ in sorted(parts[s], key=lambda x: x[:3])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    found = []
    for s, upper in zip(names, above):
        for (*_, leaf, doc_id), proof in zip(sorted(parts[s], key=lambda x: x[:3]), trees[s][1]):
            found.append((doc_id, leaf, trees[s][0], root, proof + upper))
    return found


# Made-up rows: parts of every small size, a null part, null and repeated ids, a repeated row, an empty and a long text.
ROWS = [(i, f"s{n}", f"text {i}", "x", i) for n in (1, 2, 3, 4, 9, 10, 29) for i in range(n)]
ROWS += [(7, None, "é" * 50_000, None, 0), (7, None, "", None, 0), (None, None, None, None, 0), (3, "s4", "text 3", "x", 3), (5, "", "a", "", 1), (6, "é", "a", "", 1)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[1:3]], ids=["many parts", "one row", "one part"])
def test_equals_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest(docs, ["doc_id", "source", "text"], "source", "doc_id", [F.col("doc_id")])
    got = got.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).withColumn("proof", siblings(F.col("proof"))).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got], key=key) == sorted(plain_manifest(rows), key=key)
    assert all(r.folded == r.root for r in got)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    changed = digest(F.col("doc_id"), F.col("source"), F.regexp_replace("text", "8$", "9"))
    got = manifest(docs, ["doc_id", "source", "text"], "source", "doc_id", [F.col("text"), changed.alias("now")])
    rows = got.select("text", (folded(F.col("now"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert all(r.same == (not (r.text or "").endswith("8")) for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest(docs, ["doc_id", "text"], "source", "doc_id", [F.col("doc_id")]).collect() == []
