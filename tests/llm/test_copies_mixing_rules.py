"""Exact copies, source mixing and quality rules against direct computations."""

import collections
import pathlib
import re

import pytest
from pyspark.sql import functions as F

from brandpulse.llm import copies, mixing, rules
from tests.compare import assert_same, duckdb_connection
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up rows: copies, nulls, a repeated row and a repeated id.
ROWS = [
    (1, "a b", "en", "s", 3), (2, "a b", None, None, 3), (2, "a b", None, None, 3), (None, "a b", "en", "s", 3),
    (5, None, "en", "t", None), (6, "", "en", "t", 0), (7, "a  b", "en", "s", 4), (7, "c", "en", None, 1), (None, "z", None, "u", 1),
]


def test_copies_equal_sql(spark):
    folder = data_dir("sf0.01")
    statement = (pathlib.Path(copies.__file__).parent / "copies.sql").read_text()
    assert_same(copies.documents_by_copy(spark, folder), duckdb_connection(folder, ["documents"]), statement)


@pytest.mark.parametrize("hashed", [copies.content_hash, lambda sha: F.lit(b"same")])
def test_copies_of_odd_rows_and_hash_collisions(spark, hashed):
    got = copies.exact_copies(spark.createDataFrame(ROWS, SCHEMA), hashed=hashed).collect()
    found = collections.Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got)
    assert found == {
        (1, 2, 4, False): 1, (2, 2, 4, True): 1, (2, 2, 4, False): 1, (None, 2, 4, False): 1, (5, 6, 2, False): 1,
        (6, 6, 2, True): 1, (7, 7, 1, True): 2, (None, None, 1, True): 1,
    }


def test_rules_leave_other_columns_alone(spark):
    docs = spark.createDataFrame([("one two\none two\n", "a", "b", "c", "d"), (None, "a", "b", "c", "d")], "text string, _text string, _words string, _lines string, row string")
    got = rules.ledger(docs).select("_text", "_words", "_lines", "row", "n_words", "n_dup_lines").collect()
    assert sorted(map(tuple, got)) == [("a", "b", "c", "d", 0, 0), ("a", "b", "c", "d", 4, 1)]
    assert rules.ledger(docs.limit(0)).count() == 0


def test_one_of_each_keeps_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = copies.one_of_each(docs)
    assert left.columns == docs.columns and left.count() == 5
    assert copies.one_of_each(docs.limit(0)).count() == 0


def test_targets_reach_budget_and_caps(spark):
    sizes = {"a": 100, "b": 1000, "c": 50, None: 10, "d": 0}
    rows = mixing.source_targets(mixing.cycling_weights(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, left, open_ = {}, 1.5 * 1160, set(sizes)
    while True:  # share out, cut at the cap, share the rest again
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not over:
            break
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= over
    target.update(share)
    assert {r.source: r.target for r in rows} == pytest.approx(target)


def test_mix_is_near_target_and_stable(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = mixing.taken_words(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.taken_words(docs).collect()))
    taken = collections.Counter()
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] / r.target - 1) < 0.05 for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert mixing.taken_words(docs).count() == len(ROWS)
    assert mixing.taken_words(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.where("text is null")).count() == 0


def counted(text):
    """The measures of a text, computed in the plainest way."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
    )


def test_measures_equal_plain_counts(spark):
    texts = [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    # Made-up texts with repeats, blanks and odd white space.
    texts += [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "a\x0bb\x0cc   # |", "😀 é", "a b " * 999]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in rules.ledger(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text), text


def test_ablation_by_masks(spark):
    masks = spark.createDataFrame([(0,), (1,), (3,), (4,), (5,), (5,)], "failed_rules int")
    assert masks.where(rules.passes("base")).count() == 2
    got = {r.rule: (r.failed, r.failed_alone) for r in rules.ablation(masks, "prose-1").collect()}
    assert got["too_few_words"] == (4, 1) and got["repeated_passages"] == (1, 0) and got["symbols"] == (3, 1)


def test_mixed_documents_do_not_depend_on_row_order(spark):
    docs = spark.range(300).selectExpr("id doc_id", "concat_ws(' ', 'text', id, repeat('word ', int(id % 7))) text", "concat('s', id % 4) source")
    got = [sorted(map(tuple, mixing.mixed_documents(d).collect())) for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(5))]
    assert got[0] == got[1]
