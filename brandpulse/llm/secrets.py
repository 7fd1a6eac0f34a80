"""Secrets in texts, with a random forest that takes out false alarms.

Every word of 12 or more characters with a digit is a candidate, and so is any word
that starts like a known key or is assigned to a password, token, key or secret. A forest
trained on labelled findings judges it by its length, how its characters
follow each other, how much of it is made of dictionary words, the path of
its document and the words beside it. The dictionary is all words that the
documents use often.

Null and empty texts have no candidate, and an empty table has no row; a null path
counts as empty. A text repeated in several rows has its findings in each. A score of
exactly one half counts as a secret. Texts of any length are scanned whole.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.common import words_of
from brandpulse.sources.storage import materialize

LEAST_LENGTH = 12
DICTIONARY_SHARE = 1 / 2_000  # a word that this share of texts uses is in the dictionary
DICTIONARY_TEXTS = 5  # and at least so many
SAMPLE = 20_000  # labelled findings to learn from, at most
TREES, DEPTH = 30, 6
SEED = 7
TELLING = r"(?i)pass|pwd|token|secret|key|auth|credential"
# The last word is the value of a telling name.
ASSIGNED = r"(?i)(?:pass|pwd|token|secret|key|credential)[^\s=:]* ?[=:]+ ?[^\s=:]\S*$"
KEY_START = r"^\W*(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|AIza)"
TESTING = r"(?i)test|example|sample|mock|fixture"


def candidates(docs: DataFrame) -> DataFrame:
    """(id, path, place, finding, before, after) for every candidate of ``docs`` (id, path, text).

    ``place`` counts words from 0; ``before`` holds up to two words.
    """
    rows = docs.select("id", F.coalesce("path", F.lit("")).alias("path"), words_of(F.col("text")).alias("words"))

    def possible(w: Column, i: Column) -> Column:
        last = F.coalesce(F.get("words", i - 1), F.lit(""))
        near = F.concat_ws(" ", F.get("words", i - 2), last, w)
        assigned = (w.rlike("[=:]") | last.rlike("[=:]$")) & near.rlike(ASSIGNED)
        return ((F.length(w) >= LEAST_LENGTH) & w.rlike("[0-9]")) | w.rlike(KEY_START) | assigned

    places = F.filter(F.transform("words", lambda w, i: F.when(possible(w, i), i)), lambda i: i.isNotNull())
    beside = F.transform(
        places,
        lambda i: F.struct(
            i.alias("place"),
            F.get("words", i).alias("finding"),
            F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("before"),
            F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"),
        ),
    )
    return rows.select("id", "path", F.inline(beside))


def dictionary(docs: DataFrame) -> DataFrame:
    """Lower-case words of three or more letters that a fair share of texts use."""
    least = max(DICTIONARY_TEXTS, DICTIONARY_SHARE * docs.count())
    words = docs.select(F.explode(F.array_distinct(words_of(F.lower("text")))).alias("word")).where(F.col("word").rlike(r"^\p{L}{3,}$"))
    return words.groupBy("word").count().where(F.col("count") >= least).select("word")


def _share(pattern: str) -> Column:
    return F.regexp_count("finding", F.lit(pattern)) / F.length("finding")


FEATURES = {
    "length": lambda: F.least(F.length("finding"), F.lit(200)),
    "digits": lambda: _share("[0-9]"),
    "capitals": lambda: _share(r"\p{Lu}"),
    "marks": lambda: _share(r"[^\p{L}0-9]"),
    "letter_digit": lambda: _share(r"\p{L}(?=[0-9])") + _share(r"[0-9](?=\p{L})"),
    "case_changes": lambda: _share(r"\p{Ll}(?=\p{Lu})"),
    "repeats": lambda: _share(r"(.)(?=\1)"),
    "different": lambda: F.size(F.array_distinct(F.split("finding", ""))) / F.length("finding"),
    "covered": lambda: F.col("covered"),
    "assigned": lambda: F.col("finding").rlike("[=:].").cast("int") + F.col("before").rlike("[=:]$").cast("int"),
    "told_before": lambda: F.concat_ws(" ", "before", "finding").rlike(TELLING).cast("int"),
    "told_after": lambda: F.col("after").rlike(TELLING).cast("int"),
    "test_path": lambda: F.col("path").rlike(TESTING).cast("int"),
    "path_depth": lambda: F.size(F.split("path", "/")),
}


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with ``features``; ``words`` is the dictionary."""
    shapes = found.select("finding").distinct()
    runs = shapes.select("finding", F.explode(F.regexp_extract_all(F.lower("finding"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    covered = runs.join(words, "word").groupBy("finding").agg(F.sum(F.length("word")).alias("letters"))
    joined = found.join(covered, "finding", "left").withColumn("covered", F.coalesce("letters", F.lit(0)) / F.length("finding"))
    numbers = joined.select(*found.columns, *[f().cast("double").alias(f"_{name}") for name, f in FEATURES.items()])
    vector = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features")
    return vector.transform(numbers).select(*found.columns, "features")


def scan_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """All candidates of ``docs`` (id, path, text) with ``score`` and ``is_secret``.

    ``labelled`` has id, place and label (1: a secret) of known findings in
    ``docs``. At most ``SAMPLE`` of them, drawn by hash, train the forest. If all
    have one label, that label is everyone's score. Without any there is no forest to
    take out false alarms, and every candidate counts as a secret.
    """
    found = materialize(with_features(materialize(candidates(docs)), dictionary(docs)))
    known = labelled.where("label is not null").select("id", "place", F.col("label").cast("double").alias("label"))
    training = found.join(known, ["id", "place"]).select("label", "features", "finding", "id", "place")
    training = materialize(training.orderBy(F.xxhash64("id", "place"), "id", "place").limit(SAMPLE))
    labels = [r.label for r in training.select("label").distinct().collect()]
    if len(labels) < 2:
        scored = found.withColumn("score", F.lit(labels[0] if labels else 1.0))
    else:
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(training)
        scored = forest.transform(found).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("id", "path", "place", "finding", "score", (F.col("score") >= 0.5).alias("is_secret"))
