"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.sources.storage import materialize

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Texts are worked on in slices of about this many characters, so that the
# arrays of one slice stay small whatever the batch holds. A longer text is a
# slice of its own.
SLICE_CHARS = 1_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold at most ``limit`` characters, or one text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], by: Column, salts: int = 32) -> DataFrame:
    """Left join of many rows to one summary row per key, null keys included.

    A key may hold a large share of ``left``. Its rows are dealt over ``salts``
    join keys by the hash of ``by``, and the summary rows are repeated as often.
    """
    dealt = left.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    copies = copies.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = dealt["_salt"] == copies["_salt"]
    for k in keys:
        on = on & dealt[k].eqNullSafe(copies[f"_right_{k}"])
    return dealt.join(copies, on, "left").drop(copies["_salt"]).drop("_salt", *[f"_right_{k}" for k in keys])


BUCKETS = 64


def bucket_of(id_: Column) -> Column:
    return F.pmod(F.xxhash64(id_), F.lit(BUCKETS)).cast("int")


def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``keep_id``, the largest ``id`` of their group, and ``group_size``.

    ``rows`` have columns ``id`` and ``bucket`` (see :func:`bucket_of`). A group may
    hold a large share of them, so counts are added up by bucket first, and each
    bucket of a group is joined on its own. ``buckets`` lists those of the group.
    """
    parts = rows.groupBy(*keys, "bucket").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    groups = parts.groupBy(*keys).agg(
        F.max("top").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_set("bucket").alias("buckets")
    )
    return rows.join(groups.withColumn("bucket", F.explode("buckets")), [*keys, "bucket"])


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every row of ``docs`` as a struct, with a number of its own.

    Written once, because numbers given while reading depend on how the files are
    split, and that can change when an executor is lost. Inside the struct, columns
    of ``docs`` can't clash with those that an operator adds.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` (see :func:`numbered`) whose ``row`` is not in ``dropped``.

    ``dropped`` is written first: Spark then knows its size and broadcasts a small one.
    """
    return rows.join(materialize(dropped.select("row")), "row", "left_anti").select("doc.*")


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` ids with their 0/1 label, none held out, drawn by hash.

    An id labelled more than once counts as 1 if any of its labels is.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    return known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
