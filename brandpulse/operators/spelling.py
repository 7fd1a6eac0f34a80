"""Repair of mistyped medium labels.

A label one edit away from a known one is taken for it: one character too many,
missing or replaced, or two neighbours swapped. Labels within one edit share a text
that either becomes by losing at most one character. Such texts are joined by
equality, so no label is compared with all known ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.operators.sessions import NOT_SET


def known_labels(rules: DataFrame) -> DataFrame:
    """(label): the mediums that the channel rules know, and ``display``."""
    named = rules.where(F.col("rule_kind").isin("allowed", "medium_map")).select(F.lower("match_value").alias("label"))
    return named.union(rules.sparkSession.createDataFrame([("display",)], "label string")).distinct()


def _shortened(text: Column) -> Column:
    """The text, and the text without each of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_distinct(
        F.array_prepend(F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))), text)
    )


def one_edit(a: Column, b: Column) -> Column:
    """True if one edit turns ``a`` into ``b``."""

    def swapped(i: Column) -> Column:
        rest = F.substring(a, i + 2, F.length(a))
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), rest) == b

    swap = (F.length(a) > 1) & (F.levenshtein(a, b) == 2) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return (F.levenshtein(a, b) == 1) | swap


def repaired_mediums(sent: DataFrame, labels: DataFrame) -> DataFrame:
    """(medium_sent, medium) for the labels ``sent``; the first of several known ones in code point order."""
    longest = F.broadcast(labels.agg(F.max(F.length("label")).alias("longest")))  # one row
    unknown = sent.distinct().where(F.col("medium_sent") != NOT_SET).join(labels, F.col("medium_sent") == F.col("label"), "left_anti")
    near = unknown.join(longest, F.length("medium_sent") <= F.col("longest") + 1).select("medium_sent", F.explode(_shortened(F.col("medium_sent"))).alias("part"))
    parts = labels.select("label", F.explode(_shortened(F.col("label"))).alias("part"))
    pairs = near.join(parts, "part").select("medium_sent", "label").distinct().where(one_edit(F.col("medium_sent"), F.col("label")))
    meant = pairs.groupBy("medium_sent").agg(F.min("label").alias("meant"))
    return sent.distinct().join(meant, "medium_sent", "left").select("medium_sent", F.coalesce("meant", "medium_sent").alias("medium"))
