"""Quality rules kept as a ledger of failure bits.

Every text is measured once. Each rule that it fails sets one bit of a mask, and
the mask is stored with the measurements. A policy is a set of rules under a
version name: applying another policy, or asking what each rule does, needs
only the masks, not the texts.

All words of whole texts are counted. A null or empty text has no words. Repeated
rows are measured each. Further columns stay, but for those named like a result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import SPACE, once, read, words_of

# Rule name to its failure test; the place in this table is the rule's bit.
RULES: dict[str, Column | Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_passages": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "capitals": lambda: 10 * F.col("n_capitals") > 4 * F.col("word_chars"),
}
POLICIES = {
    "base": ["too_few_words", "repeated_passages"],
    "prose-1": ["too_few_words", "repeated_passages", "symbols", "word_length", "repeated_lines", "capitals"],
}


def policy_bits(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first ones included.

    ``words`` must be a stored column. Windows are compared by 64-bit hash:
    sorted with their places, equal ones lie side by side.
    """
    windows = F.transform(
        words,
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    windows = F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    repeated = once(
        windows,
        lambda s: F.filter(s, lambda w, k: (w["h"] == F.get(s, k - 1)["h"]) | (w["h"] == F.get(s, k + 1)["h"])),
    )
    places = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules read."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn("_words", words_of(F.col("_text")))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    rows = rows.withColumn("_lines", lines)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_lines": F.size("_lines"),
        "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")),
    }
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != text and c not in counts]
    return rows.select("row", *[c.cast("long").alias(name) for name, c in counts.items()]).select(*kept, *counts)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """:func:`measure` with ``failed_rules``, the bit mask of failed rules."""
    bits = [F.when(test(), F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed_rules", mask)


def passes(policy: str, mask: str = "failed_rules") -> Column:
    return F.col(mask).bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that would pass without it."""
    masks = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_bits(policy))).alias("mask")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]])
    each = masks.select("mask", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
    )


def documents_judged(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the verdict of the current policy."""
    rows = ledger(read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("prose-1").alias("kept"), "failed_rules",
    )
