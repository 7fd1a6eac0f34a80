"""Document quality from the text, the site and the section it comes from.

A naive Bayes model over a few text measures says how much the text itself
speaks for good quality. Sites and their sections have rates of good
documents of their own: each is the average of its documents' probabilities,
shrunk toward the level above it, so that a site with few documents stays
near the overall rate. A document's score joins the text's evidence with its
section's rate.

Null texts count as empty; null sites and sections are a site and section of
their own. Repeated rows count as often as they occur. Texts of any length are
measured whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import held_out, labelled_sample, read, spread_join, words_of
from brandpulse.sources.storage import materialize

# Labelled texts to learn from, at most.
SAMPLE = 20_000
LEAST_SCORE = 0.5


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with the binned measures that the classifier reads."""
    kept = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("_text")).withColumn("_words", words_of(F.col("_text")))
    n = F.greatest(F.size("_words"), F.lit(1))
    different = F.greatest(F.size(F.array_distinct("_words")), F.lit(1))

    def per_word(pattern: str) -> Column:
        # As if ten plain words followed, so that a capital in a short text says little.
        return F.least(F.floor(4 * F.sqrt(F.regexp_count("_text", F.lit(pattern)) / (n + 10))), F.lit(12))

    bins = {
        "length": F.floor(F.log2(F.size("_words") + F.lit(1))),
        "symbols": per_word(r"[^\p{L}\p{N}\s.,;:()'\"?-]"),
        "capitals": per_word(r"\p{Lu}"),
        "variety": F.floor(20 * F.log(different + 1) / F.log(n + 1)),
        "word_length": F.least(F.floor(F.length("_text") / n), F.lit(30)),
    }
    measured = rows.select("row", F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("int").alias("bin")) for k, v in bins.items()]).alias("bins"))
    return measured.select(*[F.col("row")[c].alias(c) for c in kept], "bins")


def learn_evidence(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[Column, float]:
    """The text's log-odds of good quality as a column of ``bins``, and the overall rate."""
    drawn = F.broadcast(labelled_sample(labels, "quality", sample))  # bounded by ``sample``
    # Written first, so that only these texts are measured.
    measured = text_measures(materialize(docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "label")))
    counts = measured.select("label", F.inline("bins")).groupBy("measure", "bin").agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")
    )
    rows = counts.collect()  # one row for each bin, at most some dozens
    good, bad = (sum(r[k] for r in rows if r.measure == "length") for k in ("good", "bad"))  # each text once
    table = {f"{r.measure} {r.bin}": math.log((r.good + 1) / (good + 10)) - math.log((r.bad + 1) / (bad + 10)) for r in rows}
    odds = F.create_map(*[F.lit(x) for item in {"": 0.0, **table}.items() for x in item])
    evidence = F.aggregate(
        "bins", F.lit(0.0), lambda sum_, b: sum_ + F.coalesce(F.try_element_at(odds, F.concat_ws(" ", b["measure"], b["bin"])), F.lit(0.0))
    )
    return evidence, (good + 1) / (good + bad + 2)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _chance(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _strength(groups: DataFrame, rate: str) -> float:
    """How many documents the level above counts for, by how much groups differ.

    From the variance of group averages beyond what chance gives.
    """
    weight = F.sum("n")
    row = groups.agg(
        (F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col(rate), F.lit(2))) / weight).alias("spread"),
        (F.sum(F.col(rate) * (1 - F.col(rate))) / weight).alias("by_chance"),
        (F.sum(F.col("n") * F.col(rate) * (1 - F.col(rate))) / weight).alias("variance"),
    ).first()
    if not row.variance:
        return 1.0
    return max(1.0, row.variance / max(row.spread - row.by_chance, 1e-6 * row.variance) - 1)


def group_rates(texts: DataFrame, overall: float) -> DataFrame:
    """(site, section, site_rate, section_rate) from rows of (site, section, evidence)."""
    chance = _chance(F.col("evidence") + math.log(overall / (1 - overall)))
    sections = materialize(texts.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("good")))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("overall", F.lit(overall))
    k = _strength(sites, "overall")
    sites = sites.select(F.col("site").alias("of"), ((F.col("good") + k * F.col("overall")) / (F.col("n") + k)).alias("site_rate"))
    below = materialize(sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of"))
    k = _strength(below, "site_rate")
    return materialize(below.select("site", "section", "site_rate", ((F.col("good") + k * F.col("site_rate")) / (F.col("n") + k)).alias("section_rate")))


def score_quality(docs: DataFrame, labels: DataFrame, site: str, section: str, carry: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: the column ``carry``, evidence, site_rate, section_rate, score and kept.

    Learns from the texts of ``docs`` that have labels. Without any, all scores are
    one half and every document is kept. Texts are measured once for the rates and
    again for the scores, which costs less than writing and joining all rows.
    """
    evidence, overall = learn_evidence(docs, labels)
    parts = docs.select(F.col(carry).alias("carried"), F.col(site).alias("site"), F.col(section).alias("section"), "text")
    texts = text_measures(parts).select("carried", "site", "section", evidence.alias("evidence"))
    rates = group_rates(texts.drop("carried"), overall)
    score = _chance(F.col("evidence") + _logit(F.col("section_rate")))
    scored = spread_join(texts, rates, ["site", "section"], F.col("carried"))
    return scored.select(F.col("carried").alias(carry), "evidence", "site_rate", "section_rate", score.alias("score"), (F.round(score, 9) >= LEAST_SCORE).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those the quality score rejects."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", "lang", "text")
    return score_quality(rows, labels, "source", "lang", "doc").where("kept").select("doc.*")


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; its source is the site, its language the section."""
    docs = read(spark, folder, "documents")
    scored = score_quality(docs, read(spark, folder, "labels"), "source", "lang")
    return scored.select("doc_id", held_out().alias("held_out"), "evidence", "site_rate", "section_rate", "score", "kept")
