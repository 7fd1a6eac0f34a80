"""Mixing document sources to target weights.

Each source has a weight and gets its share of a token budget, but never more
than a set number of passes over its own documents; what is cut off goes to the
other sources by weight. The target divided by the source's size is its
repetition rate. A document is taken floor(rate) times, and once more with a
probability equal to the fraction, drawn from a hash of its id and a seed.

Such draws scatter, most of all in a small source with a few long documents. So
the draws of several seeds are added up in the same pass, and each source uses
the seed that comes nearest to its target. Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.llm.common import WORD, read, spread_join
from brandpulse.sources.storage import materialize

BUDGET = 1.5
MOST_PASSES = 2.0
WEIGHTS = (5.0, 2.0, 1.0)
SEEDS = 32


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` in code point order, null last, with ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", turn)


def source_targets(sources: DataFrame, budget: float = BUDGET, most_passes: float = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size, weight).

    Sources are ordered by how soon they reach their cap. Those before the first
    that stays below it get the cap; the rest share what is left by weight.
    """
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    every = Window.partitionBy()
    capped = (
        sources.withColumn("cap", most_passes * F.col("source_size"))
        .withColumn("left", F.lit(budget) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("is_capped", F.col("cap") * F.col("left_weight") <= F.col("left") * F.col("weight"))
    )
    level = F.max(F.when(~F.col("is_capped"), F.col("left") / F.col("left_weight"))).over(every)
    target = F.when(F.col("is_capped"), F.col("cap")).otherwise(level * F.col("weight"))
    return capped.withColumn("target", target).select("source", "source_size", "weight", "target")


def copies(rate: Column, key: Column, seed: Column | int) -> Column:
    """How often to take a document: floor(rate), and one more by a seeded draw."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mix(docs: DataFrame, id_column: str = "doc_id", budget: float = BUDGET, most_passes: float = MOST_PASSES) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and the mixing plan with one row per source.

    Sizes are words; a null text has none. The plan has source, source_size,
    weight, target, rate and seed; a source without words has target and rate 0.
    A null source is a source of its own.
    """
    sized = materialize(
        docs.select(F.col(id_column), "source", F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(cycling_weights(sources), budget, most_passes)
    plan = materialize(plan.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    drawn = spread_join(sized, plan.select("source", "rate"), ["source"], F.col(id_column))
    taken = drawn.groupBy("source").agg(
        *[F.sum(F.col("size") * copies(F.col("rate"), F.col(id_column), s)).alias(f"taken_{s}") for s in range(SEEDS)]
    )
    seeds = taken.withColumnRenamed("source", "s").join(plan, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(SEEDS)])
    return sized, materialize(seeds.select(*plan.columns, F.array_min(misses)["seed"].alias("seed")))


def taken_words(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken."""
    sized, plan = mix(docs)
    rows = spread_join(sized, plan, ["source"], F.col("doc_id"))
    times = copies(F.col("rate"), F.col("doc_id"), F.col("seed"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "source", "rate")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Draws go by id and text, so that they don't depend on where a row is stored.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))
    _, plan = mix(rows.select("row", "doc.source", "doc.text"), "row")
    rows = spread_join(rows.withColumn("source", F.col("doc.source")), plan.select("source", "rate", "seed"), ["source"], F.col("row"))
    rows = rows.withColumn("times", copies(F.col("rate"), F.col("row"), F.col("seed")).cast("int")).where("times > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, with the words taken of each."""
    return taken_words(read(spark, folder, "documents"))
