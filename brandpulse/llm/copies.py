"""Exact duplicates: rows with the same text, found by hash and proven by comparison.

Texts are grouped by a 128-bit content hash. Every row of a group of two or
more is then compared with the text of the row that stays, so that texts
that only share a hash are set apart. Texts of groups are written once and
compared from there. How many groups there are depends on the data, so they are
hashed within their partition and never broadcast.
Texts of any length are compared whole.

A group may hold a large share of all rows, so each group is dealt over
buckets by row id: counts are added up per bucket first, and joins go by hash
and bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.llm.common import bucket_of, grouped, read
from brandpulse.sources.storage import materialize


def content_hash(sha256: Column) -> Column:
    """The first 128 bits of a hexadecimal SHA-256 digest."""
    return F.unhex(F.substring(sha256, 1, 32))


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Null texts count as empty. Of equal texts the row with the largest id is
    kept; a null id ranks below all others. Where that id itself repeats with the
    same text, one of its rows is kept. ``hashed`` makes the grouping hash from
    the text's SHA-256 digest.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256)).withColumn("hash", hashed(F.col("text_sha256")))
    texts = texts.withColumn("bucket", bucket_of(F.col("id")))
    placed = grouped(materialize(texts.drop("text")), ["hash"])
    alone = placed.where("group_size = 1")

    groups = placed.where("group_size > 1").select("hash", "bucket", "buckets", "keep_id").distinct()
    members = materialize(texts.join(groups.hint("shuffle_hash"), ["hash", "bucket"]))
    stays = members.where(F.col("id").eqNullSafe(F.col("keep_id"))).select(
        "hash", F.col("text").alias("kept_text"), F.explode("buckets").alias("bucket")
    )
    compared = members.join(stays.dropDuplicates(["hash", "bucket"]), ["hash", "bucket"]).select(
        "id", "text_sha256", "hash", "bucket",
        # Empty for a true copy, the text itself for one that only shares the hash.
        F.when(F.col("text") == F.col("kept_text"), "").otherwise(F.concat(F.lit("="), "text")).alias("other_text"),
    )
    copies = grouped(materialize(compared), ["hash", "other_text"])
    first = F.row_number().over(Window.partitionBy("hash", "other_text", "bucket", "id").orderBy("id")) == 1
    columns = ["id", "keep_id", "group_size", "kept", "text_sha256"]
    return (
        alone.withColumn("kept", F.lit(True)).select(columns)
        .union(copies.withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")) & first).select(columns))
        .withColumnRenamed("id", id_column)
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text: the one with the largest doc_id.

    Rows are told apart by text and id, so the documents aren't written again. Only
    where the id that stays repeats with the same text is one of its rows picked.
    """
    copied = exact_copies(docs).where("group_size > 1")
    groups = copied.groupBy("text_sha256", bucket_of(F.col("doc_id")).alias("bucket")).agg(
        F.max("keep_id").alias("keep_id"), F.count_if(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("n_stay")
    )
    groups = materialize(groups)
    rows = docs.select(
        F.struct("*").alias("doc"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), bucket_of(F.col("doc_id")).alias("bucket")
    )
    placed = rows.join(groups.hint("shuffle_hash"), ["text_sha256", "bucket"], "left")
    stays = F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    single = placed.where(F.col("n_stay").isNull() | (stays & (F.col("n_stay") == 1))).select("doc")
    if not groups.where("n_stay > 1").isEmpty():
        single = single.union(placed.where(stays & (F.col("n_stay") > 1)).groupBy("text_sha256").agg(F.any_value("doc").alias("doc")).select("doc"))
    return single.select("doc.*")


def documents_by_copy(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_copies(read(spark, folder, "documents"))
