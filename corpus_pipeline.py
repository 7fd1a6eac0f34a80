"""Training-data pipeline: from raw documents to a mixed, encoded corpus.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.llm import copies, mixing, near, pieces, quality
from brandpulse.llm.common import read
from brandpulse.sources.storage import finished


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality, learned from the folder's labels."""
    return quality.good_documents(docs, read(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return copies.one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target sizes."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids, and the text that they decode to."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each writes its output and removes its other tables."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = finished(spark, lambda: stage(spark, docs, folder))
    return docs
