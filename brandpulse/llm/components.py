"""Connected components of a large graph by alternating star steps.

Each step hangs the neighbours of a node onto the largest of them, first those
below the node, then those above it, until every component is a star. Few
rounds are needed even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.common import bucket_of, grouped
from brandpulse.sources.storage import materialize


def _neighbours(edges: DataFrame) -> DataFrame:
    """Edges (node, id) with ``top``, the largest of the node and its neighbours."""
    near = grouped(edges.withColumn("bucket", bucket_of(F.col("id"))), ["node"])
    return near.select("node", "id", F.greatest("node", "keep_id").alias("top"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, id) that is not its component's largest.

    Nodes are integers. Nodes without an edge have no row.
    """
    pairs = edges.where("node <> id").select(F.least("node", "id").alias("node"), F.greatest("node", "id").alias("id"))
    pairs = materialize(pairs.distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("id", "node"))
        large = _neighbours(both).where("id < node").select(F.col("id").alias("node"), F.col("top").alias("id"))
        up = _neighbours(large.where("node <> id").distinct())
        small = up.where("id <> top").select(F.col("id").alias("node"), F.col("top").alias("id"))
        pairs = materialize(small.union(up.select("node", F.col("top").alias("id"))).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "id").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs.select("node", F.col("id").alias("root"))
        before = state
