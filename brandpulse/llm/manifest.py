"""A Merkle manifest: one root digest that vouches for every row of a dataset.

Rows are the leaves. Those of one part of the dataset (a source, say) form a tree
of their own, in order of their ids: every three neighbouring nodes are hashed into
their parent, until one node is left. The parts' roots form another tree in the
same way, and its root stands for the dataset. A row's proof is the siblings on
its way to the root. Whoever holds the root can check the row by them alone.

Each level is one grouped aggregate that spreads the children of a parent into
columns, one for each slot. All columns joined give the parent's hash; all but
its own give a child's siblings. On the way back down, parents hand their proofs
to their children. A part may hold a large share of all rows: neighbours are
numbered in ranges of rows, so no task sees a whole part.

Null values have a digest of their own, and rows with a null part form the first
part. Rows with equal or null ids are ordered by their digests; repeated rows are
leaves of their own. An only row is its part's root. An empty table has no rows
and no root. Long texts are hashed where they are read and don't move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.sources.storage import materialize

FANOUT = 3
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
PROOF = "array<struct<before: string, after: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 over values, each told by its length in bytes, so that none runs into the next."""

    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``tree``, and ``size``, its number of rows."""
    ranges = materialize(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("tree", "range").count().select(
        "tree", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"), F.sum("count").over(tree).alias("size")
    )
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranges.withColumn("place", place).join(counts, ["tree", "range"]).withColumn("place", F.col("place") + F.col("before"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees, lowest first, and each tree's root and height.

    ``nodes`` has tree, size, place, node and carried.
    """
    levels: list[DataFrame] = []
    roots = []
    while True:
        slot = F.col("place") % FANOUT
        payload = F.struct(*[c for c in ("node", "carried") if c in nodes.columns])
        parents = nodes.groupBy(
            "tree", (F.col("size") == 1).alias("lone"), F.ceil(F.col("size") / FANOUT).alias("size"), F.floor(F.col("place") / FANOUT).alias("place")
        )
        level = materialize(parents.agg(*[F.any_value(F.when(slot == i, payload), True).alias(s) for i, s in enumerate(SLOTS)]))
        levels.append(level)
        hashed = F.sha2(F.concat_ws("", *[F.col(s)["node"] for s in SLOTS]), 256)
        nodes = level.select("tree", "size", "place", F.when(F.col("lone"), F.col(SLOTS[0])["node"]).otherwise(hashed).alias("node"))
        roots.append(nodes.where("size = 1").select("tree", "node", F.lit(len(levels)).alias("height")))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return levels, reduce(DataFrame.union, roots)


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(node, carried, root, proof) of every leaf; ``tops`` has tree, height, root and the root's proof."""
    reached = None
    for height in range(len(levels), 0, -1):
        ended = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "root", "proof")
        reached = ended if reached is None else reached.union(ended)
        nodes = [F.coalesce(F.col(s)["node"], F.lit("")) for s in SLOTS]
        children = []
        for i, s in enumerate(SLOTS):
            step = F.struct(F.concat(F.lit(""), *nodes[:i]).alias("before"), F.concat(F.lit(""), *nodes[i + 1 :]).alias("after"))
            proof = F.when(F.col("lone"), F.col("proof")).otherwise(F.concat(F.array(step), "proof"))
            children.append(F.struct((F.col("place") * FANOUT + i).alias("place"), F.col(s).alias("child"), proof.alias("proof")))
        below = levels[height - 1].join(reached, ["tree", "place"]).select("tree", "root", F.inline(F.array(*children))).where("child is not null")
        reached = below.select("tree", "place", "root", "proof")
    return below.select("child.*", "root", "proof")


def manifest(docs: DataFrame, columns: list[str], part: str, order: str, carry: list[Column]) -> DataFrame:
    """Per row of ``docs``: the columns ``carry``, leaf, proof, subroot (of its ``part``) and root.

    Leaves are digests of ``columns``, in ascending ``order`` within their part.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("order"),
        digest(*map(F.col, columns)).alias("node"), F.struct(*carry).alias("carried"), F.monotonically_increasing_id().alias("row"),
    )
    levels, subroots = _climb(_in_order(materialize(leaves), ["order", "node", "row"]))
    parts = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "node", F.struct("tree", "height").alias("carried"))
    upper, roots = _climb(_in_order(parts, ["part"]))
    top = roots.select("tree", "height", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    known = materialize(_descend(upper, top))  # a row for each part
    tops = known.select("carried.*", F.struct(F.col("node").alias("subroot"), "root").alias("root"), "proof")
    return _descend(levels, tops).select("carried.*", F.col("node").alias("leaf"), "proof", "root.*")
