"""Mergeable distinct-count sketches for cheap user counts at scale.

Daily HyperLogLog sketches per view, day and medium are small and
mergeable: any coarser grain (month, view, all mediums) is a union of
stored daily sketches, so dashboards never rescan users. With
``lg_config_k = 14`` the relative standard error is about 0.8%; small
groups are counted exactly by the sketch's sparse modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_CONFIG_K = 14


def user_sketches(rows: DataFrame, keys: list, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """One HLL sketch of ``user_id`` per ``keys`` group, in column ``users_sketch``."""
    return rows.groupBy(*keys).agg(F.hll_sketch_agg("user_id", lg_config_k).alias("users_sketch"))


def merge_sketches(sketches: DataFrame, keys: list) -> DataFrame:
    """Union sketches up to a coarser grain."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("users_sketch", True).alias("users_sketch"))


def estimate(sketches: DataFrame, keys: list) -> DataFrame:
    """``approx_users`` (double) per group from its sketch."""
    return sketches.select(*keys, F.hll_sketch_estimate("users_sketch").cast("double").alias("approx_users"))
