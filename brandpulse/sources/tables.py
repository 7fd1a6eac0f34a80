"""Readers for the input tables.

Every read passes an explicit schema. Whether a join broadcasts a lookup table is
left to Spark, which goes by its size in bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one parquet per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one data folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def hits(self) -> DataFrame:
        return self.read("hits")

    def ad_events(self) -> DataFrame:
        return self.read("ad_events")

    def brands(self) -> DataFrame:
        return self.read("brands")

    def brand_links(self) -> DataFrame:
        return self.read("brand_links")

    def campaigns(self) -> DataFrame:
        return self.read("campaigns")

    def channel_rules(self) -> DataFrame:
        return self.read("channel_rules")

    def placement_rules(self) -> DataFrame:
        return self.read("placement_rules")

    def page_catalog(self) -> DataFrame:
        return self.read("page_catalog")

    def placement_exports(self) -> DataFrame:
        return self.read("placement_exports")


def read_brands(tables: Tables) -> DataFrame:
    """The brand registry, all seven columns, as a table."""
    return tables.brands().select(*schemas.BRANDS.fieldNames())


def read_campaigns(tables: Tables) -> DataFrame:
    """Campaign lookup: lower-cased key (white space kept) and indication.

    Repeated rows and keys are kept here; :func:`brandpulse.operators.brands.
    indication_lookup` reduces them to one indication per key.
    """
    return tables.campaigns().select(
        F.lower("campaign_name").alias("campaign"), F.col("indication")
    )
