"""Brand-level joins: labels, output groups and campaign indications.

All right-hand sides are small registry or lookup tables; one plan labels every brand's rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_LOOKUP = "N/A"


def attach_brand(rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Rows of registered views with the registry name and display name.

    Rows of other views are dropped. Views sharing a display name stay
    apart, since the key is ``view_id``.
    """
    return rows.join(brands.select("view_id", "brand", "display_name"), "view_id")


def link_brands(brands: DataFrame, brand_links: DataFrame) -> DataFrame:
    """Each view's output label: its brand group when linked, else its display name."""
    links = brand_links.select("display_name", "brand_group")
    return brands.join(links, "display_name", "left").select(
        "view_id",
        "display_name",
        F.coalesce("brand_group", "display_name").alias("label"),
    )


def indication_lookup(campaigns: DataFrame) -> DataFrame:
    """One indication per lower-cased campaign key: the smallest non-null one.

    Repeated keys (other case, other indication, exact copies) collapse, so
    the lookup never multiplies rows. White space is kept.
    """
    return campaigns.groupBy(F.lower("campaign_name").alias("campaign_key")).agg(
        F.min("indication").alias("indication")
    )


def attach_indication(rows: DataFrame, brands: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``indication`` for rows with a ``campaign`` column.

    Brands that use indications look the lower-cased campaign up (null on a
    miss); all others get ``'N/A'``. The campaign keeps its original case.
    """
    lookup = indication_lookup(campaigns)
    flagged = rows.join(brands.select("view_id", "use_indication"), "view_id")
    looked = flagged.join(lookup, F.lower(flagged["campaign"]) == lookup["campaign_key"], "left")
    return looked.withColumn(
        "indication",
        F.when(F.col("use_indication"), F.col("indication")).otherwise(F.lit(NO_LOOKUP)),
    ).drop("campaign_key", "use_indication")
