"""The website feed: overview, medium and top-pages rows in one 19-column layout.

Three branches over one sessionization:

* overview rows: the monthly overview report, with returning visits;
* medium rows: the cleaned, redistributed, gap-free medium by device grid;
* top-pages rows: curated catalog pages that had traffic.

Each branch is projected into the same fixed schema (typed nulls where a
row kind has no value) and the three are stacked with ``unionByName``.
Rows are keyed by ``view_id``; ``Brand`` carries the display name, so two
views sharing a display name stay separate rows. The feed is written
partitioned by brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import Period
from brandpulse.operators import channels, pages
from brandpulse.plans.reports import REPORTS, Traffic, report_rows
from brandpulse.sources.exports import read_placements
from brandpulse.sources.storage import materialize
from brandpulse.sources.sinks import CSV_OPTIONS

DATA_TYPE = "Website"
DEFAULT_SOURCE_ID = "website"

FEED_COLUMNS = [
    ("MediaDate", "date"),
    ("Brand", "string"),
    ("Data Type", "string"),
    ("Category1", "string"),
    ("Category2", "string"),
    ("Category3", "string"),
    ("Visits", "bigint"),
    ("Bounces", "bigint"),
    ("VisitDuration", "bigint"),
    ("UniqueVisitorsCustom", "bigint"),
    ("NewVisits", "bigint"),
    ("ReturningVisits", "bigint"),
    ("Pageviews", "bigint"),
    ("PageViewsCustom2P", "bigint"),
    ("PageViewsCustom3P", "bigint"),
    ("DataSourceID", "string"),
    ("SocialValues", "bigint"),
    ("Category4", "string"),
    ("PagePathVisits", "bigint"),
]


def feed_layout(rows: DataFrame, values: dict[str, Column], source_id: str) -> DataFrame:
    """Project rows into the feed schema; columns not in ``values`` are typed nulls."""
    fixed = {"Data Type": F.lit(DATA_TYPE), "DataSourceID": F.lit(source_id)}
    out = [F.col("view_id")]
    for name, kind in FEED_COLUMNS:
        expr = values.get(name, fixed.get(name, F.lit(None)))
        out.append(expr.cast(kind).alias(name))
    return rows.select(*out)


def _media_date(period: Period, month: Column | None = None) -> Column:
    start = F.lit(period.start)
    if month is None:
        return start
    return F.greatest(start, F.to_date(month, "yyyyMM"))


def feed_overview(traffic: Traffic, source_id: str = DEFAULT_SOURCE_ID) -> DataFrame:
    """Overview rows: one per brand view and month of the period."""
    rows = report_rows(traffic, REPORTS["overview"]).join(
        traffic.brands.select("view_id", "display_name"), "view_id"
    )
    return feed_layout(
        rows,
        {
            "MediaDate": _media_date(traffic.period, F.col("month")),
            "Brand": F.col("display_name"),
            "Category1": F.lit("Overview"),
            "Visits": F.col("sessions"),
            "Bounces": F.col("bounces"),
            "VisitDuration": F.col("session_duration"),
            "UniqueVisitorsCustom": F.col("users"),
            "NewVisits": F.col("new_users"),
            "ReturningVisits": F.col("users") - F.col("new_users"),
            "Pageviews": F.col("pageviews"),
            "PageViewsCustom2P": F.col("pv2"),
            "PageViewsCustom3P": F.col("pv3"),
        },
        source_id,
    )


def medium_grid(
    traffic: Traffic,
    campaigns: DataFrame,
    placement_exports: DataFrame,
    channel_rules: DataFrame,
    placement_rules: DataFrame,
) -> DataFrame:
    """The redistributed, zero-filled medium by device grid of every brand."""
    rows = report_rows(traffic, REPORTS["medium"], campaigns).withColumnRenamed("users", "uvs")
    clean = materialize(
        channels.clean_channels(rows, read_placements(placement_exports), channel_rules, placement_rules)
    )
    grid = channels.complete_grid(channels.medium_device_totals(clean), channel_rules)
    return channels.add_attributed(grid, channels.reattribute(clean))


def feed_medium(grid: DataFrame, traffic: Traffic, source_id: str = DEFAULT_SOURCE_ID) -> DataFrame:
    """Medium rows: one per brand, allowed medium and device."""
    rows = grid.join(traffic.brands.select("view_id", "display_name"), "view_id")
    return feed_layout(
        rows,
        {
            "MediaDate": _media_date(traffic.period),
            "Brand": F.col("display_name"),
            "Category1": F.col("medium"),
            "Category2": F.col("device"),
            "Category3": F.lit("Medium"),
            "Visits": F.col("sessions"),
            "UniqueVisitorsCustom": F.col("uvs"),
        },
        source_id,
    )


def top_pages(traffic: Traffic, catalog: DataFrame) -> DataFrame:
    """Catalog pages with traffic in the period and their pageviews."""
    totals = pages.pageviews_by_clean_url(traffic.hits, traffic.members)
    return pages.match_page_catalog(pages.read_page_catalog(catalog), totals)


def feed_top_pages(matched: DataFrame, traffic: Traffic, source_id: str = DEFAULT_SOURCE_ID) -> DataFrame:
    """Top-pages rows: one per brand and catalog page that had traffic."""
    rows = matched.join(traffic.brands.select("view_id", "display_name"), "view_id")
    return feed_layout(
        rows,
        {
            "MediaDate": _media_date(traffic.period),
            "Brand": F.col("display_name"),
            "Category1": F.lit("Top Pages"),
            "Category2": F.col("title"),
            "Category3": F.col("clean_url"),
            "Pageviews": F.col("pageviews"),
        },
        source_id,
    )


def website_feed(
    traffic: Traffic,
    campaigns: DataFrame,
    placement_exports: DataFrame,
    channel_rules: DataFrame,
    placement_rules: DataFrame,
    catalog: DataFrame,
    source_id: str = DEFAULT_SOURCE_ID,
) -> DataFrame:
    """The whole feed for all brands: overview, medium and top-pages rows stacked."""
    grid = medium_grid(traffic, campaigns, placement_exports, channel_rules, placement_rules)
    return (
        feed_overview(traffic, source_id)
        .unionByName(feed_medium(grid, traffic, source_id))
        .unionByName(feed_top_pages(top_pages(traffic, catalog), traffic, source_id))
    )


def write_feed(feed: DataFrame, target: str) -> None:
    """Write the feed as headed CSV, one folder per brand and view.

    Two views may share a brand's name, so the view tells their rows apart.
    """
    (
        feed.withColumn("brand_part", F.col("Brand"))
        .withColumnRenamed("view_id", "view_part")
        .repartition("brand_part", "view_part")
        .write.mode("overwrite")
        .partitionBy("brand_part", "view_part")
        .options(**CSV_OPTIONS)
        .csv(target)
    )
