"""One period from raw hits to published reports and website feed, all together or not at all.

A run writes everything into a folder of its own and reads it back. Only if the
written reports agree with the sessions they were made from, a small numbered file
names that folder as the published one. It appears in one atomic rename, so readers
see the last good publication until then, wherever a run stops. Running again
publishes a new folder in its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import Period
from brandpulse.operators.segments import hits_for_period
from brandpulse.operators.sessions import DEFAULT_TIMEOUT_MINUTES
from brandpulse.plans.export import EXPORTED
from brandpulse.plans.feed import website_feed, write_feed
from brandpulse.plans.reports import REPORTS, STANDING_DIMENSIONS, Traffic, layout, report_rows
from brandpulse.sources.ingest import QUARANTINE, VALID, judged_deliveries
from brandpulse.sources.schemas import HITS
from brandpulse.sources.sinks import read_csv, write_report
from brandpulse.sources.storage import job_tables, list_names, write_once

VIEW = "view_part"  # written reports are split by view, as two views may share a brand's name
COUNTS = ["hits_valid", "hits_quarantined", "sessions", "medium_sessions", "pageviews", "page_pageviews"]


def published_folder(spark: SparkSession, target: str) -> str | None:
    """The folder of the last publication below ``target``, if there is one."""
    names = list_names(spark, f"{target}/_live")
    return f"{target}/{spark.read.text(f'{target}/_live/{max(names)}').first()[0]}" if names else None


def _publish(spark: SparkSession, target: str, run: str) -> None:
    number = int(max(list_names(spark, f"{target}/_live"), default="0")) + 1
    write_once(spark, f"{target}/_live/{number:012d}", run)


def _write_reports(traffic: Traffic, campaigns: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each report split by view; return them as read back from their files."""
    spark, written = campaigns.sparkSession, {}
    for label, name in EXPORTED:
        rows = layout(report_rows(traffic, REPORTS[name], campaigns), REPORTS[name], keys=["view_id"])
        rows = rows.withColumnRenamed("view_id", VIEW)
        path = write_report(rows, folder, label, traffic.period, split_by=VIEW)
        written[name] = read_csv(spark, path, rows.schema)
    return written


def _compare(brands: DataFrame, judged: DataFrame, traffic: Traffic, written: dict[str, DataFrame]) -> DataFrame:
    """A row for each view: its hits, its sessions and what the written reports say of them."""
    distinct = judged.select("view_id", "hit_id", "status").repartition("view_id", "hit_id").distinct()
    hits = distinct.groupBy("view_id").agg(
        F.count_if(F.col("status") == VALID).alias("hits_valid"), F.count_if(F.col("status") == QUARANTINE).alias("hits_quarantined")
    )
    sessions = traffic.sessions.groupBy("view_id").agg(F.count("*").alias("sessions"), F.sum("page_depth").alias("pageviews"))
    medium = written["medium"].groupBy(F.col(VIEW).alias("view_id")).agg(F.sum("Sessions").alias("medium_sessions"))
    pages = written["pages"].groupBy(F.col(VIEW).alias("view_id")).agg(F.sum("Pageviews").alias("page_pageviews"))
    rows = brands.select("view_id")
    for counts in (hits, sessions, medium, pages):
        rows = rows.join(counts, "view_id", "left")
    agrees = (F.col("sessions") == F.col("medium_sessions")) & (F.col("pageviews") == F.col("page_pageviews"))
    return rows.na.fill(0, COUNTS).select("view_id", *COUNTS, agrees.alias("agrees"))


def publish_period(
    hits: DataFrame,
    brands: DataFrame,
    campaigns: DataFrame,
    placement_exports: DataFrame,
    channel_rules: DataFrame,
    placement_rules: DataFrame,
    catalog: DataFrame,
    period: Period,
    target: str,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
) -> DataFrame:
    """Make the reports and the feed of ``period`` from valid hits, and publish them if they agree.

    Returns the comparison, one row per view. If ``agrees`` is false anywhere, nothing is
    published. The run's folder holds the reports, the feed, the quarantined hits with
    their reasons, and the comparison.

    Hits are judged where they are read. Only the invalid ones are stored; sessions and
    page totals drop repeated deliveries of the others themselves.
    """
    spark, run = hits.sparkSession, f"run={uuid.uuid4().hex}"
    folder = f"{target}/{run}"
    with job_tables(spark):
        judged = judged_deliveries(hits, brands)
        valid = judged.where(F.col("status") == VALID).select(*HITS.fieldNames())
        judged.where(F.col("status") == QUARANTINE).drop("status").distinct().write.parquet(f"{folder}/quarantine")
        traffic = Traffic(
            hits_for_period(valid, period, timeout_minutes),
            brands,
            period,
            timeout_minutes=timeout_minutes,
            materialize=True,
            history=valid,
            dimensions=STANDING_DIMENSIONS,
            landing=False,
        )
        written = _write_reports(traffic, campaigns, folder)
        write_feed(website_feed(traffic, campaigns, placement_exports, channel_rules, placement_rules, catalog), f"{folder}/feed")
        compared = _compare(brands, judged, traffic, written)
        compared.write.parquet(f"{folder}/comparison")
    compared = spark.read.schema(compared.schema).parquet(f"{folder}/comparison")
    if compared.where(~F.col("agrees")).isEmpty():
        _publish(spark, target, run)
    return compared
