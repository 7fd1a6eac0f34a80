"""Ingestion of raw collector hits and ad-server delivery rows.

Each ingest drops repeated deliveries, splits off invalid rows with a
reason, and stores everything in one pass: the table is partitioned by a
``status`` column (``valid`` or ``quarantine``) and then by date, so clean
rows and quarantine come out of one shuffle and one write. Writes are
``overwrite``, so a rerun over the same input replaces its output.

Before writing, rows are range-partitioned on ``(date, id)``: copies of a
row land in the same task (so de-duplication needs no further shuffle),
partitions are balanced even when one day is huge, and each task writes
files for only a few dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.sources import schemas

VALID, QUARANTINE = "valid", "quarantine"
HIT_TYPES = ["pageview", "event", "timing"]
MAX_LATENESS_DAYS = 30


def hit_problem(brand_view: Column) -> Column:
    """Why a hit is invalid, or null when it is valid.

    ``brand_view`` is the registry's view id after a left join (null when
    the view is unknown).
    """
    earliest = F.col("received_at") - F.expr(f"INTERVAL {MAX_LATENESS_DAYS} DAYS")
    return (
        F.when(brand_view.isNull(), F.lit("unknown view"))
        .when(~F.coalesce(F.col("hit_type").isin(HIT_TYPES), F.lit(False)), F.lit("unknown hit type"))
        .when(F.col("ts") < earliest, F.lit("ts more than 30 days before receipt"))
        .when(F.col("ts") > F.col("received_at"), F.lit("ts after receipt"))
    )


def classify_hits(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct hits with ``status``, ``reason`` and ``hit_date`` (date of ts)."""
    dated = hits.select(*schemas.HITS.fieldNames()).withColumn("hit_date", F.to_date("ts"))
    return _judged(dated.repartitionByRange("hit_date", "hit_id").distinct(), brands)


def _judged(hits: DataFrame, brands: DataFrame) -> DataFrame:
    views = brands.select(F.col("view_id").alias("known_view"))
    tagged = hits.join(views, hits["view_id"] == views["known_view"], "left")
    reason = hit_problem(F.col("known_view"))
    return tagged.select(
        *schemas.HITS.fieldNames(),
        "hit_date",
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )


def judged_deliveries(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Hits as :func:`classify_hits` returns them, but repeated deliveries stay, so no hit is moved."""
    return _judged(hits.withColumn("hit_date", F.to_date("ts")), brands)


def valid_deliveries(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Hits that pass validation, with the hits columns; repeated deliveries stay, so no hit is moved."""
    return judged_deliveries(hits, brands).where(F.col("status") == VALID).select(*schemas.HITS.fieldNames())


def ingest_hits(hits: DataFrame, brands: DataFrame, target: str) -> None:
    """Store valid hits and quarantine under ``target``, by status and date."""
    classify_hits(hits, brands).write.mode("overwrite").partitionBy("status", "hit_date").parquet(target)


def read_ingested(spark: SparkSession, target: str, columns: list[str], status: str = VALID) -> DataFrame:
    """Read back one side of an ingested table; partition pruning skips the other."""
    df = spark.read.parquet(target).where(F.col("status") == status)
    return df.select(*columns, "reason") if status == QUARANTINE else df.select(*columns)


def classify_ad_events(ad_events: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct delivery rows with ``status``, ``reason`` and ``ad_month`` (yyyy-MM)."""
    views = brands.select(F.col("view_id").alias("known_view"))
    dated = ad_events.select(*schemas.AD_EVENTS.fieldNames()).withColumn(
        "ad_month", F.date_format("ts", "yyyy-MM")
    )
    unique = dated.repartitionByRange("ad_month", "ad_event_id").distinct()
    tagged = unique.join(views, unique["view_id"] == views["known_view"], "left")
    reason = F.when(F.col("known_view").isNull(), F.lit("unknown view"))
    return tagged.select(
        *schemas.AD_EVENTS.fieldNames(),
        "ad_month",
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )


def ingest_ad_events(ad_events: DataFrame, brands: DataFrame, target: str) -> None:
    """Store delivery rows of known views and quarantine under ``target``, by month."""
    classify_ad_events(ad_events, brands).write.mode("overwrite").partitionBy("status", "ad_month").parquet(target)


# DuckDB statements stating which rows each ingest keeps.
VALID_HITS_SQL = """
select distinct on (h.hit_id) h.*
from hits h
where h.view_id in (select view_id from brands)
  and h.hit_type in ('pageview', 'event', 'timing')
  and h.ts between h.received_at - interval 30 day and h.received_at
"""

VALID_AD_EVENTS_SQL = """
select distinct on (ad_event_id) * from ad_events
where view_id in (select view_id from brands)
"""
