"""Reports that judge the numbers: media spending, credit for goals, gaps, restatements.

All take the same reporting sessions as the standing reports, so their figures
add up to those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import Period, month_bucket
from brandpulse.operators.channels import clean_channels
from brandpulse.operators.segments import KPI_HIT, all_brand_sessions, drop_excluded, hits_for_period, report_sessions
from brandpulse.operators.sessions import DEFAULT_TIMEOUT_MINUTES, NOT_SET
from brandpulse.plans.metrics import metric, monthly_overview

DIRECT = "(none)"


def credit_completions(hits: DataFrame, brands: DataFrame, period: Period, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Goal completions per view, month and medium: by own medium and by credited medium.

    A completion on a direct visit is credited to the medium of the user's last
    visit that was not direct, however long ago, so ``hits`` must hold the whole
    history. The window sees one row per session, not per hit.
    """
    sessions = all_brand_sessions(hits, brands, timeout_minutes, dimensions=("medium",)).withColumn("medium", F.lower("medium"))
    so_far = Window.partitionBy("view_id", "user_id").orderBy("session_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brought_by = F.last(F.when(F.col("medium") != DIRECT, F.col("medium")), ignorenulls=True).over(so_far)
    sessions = sessions.withColumn("credited", F.coalesce(brought_by, "medium"))
    completed = drop_excluded(sessions.where(period.contains_date(F.col("session_date")) & F.col(KPI_HIT)))
    both = F.array(
        F.struct("medium", F.lit(1).alias("kpi"), F.lit(0).alias("kpi_credited")),
        F.struct(F.col("credited").alias("medium"), F.lit(0).alias("kpi"), F.lit(1).alias("kpi_credited")),
    )
    rows = completed.select("view_id", month_bucket(F.col("session_date")).alias("month"), F.inline(both))
    return rows.groupBy("view_id", "month", "medium").agg(F.sum("kpi").alias("kpi"), F.sum("kpi_credited").alias("kpi_credited"))


def lookup_gaps(
    sessions: DataFrame, campaigns: DataFrame, placements: DataFrame, rules: DataFrame, placement_rules: DataFrame
) -> DataFrame:
    """Campaigns, placement ids and cleaned mediums that the lookups lack, with their sessions.

    ``sessions`` are reporting sessions; they are counted per combination first,
    so the lookups meet few rows. Campaigns only matter to views that use indications.
    """
    rows = sessions.groupBy("view_id", "use_indication", "campaign", "medium", "source", "ad_content").agg(
        F.count("*").alias("sessions")
    )
    rows = clean_channels(rows, placements, rules, placement_rules)
    named = campaigns.select(F.lower("campaign_name").alias("named")).distinct()
    listed = placements.select(F.col("placement_id").alias("listed"))
    rows = rows.withColumn("campaign", F.lower("campaign"))
    rows = rows.join(named, F.col("campaign") == F.col("named"), "left").join(listed, F.col("ad_content") == F.col("listed"), "left")
    gaps = {
        "campaign": (F.col("use_indication") & F.col("named").isNull() & (F.col("campaign") != NOT_SET), "campaign"),
        "placement": (F.col("listed").isNull() & (F.col("ad_content") != NOT_SET), "ad_content"),
        "medium": (~F.col("allowed"), "medium_final"),
    }
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.when(gap, F.col(value)).alias("value")) for kind, (gap, value) in gaps.items()])
    each = rows.select("view_id", "sessions", F.inline(found)).where("value is not null")
    return each.groupBy("view_id", "kind", "value").agg(F.sum("sessions").alias("sessions"))


def placement_performance(ads: DataFrame, sessions: DataFrame, placements: DataFrame) -> DataFrame:
    """Per view and placement id: what was delivered, and the visits and completions it brought.

    ``ads`` are delivery rows, one per event; ``sessions`` are reporting sessions,
    whose ad content is a placement id. Counts are 0 where one side has no row.
    """
    delivered = ads.groupBy("view_id", F.coalesce("placement_id", F.lit(NOT_SET)).alias("placement_id")).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    visits = sessions.where(F.col("ad_content") != NOT_SET).groupBy("view_id", F.col("ad_content").alias("placement_id"))
    brought = visits.agg(*[metric(m, sessions.columns) for m in ("sessions", "users", "kpi")]).withColumnRenamed("users", "uvs")
    both = delivered.join(brought, ["view_id", "placement_id"], "full").na.fill(0)
    rate = F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
    return both.join(placements, "placement_id", "left").select(
        "view_id", "placement_id", "placement", "impressions", "clicks", rate.alias("click_rate"), "sessions", "uvs", "kpi"
    )


def restated_months(hits: DataFrame, brands: DataFrame, period: Period, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Each month's figures from the hits received by its end, beside those from all hits.

    Sessions are formed anew from each set of hits. A closed month reads only the
    hits from its own start on that came in time, so every hit is read about twice.
    """

    def figures(received: DataFrame, part: Period, suffix: str) -> DataFrame:
        kept = report_sessions(hits_for_period(received, part, timeout_minutes), brands, part, timeout_minutes, dimensions=())
        rows = monthly_overview(kept, ["sessions", "users", "pageviews", "kpi"]).withColumnRenamed("users", "uvs")
        return rows.withColumnsRenamed({c: f"{c}_{suffix}" for c in ("sessions", "uvs", "pageviews", "kpi")})

    closed = reduce(
        DataFrame.union, [figures(hits.where(F.col("received_at") < m.ends_at()), m, "closed") for m in period.months()]
    )
    both = closed.join(figures(hits, period, "now"), ["view_id", "month"], "full").na.fill(0)
    return both.select("view_id", "month", *[f"{c}_{s}" for c in ("sessions", "uvs", "pageviews", "kpi") for s in ("closed", "now")])
