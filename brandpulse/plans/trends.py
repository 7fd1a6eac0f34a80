"""Daily traffic that breaks its weekly pattern, and how long visits last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import Period, day_bucket
from brandpulse.sources.storage import materialize

STRONG = 5  # deviations beyond this many times the usual one are anomalies
SKETCH_SIZE = 1_000  # ranks are then off by less than 0.4%


def traffic_anomalies(sessions: DataFrame, brands: DataFrame, period: Period) -> DataFrame:
    """Per view and day of the period: sessions, what its weekday leads to expect, and whether they differ too much.

    Medians are taken per view over its days, those without traffic included; of an
    even number of days the average of the middle two counts, rounded down.
    """
    days = brands.select("view_id", F.explode(F.sequence(F.lit(period.start), F.lit(period.end))).alias("day"))
    counts = sessions.groupBy("view_id", F.col("session_date").alias("day")).agg(F.count("*").alias("sessions"))
    series = materialize(days.join(counts, ["view_id", "day"], "left").na.fill(0, ["sessions"]).withColumn("weekday", F.weekday("day")))
    usual = series.groupBy("view_id", "weekday").agg(F.floor(F.median("sessions")).alias("expected"))
    compared = series.join(usual, ["view_id", "weekday"]).withColumn("deviation", F.col("sessions") - F.col("expected"))
    spread = compared.groupBy("view_id").agg(F.greatest(F.floor(F.median(F.abs("deviation"))), F.lit(1)).alias("spread"))
    return compared.join(spread, "view_id").select(
        "view_id", "day", "sessions", "expected", "deviation", "spread", (F.abs("deviation") > STRONG * F.col("spread")).alias("anomaly")
    )


def duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Median and 95th percentile of session seconds per view, by day and by month.

    Days are summarised in quantile sketches, and months merge those of their days.
    """
    daily = materialize(
        sessions.groupBy("view_id", day_bucket(F.col("session_date")).alias("period")).agg(
            F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("duration_s", SKETCH_SIZE).alias("durations")
        )
    )
    monthly = daily.groupBy("view_id", F.substring("period", 1, 6).alias("period")).agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations")
    )
    return daily.union(monthly).select(
        "view_id", "period", "sessions",
        *[F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).alias(name) for name, q in (("median_s", 0.5), ("p95_s", 0.95))],
    )
