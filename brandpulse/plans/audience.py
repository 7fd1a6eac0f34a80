"""Who comes back, and through which channels: reports that follow users, not visits.

All take reporting sessions and shrink them to one small row or sketch for each user
or group before anything is compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import Period, month_bucket
from brandpulse.operators.segments import KPI_HIT
from brandpulse.sources.storage import materialize

LG_ENTRIES = 14  # a sketch keeps 2**14 users; below that it is exact, above its error is about 1%
EVERY = "(all)"


def audience_overlap(sessions: DataFrame) -> DataFrame:
    """Per view and pair of its mediums: estimated users of both, and of either.

    Theta sketches can be intersected, so each medium's users are read once,
    however many pairs there are.
    """
    users = sessions.groupBy("view_id", F.lower("medium").alias("medium")).agg(F.theta_sketch_agg("user_id", LG_ENTRIES).alias("users"))
    users = materialize(users)
    a, b = (users.select("view_id", F.col("medium").alias(f"medium_{x}"), F.col("users").alias(x)) for x in "ab")
    pairs = a.join(b, "view_id").where("medium_a < medium_b")
    return pairs.select(
        "view_id", "medium_a", "medium_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared_users"),
        F.theta_sketch_estimate(F.theta_union("a", "b", LG_ENTRIES)).cast("double").alias("either_users"),
    )


def retention_cohorts(sessions: DataFrame, period: Period) -> DataFrame:
    """Per view, week of users' first visit and later week: how many of them returned.

    ``session_seq`` must count from the users' first session ever. A user's weeks
    are bits of one number, so the period may span 63 weeks.
    """
    monday = period.start - dt.timedelta(days=period.start.weekday())
    last = (period.end - monday).days // 7
    if last > 62:
        raise ValueError("the period spans more than 63 weeks")
    week = F.floor(F.date_diff("session_date", F.lit(monday)) / 7).cast("int")
    weeks = sessions.withColumn("week", week).groupBy("view_id", "user_id").agg(
        F.bit_or(F.expr("shiftleft(1L, week)")).alias("active"), F.min(F.when(F.col("session_seq") == 1, F.col("week"))).alias("first")
    )
    alike = weeks.where("first is not null").groupBy("view_id", "first", "active").count()
    each = alike.withColumn("weeks_later", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("first"))))
    back = F.when(F.getbit("active", F.col("first") + F.col("weeks_later")) == 1, F.col("count")).otherwise(0)
    rows = each.groupBy("view_id", "first", "weeks_later").agg(F.sum("count").alias("cohort_users"), F.sum(back).alias("returned_users"))
    return rows.select(
        "view_id", F.date_add(F.lit(monday), F.col("first") * 7).alias("cohort_week"), "weeks_later",
        "cohort_users", "returned_users", (F.col("returned_users") / F.col("cohort_users")).alias("retention"),
    )


def group_overview(sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures by label and month, and over all labels, all months and both, each user counted once.

    ``labels`` has view_id and label. Users are first summed up by label and month, then by
    the row they count in, so the row of everything is spread over all tasks, too.
    """
    named = sessions.join(labels.select("view_id", "label"), "view_id")
    figures = {"sessions": F.count("*"), "pageviews": F.sum("page_depth"), "kpi": F.count_if(F.col(KPI_HIT))}
    users = named.groupBy("label", month_bucket(F.col("session_date")).alias("month"), "user_id").agg(*[f.alias(n) for n, f in figures.items()])
    rows = F.array(*[F.struct(label.alias("label"), month.alias("month")) for label in (F.col("label"), F.lit(EVERY)) for month in (F.col("month"), F.lit(EVERY))])
    each = users.select(F.inline(rows), "user_id", *figures).groupBy("label", "month", "user_id").agg(*[F.sum(n).alias(n) for n in figures])
    return each.groupBy("label", "month").agg(F.sum("sessions").alias("sessions"), F.count("*").alias("uvs"), F.sum("pageviews").alias("pageviews"), F.sum("kpi").alias("kpi"))
