"""Session metrics as aggregate expressions.

Every metric is a function of session rows (from
:func:`brandpulse.operators.segments.report_sessions`), so any set of them
is computed by one ``groupBy().agg()``: one pass, map-side partial
aggregation, and Catalyst prunes the metrics a query does not select.

Definitions:

* ``sessions``: number of sessions.
* ``users``: exact distinct ``user_id``; not additive across groups.
* ``new_users``: sessions that are the user's first on the view.
* ``bounces``: sessions with exactly one hit.
* ``pageviews``: pageviews of the sessions, dated by the session start.
* ``session_duration``: sum of whole session seconds.
* ``pages_per_session``: pageviews / sessions, a ratio of totals.
* ``avg_time_on_page``: mean seconds from a pageview to the next pageview
  of its session, over pageviews that have one; 0 when none has. A
  session's gaps add up to its last minus first pageview time, so this is
  total ``page_time_us`` over total ``max(page_depth - 1, 0)``.
* ``kpi``: sessions that completed the brand's KPI goal.
* ``pv2``, ``pv3``: sessions with at least two or three pageviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import day_bucket, month_bucket


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


METRICS: dict[str, callable] = {
    "sessions": lambda: F.count(F.lit(1)),
    "users": lambda: F.count_distinct("user_id"),
    "new_users": lambda: F.count_if(F.col("session_seq") == 1),
    "bounces": lambda: F.count_if(F.col("hit_count") == 1),
    "pageviews": lambda: F.sum("page_depth"),
    "session_duration": lambda: F.sum("duration_s"),
    "pages_per_session": lambda: _ratio(F.sum("page_depth"), F.count(F.lit(1))),
    "avg_time_on_page": lambda: F.coalesce(
        _ratio(
            F.sum("page_time_us") / F.lit(1_000_000.0),
            F.sum(F.greatest(F.col("page_depth") - 1, F.lit(0))),
        ),
        F.lit(0.0),
    ),
    "kpi": lambda: F.count_if(F.array_contains("goal_ids", F.col("kpi_goal"))),
    "pv2": lambda: F.count_if(F.col("page_depth") >= 2),
    "pv3": lambda: F.count_if(F.col("page_depth") >= 3),
}

# Types of each metric's output column.
METRIC_TYPES = {
    "pages_per_session": "double",
    "avg_time_on_page": "double",
}


# Sessions of registered brands carry this flag: some hit completed the
# brand's KPI goal.
KPI_FLAG = "kpi_goal_hit"
SEEN_FLAG = "seen_before"


def metric(name: str, columns: list[str] | None = None) -> Column:
    """The aggregate expression of metric ``name``, aliased and typed.

    With session rows that carry the per-session KPI flag, ``kpi`` counts
    the flag instead of searching each session's goal list. Where sessions are
    numbered from a period's start on, ``seen_before`` marks users who aren't new.
    """
    if name == "kpi" and columns is not None and KPI_FLAG in columns:
        expr = F.count_if(F.col(KPI_FLAG))
    elif name == "new_users" and columns is not None and SEEN_FLAG in columns:
        expr = F.count_if((F.col("session_seq") == 1) & ~F.col(SEEN_FLAG))
    else:
        expr = METRICS[name]()
    return expr.cast(METRIC_TYPES.get(name, "long")).alias(name)


# Session-grain dimensions derived from session columns.
SESSION_DIMENSIONS: dict[str, callable] = {
    "month": lambda: month_bucket(F.col("session_date")),
    "day": lambda: day_bucket(F.col("session_date")),
}


def dimension(name: str) -> Column:
    if name in SESSION_DIMENSIONS:
        return SESSION_DIMENSIONS[name]().alias(name)
    return F.col(name)


def aggregate(sessions: DataFrame, dimensions: list[str], metrics: list[str]) -> DataFrame:
    """``metrics`` per ``view_id`` and ``dimensions`` over session rows."""
    dims = [F.col("view_id")] + [dimension(d) for d in dimensions]
    return sessions.groupBy(*dims).agg(*[metric(m, sessions.columns) for m in metrics])


OVERVIEW_METRICS = [
    "sessions",
    "users",
    "bounces",
    "new_users",
    "pageviews",
    "session_duration",
    "pages_per_session",
    "avg_time_on_page",
    "kpi",
    "pv2",
    "pv3",
]


def monthly_overview(sessions: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Per view and month (``yyyyMM`` of ``session_date``): the overview metrics."""
    return aggregate(sessions, ["month"], metrics or OVERVIEW_METRICS)
