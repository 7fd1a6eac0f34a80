"""DuckDB statements that state what the monthly metric queries return.

Each runs over views named like the input tables (``hits``, ``brands``,
``ad_events``) and is written the direct way, as an independent check of
the Spark plans in :mod:`brandpulse.jobs`.
"""

from brandpulse.operators.sessions import session_attributes_sql

# Session rows of the reporting set: registered views, period
# 2026-09-01..2026-11-30 by session start, excluded paths dropped.
def brand_sessions_sql(hits: str = "hits") -> str:
    """All sessions of registered views, with the flag ``excluded``."""
    return session_attributes_sql(
        f"(select h.*, b.exclude_path from {hits} h join brands b using (view_id))",
        ", bool_or(coalesce(contains(lower(page_path), lower(exclude_path)), false)) as excluded",
    )


def report_sessions_sql(hits: str = "hits") -> str:
    return f"""
with s as ({brand_sessions_sql(hits)})
select s.*, b.brand, b.display_name, b.kpi_goal, b.use_indication
from s join brands b using (view_id)
where s.session_date between date '2026-09-01' and date '2026-11-30' and not s.excluded
"""


REPORT_SESSIONS_SQL = report_sessions_sql()


def _monthly(select: str) -> str:
    return (
        f"with r as ({REPORT_SESSIONS_SQL}) "
        f"select view_id, strftime(session_date, '%Y%m') as month, {select} "
        "from r group by view_id, month"
    )


METRIC_SESSIONS_SQL = _monthly("count(*)::bigint as sessions")
METRIC_USERS_SQL = _monthly("count(distinct user_id)::bigint as users")
METRIC_NEW_USERS_SQL = _monthly("(count(*) filter (where session_seq = 1))::bigint as new_users")
METRIC_BOUNCES_SQL = _monthly("(count(*) filter (where hit_count = 1))::bigint as bounces")
METRIC_PAGEVIEWS_SQL = _monthly("sum(page_depth)::bigint as pageviews")
METRIC_SESSION_DURATION_SQL = _monthly("sum(duration_s)::bigint as session_duration")
METRIC_PAGES_PER_SESSION_SQL = _monthly("sum(page_depth)::double / count(*) as pages_per_session")
METRIC_TIME_ON_PAGE_SQL = _monthly(
    "coalesce(sum(page_time_us) / 1e6 / nullif(sum(greatest(page_depth - 1, 0)), 0), 0)::double"
    " as avg_time_on_page"
)
METRIC_KPI_SQL = _monthly("(count(*) filter (where list_contains(goal_ids, kpi_goal)))::bigint as kpi")
ATTACH_DEPTH_COUNTS_SQL = _monthly(
    "count(*)::bigint as sessions, (count(*) filter (where page_depth >= 2))::bigint as pv2,"
    " (count(*) filter (where page_depth >= 3))::bigint as pv3"
)
METRIC_AD_DELIVERY_SQL = """
with a as (select distinct on (ad_event_id) * from ad_events)
select view_id, strftime(ts, '%Y%m') as month, sum(clicks)::bigint as clicks,
       sum(impressions)::bigint as impressions
from a join brands using (view_id)
where ts >= timestamp '2026-09-01' and ts < timestamp '2026-12-01'
group by view_id, month
"""
