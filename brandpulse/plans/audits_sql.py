"""DuckDB statements that state what the reports in :mod:`brandpulse.plans.audits` return."""

from brandpulse.operators.channels_sql import READ_PLACEMENTS_SQL
from brandpulse.plans.metrics_sql import REPORT_SESSIONS_SQL, brand_sessions_sql, report_sessions_sql

KPI_ATTRIBUTION_SQL = f"""
with s as ({brand_sessions_sql()}),
c as (
  select s.*, b.kpi_goal, lower(medium) as own,
         last_value(case when lower(medium) <> '(none)' then lower(medium) end ignore nulls)
           over (partition by view_id, user_id order by session_seq
                 rows between unbounded preceding and current row) as brought_by
  from s join brands b using (view_id)
),
d as (
  select *, strftime(session_date, '%Y%m') as month from c
  where session_date between date '2026-09-01' and date '2026-11-30' and not excluded
    and list_contains(goal_ids, kpi_goal)
),
e as (
  select view_id, month, own as medium, 1 as kpi, 0 as kpi_credited from d
  union all
  select view_id, month, coalesce(brought_by, own), 0, 1 from d
)
select view_id, month, medium, sum(kpi)::bigint as kpi, sum(kpi_credited)::bigint as kpi_credited
from e group by all
"""

PLACEMENT_PERFORMANCE_SQL = f"""
with a as (select distinct on (ad_event_id) * from ad_events),
d as (
  select view_id, coalesce(placement_id, '(not set)') as placement_id,
         sum(impressions)::bigint as impressions, sum(clicks)::bigint as clicks
  from a join brands using (view_id)
  where ts >= timestamp '2026-09-01' and ts < timestamp '2026-12-01' group by all
),
r as ({REPORT_SESSIONS_SQL}),
v as (
  select view_id, ad_content as placement_id, count(*)::bigint as sessions, count(distinct user_id)::bigint as uvs,
         (count(*) filter (where list_contains(goal_ids, kpi_goal)))::bigint as kpi
  from r where ad_content <> '(not set)' group by all
),
p as ({READ_PLACEMENTS_SQL})
select view_id, placement_id, p.placement, coalesce(impressions, 0) as impressions, coalesce(clicks, 0) as clicks,
       clicks::double / nullif(impressions, 0) as click_rate,
       coalesce(sessions, 0) as sessions, coalesce(uvs, 0) as uvs, coalesce(kpi, 0) as kpi
from d full join v using (view_id, placement_id) left join p using (placement_id)
"""


def _figures(hits: str, month: str) -> str:
    return f"""
select view_id, strftime(session_date, '%Y%m') as month, count(*)::bigint as sessions,
       count(distinct user_id)::bigint as uvs, sum(page_depth)::bigint as pageviews,
       (count(*) filter (where list_contains(goal_ids, kpi_goal)))::bigint as kpi
from ({report_sessions_sql(hits)}) where strftime(session_date, '%Y%m') like '{month}' group by all
"""


_CLOSED = " union all ".join(
    "(" + _figures(f"(select * from hits where received_at < timestamp '{end}')", month) + ")"
    for month, end in [("202609", "2026-10-01"), ("202610", "2026-11-01"), ("202611", "2026-12-01")]
)
REPORT_RESTATEMENT_SQL = f"""
with c as ({_CLOSED}), n as ({_figures("hits", "%")})
select view_id, month,
       coalesce(c.sessions, 0) as sessions_closed, coalesce(n.sessions, 0) as sessions_now,
       coalesce(c.uvs, 0) as uvs_closed, coalesce(n.uvs, 0) as uvs_now,
       coalesce(c.pageviews, 0) as pageviews_closed, coalesce(n.pageviews, 0) as pageviews_now,
       coalesce(c.kpi, 0) as kpi_closed, coalesce(n.kpi, 0) as kpi_now
from c full join n using (view_id, month)
"""

REPORT_SOCIAL_ADS_SQL = """
with a as (select distinct on (ad_event_id) * from ad_events)
select brand as "Brand", coalesce(site_placement, '(not set)') as dcmlasteventsiteplacement,
       sum(clicks)::bigint as "dcmClicks", sum(impressions)::bigint as "dcmImpressions"
from a join brands using (view_id)
where ts >= timestamp '2026-09-01' and ts < timestamp '2026-12-01' and contains(lower(medium), 'social')
group by all
"""
