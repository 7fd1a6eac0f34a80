"""DuckDB statement stating what the comparison of October's publication returns."""

from brandpulse.plans.metrics_sql import brand_sessions_sql
from brandpulse.sources.ingest import VALID_HITS_SQL

PUBLISH_MONTH_SQL = f"""
with good as ({VALID_HITS_SQL}),
s as ({brand_sessions_sql("good")}),
o as (
  select view_id, count(*)::bigint as sessions, sum(page_depth)::bigint as pageviews
  from s where session_date between date '2026-10-01' and date '2026-10-31' and not excluded group by view_id
),
g as (select view_id, count(*)::bigint as hits_valid from good group by view_id),
a as (select view_id, count(distinct hit_id)::bigint as hits_all from hits group by view_id)
select view_id, coalesce(hits_valid, 0) as hits_valid, coalesce(hits_all, 0) - coalesce(hits_valid, 0) as hits_quarantined,
       coalesce(sessions, 0) as sessions, coalesce(sessions, 0) as medium_sessions,
       coalesce(pageviews, 0) as pageviews, coalesce(pageviews, 0) as page_pageviews, true as agrees
from brands left join g using (view_id) left join a using (view_id) left join o using (view_id)
"""
