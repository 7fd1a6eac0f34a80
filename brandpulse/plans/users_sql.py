"""DuckDB statements that state what the reports on users, journeys and trends return."""

from brandpulse.operators.pages_sql import clean_url_sql
from brandpulse.operators.segments_sql import LINK_BRANDS_SQL
from brandpulse.operators.sessions import SESSIONIZE_SQL
from brandpulse.plans.metrics_sql import REPORT_SESSIONS_SQL

REPAIR_MEDIUMS_SQL = f"""
with r as ({REPORT_SESSIONS_SQL}),
s as (select view_id, lower(medium) as medium_sent, count(*)::bigint as sessions from r group by all),
k as (
  select distinct lower(match_value) as label from channel_rules where rule_kind in ('allowed', 'medium_map')
  union select 'display'
),
m as (
  select medium_sent, min(label) as meant from (select distinct medium_sent from s), k
  where damerau_levenshtein(medium_sent, label) = 1 and medium_sent <> '(not set)' and medium_sent not in (select label from k)
  group by medium_sent
)
select view_id, medium_sent, coalesce(meant, medium_sent) as medium, sessions from s left join m using (medium_sent)
"""

# Exact counts; the report itself estimates them.
AUDIENCE_OVERLAP_SQL = f"""
with r as ({REPORT_SESSIONS_SQL}),
u as (select distinct view_id, lower(medium) as medium, user_id from r),
n as (select view_id, medium, count(*) as users from u group by all),
b as (
  select a.view_id, a.medium as medium_a, b.medium as medium_b, count(*) as shared
  from u a join u b on a.view_id = b.view_id and a.user_id = b.user_id and a.medium < b.medium group by all
)
select a.view_id, a.medium as medium_a, b.medium as medium_b, coalesce(shared, 0)::double as shared_users,
       (a.users + b.users - coalesce(shared, 0))::double as either_users
from n a join n b on a.view_id = b.view_id and a.medium < b.medium
left join b x on x.view_id = a.view_id and x.medium_a = a.medium and x.medium_b = b.medium
"""

RETENTION_COHORTS_SQL = f"""
with r as (select *, date_trunc('week', session_date)::date as week from ({REPORT_SESSIONS_SQL})),
f as (select view_id, user_id, week as cohort_week from r where session_seq = 1),
c as (select view_id, cohort_week, count(*)::bigint as cohort_users from f group by all),
g as (select *, unnest(range(0, (date '2026-11-30' - cohort_week) // 7 + 1))::int as weeks_later from c),
b as (
  select view_id, cohort_week, ((week - cohort_week) // 7)::int as weeks_later, count(distinct user_id)::bigint as returned_users
  from r join f using (view_id, user_id) group by all
)
select view_id, cohort_week, weeks_later, cohort_users, coalesce(returned_users, 0) as returned_users,
       coalesce(returned_users, 0) / cohort_users as retention
from g left join b using (view_id, cohort_week, weeks_later)
"""

GROUP_OVERVIEW_SQL = f"""
with r as (
  select *, strftime(session_date, '%Y%m') as mon from ({REPORT_SESSIONS_SQL}) join (select view_id, label from ({LINK_BRANDS_SQL})) using (view_id)
)
select case when grouping(label) = 1 then '(all)' else label end as label,
       case when grouping(mon) = 1 then '(all)' else mon end as month,
       count(*)::bigint as sessions, count(distinct user_id)::bigint as uvs, sum(page_depth)::bigint as pageviews,
       (count(*) filter (where list_contains(goal_ids, kpi_goal)))::bigint as kpi
from r group by cube (label, mon)
"""

TRAFFIC_ANOMALIES_SQL = f"""
with r as ({REPORT_SESSIONS_SQL}),
g as (select view_id, unnest(range(date '2026-09-01', date '2026-12-01', interval 1 day))::date as day from brands),
n as (
  select g.view_id, g.day, count(r.view_id)::bigint as sessions
  from g left join r on r.view_id = g.view_id and r.session_date = g.day group by all
),
e as (select *, (median(sessions) over (partition by view_id, dayofweek(day)))::bigint as expected from n),
d as (select *, sessions - expected as deviation from e),
s as (select *, greatest((median(abs(deviation)) over (partition by view_id))::bigint, 1) as spread from d)
select *, abs(deviation) > 5 * spread as anomaly from s
"""

PAGE_FUNNEL_SQL = f"""
with r as ({REPORT_SESSIONS_SQL}),
x as (
  select n.view_id, n.user_id, (n.ts, n.hit_id) as moment, {clean_url_sql("h.page_path")} as page, h.hit_type, h.goal_id = r.kpi_goal as done
  from ({SESSIONIZE_SQL}) n join r using (view_id, user_id, session_seq) join (select distinct on (hit_id) * from hits) h using (hit_id)
),
s1 as (select view_id, user_id, min(moment) as since from x where hit_type = 'pageview' and page = '/' group by all),
s2 as (select view_id, user_id, min(moment) as since from x join s1 using (view_id, user_id) where hit_type = 'pageview' and page = '/dosing' and moment > s1.since group by all),
s3 as (select view_id, user_id, min(moment) as since from x join s2 using (view_id, user_id) where hit_type = 'pageview' and page = '/savings' and moment > s2.since group by all),
s4 as (select view_id, user_id, min(moment) as since from x join s3 using (view_id, user_id) where done and moment > s3.since group by all),
a as (
  select view_id, 1 as step from s1 union all select view_id, 2 from s2 union all select view_id, 3 from s3 union all select view_id, 4 from s4
),
g as (select view_id, unnest([1, 2, 3, 4]) as step, unnest(['/', '/dosing', '/savings', 'kpi']) as page from brands),
c as (select g.view_id, g.step, g.page, count(a.view_id)::bigint as users from g left join a on a.view_id = g.view_id and a.step = g.step group by all)
select view_id, step, page, users, users / nullif(max(users) filter (where step = 1) over (partition by view_id), 0) as share from c
"""

DELIVERY_BEFORE_VISIT_SQL = f"""
with r as ({REPORT_SESSIONS_SQL}),
a as (
  select view_id, placement_id, ts, sum(impressions)::bigint as impressions, sum(clicks)::bigint as clicks
  from (select distinct on (ad_event_id) * from ad_events) where impressions > 0 or clicks > 0 group by all
),
v as (select view_id, user_id, session_seq, ad_content as placement_id, session_start from r where ad_content <> '(not set)')
select v.view_id, user_id, session_seq, v.placement_id, max(ts) as delivered_at,
       ((epoch_us(any_value(session_start)) - epoch_us(max(ts))) // 1000000)::bigint as gap_s,
       arg_max(impressions, ts) as impressions, arg_max(clicks, ts) as clicks
from v left join a on a.view_id = v.view_id and a.placement_id = v.placement_id
  and ts <= session_start and ts >= session_start - interval 168 hours
group by all
"""

# Paths of two pages only, each with the sessions that show its second page after its first.
COMMON_PAGE_PAIRS_SQL = f"""
with r as ({REPORT_SESSIONS_SQL}),
n as (select view_id, count(*) as total from r group by all),
p as (
  select z.view_id, z.user_id, z.session_seq, h.ts, h.hit_id, {clean_url_sql("h.page_path")} as page
  from ({SESSIONIZE_SQL}) z join (select distinct on (hit_id) * from hits) h using (hit_id)
  join r on r.view_id = z.view_id and r.user_id = z.user_id and r.session_seq = z.session_seq
  where h.hit_type = 'pageview' and h.page_path is not null
),
c as (
  select a.view_id, [a.page, b.page] as path, count(distinct (a.user_id, a.session_seq))::bigint as sessions
  from p a join p b on a.view_id = b.view_id and a.user_id = b.user_id and a.session_seq = b.session_seq
                   and (a.ts, a.hit_id) < (b.ts, b.hit_id)
  group by all
)
select view_id, path, sessions, sessions / total as share from c join n using (view_id)
where sessions >= 10 and sessions / total >= 0.02
"""
