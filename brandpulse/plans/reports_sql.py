"""DuckDB statements stating what the approximate-user and example report
queries must come close to or equal."""

from brandpulse.plans.metrics_sql import REPORT_SESSIONS_SQL

EXACT_USERS_BY_DAY_SQL = f"""
select view_id, strftime(session_date, '%Y%m%d') as day, medium,
       count(distinct user_id)::bigint as users
from ({REPORT_SESSIONS_SQL}) group by all
"""

EXACT_USERS_BY_MONTH_SQL = f"""
select view_id, strftime(session_date, '%Y%m') as month, count(distinct user_id)::bigint as users
from ({REPORT_SESSIONS_SQL}) group by all
"""

# Every session metric by month, device and medium, for sessions of two or
# more pageviews whose medium matches display, cpm or video.
PAID_ENGAGED_SQL = f"""
select brand, strftime(session_date, '%Y%m') as month, device, medium,
       count(*)::bigint as sessions, count(distinct user_id)::bigint as users,
       (count(*) filter (where hit_count = 1))::bigint as bounces,
       (count(*) filter (where session_seq = 1))::bigint as new_users,
       sum(page_depth)::bigint as pageviews, sum(duration_s)::bigint as session_duration,
       sum(page_depth)::double / count(*) as pages_per_session,
       coalesce(sum(page_time_us) / 1e6 / nullif(sum(greatest(page_depth - 1, 0)), 0), 0)::double
         as avg_time_on_page,
       (count(*) filter (where list_contains(goal_ids, kpi_goal)))::bigint as kpi,
       (count(*) filter (where page_depth >= 2))::bigint as pv2,
       (count(*) filter (where page_depth >= 3))::bigint as pv3
from ({REPORT_SESSIONS_SQL})
where page_depth >= 2
  and (regexp_matches(medium, 'display', 'i') or regexp_matches(medium, 'cpm', 'i')
       or regexp_matches(medium, 'video', 'i'))
group by all
"""

REPORT_OVERVIEW_SQL = f"""
select brand as "Brand", strftime(session_date, '%Y%m') as "Month of Year",
       count(*)::bigint as "Sessions", count(distinct user_id)::bigint as "UVs",
       (count(*) filter (where hit_count = 1))::bigint as "Bounces",
       (count(*) filter (where session_seq = 1))::bigint as "New Users",
       sum(page_depth)::bigint as "Pageviews", sum(duration_s)::bigint as "Session Duration",
       (count(*) filter (where list_contains(goal_ids, kpi_goal)))::bigint as "KPI",
       (count(*) filter (where page_depth >= 2))::bigint as "2+PV",
       (count(*) filter (where page_depth >= 3))::bigint as "3+PV"
from ({REPORT_SESSIONS_SQL}) group by all
"""

REPORT_MEDIUM_SQL = f"""
with lookup as (select lower(campaign_name) as k, min(indication) as indication
                from campaigns group by k)
select strftime(r.session_date, '%Y%m') as "Month of Year", r.brand as "Brand", r.device as "Device",
       r.medium as "Medium", r.source as "Source", r.campaign as "Campaign", r.ad_content as "Ad Content",
       case when r.use_indication then l.indication else 'N/A' end as "Indication",
       count(*)::bigint as "Sessions", count(distinct r.user_id)::bigint as "UVs",
       (count(*) filter (where list_contains(r.goal_ids, r.kpi_goal)))::bigint as "KPI"
from ({REPORT_SESSIONS_SQL}) r left join lookup l on l.k = lower(r.campaign)
group by all
"""

REPORT_PAGES_SQL = """
with h as (
  select distinct on (hit_id) * from hits
), o as (
  select *, lag(ts) over (partition by view_id, user_id order by ts, hit_id) as prev_ts from h
), n as (
  select *, sum(case when prev_ts is null
                      or epoch_us(ts) - epoch_us(prev_ts) > 30 * 60 * 1000000 then 1 else 0 end)
            over (partition by view_id, user_id order by ts, hit_id
                  rows between unbounded preceding and current row) as session_seq
  from o
), k as (
  select r.view_id, r.user_id, r.session_seq, r.session_date, r.brand
  from ({REPORT}) r
)
select k.brand as "Brand", strftime(k.session_date, '%Y%m') as "Month of Year",
       coalesce(n.page_path, '(not set)') as "Page", coalesce(n.page_title, '(not set)') as "Page Title",
       count(*)::bigint as "Pageviews"
from n join k using (view_id, user_id, session_seq)
where n.hit_type = 'pageview'
group by all
""".replace("{REPORT}", REPORT_SESSIONS_SQL)

_PAID = (
    "(regexp_matches(medium, 'display', 'i') or regexp_matches(medium, 'cpm', 'i')"
    " or regexp_matches(medium, 'video', 'i'))"
)
_CORE = """count(*)::bigint as "Sessions", count(distinct user_id)::bigint as "UVs",
       (count(*) filter (where hit_count = 1))::bigint as "Bounces", sum(page_depth)::bigint as "Pageviews",
       (count(*) filter (where list_contains(goal_ids, kpi_goal)))::bigint as "KPI",
       (count(*) filter (where page_depth >= 2))::bigint as "2+PV",
       (count(*) filter (where page_depth >= 3))::bigint as "3+PV\""""

REPORT_PAID_MEDIA_SQL = f"""
select brand as "Brand", strftime(session_date, '%Y%m') as "Month of Year",
       date '2026-09-01' as "Start Date", date '2026-11-30' as "End Date",
       campaign as "Campaign", source as "Source", keyword as "Keyword", ad_content as "Ad Content",
       {_CORE}
from ({REPORT_SESSIONS_SQL}) where {_PAID} group by all
"""

REPORT_DISPLAY_SQL = f"""
select brand as "Brand", strftime(session_date, '%Y%m') as "Month of Year",
       source as "Source", campaign as "Campaign", keyword as "Keyword", ad_content as "Ad Content",
       {_CORE}
from ({REPORT_SESSIONS_SQL}) where {_PAID} group by all
"""

REPORT_PARTNER_TWO_SQL = f"""
with lookup as (select lower(campaign_name) as k, min(indication) as indication
                from campaigns group by k)
select r.brand as "Brand", strftime(r.session_date, '%Y%m%d') as "Date",
       date '2026-09-01' as "Start Date", date '2026-11-30' as "End Date",
       r.campaign as "Campaign", r.ad_content as "Ad Content", r.device as "Device", r.keyword as "Keyword",
       case when r.use_indication then l.indication else 'N/A' end as "Indication",
       count(*)::bigint as "Sessions", (count(*) filter (where r.session_seq = 1))::bigint as "New Users",
       count(distinct r.user_id)::bigint as "UVs", sum(r.page_depth)::bigint as "Pageviews",
       (count(*) filter (where r.hit_count = 1))::bigint as "Bounces",
       sum(r.page_depth)::double / count(*) as "Page/Sessions",
       coalesce(sum(r.page_time_us) / 1e6 / nullif(sum(greatest(r.page_depth - 1, 0)), 0), 0)::double
         as "Avg Session Durations",
       (count(*) filter (where list_contains(r.goal_ids, r.kpi_goal)))::bigint as "KPI",
       (count(*) filter (where r.page_depth >= 2))::bigint as "2+PV"
from ({REPORT_SESSIONS_SQL}) r left join lookup l on l.k = lower(r.campaign)
where contains(lower(r.source), 'search_partner2')
group by all
"""

REPORT_REFERRAL_LANDING_SQL = f"""
select brand as "Brand", strftime(session_date, '%Y%m%d') as "Date",
       date '2026-09-01' as "Start Date", date '2026-11-30' as "End Date",
       campaign as "Campaign", ad_content as "Ad Content", device as "Device", null::varchar as "Keyword",
       'N/A' as "Indication", count(*)::bigint as "Sessions", null::bigint as "New Users",
       count(distinct user_id)::bigint as "UVs", null::bigint as "Pageviews", null::bigint as "Bounces",
       null::double as "Page/Sessions", null::double as "Avg Session Durations", null::bigint as "KPI",
       (count(*) filter (where page_depth >= 2))::bigint as "2+PV"
from ({REPORT_SESSIONS_SQL})
where regexp_matches(medium, 'referral', 'i') and coalesce(regexp_matches(landing_page, 'eng=3', 'i'), false)
group by brand, source, landing_page, medium, session_date, campaign, ad_content, device
"""

# First partner's rows, with the referral landing rows of supplying brands
# appended unchanged.
REPORT_PARTNER_ONE_SQL = (
    REPORT_PARTNER_TWO_SQL.replace("search_partner2", "search_partner1")
    + " union all "
    + REPORT_REFERRAL_LANDING_SQL.replace(
        "group by brand,",
        "and view_id in (select view_id from brands where referral_supplement) group by brand,",
    )
)
