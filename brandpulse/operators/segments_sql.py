"""DuckDB statements stating what the session filter, segment, brand and
lookup queries return, over views named like the input tables."""

from brandpulse.operators.sessions import SESSION_ATTRIBUTES_SQL, session_attributes_sql
from brandpulse.plans.metrics_sql import REPORT_SESSIONS_SQL

FILTER_REGEX_SQL = f"""
select view_id, user_id, session_seq, medium from ({SESSION_ATTRIBUTES_SQL})
where regexp_matches(medium, 'display', 'i')
"""

FILTER_CONTAINS_SQL = f"""
select view_id, user_id, session_seq, source from ({SESSION_ATTRIBUTES_SQL})
where contains(lower(source), 'search_partner1')
"""

FILTER_COMBINE_SQL = f"""
select view_id, user_id, session_seq,
       regexp_matches(medium, 'display', 'i') or regexp_matches(medium, 'cpm', 'i')
         or regexp_matches(medium, 'video', 'i') as paid_match,
       coalesce(regexp_matches(medium, 'referral', 'i')
                and regexp_matches(landing_page, 'eng=3', 'i'), false) as referral_landing_match
from ({SESSION_ATTRIBUTES_SQL})
"""

SEGMENT_DEPTH_SQL = f"""
select view_id, user_id, session_seq, page_depth, page_depth >= 3 as depth3
from ({SESSION_ATTRIBUTES_SQL}) where page_depth >= 2
"""

SEGMENT_EXCLUDE_PATH_SQL = f"""
select view_id, user_id, session_seq from ({session_attributes_sql(
    "(select h.*, b.exclude_path from hits h join brands b using (view_id))",
    ", bool_or(coalesce(contains(lower(page_path), lower(exclude_path)), false)) as excluded",
)}) where not excluded
"""

ATTACH_BRAND_SQL = f"""
select s.view_id, s.user_id, s.session_seq, b.brand, b.display_name
from ({SESSION_ATTRIBUTES_SQL}) s join brands b using (view_id)
"""

ATTACH_INDICATION_SQL = f"""
with pairs as (select distinct view_id, campaign from ({REPORT_SESSIONS_SQL})),
lookup as (select lower(campaign_name) as k, min(indication) as indication
           from campaigns group by k)
select p.view_id, p.campaign,
       case when b.use_indication then l.indication else 'N/A' end as indication
from pairs p join brands b using (view_id)
left join lookup l on l.k = lower(p.campaign)
"""

LINK_BRANDS_SQL = """
select b.view_id, b.display_name, coalesce(l.brand_group, b.display_name) as label
from brands b left join brand_links l using (display_name)
"""

READ_BRANDS_SQL = """
select view_id, brand, display_name, kpi_goal, exclude_path, use_indication, referral_supplement
from brands
"""

READ_CAMPAIGNS_SQL = "select lower(campaign_name) as campaign, indication from campaigns"

SCAN_TRAFFIC_SQL = f"""
select s.* exclude (session_start)
from ({SESSION_ATTRIBUTES_SQL}) s
where s.view_id in (select view_id from brands
                    where display_name in (select display_name from brand_links))
  and s.session_date between date '2026-10-01' and date '2026-10-31'
"""
