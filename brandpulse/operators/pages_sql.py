"""DuckDB statements stating what the URL cleaning and page queries return."""

from brandpulse.operators.sessions import session_attributes_sql


def clean_url_sql(column: str) -> str:
    """DuckDB expression cleaning a raw path into a catalog key."""
    x = f"regexp_replace({column}, '^[A-Za-z]+://[^/]*', '')"
    x = f"regexp_replace({x}, '[?#].*$', '', 's')"
    x = f"lower(regexp_replace({x}, '/+$', ''))"
    return f"(case when {x} = '' then '/' else {x} end)"


CLEAN_URL_SQL = f"""
select page_path, {clean_url_sql('page_path')} as clean_url
from (select distinct page_path from hits where page_path is not null)
"""

# Pageview hits of reporting sessions, each with its session number.
_SESSION_HITS = """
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
)
select * from n
"""

_REPORT_KEYS = f"""
select view_id, user_id, session_seq from ({session_attributes_sql(
    "(select h.*, b.exclude_path from hits h join brands b using (view_id))",
    ", bool_or(coalesce(contains(lower(page_path), lower(exclude_path)), false)) as excluded",
)}) where not excluded and session_date between date '2026-09-01' and date '2026-11-30'
"""

PAGEVIEWS_BY_CLEAN_URL_SQL = f"""
with n as ({_SESSION_HITS}), k as ({_REPORT_KEYS})
select n.view_id, {clean_url_sql('n.page_path')} as clean_url, count(*)::bigint as pageviews
from n join k using (view_id, user_id, session_seq)
where n.hit_type = 'pageview' and n.page_path is not null
group by all
"""

READ_PAGE_CATALOG_SQL = f"""
select view_id, {clean_url_sql('clean_url')} as clean_url, min(title) as title
from page_catalog group by all
"""

MATCH_PAGE_CATALOG_SQL = f"""
select c.view_id, c.clean_url, c.title, p.pageviews
from ({READ_PAGE_CATALOG_SQL}) c join ({PAGEVIEWS_BY_CLEAN_URL_SQL}) p using (view_id, clean_url)
"""

REPORT_AD_PLACEMENTS_SQL = """
with a as (select distinct on (ad_event_id) * from ad_events)
select b.brand as "Brand", coalesce(a.site_placement, '(not set)') as dcmlasteventsiteplacement,
       sum(clicks)::bigint as "dcmClicks", sum(impressions)::bigint as "dcmImpressions"
from a join brands b using (view_id)
where ts >= timestamp '2026-09-01' and ts < timestamp '2026-12-01'
group by all
"""
