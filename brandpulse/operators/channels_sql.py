"""DuckDB statements stating what the placement parser and the channel
clean-up, redistribution and grid queries return.

Written the direct way: every donor row is paired with the weight rows of
its brand, source and device and rounded on its own, with no collapsing.
"""

from brandpulse.plans.metrics_sql import REPORT_SESSIONS_SQL

_UNQUOTE = (
    "case when length(f) >= 2 and starts_with(f, '\"') and ends_with(f, '\"')"
    " then replace(substr(f, 2, length(f) - 2), '\"\"', '\"') else f end"
)
_FIELDS = "list_transform(regexp_extract_all(',' || {line}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), lambda f: " + _UNQUOTE + ")"

READ_PLACEMENTS_SQL = f"""
with ex as (
  select export_id, regexp_split_to_array(body, '\\r?\\n') as lines from placement_exports
), hdr as (
  select export_id, lines, {_FIELDS.format(line='lines[10]')} as header from ex
), ln as (
  select export_id, header, unnest(lines) as line, generate_subscripts(lines, 1) as pos from hdr
), parsed as (
  select {_FIELDS.format(line='line')} as fields, header from ln
  where pos > 10 and trim(line) <> '' and not starts_with(line, 'Grand Total:')
), cells as (
  select fields[list_position(header, 'Placement ID')] as placement_id,
         fields[list_position(header, 'Placement')] as placement
  from parsed
)
select placement_id, min(placement) as placement from cells
where placement_id is not null and placement_id <> ''
group by placement_id
"""

_CHANNEL_CTES = f"""
with s as ({REPORT_SESSIONS_SQL}),
med as (
  select view_id, strftime(session_date, '%Y%m') as month, device, medium, source, campaign,
         ad_content, count(*)::bigint as sessions, count(distinct user_id)::bigint as uvs
  from s group by all
),
placements as ({READ_PLACEMENTS_SQL}),
p1 as (select m.*, pl.placement from med m left join placements pl on pl.placement_id = m.ad_content),
mm as (
  select match_value, arg_max(target, rule_id) as target from channel_rules
  where rule_kind = 'medium_map' group by match_value
),
p2 as (
  select p1.*, lower(p1.source) as source_clean, coalesce(mm.target, lower(p1.medium)) as medium_clean
  from p1 left join mm on mm.match_value = lower(p1.medium)
),
so as (
  select src.source_clean, arg_max(r.target, r.rule_id) as target
  from (select distinct source_clean from p2) src
  join channel_rules r
    on (r.rule_kind = 'source_exact' and src.source_clean = r.match_value)
    or (r.rule_kind = 'source_contains' and contains(src.source_clean, r.match_value))
  group by src.source_clean
),
p3 as (
  select p2.* replace (coalesce(so.target, p2.medium_clean) as medium_clean)
  from p2 left join so using (source_clean)
),
p4 as (
  select p3.*,
    case when p3.placement is null then p3.medium_clean
         when coalesce(len(list_filter(pr.banner_keywords, lambda k: contains(p3.placement, k))) > 0, false)
           then 'banner'
         when coalesce(len(list_filter(pr.video_keywords, lambda k: contains(p3.placement, k))) > 0, false)
           then 'video'
         else p3.medium_clean end as medium_final
  from p3 left join placement_rules pr using (view_id)
),
al as (select distinct match_value as medium from channel_rules where rule_kind = 'allowed'),
c as (select p4.*, medium_final in (select medium from al) as allowed from p4),
w as (
  select view_id, medium_final, source_clean, device,
         sum(sessions)::bigint as sessions, sum(uvs)::bigint as uvs
  from c group by all
),
wg as (
  select *, sum(sessions) over (partition by view_id, source_clean, device) as sg,
            sum(uvs) over (partition by view_id, source_clean, device) as ug
  from w
),
sh as (
  select d.view_id, d.month, d.device, d.medium as donor_raw_medium, d.source, d.campaign, d.ad_content,
    d.source_clean, d.medium_final as donor_medium, r.medium_final as medium,
    coalesce(round_even((r.sessions::double / nullif((r.sg - dw.sessions)::double, 0)) * d.sessions, 0), 0)
      as session_share,
    coalesce(round_even((r.uvs::double / nullif((r.ug - dw.uvs)::double, 0)) * d.uvs, 0), 0) as uv_share
  from c d
  join w dw on dw.view_id = d.view_id and dw.source_clean = d.source_clean and dw.device = d.device
           and dw.medium_final = d.medium_final
  join wg r on r.view_id = d.view_id and r.source_clean = d.source_clean and r.device = d.device
           and r.medium_final <> d.medium_final
  where not d.allowed
),
ra as (
  select view_id, medium, device, sum(session_share)::bigint as sessions, sum(uv_share)::bigint as uvs
  from sh group by view_id, medium, device
),
mdt as (
  select view_id, medium_final as medium, device, sum(sessions)::bigint as sessions,
         sum(uvs)::bigint as uvs
  from c group by all
),
kept as (select * from mdt where medium in (select medium from al)),
grid as (
  select m.view_id, m.medium, d.device, coalesce(k.sessions, 0)::bigint as sessions,
         coalesce(k.uvs, 0)::bigint as uvs
  from (select distinct view_id, medium from kept) m
  join (select distinct view_id, device from kept) d using (view_id)
  left join kept k on k.view_id = m.view_id and k.medium = m.medium and k.device = d.device
),
fin as (
  select g.view_id, g.medium, g.device, (g.sessions + coalesce(ra.sessions, 0))::bigint as sessions,
         (g.uvs + coalesce(ra.uvs, 0))::bigint as uvs
  from grid g left join ra using (view_id, medium, device)
)
"""


def _branded(select: str) -> str:
    return f"{_CHANNEL_CTES} select b.brand as \"Brand\", x.* exclude (view_id) from ({select}) x join brands b using (view_id)"


RECIPIENT_WEIGHTS_SQL = _branded(
    "select view_id, medium_final as medium, source_clean as source, device, sessions, uvs from w"
)
MEDIUM_DEVICE_TOTALS_SQL = _branded("select * from mdt")
REATTRIBUTE_SQL = _branded("select * from ra")
COMPLETE_GRID_SQL = _branded("select * from grid")
ADD_ATTRIBUTED_SQL = _branded("select * from fin")
REDISTRIBUTION_LOSS_SQL = _branded(
    """
    select i.view_id, i.sessions_in, coalesce(o.sessions_out, 0)::bigint as sessions_out,
           (i.sessions_in - coalesce(o.sessions_out, 0))::bigint as sessions_lost,
           i.uvs_in, coalesce(o.uvs_out, 0)::bigint as uvs_out,
           (i.uvs_in - coalesce(o.uvs_out, 0))::bigint as uvs_lost
    from (select view_id, sum(sessions)::bigint as sessions_in, sum(uvs)::bigint as uvs_in
          from med group by view_id) i
    left join (select view_id, sum(sessions)::bigint as sessions_out, sum(uvs)::bigint as uvs_out
               from fin group by view_id) o using (view_id)
    """
)

SPLIT_MEDIUMS_SQL = _branded(
    "select view_id, month, device, medium, source, campaign, ad_content, placement, source_clean,"
    " medium_final, allowed, sessions, uvs from c"
)
ROUND_SHARE_SQL = _branded(
    "select view_id, month, device, donor_raw_medium as medium, source, campaign, ad_content, source_clean,"
    " donor_medium, medium as recipient_medium, session_share::bigint as session_share,"
    " uv_share::bigint as uv_share from sh"
)
LOOKUP_GAPS_SQL = f"""{_CHANNEL_CTES},
g as (
  select view_id, 'campaign' as kind, lower(campaign) as value, sessions from c join brands b using (view_id)
  where b.use_indication and lower(campaign) <> '(not set)'
    and lower(campaign) not in (select lower(campaign_name) from campaigns)
  union all
  select view_id, 'placement', ad_content, sessions from c
  where ad_content <> '(not set)' and ad_content not in (select placement_id from placements)
  union all
  select view_id, 'medium', medium_final, sessions from c where not allowed
)
select view_id, kind, value, sum(sessions)::bigint as sessions from g group by all
"""
