"""Explicit schemas of every input table, so no read ever infers types."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


HITS = _schema(
    ("hit_id", LongType()),
    ("view_id", LongType()),
    ("user_id", LongType()),
    ("ts", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("hit_type", StringType()),
    ("goal_id", IntegerType()),
    ("page_path", StringType()),
    ("page_title", StringType()),
    ("source", StringType()),
    ("medium", StringType()),
    ("campaign", StringType()),
    ("keyword", StringType()),
    ("ad_content", StringType()),
    ("device", StringType()),
)

AD_EVENTS = _schema(
    ("ad_event_id", LongType()),
    ("view_id", LongType()),
    ("ts", TimestampNTZType()),
    ("medium", StringType()),
    ("site_placement", StringType()),
    ("placement_id", StringType()),
    ("clicks", LongType()),
    ("impressions", LongType()),
)

BRANDS = _schema(
    ("view_id", LongType()),
    ("brand", StringType()),
    ("display_name", StringType()),
    ("kpi_goal", IntegerType()),
    ("exclude_path", StringType()),
    ("use_indication", BooleanType()),
    ("referral_supplement", BooleanType()),
)

BRAND_LINKS = _schema(
    ("display_name", StringType()),
    ("brand_group", StringType()),
)

CAMPAIGNS = _schema(
    ("campaign_name", StringType()),
    ("indication", StringType()),
    ("owner", StringType()),
    ("updated_on", DateType()),
)

PLACEMENT_EXPORTS = _schema(
    ("export_id", LongType()),
    ("file_name", StringType()),
    ("export_month", StringType()),
    ("body", StringType()),
)

PAGE_CATALOG = _schema(
    ("view_id", LongType()),
    ("clean_url", StringType()),
    ("title", StringType()),
)

PLACEMENT_RULES = _schema(
    ("view_id", LongType()),
    ("video_keywords", ArrayType(StringType())),
    ("banner_keywords", ArrayType(StringType())),
)

CHANNEL_RULES = _schema(
    ("rule_id", LongType()),
    ("rule_kind", StringType()),
    ("match_value", StringType()),
    ("target", StringType()),
)

SESSIONS = _schema(
    ("view_id", LongType()),
    ("user_id", LongType()),
    ("session_seq", LongType()),
    ("session_start", TimestampNTZType()),
    ("session_date", DateType()),
    ("source", StringType()),
    ("medium", StringType()),
    ("campaign", StringType()),
    ("keyword", StringType()),
    ("ad_content", StringType()),
    ("device", StringType()),
    ("landing_page", StringType()),
    ("hit_count", LongType()),
    ("page_depth", LongType()),
    ("duration_s", LongType()),
    ("page_time_us", LongType()),
    ("goal_ids", ArrayType(IntegerType())),
)

SESSION_COLUMNS = SESSIONS.fieldNames()

BY_NAME = {
    "hits": HITS,
    "ad_events": AD_EVENTS,
    "brands": BRANDS,
    "brand_links": BRAND_LINKS,
    "campaigns": CAMPAIGNS,
    "placement_exports": PLACEMENT_EXPORTS,
    "page_catalog": PAGE_CATALOG,
    "placement_rules": PLACEMENT_RULES,
    "channel_rules": CHANNEL_RULES,
}
