"""Ready-to-run jobs: each takes a SparkSession and a data folder.

A data folder holds one parquet table per input (``hits.parquet``,
``brands.parquet``, ...). Each job reads what it needs with explicit
schemas, builds one lazy plan and returns the resulting DataFrame; jobs
that store tables write below the session's shared checkpoint folder (see
:mod:`brandpulse.sources.storage`).

The defaults below are the standing report settings: a 30-minute session
timeout and the September to November 2026 reporting period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.text import all_of, any_of, clean_url as clean_url_expr, contains_text, regex_search
from brandpulse.functions.timefmt import Period, month_bucket
from brandpulse.operators import brands as brand_ops
from brandpulse.operators import channels
from brandpulse.operators import crawlers
from brandpulse.operators import pages
from brandpulse.operators import sessions as sess
from brandpulse.operators import spelling
from brandpulse.operators.segments import (
    EXCLUDED,
    all_brand_sessions,
    brand_chunks,
    drop_excluded,
    hits_for_period,
    keep_depth,
    mark_known_users,
    report_sessions,
)
from brandpulse.plans import audience, audits, journeys, paths, trends
from brandpulse.plans.metrics import monthly_overview
from brandpulse.plans.reports import REPORTS, STANDING_DIMENSIONS, Traffic, ad_rows, report_rows, run_report
from brandpulse.sources.sinks import read_csv
from brandpulse.sources import exports
from brandpulse.sources.schemas import SESSION_COLUMNS
from brandpulse.sources.tables import Tables, read_brands as read_brand_table, read_campaigns as read_campaign_table

REPORT_PERIOD = Period.of("2026-09-01", "2026-11-30")
SCAN_PERIOD = Period.of("2026-10-01", "2026-10-31")
TIMEOUT_MINUTES = sess.DEFAULT_TIMEOUT_MINUTES
MEDIUM_PATTERN = "display"
SOURCE_TEXT = "search_partner1"


def _period_hits(t: Tables) -> DataFrame:
    """Hits for reports over the standing period."""
    return hits_for_period(t.hits(), REPORT_PERIOD, TIMEOUT_MINUTES)


def _traffic(t: Tables, metrics: Sequence[str] = (), **options) -> Traffic:
    """Traffic of the standing period. Only where users' first sessions count is anything before it read."""
    history = t.hits() if "new_users" in metrics else None
    return Traffic(_period_hits(t), t.brands(), REPORT_PERIOD, timeout_minutes=TIMEOUT_MINUTES, history=history, **options)


def _standing_traffic(t: Tables) -> Traffic:
    """Traffic for the standing reports together: its sessions are written once, with only what these read."""
    return _traffic(t, REPORTS["overview"].metrics, materialize=True, dimensions=STANDING_DIMENSIONS, landing=False)


def _overview(spark: SparkSession, root: str, metrics: list[str]) -> DataFrame:
    t = Tables(spark, root)
    s = report_sessions(_period_hits(t), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES, dimensions=())
    if "new_users" in metrics:
        s = mark_known_users(s, t.hits(), REPORT_PERIOD, TIMEOUT_MINUTES)
    return monthly_overview(s, metrics)


# Sessions -------------------------------------------------------------------


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct hit with its session number and session start."""
    return sess.sessionize(Tables(spark, root).hits(), TIMEOUT_MINUTES)


def session_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per session over all hits."""
    return sess.session_attributes(Tables(spark, root).hits(), TIMEOUT_MINUTES)


# Monthly metrics over the reporting session set -----------------------------


def metric_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per view and month."""
    return _overview(spark, root, ["sessions"])


def metric_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per view and month."""
    return _overview(spark, root, ["users"])


def metric_new_users(spark: SparkSession, root: str) -> DataFrame:
    """First-ever sessions of users per view and month."""
    return _overview(spark, root, ["new_users"])


def metric_bounces(spark: SparkSession, root: str) -> DataFrame:
    """One-hit sessions per view and month."""
    return _overview(spark, root, ["bounces"])


def metric_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Pageviews per view and month, dated by session start."""
    return _overview(spark, root, ["pageviews"])


def metric_session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Total whole session seconds per view and month."""
    return _overview(spark, root, ["session_duration"])


def metric_pages_per_session(spark: SparkSession, root: str) -> DataFrame:
    """Pageviews per session per view and month."""
    return _overview(spark, root, ["pages_per_session"])


def metric_time_on_page(spark: SparkSession, root: str) -> DataFrame:
    """Average seconds to the next pageview per view and month."""
    return _overview(spark, root, ["avg_time_on_page"])


def metric_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Sessions completing the brand's KPI goal per view and month."""
    return _overview(spark, root, ["kpi"])


def attach_depth_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with 2+ and 3+ pageviews next to all sessions, per view and month."""
    return _overview(spark, root, ["sessions", "pv2", "pv3"])


def metric_ad_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks and impressions per view and month of delivery."""
    t = Tables(spark, root)
    ads = ad_rows(t.ad_events(), t.brands(), REPORT_PERIOD)
    return ads.groupBy("view_id", month_bucket(F.col("ts")).alias("month")).agg(
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("impressions").cast("long").alias("impressions"),
    )


# Session filters and segments ----------------------------------------------

_KEY = sess.SESSION_KEY


def filter_regex(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose medium contains a match of ``display``, ignoring case."""
    s = sess.session_attributes(Tables(spark, root).hits(), TIMEOUT_MINUTES, dimensions=("medium",))
    return s.where(regex_search(F.col("medium"), MEDIUM_PATTERN)).select(*_KEY, "medium")


def filter_contains(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose source contains ``search_partner1`` literally, ignoring case."""
    s = sess.session_attributes(Tables(spark, root).hits(), TIMEOUT_MINUTES, dimensions=("source",))
    return s.where(contains_text(F.col("source"), SOURCE_TEXT)).select(*_KEY, "source")


def filter_combine(spark: SparkSession, root: str) -> DataFrame:
    """Both combined report filters evaluated for every session."""
    s = sess.session_attributes(Tables(spark, root).hits(), TIMEOUT_MINUTES, dimensions=("medium",))
    m = F.col("medium")
    paid = any_of(regex_search(m, "display"), regex_search(m, "cpm"), regex_search(m, "video"))
    referral = all_of(regex_search(m, "referral"), regex_search(F.col("landing_page"), "eng=3"))
    return s.select(*_KEY, paid.alias("paid_match"), referral.alias("referral_landing_match"))


def segment_depth(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with two or more pageviews, flagging three or more."""
    s = sess.session_attributes(Tables(spark, root).hits(), TIMEOUT_MINUTES, dimensions=())
    return keep_depth(s, 2).select(*_KEY, "page_depth", (F.col("page_depth") >= 3).alias("depth3"))


def segment_exclude_path(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of registered views that never touched their brand's excluded path."""
    t = Tables(spark, root)
    return drop_excluded(all_brand_sessions(t.hits(), t.brands(), TIMEOUT_MINUTES, dimensions=())).select(*_KEY)


def attach_brand(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of registered views labelled with registry and display names."""
    t = Tables(spark, root)
    s = sess.session_attributes(t.hits(), TIMEOUT_MINUTES, dimensions=())
    return brand_ops.attach_brand(s, t.brands()).select(*_KEY, "brand", "display_name")


def attach_indication(spark: SparkSession, root: str) -> DataFrame:
    """Indication of each session campaign of the reporting set, per view."""
    t = Tables(spark, root)
    s = report_sessions(_period_hits(t), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES, dimensions=("campaign",))
    pairs = s.select("view_id", "campaign").distinct()
    return brand_ops.attach_indication(pairs, t.brands(), t.campaigns()).select(
        "view_id", "campaign", "indication"
    )


def link_brands(spark: SparkSession, root: str) -> DataFrame:
    """Each view's output label: brand group if linked, else display name."""
    t = Tables(spark, root)
    return brand_ops.link_brands(t.brands(), t.brand_links())


# Sources --------------------------------------------------------------------


def read_brands(spark: SparkSession, root: str) -> DataFrame:
    """The brand registry with its explicit schema."""
    return read_brand_table(Tables(spark, root))


def read_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign lookup with lower-cased keys."""
    return read_campaign_table(Tables(spark, root))


def read_placements(spark: SparkSession, root: str) -> DataFrame:
    """Placement names by id, parsed from the ad-server exports."""
    return exports.read_placements(Tables(spark, root).placement_exports())


def read_page_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Page catalog keyed by view and cleaned URL."""
    return pages.read_page_catalog(Tables(spark, root).page_catalog())


def scan_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of linked brands' views that started in October 2026.

    Only the view filter precedes sessionizing (it never splits a session);
    the date filter applies to finished sessions.
    """
    t = Tables(spark, root)
    linked = t.brands().join(t.brand_links().select("display_name"), "display_name").select("view_id")
    hits = t.hits().join(linked, "view_id", "left_semi")
    s = sess.session_attributes(hits, TIMEOUT_MINUTES)
    cols = [c for c in SESSION_COLUMNS if c != "session_start"]
    return s.where(SCAN_PERIOD.contains_date(F.col("session_date"))).select(*cols)


# Pages ----------------------------------------------------------------------


def clean_url(spark: SparkSession, root: str) -> DataFrame:
    """Catalog key of every distinct raw page path."""
    paths = Tables(spark, root).hits().select("page_path").where(F.col("page_path").isNotNull()).distinct()
    return paths.select("page_path", clean_url_expr(F.col("page_path")).alias("clean_url"))


def _page_totals(t: Tables) -> DataFrame:
    from brandpulse.operators.segments import member_chunks

    hits = _period_hits(t)
    chunked = brand_chunks(hits, t.brands(), TIMEOUT_MINUTES, dimensions=())
    return pages.pageviews_by_clean_url(hits, member_chunks(chunked, REPORT_PERIOD))


def pageviews_by_clean_url(spark: SparkSession, root: str) -> DataFrame:
    """Pageviews per view and cleaned URL over the reporting period."""
    return _page_totals(Tables(spark, root))


def match_page_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog pages that had traffic, with title and pageviews."""
    t = Tables(spark, root)
    return pages.match_page_catalog(pages.read_page_catalog(t.page_catalog()), _page_totals(t))


# Channels -------------------------------------------------------------------


def medium_rows(t: Tables, traffic: Traffic | None = None) -> DataFrame:
    """Medium report rows (engine names) with ``uvs``: input of the channel steps."""
    traffic = traffic or _traffic(t)
    rows = report_rows(traffic, REPORTS["medium"], t.campaigns())
    return rows.withColumnRenamed("users", "uvs")


def cleaned_channels(t: Tables, traffic: Traffic | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Cleaned, labelled and split medium report rows, computed once.

    Weights, donors, totals and the grid all read these rows, so they are
    materialized instead of re-deriving sessions for every branch.
    """
    from brandpulse.sources.storage import materialize

    placements = exports.read_placements(t.placement_exports())
    rows = rows if rows is not None else medium_rows(t, traffic)
    return materialize(channels.clean_channels(rows, placements, t.channel_rules(), t.placement_rules()))


def _with_brand(t: Tables, rows: DataFrame, columns: list[str]) -> DataFrame:
    named = rows.drop("brand").join(t.brands().select("view_id", F.col("brand").alias("Brand")), "view_id")
    return named.select("Brand", *columns)


def recipient_weights(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and UVs per brand, cleaned medium, cleaned source and device."""
    t = Tables(spark, root)
    w = channels.recipient_weights(cleaned_channels(t))
    w = w.select("view_id", F.col("medium_final").alias("medium"), F.col("source_clean").alias("source"),
                 "device", "sessions", "uvs")
    return _with_brand(t, w, ["medium", "source", "device", "sessions", "uvs"])


def medium_device_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and UVs per brand, cleaned medium and device across months."""
    t = Tables(spark, root)
    m = channels.medium_device_totals(cleaned_channels(t)).withColumnRenamed("medium_final", "medium")
    return _with_brand(t, m, ["medium", "device", "sessions", "uvs"])


def reattribute(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and UVs each brand, medium and device receives from donors."""
    t = Tables(spark, root)
    r = channels.reattribute(cleaned_channels(t))
    return _with_brand(t, r, ["medium", "device", "sessions", "uvs"])


def _grid(t: Tables, clean: DataFrame) -> DataFrame:
    return channels.complete_grid(channels.medium_device_totals(clean), t.channel_rules())


def complete_grid(spark: SparkSession, root: str) -> DataFrame:
    """Allowed medium by device grid per brand, zero-filled."""
    t = Tables(spark, root)
    return _with_brand(t, _grid(t, cleaned_channels(t)), ["medium", "device", "sessions", "uvs"])


def _final_grid(t: Tables, clean: DataFrame) -> DataFrame:
    return channels.add_attributed(_grid(t, clean), channels.reattribute(clean))


def add_attributed(spark: SparkSession, root: str) -> DataFrame:
    """The grid plus redistributed sessions and UVs."""
    t = Tables(spark, root)
    return _with_brand(t, _final_grid(t, cleaned_channels(t)), ["medium", "device", "sessions", "uvs"])


def redistribution_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: traffic lost between the medium report and the feed's medium grid."""
    from brandpulse.sources.storage import materialize

    t = Tables(spark, root)
    rows = materialize(medium_rows(t))
    clean = cleaned_channels(t, rows=rows)
    loss = channels.redistribution_loss(rows, _final_grid(t, clean))
    return _with_brand(
        t, loss, ["sessions_in", "sessions_out", "sessions_lost", "uvs_in", "uvs_out", "uvs_lost"]
    )


# Reports --------------------------------------------------------------------


def report_ad_placements(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks and impressions by site placement per brand over the period."""
    t = Tables(spark, root)
    traffic = _traffic(t, ad_events=t.ad_events())
    return run_report(traffic, REPORTS["ad_placements"])


def _named_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = Tables(spark, root)
    traffic = _traffic(t, REPORTS[name].metrics, ad_events=t.ad_events())
    return run_report(traffic, REPORTS[name], t.campaigns())


def run_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Any metrics by any dimensions, with a filter and a segment, for all brands.

    The standing example: every session metric by month, device and medium
    for sessions of at least two pageviews whose medium matches display,
    cpm or video.
    """
    from brandpulse.plans.metrics import OVERVIEW_METRICS
    from brandpulse.plans.reports import ReportSpec, paid_media_filter

    spec = ReportSpec(
        name="paid_engaged",
        grain="session",
        dimensions=("month", "device", "medium"),
        metrics=tuple(OVERVIEW_METRICS),
        columns=("brand", "month", "device", "medium", *OVERVIEW_METRICS),
        session_filter=paid_media_filter,
        min_depth=2,
    )
    t = Tables(spark, root)
    traffic = _traffic(t, OVERVIEW_METRICS)
    return run_report(traffic, spec, display=False)


def report_paid_media(spark: SparkSession, root: str) -> DataFrame:
    """Display, cpm and video traffic by month, campaign, source, keyword and ad content."""
    return _named_report(spark, root, "paid_media")


def report_display(spark: SparkSession, root: str) -> DataFrame:
    """The paid media numbers laid out source first, without period columns."""
    return _named_report(spark, root, "display")


def report_partner_one(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic from the first search partner, with supplying brands' referral rows."""
    from brandpulse.plans.reports import append_supplement

    t = Tables(spark, root)
    metrics = (*REPORTS["partner_one"].metrics, *REPORTS["referral_landing"].metrics)
    traffic = _traffic(t, metrics)
    return append_supplement(run_report(traffic, REPORTS["partner_one"], t.campaigns()), traffic)


def report_partner_two(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic from the second search partner."""
    return _named_report(spark, root, "partner_two")


def report_overview(spark: SparkSession, root: str) -> DataFrame:
    """Monthly overview per brand."""
    return _named_report(spark, root, "overview")


def report_medium(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, UVs and KPI by month, device, medium, source, campaign and ad content."""
    return _named_report(spark, root, "medium")


def report_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pageviews by month, page path and page title."""
    return _named_report(spark, root, "pages")


def website_feed(spark: SparkSession, root: str) -> DataFrame:
    """The 19-column website feed of every brand over the reporting period."""
    from brandpulse.plans import feed

    t = Tables(spark, root)
    return feed.website_feed(
        _standing_traffic(t), t.campaigns(), t.placement_exports(), t.channel_rules(), t.placement_rules(), t.page_catalog()
    ).drop("view_id")


def feed_by_label(spark: SparkSession, root: str) -> DataFrame:
    """The website feed with linked brands gathered under their group's label; rows are not summed."""
    from brandpulse.plans import feed

    t = Tables(spark, root)
    whole = feed.website_feed(
        _standing_traffic(t), t.campaigns(), t.placement_exports(), t.channel_rules(), t.placement_rules(), t.page_catalog()
    )
    labels = brand_ops.link_brands(t.brands(), t.brand_links()).select("view_id", "label")
    return whole.join(labels, "view_id").withColumn("Brand", F.col("label")).drop("view_id", "label")


# Judging the numbers --------------------------------------------------------


def report_social_ads(spark: SparkSession, root: str) -> DataFrame:
    """The ad placement report for social media only."""
    return _named_report(spark, root, "social_ads")


def placement_performance(spark: SparkSession, root: str) -> DataFrame:
    """What was delivered for each placement beside the visits and completions it brought."""
    t = Tables(spark, root)
    s = report_sessions(_period_hits(t), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES, dimensions=("ad_content",))
    ads = ad_rows(t.ad_events(), t.brands(), REPORT_PERIOD)
    return audits.placement_performance(ads, s, exports.read_placements(t.placement_exports()))


def kpi_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Goal completions credited to the medium that last brought the user."""
    t = Tables(spark, root)
    return audits.credit_completions(t.hits(), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES)


def lookup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Traffic that the campaign, placement and channel lookups miss."""
    t = Tables(spark, root)
    names = ("campaign", "medium", "source", "ad_content")
    s = report_sessions(_period_hits(t), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES, dimensions=names)
    placements = exports.read_placements(t.placement_exports())
    return audits.lookup_gaps(s, t.campaigns(), placements, t.channel_rules(), t.placement_rules())


def report_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far each month has moved through hits that arrived after it closed."""
    t = Tables(spark, root)
    return audits.restated_months(t.hits(), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES)


# Users, journeys and trends --------------------------------------------------

FUNNEL_PAGES = ("/", "/dosing", "/savings")


def _sessions(t: Tables, dimensions: tuple[str, ...] = (), history: bool = False) -> DataFrame:
    """Reporting sessions of the standing period; with ``history``, numbered from users' first session ever."""
    hits = t.hits() if history else _period_hits(t)
    return report_sessions(hits, t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES, dimensions=dimensions)


def crawler_users(spark: SparkSession, root: str) -> DataFrame:
    """Every cookie with the probability that no person is behind it."""
    return crawlers.score_cookies(Tables(spark, root).hits())


def repair_mediums(spark: SparkSession, root: str) -> DataFrame:
    """Sessions by medium as sent and by the medium that was meant."""
    t = Tables(spark, root)
    rows = _sessions(t, ("medium",)).groupBy("view_id", F.lower("medium").alias("medium_sent")).agg(F.count("*").alias("sessions"))
    rows = materialize_rows(rows)
    meant = spelling.repaired_mediums(rows.select("medium_sent"), spelling.known_labels(t.channel_rules()))
    return rows.join(meant, "medium_sent").select("view_id", "medium_sent", "medium", "sessions")


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated users shared by every two mediums of a view."""
    return audience.audience_overlap(_sessions(Tables(spark, root), ("medium",)))


def page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many users get from the home page over dosing and savings to the goal."""
    t = Tables(spark, root)
    return journeys.page_funnel(t.hits(), t.brands(), REPORT_PERIOD, FUNNEL_PAGES, TIMEOUT_MINUTES)


def delivery_before_visit(spark: SparkSession, root: str) -> DataFrame:
    """The last delivery of an ad before each visit that it brought."""
    t = Tables(spark, root)
    return journeys.delivery_before_visit(_sessions(t, ("ad_content",), history=True), t.ad_events())


def common_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Page sequences that many of a view's sessions share."""
    t = Tables(spark, root)
    return paths.common_page_paths(t.hits(), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES)


def channel_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    """Goal completions that each view would lose without each of its mediums."""
    return journeys.channel_removal_effect(_sessions(Tables(spark, root), ("medium",)))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new users that returns in later weeks."""
    return audience.retention_cohorts(_sessions(Tables(spark, root), history=True), REPORT_PERIOD)


def group_overview(spark: SparkSession, root: str) -> DataFrame:
    """Figures of linked brands and of the whole portfolio, each user counted once."""
    t = Tables(spark, root)
    return audience.group_overview(_sessions(t), brand_ops.link_brands(t.brands(), t.brand_links()))


def traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a view's traffic breaks its weekly pattern."""
    t = Tables(spark, root)
    return trends.traffic_anomalies(_sessions(t), t.brands(), REPORT_PERIOD)


def duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The typical and the long visit per view, by day and by month."""
    return trends.duration_quantiles(_sessions(Tables(spark, root)))


# Approximate users ----------------------------------------------------------


def _daily_sketches(t: Tables) -> DataFrame:
    from brandpulse.functions.sketches import user_sketches
    from brandpulse.functions.timefmt import day_bucket

    s = report_sessions(_period_hits(t), t.brands(), REPORT_PERIOD, TIMEOUT_MINUTES, dimensions=("medium",))
    rows = s.select("view_id", "user_id", day_bucket(F.col("session_date")).alias("day"), "medium")
    return user_sketches(rows, ["view_id", "day", "medium"])


def approx_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per view, day and medium (HLL sketches)."""
    from brandpulse.functions.sketches import estimate

    return estimate(_daily_sketches(Tables(spark, root)), ["view_id", "day", "medium"])


def approx_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per view and month, merged from daily sketches."""
    from brandpulse.functions.sketches import estimate, merge_sketches

    daily = _daily_sketches(Tables(spark, root)).withColumn("month", F.substring("day", 1, 6))
    return estimate(merge_sketches(daily, ["view_id", "month"]), ["view_id", "month"])


# Stored tables --------------------------------------------------------------

LATE_CUTOFF = "2026-11-15 00:00:00"
VERSION_CUTOFFS = ("2026-10-01 00:00:00", "2026-11-01 00:00:00", None)
KEPT_VERSIONS = 2


def ingest_hits(spark: SparkSession, root: str) -> DataFrame:
    """Store valid hits by date (quarantine beside them) and read the clean hits back."""
    from brandpulse.sources import ingest, storage
    from brandpulse.sources.schemas import HITS

    t = Tables(spark, root)
    target = storage.dataset_dir(spark, root, "hits")
    ingest.ingest_hits(t.hits(), t.brands(), target)
    return ingest.read_ingested(spark, target, HITS.fieldNames())


def ingest_ad_events(spark: SparkSession, root: str) -> DataFrame:
    """Store delivery rows of known views by month (quarantine beside them) and read them back."""
    from brandpulse.sources import ingest, storage
    from brandpulse.sources.schemas import AD_EVENTS

    t = Tables(spark, root)
    target = storage.dataset_dir(spark, root, "ad_events")
    ingest.ingest_ad_events(t.ad_events(), t.brands(), target)
    return ingest.read_ingested(spark, target, AD_EVENTS.fieldNames())


def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessionize all hits, store the session table by date and read it back."""
    from brandpulse.plans import store
    from brandpulse.sources import storage

    target = storage.dataset_dir(spark, root, "sessions")
    store.build_sessions(Tables(spark, root).hits(), target, TIMEOUT_MINUTES)
    return store.read_sessions(spark, target)


def refresh_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Build sessions from hits received before the cutoff, then merge the late ones."""
    from brandpulse.plans import store
    from brandpulse.sources import storage

    hits = Tables(spark, root).hits()
    cutoff = F.lit(LATE_CUTOFF).cast("timestamp_ntz")
    target = storage.dataset_dir(spark, root, "refreshed_sessions")
    store.build_sessions(hits.where(F.col("received_at") < cutoff), target, TIMEOUT_MINUTES)
    store.merge_late_hits(spark, target, hits, hits.where(F.col("received_at") >= cutoff), TIMEOUT_MINUTES)
    return store.read_sessions(spark, target)


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessionize hits as they arrive and return the current session table.

    Hits land month by month, in order of receipt. After each delivery the stream takes
    up from its checkpoint, and late hits change the sessions stored before.
    """
    from brandpulse.sources import storage
    from brandpulse.streaming import sessions as streaming

    t = Tables(spark, root)
    base = storage.run_dir(spark, "stream")  # fresh, as the input may have changed since the last run
    month = F.trunc("received_at", "month").alias("month")
    months = sorted(r.month for r in t.hits().select(month).distinct().collect())  # bounded by the calendar
    for first in months:
        start, end = (F.add_months(F.lit(first), n).cast("timestamp_ntz") for n in (0, 1))
        arrived = t.hits().where((F.col("received_at") >= start) & (F.col("received_at") < end))
        arrived.write.mode("append").parquet(f"{base}/landing")
        query = streaming.start_session_stream(
            spark,
            streaming.hits_file_stream(spark, f"{base}/landing"),
            t.brands(),
            hit_store=f"{base}/hits",
            session_table=f"{base}/sessions",
            checkpoint=f"{base}/checkpoint",
            timeout_minutes=TIMEOUT_MINUTES,
        )
        query.awaitTermination()
    return streaming.current_sessions(spark, f"{base}/sessions")


def remove_old_versions(spark: SparkSession, root: str) -> DataFrame:
    """Store the session table as of two month ends and now, then keep the newest two; one row per version."""
    from brandpulse.plans import store
    from brandpulse.sources import storage

    hits, target = Tables(spark, root).hits(), storage.run_dir(spark, "versions")
    for until in VERSION_CUTOFFS:
        known = hits.where(F.col("received_at") < F.lit(until).cast("timestamp_ntz")) if until else hits
        store.build_sessions(known, target, TIMEOUT_MINUTES)
    sessions = {n: store.read_sessions(spark, target, n).count() for n in store.list_numbers(spark, target)}
    store.remove_old_versions(spark, target, KEPT_VERSIONS)
    kept = store.list_numbers(spark, target)
    return spark.createDataFrame([(n, count, n in kept) for n, count in sessions.items()], "version int, sessions long, kept boolean")


def monthly_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the overview, medium and pages reports as dated CSV; one row per file."""
    from brandpulse.plans.export import export_reports
    from brandpulse.sources import storage

    t = Tables(spark, root)
    return export_reports(spark, _standing_traffic(t), t.campaigns(), storage.dataset_dir(spark, root, "exports"))


def publish_month(spark: SparkSession, root: str) -> DataFrame:
    """Publish October's reports and feed from raw hits if they agree; one row per view with what was compared."""
    from brandpulse.plans.publication import publish_period
    from brandpulse.sources import storage

    t = Tables(spark, root)
    lookups = (t.campaigns(), t.placement_exports(), t.channel_rules(), t.placement_rules(), t.page_catalog())
    target = storage.dataset_dir(spark, root, "published", "-".join(SCAN_PERIOD.compact()))
    return publish_period(t.hits(), t.brands(), *lookups, SCAN_PERIOD, target, TIMEOUT_MINUTES)


# Channel steps, one query each -----------------------------------------------

_REPORT_KEY = ["view_id", "month", "device", "medium", "source", "campaign", "ad_content"]


def _channel_rows(t: Tables) -> DataFrame:
    return materialize_rows(medium_rows(t))


def materialize_rows(df: DataFrame) -> DataFrame:
    from brandpulse.sources.storage import materialize

    return materialize(df)


def attach_placement(spark: SparkSession, root: str) -> DataFrame:
    """Medium report rows with the placement name of their ad content."""
    t = Tables(spark, root)
    rows = channels.attach_placement(_channel_rows(t), exports.read_placements(t.placement_exports()))
    return _with_brand(t, rows, [c for c in _REPORT_KEY if c != "view_id"] + ["placement", "sessions", "uvs"])


def normalize_medium(spark: SparkSession, root: str) -> DataFrame:
    """Medium report rows with lower-cased source and the medium after the medium map."""
    t = Tables(spark, root)
    rows = channels.normalize_medium(_channel_rows(t), t.channel_rules())
    return _with_brand(
        t, rows, [c for c in _REPORT_KEY if c != "view_id"] + ["source_clean", "medium_clean", "sessions", "uvs"]
    )


def override_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Medium report rows after the medium map and the source rules."""
    t = Tables(spark, root)
    rows = channels.override_by_source(channels.normalize_medium(_channel_rows(t), t.channel_rules()), t.channel_rules())
    return _with_brand(
        t, rows, [c for c in _REPORT_KEY if c != "view_id"] + ["source_clean", "medium_clean", "sessions", "uvs"]
    )


_CLEAN_COLUMNS = [c for c in _REPORT_KEY if c != "view_id"] + [
    "placement", "source_clean", "medium_final", "allowed", "sessions", "uvs",
]


def classify_placement(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned medium report rows with the final medium after placement keywords."""
    t = Tables(spark, root)
    clean = cleaned_channels(t, rows=_channel_rows(t))
    return _with_brand(t, clean, [c for c in _CLEAN_COLUMNS if c != "allowed"])


def split_mediums(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned medium report rows flagged allowed (kept) or donor."""
    t = Tables(spark, root)
    return _with_brand(t, cleaned_channels(t, rows=_channel_rows(t)), _CLEAN_COLUMNS)


def round_share(spark: SparkSession, root: str) -> DataFrame:
    """Every donor row's rounded session and UV share for each other medium."""
    t = Tables(spark, root)
    clean = cleaned_channels(t, rows=_channel_rows(t))
    shares = channels.donor_row_shares(clean, _REPORT_KEY)
    return _with_brand(
        t,
        shares,
        [c for c in _REPORT_KEY if c != "view_id"]
        + ["source_clean", "donor_medium", "recipient_medium", "session_share", "uv_share"],
    )


# Report and feed sections ----------------------------------------------------


def report_referral_landing(spark: SparkSession, root: str) -> DataFrame:
    """Referral sessions landing on an ``eng=3`` page, in the partner report layout."""
    return _named_report(spark, root, "referral_landing")


def feed_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview rows of the website feed."""
    from brandpulse.plans import feed

    traffic = _traffic(Tables(spark, root), REPORTS["overview"].metrics, dimensions=(), landing=False)
    return feed.feed_overview(traffic).drop("view_id")


def feed_medium(spark: SparkSession, root: str) -> DataFrame:
    """Medium rows of the website feed: the redistributed, zero-filled grid."""
    from brandpulse.plans import feed

    t = Tables(spark, root)
    traffic = _traffic(t, dimensions=STANDING_DIMENSIONS, landing=False)
    grid = feed.medium_grid(traffic, t.campaigns(), t.placement_exports(), t.channel_rules(), t.placement_rules())
    return feed.feed_medium(grid, traffic).drop("view_id")


def feed_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Top-pages rows of the website feed: catalog pages that had traffic."""
    from brandpulse.plans import feed

    t = Tables(spark, root)
    traffic = _traffic(t, dimensions=(), landing=False)
    return feed.feed_top_pages(feed.top_pages(traffic, t.page_catalog()), traffic).drop("view_id")


def write_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the website feed as headed CSV split by brand; rows written per brand."""
    from brandpulse.plans import feed
    from brandpulse.sources import storage

    t = Tables(spark, root)
    target = storage.dataset_dir(spark, root, "feed")
    whole = feed.website_feed(
        _standing_traffic(t), t.campaigns(), t.placement_exports(), t.channel_rules(), t.placement_rules(), t.page_catalog()
    )
    feed.write_feed(whole, target)
    written = read_csv(spark, target)
    return written.groupBy(F.col("brand_part").alias("Brand")).agg(F.count(F.lit(1)).alias("rows"))
