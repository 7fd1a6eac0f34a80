"""Metrics-by-dimensions reports for all brands at once.

A report is data: a :class:`ReportSpec` names its grain, dimensions,
metrics, optional session filter and depth segment, and its output layout.
:func:`run_report` turns any spec into one ``groupBy().agg()`` over the
reporting session set (or over pageviews, or ad delivery rows), labels the
rows with the brand registry and orders and renames the columns. New
reports are new specs; no code changes.

Session metrics and page dimensions never mix in one spec: joining sessions
to their hits would multiply session metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.text import all_of, any_of, contains_text, regex_search
from brandpulse.functions.timefmt import Period, month_bucket
from brandpulse.operators.brands import NO_LOOKUP, attach_indication
from brandpulse.operators.pages import session_pageviews
from brandpulse.operators.segments import brand_chunks, drop_excluded, keep_depth, mark_known_users, member_chunks
from brandpulse.operators.sessions import DEFAULT_TIMEOUT_MINUTES, DIMENSIONS, NOT_SET, SESSION_KEY, sessions_from_chunks
from brandpulse.plans.metrics import aggregate
from brandpulse.sources.storage import materialize as write_back

SESSION, PAGEVIEW, AD = "session", "pageview", "ad"

# Display names of engine columns in report layouts.
DISPLAY = {
    "brand": "Brand",
    "month": "Month of Year",
    "day": "Date",
    "start_date": "Start Date",
    "end_date": "End Date",
    "campaign": "Campaign",
    "source": "Source",
    "medium": "Medium",
    "keyword": "Keyword",
    "ad_content": "Ad Content",
    "device": "Device",
    "landing_page": "Landing Page",
    "indication": "Indication",
    "sessions": "Sessions",
    "users": "UVs",
    "new_users": "New Users",
    "bounces": "Bounces",
    "pageviews": "Pageviews",
    "session_duration": "Session Duration",
    "pages_per_session": "Page/Sessions",
    "avg_time_on_page": "Avg Session Durations",
    "kpi": "KPI",
    "pv2": "2+PV",
    "pv3": "3+PV",
    "page_path": "Page",
    "page_title": "Page Title",
    "site_placement": "dcmlasteventsiteplacement",
    "clicks": "dcmClicks",
    "impressions": "dcmImpressions",
}

# Types of layout columns that a report may fill with nulls.
NULL_TYPES = {
    "keyword": "string",
    "new_users": "bigint",
    "pageviews": "bigint",
    "bounces": "bigint",
    "pages_per_session": "double",
    "avg_time_on_page": "double",
    "kpi": "bigint",
}


@dataclass(frozen=True)
class ReportSpec:
    """What one report computes and how it is laid out.

    ``columns`` lists engine column names in output order; they are renamed
    with :data:`DISPLAY`. ``session_filter`` is a callable returning a
    boolean Column over session rows (dimension nulls already read as
    ``'(not set)'``), or over delivery rows for an ad report; ``min_depth``
    keeps sessions with at least that many pageviews. A pageview report
    counts the pages of the sessions that pass. ``null_columns`` are layout columns the report does not
    compute; they are emitted as typed nulls.
    """

    name: str
    grain: str
    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    columns: tuple[str, ...]
    session_filter: Callable[[], Column] | None = None
    min_depth: int | None = None
    indication: bool = False
    null_columns: tuple[str, ...] = field(default_factory=tuple)
    constant_columns: tuple[tuple[str, str], ...] = field(default_factory=tuple)


def paid_media_filter() -> Column:
    """Medium matches display, cpm or video (regex searches, ignoring case)."""
    m = F.col("medium")
    return any_of(regex_search(m, "display"), regex_search(m, "cpm"), regex_search(m, "video"))


def partner_filter(partner: str) -> Callable[[], Column]:
    """Source contains the partner's literal name, ignoring case."""
    return lambda: contains_text(F.col("source"), partner)


def referral_landing_filter() -> Column:
    """Medium matches referral and the landing page matches ``eng=3``."""
    return all_of(
        regex_search(F.col("medium"), "referral"),
        regex_search(F.col("landing_page"), "eng=3"),
    )


def social_filter() -> Column:
    """Medium contains ``social``, ignoring case."""
    return contains_text(F.col("medium"), "social")


CORE = ("sessions", "users", "bounces", "pageviews")
PARTNER_COLUMNS = (
    "brand", "day", "start_date", "end_date", "campaign", "ad_content", "device", "keyword",
    "indication", "sessions", "new_users", "users", "pageviews", "bounces", "pages_per_session",
    "avg_time_on_page", "kpi", "pv2",
)
PARTNER_METRICS = (
    "sessions", "new_users", "users", "pageviews", "bounces", "pages_per_session",
    "avg_time_on_page", "kpi", "pv2",
)


def partner_report(name: str, partner: str) -> ReportSpec:
    return ReportSpec(
        name=name,
        grain=SESSION,
        dimensions=("day", "campaign", "ad_content", "device", "keyword"),
        metrics=PARTNER_METRICS,
        columns=PARTNER_COLUMNS,
        session_filter=partner_filter(partner),
        indication=True,
    )


PARTNER_ONE = "search_partner1"
PARTNER_TWO = "search_partner2"

REPORTS: dict[str, ReportSpec] = {
    "paid_media": ReportSpec(
        name="paid_media",
        grain=SESSION,
        dimensions=("month", "campaign", "source", "keyword", "ad_content"),
        metrics=CORE + ("kpi", "pv2", "pv3"),
        columns=("brand", "month", "start_date", "end_date", "campaign", "source", "keyword",
                 "ad_content") + CORE + ("kpi", "pv2", "pv3"),
        session_filter=paid_media_filter,
    ),
    "display": ReportSpec(
        name="display",
        grain=SESSION,
        dimensions=("month", "source", "campaign", "keyword", "ad_content"),
        metrics=CORE + ("kpi", "pv2", "pv3"),
        columns=("brand", "month", "source", "campaign", "keyword", "ad_content") + CORE
        + ("kpi", "pv2", "pv3"),
        session_filter=paid_media_filter,
    ),
    "partner_one": partner_report("partner_one", PARTNER_ONE),
    "partner_two": partner_report("partner_two", PARTNER_TWO),
    "referral_landing": ReportSpec(
        name="referral_landing",
        grain=SESSION,
        dimensions=("source", "landing_page", "medium", "day", "campaign", "ad_content", "device"),
        metrics=("sessions", "users", "pv2"),
        columns=PARTNER_COLUMNS,
        session_filter=referral_landing_filter,
        null_columns=("keyword", "new_users", "pageviews", "bounces", "pages_per_session",
                      "avg_time_on_page", "kpi"),
        constant_columns=(("indication", NO_LOOKUP),),
    ),
    "overview": ReportSpec(
        name="overview",
        grain=SESSION,
        dimensions=("month",),
        metrics=("sessions", "users", "bounces", "new_users", "pageviews", "session_duration",
                 "kpi", "pv2", "pv3"),
        columns=("brand", "month", "sessions", "users", "bounces", "new_users", "pageviews",
                 "session_duration", "kpi", "pv2", "pv3"),
    ),
    "medium": ReportSpec(
        name="medium",
        grain=SESSION,
        dimensions=("month", "device", "medium", "source", "campaign", "ad_content"),
        metrics=("sessions", "users", "kpi"),
        columns=("month", "brand", "device", "medium", "source", "campaign", "ad_content",
                 "indication", "sessions", "users", "kpi"),
        indication=True,
    ),
    "pages": ReportSpec(
        name="pages",
        grain=PAGEVIEW,
        dimensions=("month", "page_path", "page_title"),
        metrics=("pageviews",),
        columns=("brand", "month", "page_path", "page_title", "pageviews"),
    ),
    "ad_placements": ReportSpec(
        name="ad_placements",
        grain=AD,
        dimensions=("site_placement",),
        metrics=("clicks", "impressions"),
        columns=("brand", "site_placement", "clicks", "impressions"),
    ),
}
# First-hit dimensions that the overview, medium and pages reports and the website feed read.
STANDING_DIMENSIONS = tuple(d for d in DIMENSIONS if d in REPORTS["medium"].dimensions)
REPORTS["social_ads"] = replace(REPORTS["ad_placements"], name="social_ads", session_filter=social_filter)


class Traffic:
    """Sessionized traffic of registered brands, computed once per plan.

    Holds the chunk summaries, the chunks of reporting sessions (for page
    reports) and the reporting session set of ``period``. Pass
    ``materialize=True`` to cut the lineage with a written table when
    several reports read the same sessions; each session then lists its chunks,
    so page reports read that table too. One report alone is better left lazy, as
    Spark then moves only the columns it reads. ``hits`` may begin one timeout before
    the period; reports that count new users then need ``history``, all hits.
    Sessions carry only the given first-hit ``dimensions``, and their landing page
    if ``landing``.
    """

    def __init__(
        self,
        hits: DataFrame,
        brands: DataFrame,
        period: Period,
        ad_events: DataFrame | None = None,
        timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
        materialize: bool = False,
        history: DataFrame | None = None,
        dimensions: tuple[str, ...] = tuple(DIMENSIONS),
        landing: bool = True,
    ):
        self.hits = hits
        self.brands = brands
        self.period = period
        self.ad_events = ad_events
        self.chunked = brand_chunks(hits, brands, timeout_minutes, dimensions, landing=landing)
        sessions = sessions_from_chunks(self.chunked, list_chunks=materialize)
        in_period = drop_excluded(sessions.where(period.contains_date(F.col("session_date"))))
        labelled = in_period.join(
            brands.select("view_id", "brand", "display_name", "kpi_goal", "use_indication"), "view_id"
        )
        if history is not None:
            labelled = mark_known_users(labelled, history, period, timeout_minutes)
        if materialize:
            stored = write_back(labelled)
            self.members = stored.select(*SESSION_KEY, "session_date", F.explode("chunks").alias("chunk"))
            self.sessions = stored.drop("chunks")
        else:
            self.members = member_chunks(self.chunked, period)
            self.sessions = labelled


def _kept_sessions(traffic: Traffic, spec: ReportSpec) -> DataFrame:
    """Sessions that pass the spec's filter and segment."""
    rows = traffic.sessions
    if spec.session_filter is not None:
        rows = rows.where(spec.session_filter())
    if spec.min_depth is not None:
        rows = keep_depth(rows, spec.min_depth)
    return rows


def _session_rows(traffic: Traffic, spec: ReportSpec) -> DataFrame:
    return aggregate(_kept_sessions(traffic, spec), list(spec.dimensions), list(spec.metrics))


def _pageview_rows(traffic: Traffic, spec: ReportSpec) -> DataFrame:
    keys = {
        "page_path": F.coalesce(F.col("page_path"), F.lit(NOT_SET)),
        "page_title": F.coalesce(F.col("page_title"), F.lit(NOT_SET)),
    }
    wanted = {k: v for k, v in keys.items() if k in spec.dimensions}
    members = traffic.members
    if spec.session_filter is not None or spec.min_depth is not None:
        key = ["view_id", "user_id", "session_seq"]
        members = members.join(_kept_sessions(traffic, spec).select(*key), key, "left_semi")
    rows = session_pageviews(traffic.hits, members, wanted, ["session_date"])
    dims = [F.col("view_id")] + [
        month_bucket(F.col("session_date")).alias("month") if d == "month" else F.col(d)
        for d in spec.dimensions
    ]
    return rows.groupBy(*dims).agg(F.sum("pageviews").cast("long").alias("pageviews"))


def ad_rows(ad_events: DataFrame, brands: DataFrame, period: Period) -> DataFrame:
    """Ad delivery rows of registered views in the period, one per ``ad_event_id``."""
    ads = ad_events.where(period.contains_ts(F.col("ts"))).join(brands.select("view_id"), "view_id")
    return ads.dropDuplicates(["ad_event_id"])


def _ad_rows(traffic: Traffic, spec: ReportSpec) -> DataFrame:
    if spec.min_depth is not None:
        raise ValueError(f"report {spec.name!r}: ad deliveries have no page depth")
    names = ["site_placement", "medium"]
    ads = ad_rows(traffic.ad_events, traffic.brands, traffic.period).withColumns(
        {c: F.coalesce(F.col(c), F.lit(NOT_SET)) for c in names}
    )
    if spec.session_filter is not None:
        ads = ads.where(spec.session_filter())
    dims = [F.col("view_id")] + [
        month_bucket(F.col("ts")).alias("month") if d == "month" else F.col(d) for d in spec.dimensions
    ]
    return ads.groupBy(*dims).agg(*[F.sum(m).cast("long").alias(m) for m in spec.metrics])


def report_rows(traffic: Traffic, spec: ReportSpec, campaigns: DataFrame | None = None) -> DataFrame:
    """A spec's grouped rows in engine column names, before the layout."""
    builders = {SESSION: _session_rows, PAGEVIEW: _pageview_rows, AD: _ad_rows}
    rows = builders[spec.grain](traffic, spec)
    if spec.indication:
        if campaigns is None:
            raise ValueError(f"report {spec.name!r} needs the campaign lookup")
        rows = attach_indication(rows, traffic.brands, campaigns)
    rows = rows.join(traffic.brands.select("view_id", "brand"), "view_id")
    start, end = traffic.period.start, traffic.period.end
    return rows.withColumns({"start_date": F.lit(start), "end_date": F.lit(end)})


def layout(rows: DataFrame, spec: ReportSpec, display: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Order (and, with ``display``, rename) a report's columns, after the ``keys``, which stay as they are."""
    constants = dict(spec.constant_columns)
    out = [F.col(k) for k in keys]
    for c in spec.columns:
        if c in spec.null_columns:
            expr = F.lit(None).cast(NULL_TYPES[c])
        elif c in constants:
            expr = F.lit(constants[c])
        else:
            expr = F.col(c)
        out.append(expr.alias(DISPLAY[c] if display else c))
    return rows.select(*out)


def run_report(
    traffic: Traffic,
    spec: ReportSpec,
    campaigns: DataFrame | None = None,
    display: bool = True,
) -> DataFrame:
    """Compute ``spec`` for every brand in ``traffic`` and lay it out."""
    return layout(report_rows(traffic, spec, campaigns), spec, display)


def append_supplement(partner: DataFrame, traffic: Traffic, display: bool = True) -> DataFrame:
    """A partner report with the referral landing rows of supplying brands appended.

    Brands flagged ``referral_supplement`` contribute their referral landing
    rows; columns those rows lack are null, and rows are not regrouped.
    """
    spec = REPORTS["referral_landing"]
    rows = report_rows(traffic, spec)
    suppliers = traffic.brands.where(F.col("referral_supplement")).select("view_id")
    supplement = layout(rows.join(suppliers, "view_id"), spec, display)
    return partner.unionByName(supplement)
