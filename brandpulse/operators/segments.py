"""Session segments: keep or drop whole sessions.

The reporting session set starts from sessions of registered brand views,
keeps those that started inside the period and drops, for brands that name
an excluded path, every session with a hit on a path containing it.

Sessions are always formed over all of a user's hits first; only the view
filter is applied before sessionizing, because it never splits a session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import Period
from brandpulse.operators.sessions import (
    DEFAULT_TIMEOUT_MINUTES,
    DIMENSIONS,
    SESSION_KEY,
    Chunked,
    sessions_from_chunks,
    chunk_sessions,
)

EXCLUDED = "excluded_path_hit"
KPI_HIT = "kpi_goal_hit"
SEEN_BEFORE = "seen_before"

# Brand columns that reports need next to each session.
BRAND_COLUMNS = ["view_id", "brand", "display_name", "kpi_goal", "exclude_path", "use_indication"]


def excluded_path_hit(page_path: Column, exclude_path: Column) -> Column:
    """True when the path contains the brand's excluded path, ignoring case.

    A literal substring test: no pattern characters. Null paths or a null
    excluded path never match.
    """
    return F.coalesce(F.contains(F.lower(page_path), F.lower(exclude_path)), F.lit(False))


def brand_hits(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Hits of registered views with the brand's ``exclude_path`` and ``kpi_goal``.

    ``brands`` is a small broadcast table, so this is a map-side join.
    """
    return hits.join(brands.select("view_id", "exclude_path", "kpi_goal"), "view_id")


def hits_for_period(hits: DataFrame, period: Period, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """The hits that decide which sessions start in ``period`` and what they hold.

    One timeout before the period is enough: a user with a hit in it is still in
    a session that began earlier, any other starts a new one. The filter reaches
    the scan, so a report does not read the history before its period. Session
    numbers then count from there; :func:`mark_known_users` tells whose first session
    it isn't.
    """
    return hits.where(F.col("ts") >= _reaches_back_to(period, timeout_minutes))


def _reaches_back_to(period: Period, timeout_minutes: int) -> Column:
    return period.starts_at() - F.make_dt_interval(mins=F.lit(timeout_minutes))


def mark_known_users(sessions: DataFrame, history: DataFrame, period: Period, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """``sessions`` from :func:`hits_for_period` with ``seen_before``: the user had a hit before those.

    So new users are told from the distinct users of the ``history``; its hits are not
    sessionized, and only three of their columns are read.
    """
    earlier = history.where(F.col("ts") < _reaches_back_to(period, timeout_minutes)).select("view_id", "user_id").distinct()
    marked = sessions.join(earlier.withColumn(SEEN_BEFORE, F.lit(True)), ["view_id", "user_id"], "left")
    return marked.na.fill(False, [SEEN_BEFORE])


def brand_chunks(
    hits: DataFrame,
    brands: DataFrame,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    dimensions: tuple[str, ...] = tuple(DIMENSIONS),
    hit_columns: tuple[str, ...] = (),
    landing: bool = True,
) -> Chunked:
    """Chunked sessions of registered views.

    Two per-hit flags become per-session flags: a hit on the brand's
    excluded path, and a completion of the brand's KPI goal. Both are plain
    booleans, so metrics need not carry each session's goal set.
    """
    tagged = brand_hits(hits, brands)
    return chunk_sessions(
        tagged,
        timeout_minutes,
        flags={
            EXCLUDED: excluded_path_hit(F.col("page_path"), F.col("exclude_path")),
            KPI_HIT: F.col("goal_id") == F.col("kpi_goal"),
        },
        dimensions=dimensions,
        hit_columns=hit_columns,
        landing=landing,
    )


def keep_depth(sessions: DataFrame, min_pageviews: int) -> DataFrame:
    """Sessions with at least ``min_pageviews`` pageviews."""
    return sessions.where(F.col("page_depth") >= F.lit(min_pageviews))


def drop_excluded(sessions: DataFrame) -> DataFrame:
    """Drop sessions flagged for touching their brand's excluded path."""
    return sessions.where(~F.col(EXCLUDED))


def report_sessions(
    hits: DataFrame,
    brands: DataFrame,
    period: Period,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    chunked: Chunked | None = None,
    dimensions: tuple[str, ...] = tuple(DIMENSIONS),
) -> DataFrame:
    """The reporting session set, with brand columns attached.

    Sessions of views in ``brands`` whose ``session_date`` lies in
    ``period``, minus sessions flagged by the brand's excluded path.
    ``session_seq`` is numbered over all hits before any of this, so
    ``session_seq = 1`` still means the user's first session on the view.
    """
    chunked = chunked or brand_chunks(hits, brands, timeout_minutes, dimensions)
    sessions = sessions_from_chunks(chunked)
    kept = drop_excluded(sessions.where(period.contains_date(F.col("session_date"))))
    return kept.join(brands.select(*BRAND_COLUMNS), "view_id")


def all_brand_sessions(
    hits: DataFrame,
    brands: DataFrame,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    dimensions: tuple[str, ...] = tuple(DIMENSIONS),
) -> DataFrame:
    """Sessions of registered views, any date, with the exclusion flag."""
    return sessions_from_chunks(brand_chunks(hits, brands, timeout_minutes, dimensions))


def session_keys(sessions: DataFrame) -> DataFrame:
    return sessions.select(*SESSION_KEY)


def member_chunks(chunked: Chunked, period: Period) -> DataFrame:
    """Chunks whose session is in the reporting set, with ``session_date``.

    Decided on the chunk table alone: a window over each session's chunks
    spreads the session's exclusion flag, and the session start gives its
    date. Page-level reports join hits to this table instead of to session
    rows, so the chunk pipeline is used once per plan.
    """
    by_session = Window.partitionBy("view_id", "user_id", "session_seq")
    chunks = chunked.chunks.withColumns(
        {
            "session_excluded": F.max(EXCLUDED).over(by_session),
            "session_date": F.to_date("session_start"),
        }
    )
    kept = chunks.where(period.contains_date(F.col("session_date")) & ~F.col("session_excluded"))
    return kept.select("view_id", "user_id", "chunk", "session_seq", "session_date")
