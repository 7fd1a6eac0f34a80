"""Page-level traffic: pageviews per page, dated by their session's start.

Pageview hits are brought together by ``(view, user, chunk)`` once, summed per
page there, then matched to the chunk's session and to the reporting session
set, so joins carry page totals rather than raw hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.text import clean_url
from brandpulse.operators.sessions import DEFAULT_TIMEOUT_MINUTES, is_pageview, with_chunk

_CHUNK = ["view_id", "user_id", "chunk"]


def pageview_hits(
    hits: DataFrame,
    values: dict[str, Column],
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    require_path: bool = False,
) -> DataFrame:
    """Distinct pageview hits with their chunk, carrying only the named ``values``.

    The pageview filter and the columns that ``values`` read reach the scan, and
    the values are worked out before hits move, so page reports shuffle only
    pageviews and what they group by. The chunk is the same pure function of
    ``ts`` as in sessionizing, so these hits meet their session's chunk rows by
    equality.
    """
    pv = hits.where(is_pageview(F.col("hit_type")))
    if require_path:
        pv = pv.where(F.col("page_path").isNotNull())
    narrow = with_chunk(pv, timeout_minutes).select(*_CHUNK, *[e.alias(k) for k, e in values.items()], "hit_id")
    return narrow.repartition(*_CHUNK).distinct()


def session_pageviews(
    hits: DataFrame,
    members: DataFrame,
    keys: dict[str, Column],
    session_columns: list[str],
    require_path: bool = False,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
) -> DataFrame:
    """Pageview counts per chunk and ``keys``, for chunks in ``members``.

    ``hits`` are raw hits; ``members`` is a chunk-level table (``view_id,
    user_id, chunk`` plus session columns such as ``session_date``), as
    built by :func:`brandpulse.operators.segments.member_chunks`. Output:
    ``view_id``, ``session_columns``, the ``keys`` and ``pageviews``, still at
    chunk grain; callers group it to their report grain.
    """
    pv = pageview_hits(hits, keys, timeout_minutes, require_path)
    per_chunk = pv.groupBy(*_CHUNK, *keys).agg(F.count(F.lit(1)).alias("pageviews"))
    return per_chunk.join(members.select(*_CHUNK, *session_columns), _CHUNK)


def pageviews_by_clean_url(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Pageviews per view and cleaned URL, all months together."""
    rows = session_pageviews(
        hits, members, {"clean_url": clean_url(F.col("page_path"))}, [], require_path=True
    )
    return rows.groupBy("view_id", "clean_url").agg(F.sum("pageviews").cast("long").alias("pageviews"))


def read_page_catalog(catalog: DataFrame) -> DataFrame:
    """Curated catalog keyed by view and cleaned URL; smallest non-null title per page."""
    return catalog.groupBy("view_id", clean_url(F.col("clean_url")).alias("clean_url")).agg(
        F.min("title").alias("title")
    )


def match_page_catalog(catalog_pages: DataFrame, page_totals: DataFrame) -> DataFrame:
    """Catalog pages that had traffic, with the catalog title and the pageviews.

    An inner join: pages without traffic and traffic outside the catalog give
    no row.
    """
    return catalog_pages.join(page_totals, ["view_id", "clean_url"]).select(
        "view_id", "clean_url", "title", "pageviews"
    )
