"""Page sequences that many sessions share.

Paths grow by one page at a time. What matters of a session is only what follows the
earliest place where it completes a path, so sessions whose remaining pages are the
same are counted as one row, and a path that too few sessions contain is never grown.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.text import clean_url
from brandpulse.functions.timefmt import Period
from brandpulse.operators.pages import pageview_hits
from brandpulse.operators.segments import brand_chunks, hits_for_period, member_chunks
from brandpulse.operators.sessions import DEFAULT_TIMEOUT_MINUTES, SESSION_KEY
from brandpulse.sources.storage import materialize

MIN_SHARE = 0.02
MIN_SESSIONS = 10


def session_pages(hits: DataFrame, members: DataFrame, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """The session key, ``at`` and cleaned ``page`` of each pageview with a path in the ``members`` chunks."""
    views = pageview_hits(hits, {"ts": F.col("ts"), "page": clean_url(F.col("page_path"))}, timeout_minutes, require_path=True)
    found = views.join(members.select(*SESSION_KEY, "chunk"), ["view_id", "user_id", "chunk"])
    return found.select(*SESSION_KEY, F.struct("ts", "hit_id").alias("at"), "page")


def common_paths(pages: DataFrame, totals: DataFrame, min_share: float = MIN_SHARE, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """(view_id, path, sessions, share) of each path of two or more pages that enough of the view's sessions contain.

    ``pages`` is as :func:`session_pages` returns it; ``totals`` has each view's number of
    ``all_sessions``. Other pages may lie between those of a path.
    """

    def enough(counted: DataFrame) -> DataFrame:
        shares = counted.join(totals, "view_id").withColumn("share", F.col("sessions") / F.col("all_sessions"))
        return shares.where((F.col("share") >= min_share) & (F.col("sessions") >= min_sessions)).drop("all_sessions")

    # Pages too rare to be on any path go before a session's pages are gathered. The others
    # are few, and as a table their size is known, so pageviews need not be moved to meet them.
    common = materialize(enough(pages.select(*SESSION_KEY, "page").distinct().groupBy("view_id", "page").agg(F.count("*").alias("sessions"))))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("at", "page"))), lambda p: p["page"])
    sessions = pages.join(common.select("view_id", "page"), ["view_id", "page"]).groupBy(*SESSION_KEY).agg(ordered.alias("rest"))
    state = sessions.groupBy("view_id", F.array().cast("array<string>").alias("path"), "rest").agg(F.count("*").alias("alike"))
    levels: list[DataFrame] = []
    while True:
        state = materialize(state)
        grown = state.withColumn("page", F.explode(F.array_distinct("rest")))
        found = materialize(enough(grown.groupBy("view_id", "path", "page").agg(F.sum("alike").alias("sessions"))))
        levels.append(found)
        if found.isEmpty():
            break
        after = F.expr("slice(rest, array_position(rest, page) + 1, size(rest))")
        kept = grown.join(found.select("view_id", "path", "page"), ["view_id", "path", "page"])
        kept = kept.select("view_id", F.array_append("path", F.col("page")).alias("path"), after.alias("rest"), "alike")
        state = kept.where("size(rest) > 0").groupBy("view_id", "path", "rest").agg(F.sum("alike").alias("alike"))
    rows = reduce(DataFrame.union, levels).where("size(path) > 0")
    return rows.select("view_id", F.array_append("path", F.col("page")).alias("path"), "sessions", "share")


def common_page_paths(hits: DataFrame, brands: DataFrame, period: Period, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Common paths of the reporting sessions of ``period``; see :func:`common_paths`."""
    hits = hits_for_period(hits, period, timeout_minutes)
    members = materialize(member_chunks(brand_chunks(hits, brands, timeout_minutes, dimensions=()), period))
    totals = members.select(*SESSION_KEY).distinct().groupBy("view_id").agg(F.count("*").alias("all_sessions"))
    return common_paths(materialize(session_pages(hits, members, timeout_minutes)), materialize(totals))
