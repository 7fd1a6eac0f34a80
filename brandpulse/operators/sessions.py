"""Sessionization: hits to sessions with a 30-minute inactivity timeout.

A session is a run of hits of one ``(view_id, user_id)`` in ``(ts, hit_id)``
order; a gap strictly longer than the timeout starts a new one.

How it scales. A per-user window over raw hits would put every hit of a
heavy cookie (a crawler can send a large share of all hits) into one task.
Instead each user's timeline is cut into time chunks no longer than the
timeout. Two hits of one chunk are always less than a timeout apart, so a
chunk never contains a session boundary and can be summarised by a plain,
map-side-combined aggregate. Only the chunk summaries, at most one per user
and chunk, go through the per-user window that numbers the sessions. A
heavy user therefore costs one window row per active chunk instead of one
per hit.

Plan: one shuffle of the hits by ``(view, user, chunk)`` brings copies of a
hit and all hits of a chunk together, so repeated deliveries are dropped and
chunks summarised where the hits are; a small shuffle of chunk rows by
``(view, user)`` feeds the numbering window; the session aggregate then
reuses that partitioning without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import epoch_micros, micros_between

DEFAULT_TIMEOUT_MINUTES = 30
NOT_SET = "(not set)"

# First-hit dimensions of a session, in output order.
DIMENSIONS = ["source", "medium", "campaign", "keyword", "ad_content", "device"]

SESSION_KEY = ["view_id", "user_id", "session_seq"]

_USER = ["view_id", "user_id"]
_CHUNK = ["view_id", "user_id", "chunk"]


def is_pageview(hit_type: Column) -> Column:
    return F.coalesce(hit_type == F.lit("pageview"), F.lit(False))


def with_chunk(hits: DataFrame, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Add ``chunk``: the hit's time slot, a slot being one timeout long."""
    slot_us = timeout_minutes * 60 * 1_000_000
    return hits.withColumn("chunk", F.floor(epoch_micros(F.col("ts")) / F.lit(slot_us)).cast("long"))


# Hit columns of a session; dimensions and page titles are added only when a
# caller asks for them, and the path, which comes last, can be left out. So
# narrow reports read and shuffle less.
BASE_COLUMNS = ["hit_type", "goal_id", "ts", "hit_id", "page_path"]

SESSION_HIT_COLUMNS = [*_USER, *DIMENSIONS, *BASE_COLUMNS]


def distinct_hits(
    hits: DataFrame,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    extra: tuple[str, ...] = tuple(DIMENSIONS),
    paths: bool = True,
) -> DataFrame:
    """One row per ``hit_id``, with its ``chunk``; the page path is left out unless ``paths``.

    Repeated deliveries of a hit are identical rows, so a plain ``distinct``
    over the needed columns removes them: a hash aggregate without buffers,
    no sort. The hits are first shuffled by ``(view, user, chunk)``, which
    keeps copies together and spreads a heavy user's hits over the tasks by
    time. The ``distinct``, and whatever is then grouped or joined by chunk,
    runs on the reduce side without moving the hits again. Copies are rare, so
    a map-side pre-aggregation would hash every column for almost no reduction.

    What a visit's hits have in common comes first and the path last, so that
    neighbouring rows begin alike and compress well on their way.
    """
    base = BASE_COLUMNS if paths else [c for c in BASE_COLUMNS if c != "page_path"]
    chunked = with_chunk(hits.select(*_USER, *extra, *base), timeout_minutes)
    return chunked.repartition(*_CHUNK).distinct()


@dataclass(frozen=True)
class Chunked:
    """Result of numbering sessions over chunk summaries.

    ``hits``: distinct hits with ``chunk``. ``chunks``: one row per
    ``(view_id, user_id, chunk)`` with the hit summary of that chunk plus
    ``session_seq`` and ``session_start`` of the session it belongs to.
    ``dimensions``: the first-hit dimensions the sessions carry. ``landing``:
    whether they carry their landing page.
    """

    hits: DataFrame
    chunks: DataFrame
    flags: tuple[str, ...]
    dimensions: tuple[str, ...] = tuple(DIMENSIONS)
    landing: bool = True


def summarised_chunks(
    hits: DataFrame,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    flags: dict[str, Column] | None = None,
    dimensions: tuple[str, ...] = tuple(DIMENSIONS),
    hit_columns: tuple[str, ...] = (),
    landing: bool = True,
) -> Chunked:
    """The hit summary of every chunk, before sessions are numbered.

    ``flags`` maps a name to a per-hit boolean column; each becomes a
    per-chunk (and later per-session) "any hit matched" flag.
    ``dimensions`` are the first-hit dimensions to keep and ``hit_columns``
    further hit columns that later page-level steps read. Without ``landing``
    no page path is moved and sessions have no landing page.
    """
    flags = flags or {}
    dimensions = tuple(dimensions)
    pv = is_pageview(F.col("hit_type"))
    base = hits
    for name, expr in flags.items():
        base = base.withColumn(name, F.coalesce(expr, F.lit(False)))
    extra = tuple(dict.fromkeys((*dimensions, *hit_columns, *flags)))
    distinct = distinct_hits(base, timeout_minutes, extra, landing)

    # Timestamps and counts use plain min/max/count, so a query that prunes
    # the struct-valued columns (first-hit dimensions, landing page, goals)
    # gets a buffer-only hash aggregate instead of a sort-based one.
    summary = distinct.groupBy(*_CHUNK).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("hit_count"),
        F.count_if(pv).alias("page_depth"),
        F.min(F.when(pv, F.col("ts"))).alias("first_pv_ts"),
        F.max(F.when(pv, F.col("ts"))).alias("last_pv_ts"),
        *([F.min(F.struct("ts", "hit_id", *dimensions)).alias("first_hit")] if dimensions else []),
        *([F.min(F.when(pv, F.struct("ts", "hit_id", "page_path"))).alias("first_pv")] if landing else []),
        F.collect_set("goal_id").alias("goal_set"),
        *[F.bool_or(name).alias(name) for name in flags],
    )
    # Chunks of a user never overlap in time, so their times say which comes first.
    if landing:
        summary = summary.withColumn("first_pv", F.col("first_pv.page_path"))
    if dimensions:
        summary = summary.withColumn("first_hit", F.struct(*[f"first_hit.{d}" for d in dimensions]))
    return Chunked(distinct, summary, tuple(flags), dimensions, landing)


def numbered_chunks(
    summary: DataFrame, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES, earlier: Column | None = None
) -> DataFrame:
    """Chunk summaries with ``session_seq`` and ``session_start``; a user's numbers follow those of ``earlier`` sessions."""
    timeout_us = timeout_minutes * 60 * 1_000_000
    by_user = Window.partitionBy(*_USER).orderBy("chunk")
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = micros_between(F.lag("last_ts").over(by_user), F.col("first_ts"))
    starts = gap.isNull() | (gap > F.lit(timeout_us))
    number = F.count_if("starts").over(running)
    return summary.withColumn("starts", starts).withColumns(
        {
            "session_seq": number if earlier is None else number + earlier,
            "session_start": F.max(F.when(F.col("starts"), F.col("first_ts"))).over(running),
        }
    )


def chunk_sessions(
    hits: DataFrame,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    flags: dict[str, Column] | None = None,
    dimensions: tuple[str, ...] = tuple(DIMENSIONS),
    hit_columns: tuple[str, ...] = (),
    landing: bool = True,
) -> Chunked:
    """Number the sessions of every user from per-chunk hit summaries (see :func:`summarised_chunks`)."""
    summary = summarised_chunks(hits, timeout_minutes, flags, dimensions, hit_columns, landing)
    return replace(summary, chunks=numbered_chunks(summary.chunks, timeout_minutes))


def sessions_from_chunks(chunked: Chunked, list_chunks: bool = False) -> DataFrame:
    """One row per session; with ``list_chunks`` its ``chunks`` tell which time slots' hits it holds."""
    dims = chunked.dimensions
    merged = chunked.chunks.groupBy(*SESSION_KEY).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("hit_count").alias("hit_count"),
        F.sum("page_depth").alias("page_depth"),
        F.min("first_pv_ts").alias("first_pv_ts"),
        F.max("last_pv_ts").alias("last_pv_ts"),
        *([F.min_by("first_hit", "first_ts").alias("first_hit")] if dims else []),
        *([F.min_by("first_pv", "first_pv_ts").alias("landing_page")] if chunked.landing else []),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("goal_set")))).alias("goal_ids"),
        *[F.bool_or(name).alias(name) for name in chunked.flags],
        *([F.collect_list("chunk").alias("chunks")] if list_chunks else []),
    )
    start = F.col("first_ts")
    return merged.select(
        "view_id",
        "user_id",
        "session_seq",
        start.alias("session_start"),
        F.to_date(start).alias("session_date"),
        *[F.coalesce(F.col(f"first_hit.{d}"), F.lit(NOT_SET)).alias(d) for d in chunked.dimensions],
        *(["landing_page"] if chunked.landing else []),
        F.col("hit_count").cast("long").alias("hit_count"),
        F.col("page_depth").cast("long").alias("page_depth"),
        F.floor(micros_between(start, F.col("last_ts")) / F.lit(1_000_000)).cast("long").alias("duration_s"),
        F.coalesce(micros_between(F.col("first_pv_ts"), F.col("last_pv_ts")), F.lit(0)).cast("long").alias("page_time_us"),
        F.col("goal_ids").cast("array<int>").alias("goal_ids"),
        *list(chunked.flags),
        *(["chunks"] if list_chunks else []),
    )


def session_attributes(
    hits: DataFrame,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    flags: dict[str, Column] | None = None,
    dimensions: tuple[str, ...] = tuple(DIMENSIONS),
) -> DataFrame:
    """One row per session.

    Columns: the session key, ``session_start``, ``session_date``, the first
    hit's dimensions (null read as ``'(not set)'``, otherwise as sent),
    ``landing_page`` (path of the first pageview, null if none),
    ``hit_count``, ``page_depth`` (pageviews), ``duration_s`` (first to last
    hit, whole seconds), ``page_time_us`` (first to last pageview) and
    ``goal_ids`` (distinct completed goals, ascending), plus one boolean per
    entry of ``flags``. Only the listed ``dimensions`` are kept, so callers
    that need none read and shuffle only the columns sessions need.
    """
    return sessions_from_chunks(chunk_sessions(hits, timeout_minutes, flags, dimensions))


def sessionize(hits: DataFrame, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Every distinct hit with the ``session_seq`` and ``session_start`` of its session.

    The hits meet their chunk's session numbers in an equi-join on
    ``(view_id, user_id, chunk)``, by which they are already distributed; the
    chunk table has one row per key.
    """
    chunked = chunk_sessions(hits, timeout_minutes, dimensions=())
    numbers = chunked.chunks.select(*_CHUNK, "session_seq", "session_start")
    return chunked.hits.join(numbers, _CHUNK).select(
        "hit_id", "view_id", "user_id", "ts", "session_seq", "session_start"
    )


def hits_with_sessions(chunked: Chunked, sessions: DataFrame) -> DataFrame:
    """Distinct hits joined to the session row they belong to.

    ``sessions`` must carry the session key; its other columns ride along.
    Used by page-level reports, which date every hit by its session.
    """
    numbers = chunked.chunks.select(*_CHUNK, "session_seq")
    return chunked.hits.join(numbers, _CHUNK).join(sessions, SESSION_KEY)


def session_attributes_sql(source: str = "hits", extra: str = "") -> str:
    """DuckDB statement that states what :func:`session_attributes` returns.

    Written the direct way (a per-user window over raw hits) over a relation
    ``source`` shaped like ``hits``; ``extra`` adds aggregate columns. Tests
    compare the Spark plan with it.
    """
    return f"""
with h as (
  select distinct on (hit_id) * from {source}
), o as (
  select *, lag(ts) over (partition by view_id, user_id order by ts, hit_id) as prev_ts from h
), n as (
  select *, sum(case when prev_ts is null
                      or epoch_us(ts) - epoch_us(prev_ts) > 30 * 60 * 1000000 then 1 else 0 end)
            over (partition by view_id, user_id order by ts, hit_id
                  rows between unbounded preceding and current row) as session_seq
  from o
)
select view_id, user_id, session_seq::bigint as session_seq,
       min(ts) as session_start,
       cast(min(ts) as date) as session_date,
       coalesce(first(source order by ts, hit_id), '(not set)') as source,
       coalesce(first(medium order by ts, hit_id), '(not set)') as medium,
       coalesce(first(campaign order by ts, hit_id), '(not set)') as campaign,
       coalesce(first(keyword order by ts, hit_id), '(not set)') as keyword,
       coalesce(first(ad_content order by ts, hit_id), '(not set)') as ad_content,
       coalesce(first(device order by ts, hit_id), '(not set)') as device,
       first(page_path order by ts, hit_id) filter (where hit_type = 'pageview') as landing_page,
       count(*)::bigint as hit_count,
       (count(*) filter (where hit_type = 'pageview'))::bigint as page_depth,
       ((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000)::bigint as duration_s,
       coalesce(epoch_us(max(ts) filter (where hit_type = 'pageview'))
                - epoch_us(min(ts) filter (where hit_type = 'pageview')), 0)::bigint as page_time_us,
       coalesce(list_sort(list_distinct(list(goal_id) filter (where goal_id is not null))), [])::int[]
         as goal_ids
       {extra}
from n
group by view_id, user_id, session_seq
"""


SESSION_ATTRIBUTES_SQL = session_attributes_sql()

# Every distinct hit with its session number and start, the direct way.
SESSIONIZE_SQL = """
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
select hit_id, view_id, user_id, ts, session_seq::bigint as session_seq,
       min(ts) over (partition by view_id, user_id, session_seq) as session_start
from n
"""

# Sessions in the stored table at two month ends and at last; the newest two tables stay.
SESSION_VERSIONS_SQL = " union all ".join(
    f"select {number} as version, count(*)::bigint as sessions, {number > 1} as kept"
    f" from ({session_attributes_sql(f'(select * from hits where {known})')})"
    for number, known in enumerate(["received_at < '2026-10-01'", "received_at < '2026-11-01'", "true"], 1)
)
