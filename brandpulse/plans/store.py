"""The stored session table: full builds and incremental merges of late hits.

The table holds one row per session (the columns of
:func:`brandpulse.operators.sessions.session_attributes`), partitioned by
``session_date``, so reports over a period read only its partitions.

Each write puts the dates it changes into a new version folder. A small
numbered list then names the live version of every date, and readers follow
the newest list. A list appears in one atomic rename, so a write that stops
anywhere leaves the table as it was, and can simply be run again. A long-running
job removes its own outdated lists and versions (:func:`remove_old_versions`);
what earlier runs left may be removed by whoever keeps the storage.

Late hits can extend, join or split a user's sessions and renumber the
user's later sessions, but they never touch other users, nor a user's
sessions that ended more than a timeout before the user's earliest late
hit. A merge therefore recomputes only the users that late hits name, only
from that point on (keeping the earlier sessions and their count as the
numbering offset), and writes only the dates where those sessions were or
now are. Merging the same late hits again gives the same table.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.timefmt import local_time
from brandpulse.operators.sessions import (
    DEFAULT_TIMEOUT_MINUTES,
    numbered_chunks,
    session_attributes,
    sessions_from_chunks,
    summarised_chunks,
)
from brandpulse.sources.schemas import SESSION_COLUMNS, SESSIONS
from brandpulse.sources.storage import list_names, made_here, materialize, remove_made, write_once

USER = ["view_id", "user_id"]
FEW_USERS = 200_000  # up to so many, every task can hold the users that a merge changes


def list_numbers(spark: SparkSession, target: str) -> list[int]:
    """The table states that can be read, by number, oldest first."""
    return sorted(int(name) for name in list_names(spark, f"{target}/_live"))


def _list_path(target: str, number: int) -> str:
    return f"{target}/_live/{number:012d}"


def _live_versions(spark: SparkSession, target: str, number: int | None = None) -> dict[str, str]:
    """The version of every date that has sessions, in the newest list or in list ``number``."""
    numbers = list_numbers(spark, target)
    if not numbers:
        return {}
    rows = spark.read.text(_list_path(target, number or numbers[-1])).collect()  # a line for each date
    return dict(r.value.split(" ") for r in rows if r.value)


def table_exists(spark: SparkSession, target: str) -> bool:
    return bool(list_numbers(spark, target))


def _write_version(spark: SparkSession, sessions: DataFrame, target: str) -> dict[str, str]:
    """Write ``sessions`` as a new version; return it for each of their dates."""
    version = f"v{uuid.uuid4().hex}"
    rows = sessions.select(*SESSION_COLUMNS).repartitionByRange("session_date", *USER)
    rows.write.partitionBy("session_date").parquet(made_here(f"{target}/version={version}"))
    names = list_names(spark, f"{target}/version={version}")
    return {n.removeprefix("session_date="): version for n in names if n.startswith("session_date=")}


def _publish(spark: SparkSession, target: str, versions: dict[str, str]) -> None:
    """Switch readers over to ``versions``."""
    number = max(list_numbers(spark, target), default=0) + 1
    lines = "\n".join(f"{date} {version}" for date, version in sorted(versions.items()))
    write_once(spark, _list_path(target, number), lines)
    made_here(_list_path(target, number))


def remove_old_versions(spark: SparkSession, target: str, keep: int) -> None:
    """Remove all but the newest ``keep`` states of the table, with the files that only they need.

    Only what this process wrote is removed. A state's list goes first, so a stop midway
    leaves no list that names missing files.
    """
    if keep < 1:
        raise ValueError("the newest state must stay")
    numbers = list_numbers(spark, target)
    old = {n: _live_versions(spark, target, n) for n in numbers[:-keep]}
    removed = {pair for n, dates in old.items() if remove_made(spark, _list_path(target, n)) for pair in dates.items()}
    needed = {pair for n in list_numbers(spark, target) for pair in _live_versions(spark, target, n).items()}
    in_use = {version for _, version in needed}
    for version in {v for _, v in removed} - in_use:
        remove_made(spark, f"{target}/version={version}")
    for date, version in removed - needed:
        if version in in_use:
            remove_made(spark, f"{target}/version={version}", f"session_date={date}")


def read_sessions(spark: SparkSession, target: str, number: int | None = None) -> DataFrame:
    """The sessions as they are now, or as they were in state ``number``."""
    paths = [f"{target}/version={v}/session_date={d}" for d, v in _live_versions(spark, target, number).items()]
    if not paths:
        return spark.createDataFrame([], SESSIONS).select(*SESSION_COLUMNS)
    return spark.read.schema(SESSIONS).option("basePath", target).parquet(*paths).select(*SESSION_COLUMNS)


def build_sessions(hits: DataFrame, target: str, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> None:
    """Sessionize all ``hits`` once and store the session table."""
    spark = hits.sparkSession
    _publish(spark, target, _write_version(spark, session_attributes(hits, timeout_minutes), target))


def _affected_region(
    current: DataFrame, late_hits: DataFrame, timeout_minutes: int
) -> DataFrame:
    """Per user named by late hits: where recomputation starts and the seq offset.

    A stored session that ended more than a timeout before the user's
    earliest late hit cannot be joined or split by any late hit, and neither
    can the sessions before it, so those keep their rows and numbers. Only
    the stored ``duration_s`` (whole seconds) is known, so a session's end is
    bounded above by ``session_start + duration_s + 1s``; a session that
    might reach the boundary is recomputed, which is always safe.
    """
    first_late = late_hits.groupBy(*USER).agg(F.min("ts").alias("first_late"))
    boundary = F.col("first_late") - F.expr(f"INTERVAL {timeout_minutes} MINUTES")
    end_bound = F.col("session_start") + F.make_dt_interval(secs=F.col("duration_s") + 1)
    stored = current.select(*USER, "session_start", "duration_s").join(first_late, USER)
    per_user = stored.groupBy(*USER).agg(
        F.count_if(end_bound <= boundary).alias("kept_sessions"),
        F.min(F.when(end_bound > boundary, F.col("session_start"))).alias("first_open_start"),
    )
    region = first_late.join(per_user, USER, "left")
    return region.select(
        *USER,
        "first_late",
        F.least(F.coalesce("first_open_start", "first_late"), F.col("first_late")).alias("recompute_from"),
        F.coalesce("kept_sessions", F.lit(0)).cast("long").alias("seq_offset"),
    )


def merge_late_hits(
    spark: SparkSession,
    target: str,
    all_hits: DataFrame,
    late_hits: DataFrame,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
) -> None:
    """Upsert into the table at ``target`` the sessions that ``late_hits`` change.

    ``all_hits`` must contain every hit of the table's users, the late ones
    included (repeated deliveries are fine). Only hits from the earliest
    recompute point on are read; earlier sessions and their numbers stay as
    stored. Hits are accepted at most 30 days late, so the work is bounded by
    the lateness window, not by the history.

    Hits are summarised by time slot before they meet their user's recompute
    point, which never falls inside a slot with earlier hits. So hits are moved
    once, and a heavy user's stay spread over the tasks.
    """
    current = read_sessions(spark, target)
    region = materialize(_affected_region(current, late_hits, timeout_minutes))
    # One scalar: the earliest point any user is recomputed from. The filter
    # reaches the scan, so older row groups of the hit store are skipped.
    earliest, users = region.agg(F.min("recompute_from"), F.count("*")).first()
    if earliest is None:
        return
    reachable = all_hits.where(F.col("ts") >= local_time(earliest))
    if users <= FEW_USERS:
        reachable = reachable.join(F.broadcast(region.select(*USER)), USER, "left_semi")
    summary = summarised_chunks(reachable, timeout_minutes)
    changed = summary.chunks.join(region.select(*USER, "recompute_from", "seq_offset"), USER).where(F.col("first_ts") >= F.col("recompute_from"))
    chunks = numbered_chunks(changed, timeout_minutes, F.col("seq_offset"))
    rebuilt = materialize(sessions_from_chunks(replace(summary, chunks=chunks)).select(*SESSION_COLUMNS))

    known = current.join(region.select(*USER, "recompute_from"), USER, "left")
    outdated = F.coalesce(F.col("session_start") >= F.col("recompute_from"), F.lit(False))
    # Dates are bounded by the calendar. One that has no session left drops out.
    touched = known.where(outdated).select("session_date").union(rebuilt.select("session_date")).distinct()
    dates = [r.session_date for r in touched.collect()]
    kept = known.where(F.col("session_date").isin(dates) & ~outdated).select(*SESSION_COLUMNS)

    versions = _write_version(spark, kept.unionByName(rebuilt), target)
    live = {d: v for d, v in _live_versions(spark, target).items() if d not in set(map(str, dates))}
    _publish(spark, target, live | versions)
