"""Ingestion, stored session tables, merges of late hits and the session stream."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brandpulse import jobs
from brandpulse.operators.sessions import SESSION_ATTRIBUTES_SQL, SESSION_VERSIONS_SQL
from brandpulse.plans import store
from brandpulse.sources import ingest, storage
from brandpulse.sources.schemas import HITS
from brandpulse.sources.tables import Tables
from brandpulse.streaming import sessions as streaming
from brandpulse.streaming.sessions_sql import STREAM_SESSIONS_SQL
from tests.compare import assert_same


def test_ingest_hits_keeps_valid_hits(spark, mid_dir, duck_mid):
    assert_same(jobs.ingest_hits(spark, mid_dir), duck_mid, ingest.VALID_HITS_SQL)


def test_ingest_hits_rerun_replaces_and_splits_every_hit_once(spark, mid_dir, duck_mid):
    first = jobs.ingest_hits(spark, mid_dir).count()
    again = jobs.ingest_hits(spark, mid_dir).count()
    assert first == again
    from brandpulse.sources import storage

    target = storage.dataset_dir(spark, mid_dir, "hits")
    both = spark.read.parquet(target)
    per_id = both.groupBy("hit_id").count()
    assert per_id.where(F.col("count") != 1).count() == 0
    total = duck_mid.execute("select count(distinct hit_id) from hits").fetchone()[0]
    assert both.count() == total
    quarantined = both.where(F.col("status") == "quarantine")
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert quarantined.count() > 0


def test_ingest_ad_events(spark, mid_dir, duck_mid):
    assert_same(jobs.ingest_ad_events(spark, mid_dir), duck_mid, ingest.VALID_AD_EVENTS_SQL)


def test_build_sessions_round_trip(spark, small_dir, duck_small):
    assert_same(jobs.build_sessions(spark, small_dir), duck_small, SESSION_ATTRIBUTES_SQL)


def test_refresh_matches_full_rebuild(spark, mid_dir, duck_mid):
    assert_same(jobs.refresh_sessions(spark, mid_dir), duck_mid, SESSION_ATTRIBUTES_SQL)


def test_merge_is_idempotent(spark, small_dir, duck_small):
    hits = Tables(spark, small_dir).hits()
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "sessions")
    cutoff = F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")
    store.build_sessions(hits.where(F.col("received_at") < cutoff), target)
    late = hits.where(F.col("received_at") >= cutoff)
    store.merge_late_hits(spark, target, hits, late)
    store.merge_late_hits(spark, target, hits, late)
    assert_same(store.read_sessions(spark, target), duck_small, SESSION_ATTRIBUTES_SQL)


def _session(spark, rows):
    full = []
    for hit_id, ts, received in rows:
        a, b = dt.datetime.fromisoformat(ts), dt.datetime.fromisoformat(received)
        full.append((hit_id, 1, 7, a, b, "pageview", None, "/p", None, "s", "m", None, None, None, "desktop"))
    return spark.createDataFrame(full, HITS)


def test_late_hit_joins_two_sessions_and_empties_a_date(spark):
    # Two sessions 40 minutes apart on either side of midnight; a late hit in the
    # gap joins them, so the second date loses its only session.
    early = _session(spark, [(1, "2026-10-01 23:40:00", "2026-10-01 23:40:01"),
                             (2, "2026-10-02 00:20:00", "2026-10-02 00:20:01")])
    late = _session(spark, [(3, "2026-10-02 00:00:00", "2026-10-05 00:00:00")])
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "sessions")
    store.build_sessions(early, target)
    assert store.read_sessions(spark, target).count() == 2
    store.merge_late_hits(spark, target, early.unionByName(late), late)
    rows = store.read_sessions(spark, target).collect()
    assert [(r.session_seq, r.hit_count, r.session_date) for r in rows] == [(1, 3, dt.date(2026, 10, 1))]


def test_stream_sessions_equals_batch_over_valid_hits(spark, small_dir, duck_small):
    assert_same(jobs.stream_sessions(spark, small_dir), duck_small, STREAM_SESSIONS_SQL)


def test_stream_restarts_from_checkpoint(spark, small_dir, duck_small):
    hits = Tables(spark, small_dir).hits()
    landing = tempfile.mkdtemp(prefix="landing-")
    # Split the table into files by day of receipt, replayed in that order.
    days = sorted(r[0] for r in hits.select(F.to_date("received_at")).distinct().collect())
    step = max(1, len(days) // 6)
    edges = days[::step] + [days[-1] + dt.timedelta(days=1)]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = hits.where((F.to_date("received_at") >= F.lit(lo)) & (F.to_date("received_at") < F.lit(hi)))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))
    files = sorted(
        os.path.join(d, f) for d, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")
    )
    flat = tempfile.mkdtemp(prefix="flat-")
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"hits-{i:03d}.parquet"))
        os.utime(os.path.join(flat, f"hits-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    base = tempfile.mkdtemp(prefix="stream-")
    brands = Tables(spark, small_dir).brands()

    def run(limit_batches):
        source = streaming.hits_file_stream(spark, flat, files_per_batch=1)
        if limit_batches is None:
            q = streaming.start_session_stream(
                spark, source, brands, f"{base}/hits", f"{base}/sessions", f"{base}/ck"
            )
            q.awaitTermination()
            return
        q = streaming.start_session_stream(
            spark, source, brands, f"{base}/hits", f"{base}/sessions", f"{base}/ck",
            available_now=False, interval="1 second",
        )
        while q.lastProgress is None or q.lastProgress["batchId"] < limit_batches - 1:
            q.awaitTermination(0.5)
        q.stop()

    run(limit_batches=2)
    run(limit_batches=None)
    assert_same(streaming.current_sessions(spark, f"{base}/sessions"), duck_small, STREAM_SESSIONS_SQL)


def test_late_hit_before_stored_sessions_renumbers_them(spark):
    early = _session(spark, [(1, "2026-10-01 08:00:00", "2026-10-01 08:00:01"),
                             (2, "2026-10-03 09:00:00", "2026-10-03 09:00:01"),
                             (3, "2026-10-05 10:00:00", "2026-10-05 10:00:01")])
    # Arrives late, lands between the first and second stored session.
    late = _session(spark, [(4, "2026-10-02 12:00:00", "2026-10-20 00:00:00")])
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "sessions")
    store.build_sessions(early, target)
    store.merge_late_hits(spark, target, early.unionByName(late), late)
    rows = sorted((r.session_seq, r.session_date) for r in store.read_sessions(spark, target).collect())
    assert rows == [
        (1, dt.date(2026, 10, 1)),
        (2, dt.date(2026, 10, 2)),
        (3, dt.date(2026, 10, 3)),
        (4, dt.date(2026, 10, 5)),
    ]


@pytest.mark.parametrize("step", ["_write_version", "_publish"])
@pytest.mark.parametrize("after", [False, True])
def test_stopped_merge_loses_nothing(spark, small_dir, duck_small, monkeypatch, step, after):
    hits = Tables(spark, small_dir).hits()
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "sessions")
    cutoff = F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")
    store.build_sessions(hits.where(F.col("received_at") < cutoff), target)
    before = store.read_sessions(spark, target).count()
    late = hits.where(F.col("received_at") >= cutoff)
    real = getattr(store, step)

    def stop(*args):
        if after:
            real(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, step, stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge_late_hits(spark, target, hits, late)
    if (step, after) != ("_publish", True):
        assert store.read_sessions(spark, target).count() == before
    store.merge_late_hits(spark, target, hits, late)
    assert_same(store.read_sessions(spark, target), duck_small, SESSION_ATTRIBUTES_SQL)


def test_each_date_is_written_to_few_files(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="files-"), "sessions")
    store.build_sessions(Tables(spark, small_dir).hits(), target)
    folders = [fs for _, _, fs in os.walk(target) if any(f.startswith("part-") for f in fs)]
    files = sum(f.endswith(".parquet") for fs in folders for f in fs)
    assert files < len(folders) + 8  # a date is split only where a range ends


def test_old_versions_equal_sql(spark, small_dir, duck_small):
    assert_same(jobs.remove_old_versions(spark, small_dir), duck_small, SESSION_VERSIONS_SQL)


def _states(spark):
    """A table built once and then merged into twice: the late hits change another date each time."""
    target = os.path.join(tempfile.mkdtemp(prefix="states-"), "sessions")
    hits = _session(spark, [(d, f"2026-10-0{d} 08:00:00", f"2026-10-0{d} 08:00:01") for d in (1, 2, 3)])
    store.build_sessions(hits, target)
    for hit_id, day in ((4, 2), (5, 3)):
        late = _session(spark, [(hit_id, f"2026-10-0{day} 08:10:00", "2026-10-09 00:00:00")])
        hits = hits.unionByName(late)
        store.merge_late_hits(spark, target, hits, late)
    return target


def _files(target):
    return {os.path.join(d, f) for d, _, fs in os.walk(target) for f in fs if f.endswith(".parquet")}


def test_removal_keeps_files_that_newer_states_share(spark):
    target = _states(spark)
    now, before = (sorted(store.read_sessions(spark, target, n).collect()) for n in (3, 2))
    files = _files(target)
    store.remove_old_versions(spark, target, 2)
    assert store.list_numbers(spark, target) == [2, 3]
    assert sorted(store.read_sessions(spark, target, 2).collect()) == before
    left = _files(target)
    assert left < files
    store.remove_old_versions(spark, target, 2)
    assert _files(target) == left
    store.remove_old_versions(spark, target, 1)
    assert sorted(store.read_sessions(spark, target).collect()) == now and _files(target) < left


def test_stopped_removal_leaves_every_listed_state_readable(spark, monkeypatch):
    target = _states(spark)
    real, calls = store.remove_made, []

    def stop_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return real(*args)

    with monkeypatch.context() as patched:
        patched.setattr(store, "remove_made", stop_second)
        with pytest.raises(KeyboardInterrupt):
            store.remove_old_versions(spark, target, 1)
    assert store.list_numbers(spark, target) == [2, 3]
    assert all(store.read_sessions(spark, target, n).count() == 3 for n in (2, 3))


def test_removal_leaves_what_other_processes_made(spark, monkeypatch):
    target = _states(spark)
    files = _files(target)
    monkeypatch.setattr(storage, "_made", set())
    store.remove_old_versions(spark, target, 1)
    assert store.list_numbers(spark, target) == [1, 2, 3] and _files(target) == files


def test_merge_that_changes_many_users_equals_full_build(spark, small_dir, duck_small, monkeypatch):
    monkeypatch.setattr(store, "FEW_USERS", 0)
    assert_same(jobs.refresh_sessions(spark, small_dir), duck_small, SESSION_ATTRIBUTES_SQL)


def test_stream_moves_no_hit_to_validate_it(spark, small_dir):
    from brandpulse.sources.ingest import valid_deliveries

    t = Tables(spark, small_dir)
    plan = valid_deliveries(t.hits(), t.brands())._jdf.queryExecution().executedPlan().toString()
    assert "partitioning(" not in plan
