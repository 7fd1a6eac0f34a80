"""Sessionization against a direct per-user window over raw hits."""

import datetime as dt

from brandpulse import jobs
from brandpulse.operators import sessions as sess
from tests.compare import assert_same


def test_session_attributes_match_direct_window(spark, small_dir, duck_small):
    df = jobs.session_attributes(spark, small_dir)
    assert_same(df, duck_small, sess.SESSION_ATTRIBUTES_SQL)


def test_session_attributes_mid_scale(spark, mid_dir, duck_mid):
    df = jobs.session_attributes(spark, mid_dir)
    assert_same(df, duck_mid, sess.SESSION_ATTRIBUTES_SQL)


def test_sessionize_matches_direct_window(spark, mid_dir, duck_mid):
    df = jobs.sessionize(spark, mid_dir)
    assert_same(df, duck_mid, sess.SESSIONIZE_SQL)


def _hits(spark, rows):
    from brandpulse.sources.schemas import HITS

    full = []
    for hit_id, user, ts, kind, path, goal in rows:
        stamp = dt.datetime.fromisoformat(ts)
        full.append(
            (hit_id, 1, user, stamp, stamp, kind, goal, path, None, "s", "m", None, None, None, "desktop")
        )
    return spark.createDataFrame(full, HITS)


def test_session_edges(spark):
    hits = _hits(
        spark,
        [
            (1, 1, "2024-01-31 23:50:00", "pageview", "/a", None),
            (2, 1, "2024-02-01 00:20:00", "pageview", "/b", None),  # exactly 30 min: same session
            (3, 1, "2024-02-01 00:21:00", "event", None, 16),
            (4, 1, "2024-02-01 00:51:01", "pageview", "/hcp/x", None),  # one second over
            (4, 1, "2024-02-01 00:51:01", "pageview", "/hcp/x", None),  # repeated delivery
            (5, 2, "2024-02-02 10:00:00", "pageview", "/a", None),
            (6, 2, "2024-02-02 10:01:00", "pageview", "/b", None),
            (7, 2, "2024-02-02 10:03:00", "pageview", "/c", None),
            (8, 3, "2024-02-02 10:03:00", "event", None, 4),
        ],
    )
    rows = {(r.user_id, r.session_seq): r for r in sess.session_attributes(hits).collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    first = rows[(1, 1)]
    assert first.session_date == dt.date(2024, 1, 31)
    assert (first.hit_count, first.page_depth, first.duration_s) == (3, 2, 1860)
    assert first.page_time_us == 1800 * 1_000_000
    assert first.goal_ids == [16]
    assert first.landing_page == "/a"
    assert first.campaign == "(not set)"
    second = rows[(1, 2)]
    assert (second.hit_count, second.page_depth, second.duration_s) == (1, 1, 0)
    assert rows[(2, 1)].page_time_us == 180 * 1_000_000
    lone = rows[(3, 1)]
    assert lone.landing_page is None and lone.page_depth == 0 and lone.goal_ids == [4]


def test_long_session_spans_many_chunks(spark):
    # A hit every 20 minutes for ten hours is one session across many chunks.
    start = dt.datetime(2026, 10, 1, 20, 0)
    rows = [
        (i, 9, (start + dt.timedelta(minutes=20 * i)).isoformat(sep=" "), "pageview", f"/p{i}", None)
        for i in range(31)
    ]
    rows.append((100, 9, (start + dt.timedelta(minutes=20 * 30 + 31)).isoformat(sep=" "), "pageview", "/z", None))
    out = sess.session_attributes(_hits(spark, rows)).orderBy("session_seq").collect()
    assert [(r.session_seq, r.hit_count) for r in out] == [(1, 31), (2, 1)]
    assert out[0].duration_s == 20 * 30 * 60


def test_hits_are_moved_once(spark):
    out = sess.session_attributes(_hits(spark, [(1, 1, "2024-02-01 10:00:00", "pageview", "/a", None)]))
    # One shuffle of the hits by time slot, one of the slots by user.
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
