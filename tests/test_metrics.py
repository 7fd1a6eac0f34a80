"""Monthly metrics against direct DuckDB statements, plus invariants."""

import pytest
from pyspark.sql import functions as F

from brandpulse import jobs
from brandpulse.plans import metrics_sql as q
from tests.compare import assert_same

CASES = [
    (jobs.metric_sessions, q.METRIC_SESSIONS_SQL),
    (jobs.metric_users, q.METRIC_USERS_SQL),
    (jobs.metric_new_users, q.METRIC_NEW_USERS_SQL),
    (jobs.metric_bounces, q.METRIC_BOUNCES_SQL),
    (jobs.metric_pageviews, q.METRIC_PAGEVIEWS_SQL),
    (jobs.metric_session_duration, q.METRIC_SESSION_DURATION_SQL),
    (jobs.metric_pages_per_session, q.METRIC_PAGES_PER_SESSION_SQL),
    (jobs.metric_time_on_page, q.METRIC_TIME_ON_PAGE_SQL),
    (jobs.metric_kpi, q.METRIC_KPI_SQL),
    (jobs.attach_depth_counts, q.ATTACH_DEPTH_COUNTS_SQL),
    (jobs.metric_ad_delivery, q.METRIC_AD_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)


def test_overview_invariants(spark, mid_dir):
    from brandpulse.operators.segments import report_sessions
    from brandpulse.plans.metrics import monthly_overview
    from brandpulse.sources.tables import Tables

    t = Tables(spark, mid_dir)
    ov = monthly_overview(report_sessions(t.hits(), t.brands(), jobs.REPORT_PERIOD))
    bad = ov.where(
        (F.col("pv3") > F.col("pv2"))
        | (F.col("pv2") > F.col("sessions"))
        | (F.col("new_users") > F.col("users"))
        | (F.col("users") > F.col("sessions"))
        | (F.col("bounces") > F.col("sessions"))
        | (F.col("kpi") > F.col("sessions"))
    )
    assert bad.count() == 0
    assert ov.count() > 0


def test_new_users_are_told_from_history(spark):
    """Hits before the period only say who was there; made-up users on both sides of its start."""
    import datetime as dt

    from brandpulse.operators.segments import mark_known_users, report_sessions, hits_for_period
    from brandpulse.plans.metrics import monthly_overview
    from tests.test_audits import _tables

    start = dt.datetime(2026, 9, 1)
    minutes = {1: [-9000, 60], 2: [-10, 10, 100], 3: [-10, 500], 4: [5, 900], 5: [-40, -20, 5], 6: [-31, 3], 7: [0]}
    hits, brands = _tables(spark, [(u, start + dt.timedelta(minutes=m), start, "x", None) for u, ms in minutes.items() for m in ms])
    part = hits_for_period(hits, jobs.REPORT_PERIOD)
    got = monthly_overview(mark_known_users(report_sessions(part, brands, jobs.REPORT_PERIOD), hits, jobs.REPORT_PERIOD), ["new_users", "sessions"]).collect()
    want = monthly_overview(report_sessions(hits, brands, jobs.REPORT_PERIOD), ["new_users", "sessions"]).collect()
    assert got == want and want[0].new_users == 2
