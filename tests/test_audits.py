"""Placement performance, credited completions, lookup gaps and restated months."""

import datetime as dt

import pytest

from brandpulse import jobs
from brandpulse.functions.timefmt import Period
from brandpulse.operators.channels_sql import LOOKUP_GAPS_SQL
from brandpulse.plans import audits, audits_sql as q
from brandpulse.sources.schemas import BRANDS, HITS
from tests.compare import assert_same

CASES = [
    (jobs.report_social_ads, q.REPORT_SOCIAL_ADS_SQL),
    (jobs.placement_performance, q.PLACEMENT_PERFORMANCE_SQL),
    (jobs.kpi_attribution, q.KPI_ATTRIBUTION_SQL),
    (jobs.lookup_gaps, LOOKUP_GAPS_SQL),
    (jobs.report_restatement, q.REPORT_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_sql(spark, mid_dir, duck_mid, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck_mid, sql)
    assert not got.isEmpty()


def test_months_of_a_period():
    parts = Period.of("2026-11-20", "2027-01-05").months()
    assert [(str(p.start), str(p.end)) for p in parts] == [
        ("2026-11-20", "2026-11-30"), ("2026-12-01", "2026-12-31"), ("2027-01-01", "2027-01-05")
    ]


def _tables(spark, hits):
    """One brand with goal 16, and its hits (user, ts, received_at, medium, goal)."""
    brand = {"view_id": 1, "brand": "b", "display_name": "b", "kpi_goal": 16, "use_indication": False, "referral_supplement": False}
    rows = [
        {"hit_id": i, "view_id": 1, "user_id": u, "ts": ts, "received_at": got, "hit_type": "pageview", "medium": m, "goal_id": g, "page_path": "/"}
        for i, (u, ts, got, m, g) in enumerate(hits)
    ]
    full = [{**dict.fromkeys(HITS.fieldNames()), **r} for r in rows]
    return (
        spark.createDataFrame([tuple(r[c] for c in HITS.fieldNames()) for r in full], HITS),
        spark.createDataFrame([tuple(brand.get(c) for c in BRANDS.fieldNames())], BRANDS),
    )


def test_direct_return_is_credited_to_an_earlier_visit(spark):
    day = lambda n: dt.datetime(2026, 9, n, 12)
    old = dt.datetime(2026, 5, 1)
    hits, brands = _tables(spark, [
        (1, old, old, "Email", None), (1, day(2), day(2), "(none)", 16),  # an earlier visit, before the period
        (2, day(3), day(3), "(NONE)", 16), (2, day(4), day(4), "cpc", None),  # only a later one
        (3, day(5), day(5), None, None), (3, day(6), day(6), "(none)", 16),
    ])
    got = audits.credit_completions(hits, brands, jobs.REPORT_PERIOD).collect()
    assert {(r.medium, r.kpi, r.kpi_credited) for r in got} == {("(none)", 3, 1), ("email", 0, 1), ("(not set)", 0, 1)}


def test_late_hit_joins_two_sessions(spark):
    at = lambda minute: dt.datetime(2026, 9, 30, 10, minute)
    late = dt.datetime(2026, 10, 2)
    hits, brands = _tables(spark, [(1, at(0), at(0), "x", None), (1, at(25), late, "x", None), (1, at(50), at(50), "x", None)])
    (row,) = audits.restated_months(hits, brands, jobs.REPORT_PERIOD).collect()
    assert (row.sessions_closed, row.sessions_now, row.pageviews_closed, row.pageviews_now) == (2, 1, 2, 3)
