"""Reports, approximate users, the feed and the monthly export."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from brandpulse import jobs
from brandpulse.plans import reports_sql as q
from brandpulse.plans.reports import REPORTS, Traffic, paid_media_filter, run_report
from brandpulse.sources.sinks import read_csv, write_report
from brandpulse.sources.tables import Tables
from tests.compare import assert_same, duck_rows


def test_run_report_example_spec(spark, mid_dir, duck_mid):
    assert_same(jobs.run_report_job(spark, mid_dir), duck_mid, q.PAID_ENGAGED_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.report_overview, q.REPORT_OVERVIEW_SQL),
        (jobs.report_medium, q.REPORT_MEDIUM_SQL),
        (jobs.report_pages, q.REPORT_PAGES_SQL),
        (jobs.report_paid_media, q.REPORT_PAID_MEDIA_SQL),
        (jobs.report_display, q.REPORT_DISPLAY_SQL),
        (jobs.report_partner_one, q.REPORT_PARTNER_ONE_SQL),
        (jobs.report_partner_two, q.REPORT_PARTNER_TWO_SQL),
        (jobs.report_referral_landing, q.REPORT_REFERRAL_LANDING_SQL),
    ],
    ids=["report_overview", "report_medium", "report_pages", "report_paid_media", "report_display",
         "report_partner_one", "report_partner_two", "report_referral_landing"],
)
def test_report_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)


def _within(approx, exact, keys, tolerance=0.05):
    assert set(approx) == set(exact), "approximate and exact groups differ"
    for k in keys:
        a, e = approx[k], exact[k]
        assert abs(a - e) <= tolerance * e, f"{k}: {a} vs {e}"
        if e == 1:
            assert a == 1


def test_approx_users_by_day(spark, mid_dir, duck_mid):
    got = {(r.view_id, r.day, r.medium): r.approx_users for r in jobs.approx_users_by_day(spark, mid_dir).collect()}
    want = {(v, d, m): u for v, d, m, u in duck_rows(duck_mid, q.EXACT_USERS_BY_DAY_SQL, ["view_id", "day", "medium", "users"])}
    _within(got, want, want)


def test_approx_users_by_month(spark, mid_dir, duck_mid):
    got = {(r.view_id, r.month): r.approx_users for r in jobs.approx_users_by_month(spark, mid_dir).collect()}
    want = {(v, m): u for v, m, u in duck_rows(duck_mid, q.EXACT_USERS_BY_MONTH_SQL, ["view_id", "month", "users"])}
    _within(got, want, want)


def test_reports_reconcile(spark, mid_dir):
    overview = jobs.report_overview(spark, mid_dir)
    medium = jobs.report_medium(spark, mid_dir)
    pages = jobs.report_pages(spark, mid_dir)
    o = overview.agg(F.sum("Sessions"), F.sum("Pageviews")).first()
    assert medium.agg(F.sum("Sessions")).first()[0] == o[0]
    assert pages.agg(F.sum("Pageviews")).first()[0] == o[1]
    assert medium.where(F.col("Indication").isNull() & (F.col("Brand").contains("Quafen") == False)).count() == 0


def test_partner_report_appends_referral_rows(spark, mid_dir):
    df = jobs.report_partner_one(spark, mid_dir)
    assert df.columns[:3] == ["Brand", "Date", "Start Date"]
    supplement = df.where(F.col("Keyword").isNull() & F.col("KPI").isNull())
    assert supplement.where(F.col("Indication") != "N/A").count() == 0


def test_feed_overview_rows_match_overview_report(spark, mid_dir):
    feed = jobs.website_feed(spark, mid_dir)
    assert len(feed.columns) == 19
    ov = feed.where(F.col("Category1") == "Overview")
    assert ov.where(F.col("ReturningVisits") != F.col("UniqueVisitorsCustom") - F.col("NewVisits")).count() == 0
    report = jobs.report_overview(spark, mid_dir)
    assert ov.agg(F.sum("Visits")).first()[0] == report.agg(F.sum("Sessions")).first()[0]
    medium = feed.where(F.col("Category3") == "Medium")
    assert medium.where(F.col("Visits").isNull() | F.col("UniqueVisitorsCustom").isNull()).count() == 0
    pages = feed.where(F.col("Category1") == "Top Pages")
    assert pages.where(F.col("Pageviews").isNull()).count() == 0


def test_monthly_export_writes_three_dated_reports(spark, mid_dir):
    from brandpulse.sources import storage

    out = {r.report: (r.file_name, r.row_count) for r in jobs.monthly_export(spark, mid_dir).collect()}
    assert out["Overview"] == ("Overview-20260901-20261130.csv", jobs.report_overview(spark, mid_dir).count())
    assert out["Pages"][1] == jobs.report_pages(spark, mid_dir).count()
    folder = storage.dataset_dir(spark, mid_dir, "exports")
    assert sorted(os.listdir(folder)) == sorted(v[0] for v in out.values())
    header = spark.read.option("header", True).csv(os.path.join(folder, out["Medium"][0])).columns
    assert header[:3] == ["Month of Year", "Brand", "Device"]


def test_write_feed_round_trip(spark, small_dir):
    feed = jobs.website_feed(spark, small_dir)
    per_brand = {r.Brand: r["count"] for r in feed.groupBy("Brand").count().collect()}
    written = {r.Brand: r.rows for r in jobs.write_feed(spark, small_dir).collect()}
    assert written == per_brand


def test_feed_sections_stack_into_the_feed(spark, small_dir):
    feed = jobs.website_feed(spark, small_dir)
    parts = (
        jobs.feed_overview(spark, small_dir)
        .unionByName(jobs.feed_medium(spark, small_dir))
        .unionByName(jobs.feed_top_pages(spark, small_dir))
    )
    from tests.compare import spark_rows

    assert spark_rows(parts) == spark_rows(feed)


def test_referral_landing_rows_follow_the_partner_layout(spark, mid_dir):
    df = jobs.report_referral_landing(spark, mid_dir)
    partner = jobs.report_partner_two(spark, mid_dir)
    assert df.columns == partner.columns
    assert df.where(F.col("Indication") != "N/A").count() == 0
    assert df.where(F.col("Keyword").isNotNull() | F.col("KPI").isNotNull()).count() == 0
    assert df.where(F.col("2+PV") > F.col("Sessions")).count() == 0


def test_written_report_equals_the_report(spark, tmp_path):
    # Made-up values that a careless CSV writer changes.
    rows = [("email ", 1), (" x", 2), ('say "hi", twice', 3), ("two\nlines", 4), ("back\\slash\\", 5), ("a,b", 6), (None, 7), ("", 8)]
    report = spark.createDataFrame(rows, "medium string, n int")
    target = write_report(report, str(tmp_path), "Odd", jobs.REPORT_PERIOD)
    assert sorted(map(str, read_csv(spark, target, report.schema).collect())) == sorted(map(str, report.collect()))


def _traffic(spark, folder):
    t = Tables(spark, folder)
    return Traffic(t.hits(), t.brands(), jobs.REPORT_PERIOD, t.ad_events())


def test_pages_report_counts_only_filtered_sessions(spark, small_dir):
    traffic = _traffic(spark, small_dir)
    spec = dataclasses.replace(REPORTS["pages"], session_filter=paid_media_filter, min_depth=3)
    got = run_report(traffic, spec).agg(F.sum("Pageviews")).first()[0]
    kept = traffic.sessions.where(paid_media_filter() & (F.col("page_depth") >= 3))
    assert got == kept.agg(F.sum("page_depth")).first()[0]
    assert 0 < got < run_report(traffic, REPORTS["pages"]).agg(F.sum("Pageviews")).first()[0]


def test_ad_report_filters_deliveries(spark, small_dir):
    traffic = _traffic(spark, small_dir)
    spec = dataclasses.replace(REPORTS["ad_placements"], session_filter=lambda: F.lower("medium").contains("social"))
    got = run_report(traffic, spec, display=False).agg(F.sum("clicks")).first()[0]
    ads = traffic.ad_events.where(jobs.REPORT_PERIOD.contains_ts(F.col("ts"))).dropDuplicates(["ad_event_id"])
    ads = ads.join(traffic.brands.select("view_id"), "view_id").where(F.lower("medium").contains("social"))
    assert got == ads.agg(F.sum("clicks")).first()[0]
    with pytest.raises(ValueError):
        run_report(traffic, dataclasses.replace(spec, min_depth=3))


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_results_do_not_depend_on_the_session_zone(spark, small_dir, zone):
    found = []
    for name in ("UTC", zone):
        spark.conf.set("spark.sql.session.timeZone", name)
        try:
            jobs_run = (jobs.metric_ad_delivery, jobs.report_ad_placements, jobs.refresh_sessions)
            found.append([sorted(map(str, job(spark, small_dir).collect())) for job in jobs_run])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_ad_scan_is_cut_to_the_period(spark, small_dir):
    plan = jobs.metric_ad_delivery(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan


def test_period_reports_do_not_scan_earlier_hits(spark, small_dir):
    for job in (jobs.metric_sessions, jobs.report_pages, jobs.report_medium, jobs.pageviews_by_clean_url):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(ts,2026-08-31T23:30)" in plan, job.__name__


def test_sessions_across_the_period_start_belong_to_the_day_before(spark, small_dir):
    from brandpulse.functions.timefmt import Period
    from brandpulse.operators.segments import hits_for_period, report_sessions

    t = Tables(spark, small_dir)
    period = Period.of("2026-10-07", "2026-10-20")
    columns = ["view_id", "user_id", "session_start", "hit_count", "page_depth", "duration_s", "landing_page"]
    whole, cut = (
        sorted(map(str, report_sessions(hits, t.brands(), period).select(*columns).collect()))
        for hits in (t.hits(), hits_for_period(t.hits(), period))
    )
    assert whole == cut and whole


def test_feed_by_label_gathers_linked_brands(spark, small_dir):
    feed = jobs.website_feed(spark, small_dir)
    got = jobs.feed_by_label(spark, small_dir)
    assert got.columns == feed.columns and got.count() == feed.count()
    labels = {r.label for r in jobs.link_brands(spark, small_dir).collect()}
    assert {r.Brand for r in got.select("Brand").distinct().collect()} <= labels
