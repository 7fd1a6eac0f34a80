"""What jobs store and move on their way: not more than their results need."""

import pytest

from brandpulse import jobs
from brandpulse.operators.pages import pageviews_by_clean_url
from brandpulse.plans import paths, publication, reports
from brandpulse.sources.tables import Tables


class Stopped(Exception):
    """Ends a job once a test has seen enough of it."""


def test_a_month_is_published_without_a_copy_of_its_hits(spark, small_dir, monkeypatch):
    read = []

    def stop(hits, *args, **options):
        read.extend(hits.inputFiles())
        raise Stopped

    monkeypatch.setattr(publication, "Traffic", stop)
    with pytest.raises(Stopped):
        jobs.publish_month(spark, small_dir)
    assert any(f"{small_dir}/hits.parquet" in file for file in read)


def test_stored_sessions_also_tell_which_hits_are_theirs(spark, small_dir, monkeypatch):
    written, write_back = [], reports.write_back
    monkeypatch.setattr(reports, "write_back", lambda df: written.append(df) or write_back(df))
    t = Tables(spark, small_dir)
    stored, lazy = (reports.Traffic(t.hits(), t.brands(), jobs.REPORT_PERIOD, materialize=m) for m in (True, False))
    assert len(written) == 1
    columns = ["view_id", "user_id", "session_seq", "session_date", "chunk"]
    assert sorted(stored.members.select(columns).collect()) == sorted(lazy.members.select(columns).collect())
    assert stored.sessions.columns == lazy.sessions.columns


@pytest.mark.parametrize("job", [jobs.monthly_export, jobs.website_feed, jobs.feed_by_label, jobs.write_feed])
def test_standing_reports_store_only_what_they_read(spark, small_dir, monkeypatch, job):
    def stop(sessions):
        assert {"medium", "device"} < set(sessions.columns)
        assert not {"keyword", "landing_page"} & set(sessions.columns)
        raise Stopped

    monkeypatch.setattr(reports, "write_back", stop)
    with pytest.raises(Stopped):
        job(spark, small_dir)


def test_page_totals_move_only_what_they_group_by(spark, small_dir):
    t = Tables(spark, small_dir)
    members = spark.createDataFrame([], "view_id long, user_id long, chunk long")
    plan = pageviews_by_clean_url(t.hits(), members)._jdf.queryExecution().executedPlan().toString()
    assert "page_path" in plan and "page_title" not in plan


@pytest.mark.parametrize("job", [jobs.feed_top_pages, jobs.feed_medium, jobs.feed_overview])
def test_one_section_of_the_feed_stores_no_sessions(spark, small_dir, monkeypatch, job):
    def refuse(sessions):
        raise AssertionError("sessions were written")

    monkeypatch.setattr(reports, "write_back", refuse)
    assert not job(spark, small_dir).isEmpty()


def test_common_pages_are_a_table_of_known_size(spark, monkeypatch):
    written, materialize = [], paths.materialize
    monkeypatch.setattr(paths, "materialize", lambda df: written.append(df.columns) or materialize(df))
    pages = spark.createDataFrame(
        [(1, user, 1, (n, n), page) for user in range(3) for n, page in enumerate("ab")],
        "view_id long, user_id long, session_seq long, at struct<ts: long, hit_id: long>, page string",
    )
    found = paths.common_paths(pages, spark.createDataFrame([(1, 3)], "view_id long, all_sessions long"), 0.5, 2)
    assert [(r.path, r.sessions) for r in found.collect()] == [(["a", "b"], 3)]
    assert written[0] == ["view_id", "page", "sessions", "share"]
