"""Plan properties: no Python UDFs or cartesian products, sessions that do not
depend on how the input is partitioned, and page totals that reconcile."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from brandpulse import jobs
from brandpulse.operators import sessions as sess
from brandpulse.sources.tables import Tables
from tests.compare import spark_rows

PLANNED = [
    jobs.session_attributes,
    jobs.sessionize,
    jobs.attach_depth_counts,
    jobs.report_medium,
    jobs.report_pages,
    jobs.pageviews_by_clean_url,
    jobs.add_attributed,
    jobs.reattribute,
    jobs.read_placements,
    jobs.approx_users_by_day,
]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "EvalPython"):
        assert forbidden not in plan


def test_session_plan_has_no_sort_based_aggregate_when_dimensions_are_pruned(spark, small_dir):
    plan = jobs.metric_sessions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_sessions_do_not_depend_on_input_partitioning(spark, mid_dir):
    hits = Tables(spark, mid_dir).hits()
    shuffled = hits.unionByName(hits.limit(500)).repartition(37, F.rand(7))
    one = spark_rows(sess.session_attributes(hits))
    other = spark_rows(sess.session_attributes(shuffled))
    assert one == other


def test_a_crawler_burst_spreads_over_chunks(spark):
    import datetime as dt

    from brandpulse.sources.schemas import HITS

    # A made-up crawler cookie sending a hit every 10 seconds for six hours.
    start = dt.datetime(2026, 10, 3, 1, 0)
    rows = [
        (i, 1, 42, start + dt.timedelta(seconds=10 * i), start + dt.timedelta(seconds=10 * i), "pageview",
         None, f"/p{i % 50}", None, "(direct)", "(none)", None, None, None, "desktop")
        for i in range(6 * 360)
    ]
    hits = spark.createDataFrame(rows, HITS)
    chunked = sess.chunk_sessions(hits)
    assert chunked.chunks.count() == 12
    out = sess.session_attributes(hits).collect()
    assert len(out) == 1 and out[0].hit_count == 6 * 360 and out[0].page_depth == 6 * 360


def test_results_are_the_same_without_any_broadcast(spark, small_dir):
    jobs_run = (jobs.metric_sessions, jobs.medium_device_totals, jobs.attach_indication)
    usual = [spark_rows(job(spark, small_dir)) for job in jobs_run]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, rows in zip(jobs_run, usual):
            found = job(spark, small_dir)
            assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
            assert spark_rows(found) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_jobs_run_when_an_unused_lookup_table_is_absent(spark, small_dir, tmp_path):
    import os

    for name in ("hits", "brands", "campaigns", "channel_rules"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    partial = str(tmp_path)
    assert spark_rows(jobs.metric_sessions(spark, partial)) == spark_rows(jobs.metric_sessions(spark, small_dir))
    with pytest.raises(AnalysisException, match="page_catalog"):
        Tables(spark, partial).page_catalog()
