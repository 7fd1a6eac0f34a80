"""Monthly export: overview, medium and pages reports written as dated CSV.

All three reports read one materialized sessionization (see
:class:`brandpulse.plans.reports.Traffic` with ``materialize=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.plans.reports import REPORTS, Traffic, run_report
from brandpulse.sources.sinks import read_csv, report_file_name, write_report

EXPORTED = [("Overview", "overview"), ("Medium", "medium"), ("Pages", "pages")]


def export_reports(spark: SparkSession, traffic: Traffic, campaigns: DataFrame, folder: str) -> DataFrame:
    """Write each report under ``folder``; return ``report, file_name, row_count``."""
    written = []
    for label, name in EXPORTED:
        target = write_report(run_report(traffic, REPORTS[name], campaigns), folder, label, traffic.period)
        rows = read_csv(spark, target).count()
        written.append((label, report_file_name(label, traffic.period), rows))
    return spark.createDataFrame(written, "report string, file_name string, row_count bigint")
