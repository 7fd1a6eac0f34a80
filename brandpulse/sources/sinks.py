"""Report outputs as headed CSV folders named by report and period."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandpulse.functions.timefmt import Period


# Values are written as they are: outer blanks stay, quotes are doubled, and a
# value may hold line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, folder: str, schema: str | StructType | None = None) -> DataFrame:
    """Read back a file written with :data:`CSV_OPTIONS`."""
    # An empty field is null; an empty string is quoted.
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, emptyValue="", nullValue="\0")
    return (reader.schema(schema) if schema else reader).csv(folder)


def report_file_name(report: str, period: Period) -> str:
    """``<Report>-<yyyyMMdd>-<yyyyMMdd>.csv``."""
    start, end = period.compact()
    return f"{report}-{start}-{end}.csv"


def write_report(df: DataFrame, folder: str, report: str, period: Period, split_by: str | None = None) -> str:
    """Write a report as headed CSV; the named output is a folder of part files.

    With ``split_by`` it has a folder for each value of that column; a large one gets
    several files.

    Reports are aggregates, but nothing bounds them to one task, so no
    single-file coalesce is forced. Reruns overwrite.
    """
    target = os.path.join(folder, report_file_name(report, period))
    writer = df.hint("rebalance", split_by).write.partitionBy(split_by) if split_by else df.write
    writer.mode("overwrite").options(**CSV_OPTIONS).csv(target)
    return target
