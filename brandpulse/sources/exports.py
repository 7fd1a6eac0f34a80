"""Ad-server placement exports: CSV files stored whole, one row per file.

Every file starts with nine preamble lines, then a header line whose column
set and order vary by file, then data lines and a closing ``Grand Total:``
line. Each file's header is parsed on its own row, so the two wanted
columns are located per file without any join, and the lines of all files
are exploded and parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREAMBLE_LINES = 9
ID_HEADER = "Placement ID"
NAME_HEADER = "Placement"
TOTAL_PREFIX = "Grand Total:"

# A comma that is followed by an even number of double quotes lies outside
# any quoted field.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^"(.*)"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Fields of a CSV line with quotes removed and doubled quotes unescaped."""
    return F.transform(F.split(line, _FIELD_SEPARATOR), _unquote)


def export_lines(exports: DataFrame) -> DataFrame:
    """Data lines of every export with that file's parsed header."""
    lines = F.split(F.col("body"), r"\r?\n")
    # Split each file once; the header is taken before the lines are
    # exploded, so it is not re-derived for every line.
    files = exports.select("export_id", lines.alias("lines")).select(
        "export_id",
        "lines",
        split_csv_line(F.element_at("lines", PREAMBLE_LINES + 1)).alias("header"),
    )
    exploded = files.select("export_id", "header", F.posexplode("lines").alias("pos", "line"))
    return exploded.where(
        (F.col("pos") > PREAMBLE_LINES)
        & (F.trim(F.col("line")) != "")
        & ~F.col("line").startswith(TOTAL_PREFIX)
    )


def read_placements(exports: DataFrame) -> DataFrame:
    """One placement name per placement id over all exports.

    Ids are kept as written; empty ids are skipped. An id that repeats or is
    renamed across or within files gets the smallest of its names.
    """
    rows = export_lines(exports)
    fields = split_csv_line(F.col("line"))
    id_at = F.array_position(F.col("header"), ID_HEADER).cast("int")
    name_at = F.array_position(F.col("header"), NAME_HEADER).cast("int")
    parsed = rows.select(
        F.try_element_at(fields, id_at).alias("placement_id"),
        F.try_element_at(fields, name_at).alias("placement"),
    )
    return (
        parsed.where(F.col("placement_id").isNotNull() & (F.col("placement_id") != ""))
        .groupBy("placement_id")
        .agg(F.min("placement").alias("placement"))
    )
