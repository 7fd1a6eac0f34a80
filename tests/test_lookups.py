"""Filters, segments, brand lookups, readers and page queries against DuckDB."""

import pytest

from brandpulse import jobs
from brandpulse.functions.text import clean_url_py
from brandpulse.operators import pages_sql as p
from brandpulse.operators import segments_sql as s
from tests.compare import assert_same

CASES = [
    (jobs.filter_regex, s.FILTER_REGEX_SQL),
    (jobs.filter_contains, s.FILTER_CONTAINS_SQL),
    (jobs.filter_combine, s.FILTER_COMBINE_SQL),
    (jobs.segment_depth, s.SEGMENT_DEPTH_SQL),
    (jobs.segment_exclude_path, s.SEGMENT_EXCLUDE_PATH_SQL),
    (jobs.attach_brand, s.ATTACH_BRAND_SQL),
    (jobs.attach_indication, s.ATTACH_INDICATION_SQL),
    (jobs.link_brands, s.LINK_BRANDS_SQL),
    (jobs.read_brands, s.READ_BRANDS_SQL),
    (jobs.read_campaigns, s.READ_CAMPAIGNS_SQL),
    (jobs.scan_traffic, s.SCAN_TRAFFIC_SQL),
    (jobs.clean_url, p.CLEAN_URL_SQL),
    (jobs.pageviews_by_clean_url, p.PAGEVIEWS_BY_CLEAN_URL_SQL),
    (jobs.read_page_catalog, p.READ_PAGE_CATALOG_SQL),
    (jobs.match_page_catalog, p.MATCH_PAGE_CATALOG_SQL),
    (jobs.report_ad_placements, p.REPORT_AD_PLACEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("https://www.a.example/Dosing/?x=1", "/dosing"),
        ("#top", "/"),
        ("/?eng=3", "/"),
        ("/faq/index.html", "/faq/index.html"),
        ("HTTP://host.example", "/"),
        ("/a//", "/a"),
        ("/Über/Seite#x", "/über/seite"),
        ("", "/"),
    ],
)
def test_clean_url_examples(spark, raw, clean):
    from pyspark.sql import functions as F

    from brandpulse.functions.text import clean_url

    got = spark.createDataFrame([(raw,)], "p string").select(clean_url(F.col("p"))).first()[0]
    assert got == clean == clean_url_py(raw)
    again = spark.createDataFrame([(got,)], "p string").select(clean_url(F.col("p"))).first()[0]
    assert again == got


def test_filters_ignore_pattern_characters(spark):
    from pyspark.sql import functions as F

    from brandpulse.functions.text import contains_text, regex_search

    df = spark.createDataFrame(
        [("Search_Partner1-mobile", "Display"), ("search partner1", "disp"), (None, "programmatic-display")],
        "source string, medium string",
    )
    got = df.select(
        contains_text(F.col("source"), "search_partner1").alias("c"),
        regex_search(F.col("medium"), "display").alias("r"),
    ).collect()
    assert [(r.c, r.r) for r in got] == [(True, True), (False, False), (False, True)]
