"""All columns of the website feed for a few made-up visits, worked out by hand."""

import datetime as dt

from brandpulse.functions.timefmt import Period
from brandpulse.operators.segments import hits_for_period
from brandpulse.plans.feed import FEED_COLUMNS, website_feed
from brandpulse.plans.reports import Traffic
from brandpulse.sources import schemas

# User 1 is new and comes twice. User 2 was there in September; its medium is no allowed one.
VISITS = [
    (2, "2026-09-01 12:00:00", "emial", "/"),
    (1, "2026-10-20 10:00:00", "email", "/"),
    (1, "2026-10-20 10:05:00", "email", "/Dosing/?from=mail"),
    (1, "2026-10-20 10:06:30", "email", "/dosing"),
    (1, "2026-10-21 09:00:00", "organic", "/"),
    (2, "2026-10-22 08:00:00", "emial", "/"),
    (2, "2026-10-22 08:01:00", "emial", "/dosing#top"),
    (2, "2026-10-23 08:00:00", "emial", "/"),
]


def row(**values):
    fixed = {"Brand": "One", "Data Type": "Website", "DataSourceID": "website"}
    return tuple((fixed | values).get(name) for name, _ in FEED_COLUMNS)


def test_rows_worked_out_by_hand(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, schemas.BY_NAME[name])

    hits = []
    for hit_id, (user, time, medium, path) in enumerate(VISITS):
        ts = dt.datetime.fromisoformat(time)
        hits.append((hit_id, 1, user, ts, ts, "pageview", None, path, "A page", "news", medium, None, None, None, "desktop"))
    hits = table("hits", hits)
    period = Period.of("2026-10-15", "2026-11-30")
    brands = table("brands", [(1, "US - One - All - one.example", "One", 16, None, False, False)])
    traffic = Traffic(hits_for_period(hits, period), brands, period, history=hits)
    feed = website_feed(
        traffic,
        table("campaigns", []),
        table("placement_exports", []),
        table("channel_rules", [(1, "allowed", "email", None), (2, "allowed", "organic", None)]),
        table("placement_rules", [(1, [], [])]),
        table("page_catalog", [(1, "/dosing", "How to take it"), (1, "/faq", "Questions")]),
    )
    start = dt.date(2026, 10, 15)
    overview = row(
        MediaDate=start, Category1="Overview", Visits=4, Bounces=2, VisitDuration=390 + 60, UniqueVisitorsCustom=2, NewVisits=1,
        ReturningVisits=1, Pageviews=7, PageViewsCustom2P=2, PageViewsCustom3P=1,
    )
    # Half of user 2's two visits goes to each allowed medium; half a user rounds to none.
    mediums = [
        row(MediaDate=start, Category1=m, Category2="desktop", Category3="Medium", Visits=1 + 1, UniqueVisitorsCustom=1) for m in ("email", "organic")
    ]
    page = row(MediaDate=start, Category1="Top Pages", Category2="How to take it", Category3="/dosing", Pageviews=3)
    got = [tuple(r) for r in feed.drop("view_id").collect()]
    assert sorted(got, key=str) == sorted([overview, *mediums, page], key=str)
