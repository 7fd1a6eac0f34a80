"""Common page paths against counting every subsequence, and pairs of pages against SQL."""

import random
from collections import Counter
from itertools import combinations

from brandpulse import jobs
from brandpulse.plans.paths import common_paths
from brandpulse.plans.users_sql import COMMON_PAGE_PAIRS_SQL
from tests.compare import assert_same

PAGES = "view_id long, user_id long, session_seq long, at struct<ts: long, hit_id: long>, page string"


def test_equals_counting_all_subsequences(spark):
    random_ = random.Random(3)
    sessions = {(view, user, 1): random_.choices("abcd", [6, 3, 2, 1], k=random_.randint(0, 7)) for view in (1, 2) for user in range(40 * view)}
    # Hits of a moment are ordered by their ids; the rows themselves come in any order.
    rows = [(*key, (i // 2, i), page) for key, pages in sessions.items() for i, page in enumerate(pages)]
    random_.shuffle(rows)
    totals = {1: 40, 2: 80}
    counts = Counter(
        (key[0], path) for key, pages in sessions.items() for path in {p for n in range(2, len(pages) + 1) for p in combinations(pages, n)}
    )
    want = {k: (n, n / totals[k[0]]) for k, n in counts.items() if n >= 5 and n / totals[k[0]] >= 0.1}
    got = common_paths(spark.createDataFrame(rows, PAGES), spark.createDataFrame(list(totals.items()), "view_id long, all_sessions long"), 0.1, 5)
    found = [((r.view_id, tuple(r.path)), (r.sessions, r.share)) for r in got.collect()]
    assert len(found) == len(want) and dict(found) == want
    assert max(len(path) for _, path in want) > 3


def test_no_sessions_share_no_path(spark):
    nothing = spark.createDataFrame([], PAGES), spark.createDataFrame([], "view_id long, all_sessions long")
    assert common_paths(*nothing).isEmpty()


def test_pairs_equal_sql(spark, small_dir, duck_small):
    got = jobs.common_page_paths(spark, small_dir).where("size(path) = 2")
    assert not got.isEmpty()
    assert_same(got, duck_small, COMMON_PAGE_PAIRS_SQL)
