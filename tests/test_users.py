"""Reports on users, journeys and trends: against SQL, exact counts or plain computations."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brandpulse import jobs
from brandpulse.operators import crawlers, spelling
from brandpulse.plans import journeys, trends, users_sql as q
from tests.compare import assert_same, duck_rows

CASES = [
    (jobs.repair_mediums, q.REPAIR_MEDIUMS_SQL),
    (jobs.page_funnel, q.PAGE_FUNNEL_SQL),
    (jobs.delivery_before_visit, q.DELIVERY_BEFORE_VISIT_SQL),
    (jobs.retention_cohorts, q.RETENTION_COHORTS_SQL),
    (jobs.group_overview, q.GROUP_OVERVIEW_SQL),
    (jobs.traffic_anomalies, q.TRAFFIC_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_sql(spark, mid_dir, duck_mid, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck_mid, sql)
    assert not got.isEmpty()


def test_overlap_is_near_the_exact_counts(spark, mid_dir, duck_mid):
    columns = ["view_id", "medium_a", "medium_b", "shared_users", "either_users"]
    want = {r[:3]: r[3:] for r in duck_rows(duck_mid, q.AUDIENCE_OVERLAP_SQL, columns)}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.audience_overlap(spark, mid_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * want[k][1] for k in want for a, b in zip(got[k], want[k]))


def test_labels_one_edit_away(spark):
    labels = spark.createDataFrame([("email",), ("cpc",), ("cpm",), ("organic",)], "label string")
    sent = {"emial": "email", "e-mail": "email", "email ": "email", "cppc": "cpc", "cpx": "cpc", "paid": "paid", "": "", "c": "c", "cp": "cpc",
            "rganic": "organic", "roganic": "organic", "raginco": "raginco", "(not set)": "(not set)", "cpm": "cpm", "liame": "liame"}
    got = spelling.repaired_mediums(spark.createDataFrame([(s,) for s in sent], "medium_sent string"), labels)
    assert {r.medium_sent: r.medium for r in got.collect()} == sent


def made_up_hits(spark):
    """Cookies of people, and two that come every night; one of them makes few hits."""
    random_ = random.Random(1)
    start, rows = dt.datetime(2026, 9, 1), []
    for user in range(600):
        favourite = random_.randrange(24)
        for _ in range(random_.randint(1, 12)):
            hour = favourite if random_.random() < 0.5 else random_.randrange(24)
            at = start + dt.timedelta(days=random_.randrange(90), hours=hour)
            rows += [(user, at + dt.timedelta(minutes=m)) for m in range(random_.randint(1, 5))]
    for user, n in ((1000, 30), (1001, 1)):
        rows += [(user, start + dt.timedelta(days=d, hours=23, minutes=45 + 5 * m)) for d in range(70) for m in range(n)]
    busy = [(2000, start + dt.timedelta(days=d, hours=h)) for d in range(0, 90, 2) for h in (random_.randrange(7, 23), random_.randrange(7, 23))]
    return spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(rows + busy)], "hit_id long, user_id long, ts timestamp_ntz")


def test_crawlers_are_found_and_people_stay(spark):
    hits = made_up_hits(spark)
    got = {r.user_id: r for r in crawlers.score_cookies(hits.union(hits.where("hit_id % 3 = 0"))).collect()}
    assert {u for u, r in got.items() if r.automated} == {1000, 1001}
    assert got[1001].hits == 70 and got[1001].days == 70 and all(0 <= r.score <= 1 for r in got.values())
    assert crawlers.score_cookies(hits.limit(0)).count() == 0


def test_crawlers_of_the_tables(spark, mid_dir):
    got = jobs.crawler_users(spark, mid_dir).cache()
    kept = spark.read.parquet(f"{mid_dir}/hits.parquet").groupBy("user_id").agg(
        F.count_distinct(F.to_date("ts")).alias("d"), F.min(F.hour("ts")).alias("first"), F.max(F.hour("ts")).alias("last")
    )
    nightly = got.join(kept, "user_id").where("d >= 60 and last - first < 3")
    assert nightly.where("not automated").count() == 0
    few = got.where("hits < 100")
    assert few.where("automated").count() <= 0.01 * few.count()


def test_removal_effect_equals_chain_without_the_medium():
    """Against power iteration of the chain with every move into the medium turned into a loss."""
    rng = np.random.default_rng(6)
    names = ["start", "=a", "=b", "=c", "=(not set)"]
    for _ in range(20):
        rows = [(7, o, t, int(rng.integers(0, 9))) for o in names for t in [*names[1:], "goal", "loss"] if (o, t) not in (("start", "goal"), ("start", "loss"))]
        rows += [(7, o, "loss", 3) for o in names[1:]] + [(7, "start", "=a", 1)]
        moves = pd.DataFrame(rows, columns=["view_id", "origin", "target", "moves"]).groupby(["view_id", "origin", "target"], as_index=False).sum()
        moves = moves[moves["moves"] > 0]
        total = moves.groupby("origin")["moves"].sum()

        def reach(without=None):
            value = {**dict.fromkeys(names, 0.0), "goal": 1.0, "loss": 0.0}
            for _ in range(400):
                value |= {o: sum(n / total[o] * value[t] for t, n in zip(part["target"], part["moves"]) if t != without) for o, part in moves.groupby("origin")}
            return value["start"]

        for row in journeys.removal_effects(moves).itertuples():
            assert row.removal_effect == pytest.approx(1 - reach("=" + row.medium) / reach(), abs=1e-6)


def test_journeys_end_at_goals(spark):
    rows = [(1, 1, 1, "CPC", False), (1, 1, 2, "email", True), (1, 1, 3, "email", False), (1, 2, 1, "cpc", True), (2, 1, 1, "cpc", False)]
    sessions = spark.createDataFrame(rows, "view_id long, user_id long, session_seq long, medium string, kpi_goal_hit boolean")
    moves = {tuple(r) for r in journeys.journey_moves(sessions).collect()}
    assert moves == {
        (1, "start", "=cpc", 2), (1, "=cpc", "=email", 1), (1, "=email", "goal", 1), (1, "start", "=email", 1), (1, "=email", "loss", 1),
        (1, "=cpc", "goal", 1), (2, "start", "=cpc", 1), (2, "=cpc", "loss", 1),
    }
    got = {(r.view_id, r.medium): (round(r.removal_effect, 6), round(r.kpi_lost, 6)) for r in journeys.channel_removal_effect(sessions).collect()}
    # Three journeys, two completed. Without cpc only the one that starts with email is left, and half of those fail.
    assert got == {(1, "cpc"): (0.75, 1.5), (1, "email"): (0.5, 1.0)}


def test_removal_effect_adds_up(spark, mid_dir):
    got = jobs.channel_removal_effect(spark, mid_dir)
    assert not got.isEmpty() and got.where("not removal_effect between 0 and 1").count() == 0


def test_ranks_of_duration_quantiles(spark):
    sessions = spark.range(60_000).selectExpr(
        "id % 2 as view_id", "date_add(date'2026-09-01', cast(id % 40 as int)) as session_date", "cast(pow(id % 997, 2) as long) * (id % 2) as duration_s"
    ).cache()
    both = sessions.withColumn("period", F.explode(F.array(F.date_format("session_date", "yyyyMMdd"), F.date_format("session_date", "yyyyMM"))))
    got = trends.duration_quantiles(sessions)
    ranks = both.join(got, ["view_id", "period"]).groupBy("view_id", "period", "sessions", "median_s", "p95_s").agg(
        F.count("*").alias("n"), *[F.avg(F.expr(f"int(duration_s {op} {c})")).alias(f"{c}_{name}") for c in ("median_s", "p95_s") for op, name in (("<", "below"), ("<=", "upto"))]
    ).collect()
    assert len(ranks) == got.count() == 44
    for r in ranks:
        assert r.n == r.sessions and r.median_s <= r.p95_s
        assert r.median_s_below <= 0.51 and r.median_s_upto >= 0.49 and r.p95_s_below <= 0.96 and r.p95_s_upto >= 0.94
