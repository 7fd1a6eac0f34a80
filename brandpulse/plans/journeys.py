"""How users get to a goal: page funnels, what each medium adds, and how soon ads are answered."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.text import clean_url
from brandpulse.functions.timefmt import Period, micros_between
from brandpulse.operators.segments import KPI_HIT, brand_chunks, hits_for_period, member_chunks
from brandpulse.operators.sessions import DEFAULT_TIMEOUT_MINUTES, NOT_SET, is_pageview
from brandpulse.sources.storage import materialize

USER = ["view_id", "user_id"]
GOAL = "kpi"
RESPONSE_DAYS = 7


def page_funnel(hits: DataFrame, brands: DataFrame, period: Period, pages: Sequence[str], timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Per view and step: users who saw ``pages`` in this order up to the step; the last step is the view's goal.

    Whoever reaches a step reaches it first at one moment, and only hits after that
    count for the next. So each step is one aggregate over the few hits that match
    it, and no task needs a user's whole history.
    """
    chunked = brand_chunks(hits_for_period(hits, period, timeout_minutes), brands, timeout_minutes, dimensions=())
    page = F.when(is_pageview(F.col("hit_type")), clean_url(F.col("page_path")))
    matches = [page == clean_url(F.lit(p)) for p in pages] + [F.col(KPI_HIT)]
    steps = F.array_compact(F.array(*[F.when(m, F.lit(i)) for i, m in enumerate(matches, 1)]))
    found = chunked.hits.select(*USER, "chunk", F.struct("ts", "hit_id").alias("at"), F.explode(steps).alias("step"))
    found = materialize(found.join(member_chunks(chunked, period).select(*USER, "chunk"), [*USER, "chunk"]).drop("chunk"))
    reached = found.where("step = 1").groupBy(*USER).agg(F.min("at").alias("since"))
    counts = []
    for step in range(1, len(matches) + 1):
        if step > 1:
            later = found.where(F.col("step") == step).join(reached, USER).where("at > since")
            reached = later.groupBy(*USER).agg(F.min("at").alias("since"))
        reached = materialize(reached)
        counts.append(reached.groupBy("view_id").count().select("view_id", F.lit(step).alias("step"), F.col("count").alias("users")))
    names = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(p).alias("page")) for i, p in enumerate([*pages, GOAL], 1)])
    rows = brands.select("view_id", F.inline(names)).join(reduce(DataFrame.union, counts), ["view_id", "step"], "left").na.fill(0, ["users"])
    first = F.max(F.when(F.col("step") == 1, F.col("users"))).over(Window.partitionBy("view_id"))
    return rows.select("view_id", "step", "page", "users", F.try_divide("users", first).alias("share"))


def journey_moves(sessions: DataFrame) -> DataFrame:
    """(view_id, origin, target, moves): how often users went from one medium to the next.

    A journey starts at ``start`` and ends at ``goal`` with a session that completes
    the view's goal, or at ``loss`` with the user's last session. Mediums begin
    with ``=``, so none is taken for these.
    """
    by_user = Window.partitionBy(*USER).orderBy("session_seq")
    medium = F.concat(F.lit("="), F.lower("medium"))
    rows = sessions.select(*USER, "session_seq", medium.alias("medium"), F.col(KPI_HIT).alias("done"))
    rows = rows.select(
        "view_id", "medium",
        F.when(~F.lag("done", 1, True).over(by_user), F.lag("medium").over(by_user)).otherwise("start").alias("origin"),
        F.when(F.col("done"), "goal").when(F.lead("medium").over(by_user).isNull(), "loss").alias("end"),
    )
    moves = F.array(F.struct("origin", F.col("medium").alias("target")), F.struct(F.col("medium").alias("origin"), F.col("end").alias("target")))
    return rows.select("view_id", F.inline(moves)).where("target is not null").groupBy("view_id", "origin", "target").agg(F.count("*").alias("moves"))


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """What one view loses without each medium, from its (origin, target, moves).

    The journeys form an absorbing Markov chain. Its fundamental matrix holds how often
    each medium is visited, and with it the chance to get to the goal past any one.
    """
    columns = ["view_id", "medium", "removal_effect", "kpi_lost"]
    states = sorted(set(moves["origin"]))
    place = {s: i for i, s in enumerate(states)}
    chances = moves["moves"] / moves.groupby("origin")["moves"].transform("sum")
    goal, between = np.zeros(len(states)), np.zeros((len(states), len(states)))
    for origin, target, chance in zip(moves["origin"], moves["target"], chances):
        if target == "goal":
            goal[place[origin]] = chance
        elif target != "loss":
            between[place[origin], place[target]] = chance
    completed = moves.loc[moves["target"] == "goal", "moves"].sum()
    if not completed:
        return pd.DataFrame(columns=columns)
    visits = np.linalg.inv(np.eye(len(states)) - between)
    reach = visits @ goal
    start = place["start"]
    # Journeys that meet the medium, times what they reach from there.
    effect = np.clip(visits[start] / np.diag(visits) * reach / reach[start], 0, 1)
    rows = [(moves["view_id"].iloc[0], s[1:], effect[i], effect[i] * completed) for s, i in place.items() if s != "start"]
    return pd.DataFrame(rows, columns=columns)


def channel_removal_effect(sessions: DataFrame) -> DataFrame:
    """Per view and medium: the share of goal completions lost without it, and their number.

    Only counts of moves between mediums leave Spark's aggregates: a view's group has
    at most the square of its mediums.
    """
    schema = "view_id long, medium string, removal_effect double, kpi_lost double"
    return journey_moves(sessions).groupBy("view_id").applyInPandas(removal_effects, schema)


def delivery_before_visit(sessions: DataFrame, ad_events: DataFrame, days: int = RESPONSE_DAYS) -> DataFrame:
    """Per visit from an ad: the last delivery of that ad before it, at most ``days`` days back.

    Deliveries are hourly. Each day of an ad gets its own hours and the last
    one of the days before, so visits find theirs by equality of ad and day.
    """
    ad = ["view_id", "placement_id"]
    events = ad_events.where((F.col("impressions") > 0) | (F.col("clicks") > 0)).select("ad_event_id", *ad, "ts", "impressions", "clicks").distinct()
    hourly = events.groupBy(*ad, "ts").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    delivery = F.struct(F.col("ts").alias("delivered_at"), "impressions", "clicks")
    daily = materialize(hourly.groupBy(*ad, F.to_date("ts").alias("day")).agg(F.collect_list(delivery).alias("hours")))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add("day", n)))
    before = daily.select(*ad, F.array_max("hours").alias("last"), later.alias("day")).groupBy(*ad, "day").agg(F.array(F.max("last")).alias("before"))
    known = daily.join(before, [*ad, "day"], "full").select(*ad, F.col("day").alias("session_date"), F.concat(F.coalesce("hours", F.array()), F.coalesce("before", F.array())).alias("deliveries"))
    visits = sessions.where(F.col("ad_content") != NOT_SET).select(*USER, "session_seq", F.col("ad_content").alias("placement_id"), "session_start", "session_date")
    start = F.col("session_start")
    in_time = lambda d: (d["delivered_at"] <= start) & (d["delivered_at"] >= start - F.make_dt_interval(F.lit(days)))
    found = visits.join(known, [*ad, "session_date"], "left").withColumn("found", F.array_max(F.filter("deliveries", in_time)))
    gap = F.floor(micros_between(F.col("found.delivered_at"), start) / 1_000_000)
    return found.select(*USER, "session_seq", "placement_id", "found.delivered_at", gap.alias("gap_s"), "found.impressions", "found.clicks")
