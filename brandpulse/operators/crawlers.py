"""Automated cookies, told from people by when they are active.

People come back on a few days and at changing times of day. A crawler comes on many
days and keeps to its hours. Each cookie is summarised by three numbers: the days it
was active on, the hours it was active in (one for each day and hour of the clock),
and how many of those lie in its busiest stretch of the clock. A mixture of two
groups is fitted to these numbers by expectation maximisation, without labels:

* people: few days (a geometric distribution), and a loose habit;
* automated cookies: any number of days, and a strict habit.

Hits within an hour count once, so a cookie isn't judged by how much traffic it makes.
The fit reads cookies grouped by equal numbers, and each round is one small aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.sources.storage import materialize

STRETCH = 4  # any three hours lie in four hours of the clock
ROUNDS = 25


def activity(hits: DataFrame) -> DataFrame:
    """(user_id, hits, days, hours, regular) for every cookie; repeated deliveries count once."""
    once = hits.select("user_id", "hit_id", "ts").distinct()
    by_day = once.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("hits"), F.bit_or(F.expr("shiftleft(1, hour(ts))")).alias("clock")
    )
    clock = [F.sum(F.getbit("clock", F.lit(h)).cast("long")).alias(f"at_{h}") for h in range(24)]
    cookies = by_day.groupBy("user_id").agg(F.sum("hits").alias("hits"), F.count("*").alias("days"), *clock)
    at = [F.col(f"at_{h}") for h in range(24)]
    stretches = [sum((at[(h + k) % 24] for k in range(1, STRETCH)), at[h]) for h in range(24)]
    return cookies.select("user_id", "hits", "days", sum(at[1:], at[0]).alias("hours"), F.greatest(*stretches).alias("regular"))


def _chance(share: float, leave: float, habit: tuple[float, float], most_days: int) -> Column:
    """Probability that a cookie is automated.

    ``share`` of all cookies are; a person stays away after each day with probability
    ``leave``; ``habit`` holds how often people and automated cookies keep to their
    hours. The first active hour defines a cookie's habit, so it tells nothing.
    """
    people, strict = habit
    irregular = F.col("hours") - F.col("regular")
    odds = (
        math.log(share / (1 - share)) - math.log(most_days) - math.log(leave) - (F.col("days") - 1) * math.log(1 - leave)
        + (F.col("regular") - 1) * math.log(strict / people) + irregular * math.log((1 - strict) / (1 - people))
    )
    return 1 / (1 + F.exp(-odds))


def score_cookies(hits: DataFrame) -> DataFrame:
    """(user_id, hits, days, score, automated) for every cookie of ``hits``."""
    cookies = materialize(activity(hits))
    groups = materialize(cookies.groupBy("days", "hours", "regular").count())
    most_days = groups.agg(F.max("days")).first()[0] or 1
    share, leave, habit = 0.01, 0.5, (0.5, 0.95)
    for _ in range(ROUNDS):
        scored = groups.withColumn("p", _chance(share, leave, habit, most_days))
        sides = {"auto": F.col("count") * F.col("p"), "person": F.col("count") * (1 - F.col("p"))}
        sums = {"n": F.lit(1), "days": F.col("days"), "kept": F.col("regular") - 1, "hours": F.col("hours") - 1}
        row = scored.agg(*[F.coalesce(F.sum(w * x), F.lit(0.0)).alias(f"{side}_{name}") for side, w in sides.items() for name, x in sums.items()]).first()
        # Each estimate starts from a few imagined cookies, so that an empty group keeps its shape.
        before, share = share, (row.auto_n + 0.01) / (row.auto_n + row.person_n + 1)
        leave = (row.person_n + 1) / (row.person_days + 2)
        people = (row.person_kept + 5) / (row.person_hours + 10)
        strict = (row.auto_kept + 95) / (row.auto_hours + 100)
        habit = (people, max(strict, (1 + people) / 2))
        if abs(share - before) < 1e-6 * before:
            break
    score = _chance(share, leave, habit, most_days)
    return cookies.select("user_id", "hits", "days", score.alias("score"), (score > 0.5).alias("automated"))
