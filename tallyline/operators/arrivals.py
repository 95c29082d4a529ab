"""When running buses reach the places ahead of them, from earlier days and from how the trip has gone so far."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["routeId", "directionId"]
PLACE = ["cell_lat", "cell_lon"]
#: How far ahead arrivals are foretold, and how far back a trip is compared with others.
AHEAD_SECONDS = 2_700
BACK_SECONDS = 900
#: Share of the days, the last ones, whose arrivals are foretold.
TEST_SHARE = 5
#: Trips that the mean of all hours is worth against an hour's own, and seconds that an unremarkable trip is worth.
PRIOR_TRIPS = 8.0
PRIOR_SECONDS = 600.0


def onward_pairs(passed: DataFrame, within: int = AHEAD_SECONDS) -> DataFrame:
    """Each passage with every later one of the same vehicle, route and direction that begins within some seconds."""
    trip = Window.partitionBy("id", *ROUTE).orderBy("second").rangeBetween(0, within)
    timed = passed.withColumn("second", F.unix_seconds("passed_at"))
    onward = F.collect_list(F.struct(F.col("passed_at").alias("arrived_at"), *[F.col(c).alias(f"to_{c}") for c in PLACE])).over(trip)
    pairs = timed.withColumn("onward", onward).withColumn("onward", F.explode("onward")).select("id", *ROUTE, *PLACE, "passed_at", "onward.*")
    seconds = (F.unix_micros("arrived_at") - F.unix_micros("passed_at")) / 1e6
    return pairs.withColumn("seconds", seconds).where((F.col("seconds") > 0) & (F.col("seconds") <= within))


def arrival_forecast(passed: DataFrame) -> DataFrame:
    """Arrivals of each passage's vehicle at the places it reached later, with the time foretold at that passage.

    A forecast is the mean travel time of earlier days at that hour of the day, drawn towards
    that of all hours, times how slow the trip has been in the last quarter of an hour. Pairs
    of places without earlier travel are foretold by their distance in cells. Only the last
    fifth of days have rows. Returns id, route, direction, the cells and times of both
    passages, and predicted_at.
    """
    days = [r.day for r in passed.select(F.to_date("passed_at").alias("day")).distinct().orderBy("day").collect()]  # one row a day
    test_from = days[-math.ceil(len(days) / TEST_SHARE)] if days else dt.date.max
    ends = [*ROUTE, *PLACE, *[f"to_{c}" for c in PLACE]]
    pairs = onward_pairs(passed).withColumn("hour", F.hour("passed_at"))
    is_test = F.to_date("passed_at") >= F.lit(test_from)
    known = pairs.where(~is_test)
    hours = known.groupBy(*ends, "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("s"))
    whole = hours.groupBy(*ends).agg((F.sum("s") / F.sum("n")).alias("mean_seconds"))
    cells = F.greatest(*[F.abs(F.col(f"to_{c}") - F.col(c)) for c in PLACE]) + 1
    pace = known.agg((F.sum("seconds") / F.sum(cells)).alias("pace")).first().pace or 60.0
    expected = F.coalesce((F.coalesce("s", F.lit(0.0)) + PRIOR_TRIPS * F.col("mean_seconds")) / (F.coalesce("n", F.lit(0)) + PRIOR_TRIPS), cells * pace)
    usual = pairs.where(is_test).join(hours, [*ends, "hour"], "left").join(whole, ends, "left").withColumn("expected", expected)
    # The same pairs, seen from where they end, tell how the trip has gone until then.
    so_far = usual.where((F.col("seconds") <= BACK_SECONDS) & F.col("mean_seconds").isNotNull()).groupBy(
        "id", *ROUTE, *[F.col(f"to_{c}").alias(c) for c in PLACE], F.col("arrived_at").alias("passed_at")).agg(
        F.max(F.struct("seconds", "expected")).alias("back"))
    slow = (F.coalesce("back.seconds", F.lit(0.0)) + PRIOR_SECONDS) / (F.coalesce("back.expected", F.lit(0.0)) + PRIOR_SECONDS)
    ahead = F.greatest(F.lit(0.0), F.col("expected") * slow)
    return usual.join(so_far, ["id", *ROUTE, *PLACE, "passed_at"], "left").select(
        "id", *ROUTE, *PLACE, "passed_at", *[f"to_{c}" for c in PLACE], "arrived_at",
        F.timestamp_micros(F.unix_micros("passed_at") + (ahead * 1e6).cast("long")).alias("predicted_at"))
