"""Where and when vehicles left the road that their route takes on other days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import EARTH_RADIUS_KM, epoch_ms_to_timestamp, haversine_km, utc_day

ROUTE = ["routeId", "directionId"]
#: Distance to the nearest report of another day from which a report is off the route.
OFF_ROUTE_KM = 0.2
#: Longest pause between two reports of a detour, and how many it has at least.
PAUSE_MS = 300_000
LEAST_REPORTS = 3


def _axes() -> list[Column]:
    """A position on the sphere in kilometres along three axes."""
    lat, lon = F.radians(F.col("lat").cast("double")), F.radians(F.col("lon").cast("double"))
    return [axis * EARTH_RADIUS_KM for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def off_route(reports: DataFrame, within_km: float = OFF_ROUTE_KM) -> DataFrame:
    """The reports (id, route, direction, record_id, event_time) that no report of another day on the route comes near.

    Space is cut into cubes so small that all reports in one are near each other. A cube with
    reports of two days is on the route as a whole, so only the few reports in other cubes are
    compared one by one. Routes and directions seen on a single day have no such reports.
    """
    cubes = ["x", "y", "z"]
    side = within_km * 0.999 / 3**0.5
    placed = reports.select("id", *ROUTE, "record_id", "event_time", "lat", "lon", utc_day("event_time").alias("day"),
                            *[F.floor(axis / side).cast("int").alias(c) for c, axis in zip(cubes, _axes())])
    days = placed.groupBy(*ROUTE, *cubes).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    of_route = days.groupBy(*ROUTE).agg(F.min("first_day").alias("a"), F.max("last_day").alias("b")).where("a < b").select(*ROUTE)
    lonely = days.where("first_day = last_day").join(of_route, ROUTE, "left_semi").select(*ROUTE, *cubes)
    unsure = placed.join(lonely, [*ROUTE, *cubes], "left_semi")
    # The other report lies at most two cubes away. Each place in a cube is needed once for each of at most two days.
    around = unsure.select("*", *[F.col(c).alias(f"own_{c}") for c in cubes])
    for c in cubes:
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 2, F.col(c) + 2)))
    others = placed.groupBy(*ROUTE, *cubes, "lat", "lon").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).select(
        *ROUTE, *cubes, F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), "first_day", "last_day")
    another_day = (F.col("first_day") != F.col("day")) | (F.col("last_day") != F.col("day"))
    near = haversine_km(F.col("lat").cast("double"), F.col("lon").cast("double"), F.col("o_lat").cast("double"), F.col("o_lon").cast("double")) <= within_km
    met = around.join(others, [*ROUTE, *cubes]).where(another_day & near).select("record_id").distinct()
    return unsure.join(met, "record_id", "left_anti").select("id", *ROUTE, "record_id", "event_time")


def trip_detours(reports: DataFrame, within_km: float = OFF_ROUTE_KM) -> DataFrame:
    """(id, routeId, directionId, started_at, ended_at, reports) of each detour.

    A detour is a run of successive reports of a vehicle, all off the route and none long
    after the one before. Copies of a report count once; rows without direction, position or
    a positive event_time don't count.
    """
    counted = reports.where("directionId IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time > 0").dropDuplicates(["record_id"])
    off = off_route(counted, within_km).select("record_id", F.lit(True).alias("off"))
    trip = Window.partitionBy("id", *ROUTE).orderBy("event_time", "record_id")
    late = F.coalesce(F.col("event_time") - F.lag("event_time").over(trip) > PAUSE_MS, F.lit(True))
    follows = F.coalesce(F.lag("off").over(trip), F.lit(False)) & ~late
    runs = counted.select("id", *ROUTE, "record_id", "event_time").join(off, "record_id", "left").withColumn("new", (~follows).cast("int")).withColumn(
        "run", F.sum("new").over(trip.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.where("off").groupBy("id", *ROUTE, "run").agg(
        F.min("event_time").alias("a"), F.max("event_time").alias("b"), F.count(F.lit(1)).alias("reports")).where(F.col("reports") >= LEAST_REPORTS).select(
        "id", *ROUTE, epoch_ms_to_timestamp("a").alias("started_at"), epoch_ms_to_timestamp("b").alias("ended_at"), "reports")
