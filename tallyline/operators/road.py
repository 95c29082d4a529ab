"""Reported positions put back on the road that a route takes, by a hidden Markov model.

The road isn't given: it is where several vehicles of the route and direction have reported
from. A trip's hidden states are points of the road. A state is likelier the nearer it is to
the reported position and to the state before, so a fix far off the road says nothing and
its place follows from those around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallyline.functions.columns import haversine_km

ROUTE = ["routeId", "directionId"]
#: Cells of one degree in which reports make one point of the road, and vehicles that a point needs.
CELLS_PER_DEGREE = 2500
LEAST_VEHICLES = 2
#: Reports further than this from those before and after them are bad fixes, of which no road is made.
JUMP_KM = 5.0
#: A longer pause ends a trip.
PAUSE_MS = 300_000
KM_PER_DEGREE = 111.195
#: A fix further from the road than this may belong anywhere on it; of others only the surroundings are searched.
LOST_KM = 1.0
SEARCH_KM = 0.1
#: How much more a kilometre between fix and road counts than a kilometre along the way.
FIX_WEIGHT = 5.0
_PLACE = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])


def road_points(reports: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """(routeId, directionId, road): the points of each route's road as one array, whose length grows with the road alone."""
    cell = lambda c: F.floor(F.col(c).cast("double") * cells_per_degree)
    points = reports.groupBy(*ROUTE, cell("lat").alias("y"), cell("lon").alias("x")).agg(
        F.avg(F.col("lat").cast("double")).alias("lat"), F.avg(F.col("lon").cast("double")).alias("lon"), F.count_distinct("id").alias("vehicles"))
    return points.where(F.col("vehicles") >= LEAST_VEHICLES).groupBy(*ROUTE).agg(F.collect_list(F.struct("lat", "lon")).alias("road"))


def likeliest_places(fixes: np.ndarray, road: np.ndarray) -> np.ndarray:
    """The likeliest point of the road for each fix of a trip (Viterbi). Both hold positions in kilometres, one a row."""
    total, before, states, back = np.zeros(1), None, [], []
    for fix in fixes:
        away = np.hypot(*(road - fix).T)
        nearest = away.min()
        own = np.flatnonzero(away <= nearest + SEARCH_KM) if nearest <= LOST_KM else np.arange(len(road))
        if before is None:
            came = np.zeros(len(own), int)
            total = np.zeros(len(own))
        else:
            steps = total[:, None] + np.hypot(*(road[before][:, None] - road[own]).transpose(2, 0, 1))
            came = steps.argmin(axis=0)
            total = steps[came, np.arange(len(own))]
        total = total + FIX_WEIGHT * np.minimum(away[own], LOST_KM)
        states.append(own)
        back.append(came)
        before = own
    at, path = int(total.argmin()), []
    for own, came in zip(reversed(states), reversed(back)):
        path.append(own[at])
        at = came[at]
    return np.array(path[::-1])


@F.pandas_udf(ArrayType(_PLACE))
def _on_road(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for batch in columns:
        rows = []
        for lat, lon, road_lat, road_lon in zip(*batch):
            if road_lat is not None and len(road_lat):
                scale = KM_PER_DEGREE * np.array([1.0, np.cos(np.radians(road_lat.mean()))])
                places = likeliest_places(np.column_stack([lat, lon]) * scale, np.column_stack([road_lat, road_lon]) * scale)
                lat, lon = road_lat[places], road_lon[places]
            rows.append([{"lat": float(a), "lon": float(b)} for a, b in zip(lat, lon)])
        yield pd.Series(rows, dtype=object)


def match_positions(reports: DataFrame) -> DataFrame:
    """(record_id, road_lat, road_lon): where on its route's road each vehicle most likely was.

    Copies of a report count once; rows without direction, position or a positive event_time
    don't count. On a route that only one vehicle drives, positions stay as reported.
    """
    counted = reports.where("directionId IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time > 0").dropDuplicates(["record_id"])
    order = Window.partitionBy("id", *ROUTE).orderBy("event_time", "record_id")
    place = F.struct(*[F.col(c).cast("double").alias(c) for c in ("lat", "lon")])
    beside = [haversine_km(p["lat"], p["lon"], F.col("lat").cast("double"), F.col("lon").cast("double"))
              for p in (F.lag(place).over(order), F.lead(place).over(order))]
    steady = counted.withColumn("jump", F.least(*beside)).where(F.col("jump") <= JUMP_KM)
    starts = F.coalesce(F.col("event_time") - F.lag("event_time").over(order) > PAUSE_MS, F.lit(True)).cast("int")
    trips = counted.withColumn("starts", starts).withColumn("trip", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "id", *ROUTE, "trip").agg(F.array_sort(F.collect_list(F.struct(
            "event_time", "record_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")))).alias("fixes"))
    placed = trips.join(road_points(steady), ROUTE, "left").withColumn(
        "places", _on_road("fixes.lat", "fixes.lon", "road.lat", "road.lon"))
    return placed.select(F.explode(F.arrays_zip("fixes.record_id", "places")).alias("p")).select(
        "p.record_id", F.col("p.places.lat").alias("road_lat"), F.col("p.places.lon").alias("road_lon"))
