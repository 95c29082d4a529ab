"""Fleet analytics over vehicle positions taken from the change log.

The position set is the distinct after images of upsert messages with a positive
event_time and a vehicle id. Per-vehicle sequence work (distances, stops,
sessions, jumps) uses windows partitioned by vehicle, or by vehicle and day where
the semantics allow it, so no single task ever holds more than one vehicle's
history and the hot route's volume spreads over its many vehicles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import (
    EARTH_RADIUS_KM,
    epoch_ms_to_timestamp,
    haversine_km,
    utc_day,
    utc_hour_start,
    utc_window_start,
)
from tallyline.operators.cdc import after_image
from tallyline.operators.network import passages
from tallyline.sources.schemas import POSITION_COLUMNS

SEQUENCE_ORDER = ["event_time", "record_id", "lat", "lon"]


def positions(parsed: DataFrame, with_delivery: bool = False) -> DataFrame:
    """Distinct after images with event_time > 0 and non-null id.

    With `with_delivery`, each image also carries the smallest (partition_id,
    offset_id) of the messages that carried it.
    """
    images = after_image(parsed).where((F.col("event_time") > 0) & F.col("id").isNotNull())
    if not with_delivery:
        return images.select(*POSITION_COLUMNS).distinct()
    first = F.min(F.struct("partition_id", "offset_id")).alias("first")
    return images.groupBy(*POSITION_COLUMNS).agg(first).select(
        *POSITION_COLUMNS,
        F.col("first.partition_id").alias("partition_id"),
        F.col("first.offset_id").alias("offset_id"),
    )


def _vehicle_window(*extra_partition: str | Column) -> Window:
    return Window.partitionBy("id", *extra_partition).orderBy(*SEQUENCE_ORDER)


def route_hourly_activity(pos: DataFrame) -> DataFrame:
    return pos.groupBy("routeId", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("id").alias("vehicles"),
        F.avg("kph").cast("double").alias("avg_kph"),
        F.max("kph").alias("max_kph"),
    )


def route_speed_windows(pos: DataFrame, seconds: int = 300) -> DataFrame:
    return pos.groupBy("routeId", utc_window_start("event_time", seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("id").alias("vehicles"),
        F.avg("kph").cast("double").alias("avg_kph"),
    )


def vehicle_latest_position(pos: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(c) for c in ["event_time", "record_id", "lat", "lon"]])
    latest = pos.groupBy("id").agg(
        F.max_by(F.struct("routeId", "record_id", "event_time", "lat", "lon", "kph", "heading"), order).alias("p")
    )
    return latest.select("id", "p.routeId", "p.record_id", "p.event_time", "p.lat", "p.lon", "p.kph", "p.heading")


def vehicle_daily_distance(pos: DataFrame) -> DataFrame:
    """Distance per vehicle and UTC day: consecutive pairs both on that day."""
    day = utc_day("event_time")
    w = _vehicle_window(day)
    legs = pos.withColumn("day", day).withColumn(
        "leg_km",
        haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")),
    )
    return legs.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
    )


def speed_anomalies(pos: DataFrame, max_kph: float = 150.0) -> DataFrame:
    """Consecutive reports of a vehicle implying more than `max_kph`."""
    w = _vehicle_window()
    pairs = pos.select(
        "id", "event_time", "lat", "lon",
        F.lag("event_time").over(w).alias("prev_event_time"),
        F.lag("lat").over(w).alias("prev_lat"),
        F.lag("lon").over(w).alias("prev_lon"),
    ).where(F.col("event_time") > F.col("prev_event_time"))
    dist = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    hours = (F.col("event_time") - F.col("prev_event_time")).cast("double") / F.lit(3_600_000.0)
    return (
        pairs.withColumn("distance_km", dist)
        .withColumn("implied_kph", F.col("distance_km") / hours)
        .where(F.col("implied_kph") > max_kph)
        .select("id", "event_time", "prev_event_time", "distance_km", "implied_kph")
    )


def stopped_vehicles(pos: DataFrame, min_ms: int = 600_000) -> DataFrame:
    """Maximal runs of consecutive kph = 0 reports lasting at least `min_ms`.

    Gaps and islands: a running count of moving reports labels each run.
    """
    w = _vehicle_window()
    moving = F.when(F.coalesce(F.col("kph") == 0, F.lit(False)), 0).otherwise(1)
    runs = pos.withColumn("run", F.sum(moving).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct(*SEQUENCE_ORDER)
    stops = (
        runs.where(F.col("kph") == 0)
        .groupBy("id", "run")
        .agg(
            F.min("event_time").alias("t0"),
            F.max("event_time").alias("t1"),
            F.count(F.lit(1)).alias("positions"),
            F.min_by(F.struct("lat", "lon"), first).alias("at"),
        )
        .where(F.col("t1") - F.col("t0") >= min_ms)
    )
    return stops.select(
        "id",
        epoch_ms_to_timestamp("t0").alias("stop_start"),
        epoch_ms_to_timestamp("t1").alias("stop_end"),
        "positions",
        F.col("at.lat").alias("lat"),
        F.col("at.lon").alias("lon"),
    )


def vehicle_sessions(pos: DataFrame, gap_ms: int = 900_000) -> DataFrame:
    """Runs of reports with no silence longer than `gap_ms`."""
    w = _vehicle_window()
    gap = F.col("event_time") - F.lag("event_time").over(w)
    starts = F.when(gap.isNull() | (gap > gap_ms), 1).otherwise(0)
    labelled = pos.withColumn("new", starts).withColumn(
        "session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        labelled.groupBy("id", "session")
        .agg(
            F.min("event_time").alias("t0"),
            F.max("event_time").alias("t1"),
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct("routeId").alias("routes"),
        )
        .select(
            "id",
            epoch_ms_to_timestamp("t0").alias("session_start"),
            epoch_ms_to_timestamp("t1").alias("session_end"),
            "positions", "routes",
        )
    )


def position_grid_heatmap(pos: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Reports and distinct vehicles per 1/cells_per_degree-degree cell and UTC hour.

    Cells are computed on the decimal value of the coordinate, so a value on a
    border falls in the cell above it regardless of binary rounding.
    """
    def cell(c: str) -> Column:
        return F.floor(F.col(c).cast("decimal(20,10)") * cells_per_degree).cast("int")

    return pos.groupBy(
        cell("lat").alias("cell_lat"), cell("lon").alias("cell_lon"), utc_hour_start("event_time").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("positions"), F.count_distinct("id").alias("vehicles"))


def approx_vehicles_per_route(pos: DataFrame, rsd: float = 0.01) -> DataFrame:
    return pos.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("positions"),
        F.approx_count_distinct("id", rsd).alias("vehicles_approx"),
    )


def kph_quantiles_per_route(pos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("kph", [0.5, 0.9], accuracy)
    return pos.groupBy("routeId").agg(F.count(F.lit(1)).alias("positions"), q.alias("q")).select(
        "routeId", "positions", F.col("q")[0].cast("int").alias("kph_p50"), F.col("q")[1].cast("int").alias("kph_p90")
    )


def position_history(pos_with_delivery: DataFrame) -> DataFrame:
    """Every version of each (routeId, record_id) with its validity interval."""
    w = Window.partitionBy("routeId", "record_id").orderBy("event_time", "partition_id", "offset_id")
    return pos_with_delivery.select(
        "routeId", "record_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(w).alias("valid_to"),
        "kph", "lat", "lon",
    )


def _cell(c: str, cells_per_degree: int) -> Column:
    return F.floor(F.col(c).cast("decimal(20,10)") * cells_per_degree).cast("long")


def stop_location_clusters(pos: DataFrame, cells_per_degree: int = 500, min_reports: int = 3,
                           min_vehicles: int = 2) -> DataFrame:
    """Where buses habitually stand still: dense grid cells of stationary reports, merged when adjacent.

    Stationary reports (kph = 0) are binned on a 1/cells_per_degree-degree grid
    (about 220 m at 1/500). A cell is dense when it holds at least `min_reports`
    reports from `min_vehicles` vehicles. Dense cells that touch (including
    diagonally) form one cluster via connected components; each cell links only to
    its four forward neighbours, so the edge list grows linearly with dense cells.
    One row per cluster: its id (smallest cell code), reports, vehicles, routes,
    cells and the mean position of its reports.
    """
    from tallyline.operators.graph import components

    still = pos.where(F.col("kph") == 0).select(
        "id", "routeId", "lat", "lon",
        _cell("lat", cells_per_degree).alias("cy"), _cell("lon", cells_per_degree).alias("cx"),
    )
    cells = still.groupBy("cy", "cx").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("id").alias("vehicles")
    ).where((F.col("reports") >= min_reports) & (F.col("vehicles") >= min_vehicles))
    code = F.col("cy") * F.lit(10_000_000) + F.col("cx")
    dense = cells.select("cy", "cx", code.alias("cell"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))])
    probes = dense.select("cell", F.explode(offsets).alias("o"), "cy", "cx").select(
        "cell", (F.col("cy") + F.col("o.dy")).alias("ny"), (F.col("cx") + F.col("o.dx")).alias("nx")
    )
    edges = probes.join(
        dense.select(F.col("cy").alias("ny"), F.col("cx").alias("nx"), F.col("cell").alias("dst")), ["ny", "nx"]
    ).select(F.lit(0).alias("g"), F.col("cell").alias("src"), "dst")
    selfloops = dense.select(F.lit(0).alias("g"), F.col("cell").alias("src"), F.col("cell").alias("dst"))
    labels = components(edges.unionByName(selfloops), "g").select(F.col("vertex").alias("cell"), F.col("label").alias("cluster_id"))
    tagged = still.withColumn("cell", code).join(labels, "cell")
    return tagged.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("id").alias("vehicles"),
        F.count_distinct("routeId").alias("routes"),
        F.count_distinct("cell").alias("cells"),
        F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"),
    )


def headway_by_route(pos: DataFrame) -> DataFrame:
    """Each passage of a vehicle through a grid cell of its route, with the time since another vehicle passed there.

    Returns the columns of `passages` and headway_s, which is null for the first passage of a
    cell and when the same vehicle comes again. Windows are partitioned by the cell, so a
    busy route spreads over its cells.
    """
    place = Window.partitionBy("routeId", "directionId", "cell_lat", "cell_lon").orderBy("passed_at", "id")
    before = F.lag(F.struct("id", "passed_at")).over(place)
    seconds = (F.unix_micros("passed_at") - F.unix_micros("before.passed_at")) / 1e6
    return passages(pos).withColumn("before", before).withColumn("headway_s", F.when(F.col("before.id") != F.col("id"), seconds)).drop("before")


def bunched_vehicles(reports: DataFrame, within_km: float = 0.2, cell_km: float = 1.0) -> DataFrame:
    """Pairs of vehicles of a route and direction that are less than `within_km` apart, minute by minute.

    A vehicle's place in a UTC minute is that of its last report there. Places are filed
    in cubes of space with `cell_km` sides, one of each pair also in the cubes that its
    reach touches, so only vehicles near each other meet, at any latitude.
    """
    known = reports.where(
        F.col("id").isNotNull() & F.col("routeId").isNotNull() & F.col("directionId").isNotNull()
        & F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("event_time") > 0))
    group = ["routeId", "directionId", "minute_start"]
    places = (
        known.withColumn("minute_start", utc_window_start("event_time", 60)).groupBy(*group, "id")
        .agg(F.max(F.struct("event_time", "record_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))).alias("p"))
        .select(*group, "id", "p.lat", "p.lon")
    )
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cell = lambda axis, shift: F.floor((axis * EARTH_RADIUS_KM + shift) / cell_km)
    reach = within_km * 1.001  # room for rounding
    a = places.select(*group, F.col("id").alias("id_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
                      *[cell(axis, 0).alias(f"cell_{i}") for i, axis in enumerate(axes)])
    b = places.select(*group, F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
                      *[F.sequence(cell(axis, -reach), cell(axis, reach)).alias(f"cell_{i}") for i, axis in enumerate(axes)])
    for i in range(len(axes)):
        b = b.withColumn(f"cell_{i}", F.explode(f"cell_{i}"))
    pairs = a.join(b, [*group, "cell_0", "cell_1", "cell_2"]).where(F.col("id_a") < F.col("id_b"))
    distance = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.select(*group, "id_a", "id_b", distance.alias("distance_km")).where(F.col("distance_km") < within_km)
