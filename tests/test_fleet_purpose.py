"""Properties of the fleet jobs whose output is set by purpose rather than by a fixed rule."""

from pyspark.sql import functions as F

from tallyline.operators import cdc, fleet


def test_stop_clusters_cover_only_dense_stationary_reports(spark, odd):
    pos = fleet.positions(cdc.parse_changes(spark.read.parquet(f"{odd}/bus_changes.parquet")))
    clusters = fleet.stop_location_clusters(pos, min_reports=2, min_vehicles=1)
    still = pos.where(F.col("kph") == 0).count()
    rows = clusters.collect()
    assert rows, "expected at least one cluster with loose thresholds"
    assert sum(r.reports for r in rows) <= still
    assert all(r.reports >= 2 and r.cells >= 1 and r.vehicles >= 1 for r in rows)
    assert len({r.cluster_id for r in rows}) == len(rows)


def test_headway_is_the_time_since_another_vehicle_passed(spark):
    # made-up reports: (vehicle, second) in one cell of a route, and one vehicle in the next cell
    at = lambda vehicle, second, lat=0.001: (vehicle, 5, "d", lat, 0.001, 1000 * second)
    rows = [at(1, 100), at(1, 130), at(2, 400), at(3, 460), at(3, 5000), at(1, 160, 0.006), (4, 5, None, 0.001, 0.001, 1000)]
    reports = spark.createDataFrame(rows, "id long, routeId long, directionId string, lat double, lon double, event_time long")
    got = {(r.cell_lat, r.id, r.passed) : r.headway_s for r in fleet.headway_by_route(reports).selectExpr("*", "unix_seconds(passed_at) passed").collect()}
    assert got == {(0, 1, 100): None, (0, 2, 400): 300.0, (0, 3, 460): 60.0, (0, 3, 5000): None, (1, 1, 160): None}
