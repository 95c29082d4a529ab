"""Jobs over the position reports of vehicles in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import arrivals, detours, network, road, vehicle_sketches
from tallyline.session import work_dir
from tallyline.sources.tables import read_table


def vehicle_sketches_by_day(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store a summary of each route's day below `folder`, then answer all ranges of days from the summaries alone."""
    folder = folder or work_dir(spark, "vehicle-sketches")
    vehicle_sketches.write_day_sketches(read_table(spark, root, "vehicle_reports"), folder)
    return vehicle_sketches.vehicles_in_ranges(spark, folder)


def trip_detours(spark: SparkSession, root: str) -> DataFrame:
    return detours.trip_detours(read_table(spark, root, "service_reports"))


def route_position_matching(spark: SparkSession, root: str) -> DataFrame:
    return road.match_positions(read_table(spark, root, "service_reports"))


def service_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the scheduled service; copies of a report count once."""
    return network.passages(read_table(spark, root, "service_reports").dropDuplicates(["record_id"]))


def fastest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Fastest bus travel times between all places of the network."""
    return network.fastest_paths(network.neighbour_times(service_passages(spark, root)))


def bus_arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When running buses reach the places ahead of them."""
    return arrivals.arrival_forecast(service_passages(spark, root))
