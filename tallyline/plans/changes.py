"""Jobs over the bus_changes change log: parsing, keyed state and fleet analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import cdc, fleet, graph, models
from tallyline.plans.inputs import Tables
from tallyline.sources.schemas import POSITION_COLUMNS
from tallyline.sources.tables import read_table


def parsed_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.parse_changes(Tables(spark, root).bus_changes)


def cdc_after_image(spark: SparkSession, root: str) -> DataFrame:
    return cdc.after_image(parsed_changes(spark, root))


def cdc_message_schema(spark: SparkSession, root: str) -> DataFrame:
    return cdc.message_schema(Tables(spark, root).bus_changes)


def cdc_parse_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.outcome_counts(parsed_changes(spark, root))


def cdc_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return cdc.latest_per_key(cdc.keyed_versions(parsed_changes(spark, root))).select(*POSITION_COLUMNS)


def cdc_apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.apply_deletes(parsed_changes(spark, root)).select(*POSITION_COLUMNS)


def cdc_route_moves(spark: SparkSession, root: str) -> DataFrame:
    return cdc.route_moves(parsed_changes(spark, root))


def cdc_out_of_order_keys(spark: SparkSession, root: str) -> DataFrame:
    return cdc.out_of_order_keys(parsed_changes(spark, root))


def cdc_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return cdc.redeliveries(Tables(spark, root).bus_changes)


def cdc_capture_latency(spark: SparkSession, root: str) -> DataFrame:
    return cdc.capture_latency(parsed_changes(spark, root))


def cdc_lost_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.lost_changes(parsed_changes(spark, root))


def cdc_merge_batch(spark: SparkSession, stored_changes: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """Merge the ok messages of `batch_changes` into the table built from `stored_changes`."""
    stored = cdc.latest_per_key(cdc.keyed_versions(cdc.parse_changes(stored_changes)))
    batch = cdc.keyed_versions(cdc.parse_changes(batch_changes))
    return cdc.merge_rows(stored, batch).select(*POSITION_COLUMNS)


def _positions(spark: SparkSession, root: str, with_delivery: bool = False) -> DataFrame:
    return fleet.positions(parsed_changes(spark, root), with_delivery)


def route_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return fleet.route_hourly_activity(_positions(spark, root))


def route_speed_windows(spark: SparkSession, root: str) -> DataFrame:
    return fleet.route_speed_windows(_positions(spark, root))


def vehicle_latest_position(spark: SparkSession, root: str) -> DataFrame:
    return fleet.vehicle_latest_position(_positions(spark, root))


def vehicle_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    return fleet.vehicle_daily_distance(_positions(spark, root))


def speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return fleet.speed_anomalies(_positions(spark, root))


def stopped_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return fleet.stopped_vehicles(_positions(spark, root))


def vehicle_sessions(spark: SparkSession, root: str) -> DataFrame:
    return fleet.vehicle_sessions(_positions(spark, root))


def position_grid_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return fleet.position_grid_heatmap(_positions(spark, root))


def approx_distinct_vehicles_per_route(spark: SparkSession, root: str) -> DataFrame:
    return fleet.approx_vehicles_per_route(_positions(spark, root))


def kph_quantiles_per_route(spark: SparkSession, root: str) -> DataFrame:
    return fleet.kph_quantiles_per_route(_positions(spark, root))


def position_history(spark: SparkSession, root: str) -> DataFrame:
    return fleet.position_history(_positions(spark, root, with_delivery=True))


def vehicle_platoons(spark: SparkSession, root: str) -> DataFrame:
    latest = cdc.latest_per_key(cdc.keyed_versions(parsed_changes(spark, root)))
    return graph.platoons(latest)



def stop_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return fleet.stop_location_clusters(_positions(spark, root))


def headway_by_route(spark: SparkSession, root: str) -> DataFrame:
    return fleet.headway_by_route(_positions(spark, root))


def bus_bunching(spark: SparkSession, root: str) -> DataFrame:
    return fleet.bunched_vehicles(read_table(spark, root, "vehicle_reports"))


def travel_speed_model(spark: SparkSession, root: str) -> DataFrame:
    return models.expected_speeds(read_table(spark, root, "vehicle_reports"))
