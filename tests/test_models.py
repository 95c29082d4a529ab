"""Learned expectations beat plain averages on days they have not seen."""

import os

from pyspark.sql import functions as F

from tallyline.operators.models import expected_speeds, stockout_risk


def test_stockout_risk_beats_the_base_rate(spark, data_root):
    scored = stockout_risk(spark.read.parquet(os.path.join(data_root, "sf0.01", "shelf_stock.parquet"))).cache()
    seen = scored.where("held_out and out_next_day is not null")
    base = scored.where("not held_out").agg(F.avg("out_next_day")).first()[0]
    own, plain = seen.agg(F.avg((F.col("risk") - F.col("out_next_day")) ** 2), F.avg((F.lit(base) - F.col("out_next_day")) ** 2)).first()
    assert own < 0.8 * plain
    assert scored.where("risk is null or risk < 0 or risk > 1").count() == 0


def test_expected_speeds_beat_the_route_mean(spark, data_root):
    reports = spark.read.parquet(os.path.join(data_root, "sf0.01", "vehicle_reports.parquet"))
    found = expected_speeds(reports).cache()
    route = found.groupBy("routeId").agg((F.sum(F.col("mean_kph") * F.col("reports")) / F.sum("reports")).alias("route_kph"))
    own, plain = found.join(route, "routeId").agg(
        F.avg(F.abs(F.col("mean_kph") - F.col("expected_kph"))), F.avg(F.abs(F.col("mean_kph") - F.col("route_kph")))).first()
    assert own < 0.8 * plain
    assert 0 < found.where("slow").count() < 0.2 * found.count()


def test_odd_rows(spark, odd):
    assert stockout_risk(spark.read.parquet(os.path.join(odd, "shelf_stock.parquet")).limit(0)).count() == 0
    assert expected_speeds(spark.read.parquet(os.path.join(odd, "vehicle_reports.parquet"))).count() > 0
