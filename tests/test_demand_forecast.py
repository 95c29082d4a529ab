"""The demand forecast beats a four-week mean on weeks it has not seen, and leaves out a week that has not ended."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators.models import demand_forecast
from tallyline.sources.schemas import INVENTORY, SALES


def test_forecast_beats_the_four_week_mean(spark, data_root):
    sales, stock = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet")) for name in ("store_sales", "stock_levels"))
    found = demand_forecast(sales, stock).cache()
    own, plain = found.agg(F.sum(F.col("held_out_error") ** 2), F.sum(F.col("four_week_error") ** 2)).first()
    assert own < plain
    pairs = sales.where("store_key is not null and prod_key is not null and trans_dt is not null").select("store_key", "prod_key").distinct()
    assert found.count() == pairs.count()
    assert found.where("forecast_qty is null or forecast_qty < 0").count() == 0


def test_a_week_that_has_not_ended_does_not_count(spark):
    # made-up sales: five a week on Mondays for three weeks, then one sale on the Tuesday of a fourth
    days = [(dt.date(2024, 3, 4) + dt.timedelta(weeks=i), 5) for i in range(3)] + [(dt.date(2024, 3, 26), 1)]
    rows = [(i, 7, 1, day, 0, Decimal(qty), *[None] * 6) for i, (day, qty) in enumerate(days)]
    stock = spark.createDataFrame([], INVENTORY)
    (row,) = demand_forecast(spark.createDataFrame(rows, SALES), stock).collect()
    assert (row.week_start, row.forecast_qty) == (dt.date(2024, 4, 1), pytest.approx(5))
    assert demand_forecast(spark.createDataFrame([], SALES), stock).count() == 0
