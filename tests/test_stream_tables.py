"""Tables that streams append to: replayed batches count once, and no batch touches what others wrote."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.sources.tables import read_table
from tallyline.streaming import sales_totals, vehicle_board


def _files(folder):
    paths = [os.path.join(where, name) for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in paths}


def test_totals_count_each_batch_once(spark, sf001, tmp_path):
    # made-up sales lines: three on one day in two batches, one on another day
    schema = read_table(spark, sf001, "store_sales").schema
    kinds = {field.name: field.dataType for field in schema}

    def lines(*rows):
        made = spark.createDataFrame(rows, "store_key long, prod_key long, trans_dt string, sales_qty int, sales_amt int, sales_cost int")
        return made.select(*[(F.col(n) if n in made.columns else F.lit(None)).cast(kind).alias(n) for n, kind in kinds.items()])

    table = str(tmp_path / "totals")
    assert sales_totals.read_totals(spark, table).count() == 0
    batches = [lines((1, 7, "2024-03-01", 2, 10, 4), (1, 7, "2024-03-01", 1, 5, None)), lines().limit(0),
               lines((1, 7, "2024-03-01", 3, 20, 8), (1, 7, "2024-04-01", 1, 6, 1))]
    for batch, rows in enumerate(batches):
        before = _files(table)
        sales_totals.add_lines(rows, batch, table)
        assert before.items() <= _files(table).items()
        sales_totals.add_lines(rows, batch, table)  # a replay
    got = sorted(tuple(r) for r in sales_totals.read_totals(spark, table).collect())
    assert got == [(1, 7, dt.date(2024, 3, 1), 3, Decimal(6), Decimal(35), Decimal(12)),
                   (1, 7, dt.date(2024, 4, 1), 1, Decimal(1), Decimal(6), Decimal(1))]


def test_board_keeps_the_latest_report_by_the_vehicles_own_clock(spark, tmp_path):
    # made-up responses: vehicle 7 reports from 10:00:00 (first poll) and, in a later poll, from 09:59:00
    def poll(poll_id, polled_at, *vehicles):
        body = ",".join('{"id":%d,"routeId":%d,"secsSinceReport":%d,"kph":%d,"lat":1.5,"lon":2.5}' % v for v in vehicles)
        return (poll_id, 3, polled_at, 200, f"[{body}]")

    schema = "poll_id long, route_id int, polled_at string, status int, body string"
    batches = [[poll(1, "2024-05-01 10:00:10", (7, 3, 10, 40), (8, 3, 0, 5))],
               [poll(2, "2024-05-01 10:02:00", (7, 4, 180, 99)), poll(1, "2024-05-01 10:00:10", (7, 3, 10, 40), (8, 3, 0, 5))],
               [poll(3, "2024-05-01 10:04:00", (8, 5, 20, 6))]]
    for order in ((0, 1, 2), (2, 1, 0)):
        path = str(tmp_path / str(order[0]))
        for batch, which in enumerate(order):
            responses = spark.createDataFrame(batches[which], schema).withColumn("polled_at", F.col("polled_at").cast("timestamp"))
            vehicle_board.add_responses(responses, batch, path)
        got = vehicle_board.read_board(spark, path).withColumn("reported_at", F.date_format("reported_at", "HH:mm:ss")).collect()
        assert sorted((r.id, r.routeId, r.reported_at, r.kph) for r in got) == [(7, 3, "10:00:00", 40), (8, 5, "10:03:40", 6)]
