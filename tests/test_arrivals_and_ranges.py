"""Foretold arrivals and proposed products, on made-up trips and sales whose pattern is known."""

import datetime as dt

import numpy as np

from tallyline.operators.arrivals import arrival_forecast
from tallyline.operators.assortment import assortment_gaps


def test_forecasts_know_the_hour_and_how_the_trip_goes(spark):
    draw, rows = np.random.default_rng(1), []
    for day in range(10):
        for trip in range(8):
            hour = 8 if trip % 2 else 12
            time = dt.datetime(2024, 6, 3 + day, hour) + dt.timedelta(minutes=5 * trip)
            pace = (90 if hour == 8 else 60) * draw.choice([0.8, 1.0, 1.3])
            rows += [(trip, 1, "d", cell, 0, time + dt.timedelta(seconds=pace * cell)) for cell in range(15)]
    columns = "id long, routeId long, directionId string, cell_lat int, cell_lon int, passed_at timestamp"
    got = arrival_forecast(spark.createDataFrame(rows, columns)).collect()
    assert {r.passed_at.day for r in got} == {11, 12} and len(got) == 2 * 8 * 15 * 14 // 2
    assert all(r.predicted_at >= r.passed_at and r.arrived_at > r.passed_at for r in got)
    takes = lambda r, end: (end - r.passed_at).total_seconds()
    earlier = {}
    for row in (r for r in rows if r[5].day < 11 and r[3] == 14):
        start = next(r[5] for r in rows if r[0] == row[0] and r[5].date() == row[5].date() and r[3] == 0)
        earlier.setdefault("pace", []).append((row[5] - start).total_seconds() / 14)
    usual = np.mean(earlier["pace"])
    error = lambda guess: np.mean([abs(guess(r) - takes(r, r.arrived_at)) for r in got])
    assert error(lambda r: takes(r, r.predicted_at)) < 0.8 * error(lambda r: usual * (r.to_cell_lat - r.cell_lat))
    assert arrival_forecast(spark.createDataFrame([], columns)).count() == 0


def test_stores_are_offered_what_similar_stores_sell(spark):
    draw, rows, hidden = np.random.default_rng(2), [], set()
    day = dt.date(2024, 1, 1)
    for store in range(30):
        for product in range(40):  # even stores sell products below 20, odd stores the others; product 0 sells everywhere
            if (product < 20) == (store % 2 == 0) or product in (0, 39):
                if draw.random() < 0.1:
                    hidden.add((store, product))
                else:
                    rows += [(2**40 + store, product, day + dt.timedelta(days=i), 1) for i in range(5)]
    columns = "store_key long, prod_key long, trans_dt date, sales_qty int"
    sales = spark.createDataFrame(rows + [(None, 1, day, 1), (2**40, None, day, 1), (2**40, 30, day, -1)], columns)
    got = [(r.store_key - 2**40, r.prod_key, r["rank"]) for r in assortment_gaps(sales, proposals=5).collect()]
    sold = {(s - 2**40, p) for s, p, _, _ in rows}
    assert not {(s, p) for s, p, _ in got} & sold and len(got) == 30 * 5
    assert sum((s, p) in hidden for s, p, r in got) >= 0.9 * len(hidden)
    assert assortment_gaps(sales.limit(0)).count() == 0
