"""Hidden demand and changes of level, on made-up items whose true demand is known."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from tallyline.operators.hidden_demand import change_points, demand_change_points, likely_demand, lost_sales

SCHEMA = "cal_dt date, store_key long, prod_key long, sold_qty decimal(38,2), inventory_on_hand_qty decimal(38,2), promotion_flg boolean"


def stock(spark, rows):
    return spark.createDataFrame(rows, "cal_dt date, store_key long, prod_key long, sold_qty int, inventory_on_hand_qty int, promotion_flg boolean").selectExpr(
        *[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in SCHEMA.split(", ")])


def test_a_sold_out_day_is_spread_over_what_was_seen_above_it():
    known = np.array([1.0, 1, 2, 3, 2])
    is_least = np.array([False, False, False, False, True])
    # one day at 2 or more: seen above are one 2 and one 3, so both are as likely
    assert np.allclose(likely_demand(known, is_least), [1, 1, 2, 3, 2.5])
    assert np.allclose(likely_demand(np.array([4.0, 5]), np.array([True, True])), [5, 5])
    assert likely_demand(np.array([7.0]), np.array([True])).tolist() == [7.0]


def test_lost_sales_are_nearer_to_the_truth_than_the_mean(spark):
    draw = np.random.default_rng(1)
    first, rows, truth = dt.date(2024, 1, 1), [], {}
    for item in range(4):
        for day in range(366):
            date, promoted = first + dt.timedelta(days=day), day % 11 == 0
            demand, supply = int(draw.poisson(6 + 6 * promoted)), 100 if day % 7 else 5
            rows.append((date, 1, item, min(demand, supply), max(0, supply - demand), promoted))
            truth[(item, date)] = demand
    rows += rows[:50] + [(first, 1, 9, None, 0, None), (first, 2, 9, 3, 0, None)]
    got = lost_sales(stock(spark, rows)).collect()
    assert all(r.expected_qty >= r.known_qty and math.isclose(r.lost_qty, r.expected_qty - float(r.known_qty)) for r in got)
    assert len({(r.prod_key, r.store_key, r.cal_dt) for r in got}) == len(got)
    out = {(i, d) for d, s, i, sold, left, _ in rows if sold is not None and left == 0 and s == 1}
    assert {(r.prod_key, r.cal_dt) for r in got if r.true_qty is None and r.store_key == 1} == out
    cut = [r for r in got if r.true_qty is not None]
    assert cut and all(r.cal_dt > dt.date(2024, 10, 31) and r.true_qty == truth[(r.prod_key, r.cal_dt)] > r.known_qty for r in cut)
    error = lambda guess: sum(abs(guess(r) - float(r.true_qty)) for r in cut)
    assert error(lambda r: r.expected_qty) < 0.8 * error(lambda r: float(r.known_qty) + 0.5)
    assert [(r.known_qty, r.expected_qty) for r in got if r.store_key == 2] == [(3, 3.0)]
    assert lost_sales(stock(spark, [])).count() == 0


def plain_cuts(series, least=4, cost=3.0):
    """The best cuts of all there are."""
    n, values = len(series), np.array(series, float)
    price = cost * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    found = []
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), count):
            runs = np.split(values, cuts)
            if min(map(len, runs)) >= least:
                found.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + price * count, 7), count, cuts))
    return list(min(found)[2])


def test_cuts_equal_a_search_over_all():
    draw = random.Random(3)
    for n in (8, 11, 16, 18):
        for _ in range(6):
            level = [draw.choice([0, 5]) for _ in range(1 + n // 5)]
            series = [level[i // 5] + draw.choice([0, 0, 1]) for i in range(n)]
            assert change_points(np.array(series, float)) == plain_cuts(series)
    assert change_points(np.full(50, 0.1)) == [] and change_points(np.array([0.0] * 4 + [9.0] * 3)) == []


def test_a_planted_shift_is_found_in_its_week(spark):
    first = dt.date(2024, 1, 3)  # a Wednesday
    rows = [(first + dt.timedelta(days=d), 1, item, (3 if d < 89 or item else 12) + d % 2, 50, False) for item in (0, 1) for d in range(200)]
    got = demand_change_points(stock(spark, rows + rows[:9] + [(first, 1, 2, None, 1, None)])).collect()
    assert [(r.prod_key, r.week_start) for r in got] == [(0, dt.date(2024, 4, 1))]
    assert 3 <= got[0].level_before < 4.1 and 12 <= got[0].level_after <= 13
