"""Approximate results stay within their tolerance of plain calculations; linked vehicles equal a plain search."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import duck_rows
from tallyline.operators.retail_analytics import product_pair_affinity
from tallyline.plans import changes, retail_jobs
from tallyline.sources.schemas import POSITION_COLUMNS


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _near_count(got, want):
    return abs(got - want) <= (1 if want < 20 else 0.05 * want)


def _near_quantile(got, values, q):
    """Whether `got` is one of the values and its rank is within 1% of the exact one."""
    values = sorted(values)
    if not values:
        return got is None
    ranks = [i for i, value in enumerate(values, 1) if value == got]
    exact, slack = math.ceil(q * len(values)), 0.01 * len(values)
    return bool(ranks) and ranks[0] - slack <= exact <= ranks[-1] + slack


def _positions(spark, tables):
    rows = changes.cdc_after_image(spark, tables).where("event_time > 0 AND id IS NOT NULL")
    by_route = defaultdict(list)
    for row in rows.select(*POSITION_COLUMNS).distinct().collect():
        by_route[row.routeId].append(row)
    return by_route


def test_distinct_products(spark, tables):
    _, rows = duck_rows("""
        SELECT store_key, yr_mnth_num, count(*), count(DISTINCT prod_key)
        FROM store_sales JOIN (SELECT cal_dt, max(yr_mnth_num) AS yr_mnth_num FROM retail_calendar GROUP BY cal_dt) ON cal_dt = trans_dt
        WHERE store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY ALL""", tables)
    want = {row[:2]: row[2:] for row in rows}
    got = {(r.store_key, r.yr_mnth_num): r for r in retail_jobs.approx_distinct_products_sold(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[k].lines == lines and _near_count(got[k].products_approx, products) for k, (lines, products) in want.items())


def test_distinct_vehicles_and_speeds(spark, tables):
    want = _positions(spark, tables)
    vehicles = {r.routeId: r for r in changes.approx_distinct_vehicles_per_route(spark, tables).collect()}
    speeds = {r.routeId: r for r in changes.kph_quantiles_per_route(spark, tables).collect()}
    assert vehicles.keys() == speeds.keys() == want.keys()
    for route, rows in want.items():
        assert vehicles[route].positions == speeds[route].positions == len(rows)
        assert _near_count(vehicles[route].vehicles_approx, len({r.id for r in rows}))
        kph = [r.kph for r in rows if r.kph is not None]
        assert _near_quantile(speeds[route].kph_p50, kph, 0.5) and _near_quantile(speeds[route].kph_p90, kph, 0.9)


def test_capture_latency(spark, tables):
    _, rows = duck_rows("""
        WITH ok AS (SELECT msg_value::JSON AS m FROM bus_changes WHERE json_valid(msg_value)),
        sent AS (SELECT (m->>'$.payload.after.event_time')::BIGINT AS reported, (m->>'$.payload.source.ts_ms')::BIGINT AS ts FROM ok
                 WHERE m->>'$.payload.op' IN ('c', 'r', 'u') AND json_type(m->'$.payload.after') = 'OBJECT')
        SELECT reported // 3600000, ts - reported FROM sent WHERE reported > 0""", tables)
    want = defaultdict(list)
    for hour, latency in rows:
        want[hour].append(latency)
    got = changes.cdc_capture_latency(spark, tables).withColumn("hour", F.unix_seconds("hour_start") / 3600).collect()
    assert {int(r.hour) for r in got} == want.keys()
    for row in got:
        latencies = want[int(row.hour)]
        known = [x for x in latencies if x is not None]
        assert row.messages == len(latencies) and row.max_ms == max(known, default=None)
        assert _near_quantile(row.p50_ms, known, 0.5) and _near_quantile(row.p95_ms, known, 0.95)


def test_platoons(spark, tables):
    latest = changes.cdc_latest_per_key(spark, tables).select("routeId", "id", "leadingVehicleId").collect()
    there, beside = {(r.routeId, r.id) for r in latest}, defaultdict(set)
    for route, vehicle, leader in latest:
        if None not in (vehicle, leader) and vehicle != leader and (route, leader) in there:
            beside[route, vehicle].add((route, leader))
            beside[route, leader].add((route, vehicle))
    want, seen = set(), set()
    for start in beside:
        group, waiting = set(), [start]
        while start not in seen and waiting:
            vehicle = waiting.pop()
            if vehicle not in group:
                group.add(vehicle)
                waiting += beside[vehicle]
        seen |= group
        want |= {(route, vehicle, min(v for _, v in group), len(group)) for route, vehicle in group}
    assert {tuple(r) for r in changes.vehicle_platoons(spark, tables).collect()} == want


def test_pairs_of_large_baskets_are_found_block_by_block(spark):
    # made-up baskets: basket b holds every product up to b, one row repeats
    rows = [(b, p) for b in range(12) for p in range(b + 1)] + [(3, 1), (None, 1), (None, 2), (5, None)]
    sales = spark.createDataFrame(rows, "trans_id long, prod_key long")
    want = {(a, b, 12 - b) for a in range(12) for b in range(a + 1, 12) if 12 - b >= 2}
    for block_items in (1, 3, 500):
        got = product_pair_affinity(sales, 2, block_items).collect()
        assert {(r.prod_a, r.prod_b, r.baskets_both) for r in got} == want and len(got) == len(want)
