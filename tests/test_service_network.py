"""Travel over the bus network, roads and detours, against plain calculations on made-up vehicles."""

import heapq
import math
import random
from collections import defaultdict

import numpy as np

from tallyline.operators.detours import trip_detours
from tallyline.operators.network import fastest_paths, neighbour_times, passages
from tallyline.operators.road import match_positions

SCHEMA = "record_id long, id long, routeId long, directionId string, lat double, lon double, event_time long"
DAY = 86_400_000
KM = 1 / 111.195  # degrees of latitude


def test_fastest_paths_equal_dijkstra(spark):
    draw = random.Random(4)
    cells = [(y, x) for y in range(6) for x in range(6)]
    steps = {(a, b): draw.choice([10.0, 20.5, 60.0]) for a in cells for b in cells
             if a != b and max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1 and draw.random() < 0.3}
    steps[(50, 50), (50, 51)] = 7.0  # apart from the others, one way only
    onward = defaultdict(list)
    for (a, b), seconds in steps.items():
        onward[a].append((b, seconds))
    want = {}
    for source in {a for a, _ in steps}:
        queue, done = [(0.0, source)], {}
        while queue:
            total, place = heapq.heappop(queue)
            if place not in done:
                done[place] = total
                for after, seconds in onward[place]:
                    heapq.heappush(queue, (total + seconds, after))
        want |= {(*source, *place): total for place, total in done.items() if place != source}
    names = "from_cell_lat int, from_cell_lon int, to_cell_lat int, to_cell_lon int, seconds double"
    got = {tuple(r)[:4]: r.seconds for r in fastest_paths(spark.createDataFrame([(*a, *b, s) for (a, b), s in steps.items()], names)).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)
    assert fastest_paths(spark.createDataFrame([], names)).count() == 0


def test_times_between_neighbouring_cells(spark):
    lat = lambda cell: cell / 200 + 0.001
    at = lambda record, vehicle, cell, second, direction="d": (record, vehicle, 1, direction, lat(cell), 0.001, 1000 * second + DAY)
    rows = [at(1, 1, 0, 0), at(2, 1, 0, 30), at(3, 1, 1, 60), at(4, 1, 2, 100), at(5, 1, 4, 200),  # cell 3 is skipped
            at(6, 2, 0, 0), at(7, 2, 1, 90), at(8, 2, 0, 100), at(9, 2, 1, 5000), at(10, 3, 0, 0, None)]
    passed = passages(spark.createDataFrame(rows + rows[:3], SCHEMA).dropDuplicates(["record_id"]))
    assert passed.count() == 7  # vehicle 2 is back in cell 0 too soon, but in cell 1 after a long while
    got = {(r.from_cell_lat, r.to_cell_lat): r.seconds for r in neighbour_times(passed).collect()}
    assert got == {(0, 1): 75.0, (1, 2): 40.0}


def drive(vehicle, day, first_record, offset=lambda i: 0.0):
    """A trip north over 10 km with a report every 100 m and 15 s; `offset` in km moves reports east."""
    return [(first_record + i, vehicle, 1, "d", i * 0.1 * KM, offset(i) * KM, day * DAY + 1 + 15_000 * i) for i in range(100)]


def test_detours_are_runs_off_the_road_of_other_days(spark):
    rows = drive(1, 10, 0) + drive(2, 11, 1000) + drive(3, 11, 2000, lambda i: 1.0 if 40 <= i < 60 else 50.0 if i == 80 else 0.0)
    rows += drive(4, 12, 3000, lambda i: 0.15 if 10 <= i < 30 else 0.0)  # near enough
    alone = [(9000 + r[0], r[1], 2, *r[3:]) for r in drive(5, 10, 0)]  # a route that is seen on one day
    odd = [(9999, 1, 1, None, 1.0, 1.0, DAY), (9998, 1, 1, "d", None, None, DAY), (9997, 1, 1, "d", 5.0, 5.0, None)]
    got = trip_detours(spark.createDataFrame(rows + rows[:500] + alone + odd, SCHEMA)).selectExpr(
        "id", "routeId", "directionId", "unix_millis(started_at) a", "unix_millis(ended_at) b", "reports").collect()
    first = 11 * DAY + 1
    assert [tuple(r) for r in got] == [(3, 1, "d", first + 15_000 * 40, first + 15_000 * 59, 20)]


def test_bad_fixes_return_to_the_road(spark):
    draw = np.random.default_rng(1)
    rows = [r for v in range(6) for r in drive(v, 10 + v % 2, 1000 * v, lambda i: draw.normal(0, 0.01))]
    truth = {r[0]: r[4] for r in rows}
    bad = set(draw.choice([r[0] for r in rows if 0 < r[0] % 1000 < 99], 30, replace=False).tolist())
    moved = [(*r[:4], r[4] + 0.5, r[5] - 0.5, r[6]) if r[0] in bad else r for r in rows]
    alone = (50_000, 77, 9, "d", 3.0, 4.0, DAY)
    got = {r.record_id: (r.road_lat, r.road_lon) for r in match_positions(spark.createDataFrame([*moved, *moved[:50], alone], SCHEMA)).collect()}
    assert got.keys() == {*truth, 50_000} and got[50_000] == (3.0, 4.0)
    away = {k: math.hypot(got[k][0] - lat, got[k][1]) / KM for k, lat in truth.items()}
    assert max(away[k] for k in truth if k not in bad) < 0.1 and max(away[k] for k in bad) < 0.3
