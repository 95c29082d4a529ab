"""Jobs that keep small tables: vehicle summaries by day, and the weekly stock report with its corrections."""

import datetime as dt
import os

from tallyline.operators import vehicle_sketches

DAY = 86_400_000


def files(folder):
    return {os.path.join(where, f): os.stat(os.path.join(where, f)).st_mtime_ns for where, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_ranges_count_a_vehicle_once_and_a_new_day_adds_one_summary(spark, tmp_path):
    schema, folder = "id long, routeId long, event_time long", str(tmp_path / "days")
    rows = [(v, 1, day * DAY + v) for day in range(1, 5) for v in range(100 * day, 100 * day + 300)] + [(7, 2, 3 * DAY), (8, 2, None), (9, 2, 0)]
    vehicle_sketches.write_day_sketches(spark.createDataFrame(rows + rows[:500], schema), folder)
    before = files(folder)
    vehicle_sketches.write_day_sketches(spark.createDataFrame([(v, 1, 5 * DAY) for v in range(50)], schema), folder)
    assert before.items() <= files(folder).items()
    got = {(r.routeId, r.from_day.day - 1, r.to_day.day - 1): r.vehicles_approx for r in vehicle_sketches.vehicles_in_ranges(spark, folder).collect()}
    assert len(got) == 15 + 1 and got[2, 3, 3] == 1
    for (route, a, b), count in got.items():
        exact = len({v for v, r, t in rows + [(v, 1, 5 * DAY) for v in range(50)] if r == route and t and a <= t // DAY <= b})
        assert abs(count - exact) <= 0.05 * exact
