"""Silences are the same for any order and split of the reports, and alerts are raised once, while the vehicle is silent."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyline.sources.tables import stream_table
from tallyline.streaming import silence_watch

MINUTE = 60_000
SCHEMA = "record_id long, id long, routeId long, lat double, lon double, event_time long"


def plain_silences(reports):
    """(id, since, resumed) from sorted reports (record_id, id, ..., event_time), in minutes."""
    seen = sorted({(r[1], r[5], r[0]) for r in reports if r[5] and r[5] > 0})
    now, out = max(t for _, t, _ in seen), set()
    for (vehicle, since, _), after in zip(seen, [*seen[1:], (None, 0, 0)]):
        resumed = after[1] if after[0] == vehicle else None
        if (resumed or now) - since > 15 * MINUTE:
            out.add((vehicle, since // MINUTE, resumed and resumed // MINUTE))
    return out


def found(df):
    minutes = lambda c: (F.unix_millis(c) / MINUTE).cast("long")
    return {tuple(r) for r in df.select("id", minutes("silent_since"), minutes("resumed_at")).collect()}


def test_any_order_and_split_gives_the_same_silences(spark, tmp_path):
    draw = random.Random(2)
    reports = [(i, draw.randrange(3), 5, 1.0, 2.0, MINUTE * draw.randrange(1, 400)) for i in range(90)]
    reports += reports[:10] + [(500, 1, 5, 1.0, 2.0, None), (501, 1, 5, None, None, 0)]
    want = plain_silences(reports)
    for order, size in ((1, 92), (2, 40)):
        random.Random(order).shuffle(reports)
        table = str(tmp_path / str(order))
        for batch, start in enumerate(range(0, len(reports), size)):
            for _ in range(2):  # every batch is replayed
                silence_watch.watch_batch(spark.createDataFrame(reports[start : start + size], SCHEMA), batch, table)
        assert found(silence_watch.read_silences(spark, table)) == want


def test_an_alert_is_raised_once_and_closed_by_the_next_report(spark, tmp_path):
    at = lambda record, vehicle, minute: (record, vehicle, 7, 1.5, 2.5, minute * MINUTE)
    batches = [[at(1, 1, 10), at(2, 2, 10)], [at(3, 2, 24)], [at(4, 2, 30)], [at(5, 2, 40)], [at(6, 1, 50), at(7, 2, 50)], [at(8, 1, 20), at(9, 1, 34)]]
    table, open_after = str(tmp_path), []
    for batch, rows in enumerate(batches):
        silence_watch.watch_batch(spark.createDataFrame(rows, SCHEMA), batch, table)
        open_after.append({(i, s) for i, s, resumed in found(silence_watch.read_silences(spark, table)) if resumed is None})
    assert open_after == [set(), set(), {(1, 10)}, {(1, 10)}, set(), set()]
    raised = silence_watch.read_raised(spark, table).collect()
    assert [(r.id, r.batch_id, r.routeId, float(r.lat)) for r in raised] == [(1, 2, 7, 1.5)]
    # late reports split the silence from 10 to 50 into two shorter ones, of which one is still long
    assert found(silence_watch.read_silences(spark, table)) == {(1, 34, 50)}


def test_a_restarted_stream_goes_on(spark, sf001, tmp_path):
    feed, table, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "checkpoint"))
    os.mkdir(feed)
    rows = pq.read_table(os.path.join(sf001, "service_reports.parquet"))
    half = rows.num_rows // 2
    for part in (1, 0):  # the later half arrives first
        pq.write_table(rows.slice(part * half, half + 1), os.path.join(feed, f"service_reports_{1 - part}.parquet"))
        silence_watch.start_watch(stream_table(spark, feed, "service_reports", 1), table, checkpoint, available_now=True).awaitTermination()
    whole = silence_watch.silences(silence_watch.runs_of_reports(spark.read.parquet(os.path.join(sf001, "service_reports.parquet"))))
    assert found(silence_watch.read_silences(spark, table)) == found(whole) != set()
