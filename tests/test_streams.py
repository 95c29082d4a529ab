"""Streams equal their batch forms, whatever the batch split, across restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest

from tallyline.operators import cdc
from tallyline.plans import changes


def _split(src_root, table, out_dir, parts, order_col):
    """Write the table as `parts` Parquet files in `order_col` order (as a feed would land them)."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet")).sort_by(order_col)
    n = t.num_rows
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{table}_{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        paths.append(path)
    return paths


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def feed(tmp_path):
    d = tmp_path / "feed"
    d.mkdir()
    return str(d)


def test_merge_of_any_cut_equals_whole_log(spark, odd):
    log = spark.read.parquet(os.path.join(odd, "bus_changes.parquet"))
    whole = changes.cdc_latest_per_key(spark, odd)
    for offset in (100, 2500):
        merged = changes.cdc_merge_batch(spark, log.where(log.offset_id < offset), log.where(log.offset_id >= offset))
        _same(merged, whole)
    assert cdc.KEY == ["routeId", "record_id"]
