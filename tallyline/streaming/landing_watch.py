"""Continuous readiness watch over landing-area listings.

A streaming aggregate keeps, per (feed, date), the earliest modification time seen
for each of the five tables. Every micro-batch emits the feed-dates it changed;
those that now have all five tables and were not emitted before are appended to
the ready table, so each feed-date is announced once, with the time the last
missing file arrived. A job given as `on_ready` is run for each of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tallyline.operators.landing import SNAPSHOT_TABLES, snapshot_files
from tallyline.sinks.tables import read_or_empty, write_batch_partition

READY_SCHEMA = StructType([
    StructField("feed", StringType(), True), StructField("snapshot_date", DateType(), True),
    StructField("ready_at", TimestampType(), True), StructField("batch_id", LongType(), True),
])


def first_arrivals(listing: DataFrame) -> DataFrame:
    files = snapshot_files(listing)
    return files.groupBy("feed", "snapshot_date").agg(
        *[F.min(F.when(F.col("table_name") == t, F.col("modified_at"))).alias(t) for t in SNAPSHOT_TABLES]
    )


def emit_ready(updated: DataFrame, batch_id: int, out: str, on_ready: Callable[[str, dt.date], object] | None = None) -> None:
    """Announce the feed-dates that this batch completed, and run `on_ready(feed, date)` for each.

    A batch that fails on the way is replayed, so the job has to bear being run again.
    """
    spark = updated.sparkSession
    done = read_or_empty(spark, out, READY_SCHEMA).where(F.col("batch_id") != batch_id)
    complete = F.lit(True)
    for t in SNAPSHOT_TABLES:
        complete = complete & F.col(t).isNotNull()
    ready = updated.where(complete).select(
        "feed", "snapshot_date", F.greatest(*[F.col(t) for t in SNAPSHOT_TABLES]).alias("ready_at")
    ).join(done.select("feed", "snapshot_date"), ["feed", "snapshot_date"], "left_anti")
    write_batch_partition(ready, out, batch_id)
    if on_ready:
        for row in ready.select("feed", "snapshot_date").orderBy("snapshot_date", "feed").collect():
            on_ready(row.feed, row.snapshot_date)


def start_watch(listing: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                on_ready: Callable[[str, dt.date], object] | None = None, name: str = "landing_readiness") -> StreamingQuery:
    writer = (
        first_arrivals(listing).writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: emit_ready(df, bid, out, on_ready))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ready(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, out, READY_SCHEMA).select("feed", "snapshot_date", "ready_at")
