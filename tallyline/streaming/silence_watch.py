"""Alerts for vehicles in service that stop reporting, closed when they report again.

Each micro-batch reduces its reports to runs without a long silence and adds these to a
table. Runs of all batches join where they meet, and what lies between them is silence. So
reports may arrive in any order: a late one shortens, splits or cancels a silence. A
replayed batch replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.columns import epoch_ms_to_timestamp
from tallyline.sinks.tables import read_or_empty, write_batch_partition

SILENCE_MS = 900_000
_LAST = "last struct<event_time:bigint,record_id:bigint,routeId:bigint,lat:decimal(19,6),lon:decimal(19,6)>"
RUNS = f"id bigint, first_at bigint, {_LAST}, batch_id bigint"
ALERTS = "id bigint, silent_since timestamp, routeId bigint, lat decimal(19,6), lon decimal(19,6), batch_id bigint"


def joined_runs(runs: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Runs (id, first_at, last) of each vehicle, joined where no more than `silence_ms` lies between them."""
    order = Window.partitionBy("id").orderBy("first_at", "last")
    reached = F.max("last.event_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_at") - reached > silence_ms, F.lit(True))
    numbered = runs.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "run").agg(F.min("first_at").alias("first_at"), F.max("last").alias("last")).drop("run")


def runs_of_reports(reports: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """The runs of some reports; rows without a positive event_time don't count."""
    last = F.struct("event_time", "record_id", "routeId", F.col("lat").cast("decimal(19,6)").alias("lat"), F.col("lon").cast("decimal(19,6)").alias("lon"))
    single = reports.where((F.col("event_time") > 0) & F.col("id").isNotNull()).select("id", F.col("event_time").alias("first_at"), last.alias("last"))
    return joined_runs(single, silence_ms)


def silences(runs: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """(id, silent_since, resumed_at, routeId, lat, lon): every silence between runs, and those that still last.

    A vehicle's last run is followed by a silence if another vehicle reported long after it.
    """
    now = runs.agg(F.max("last.event_time")).first()[0]
    after = F.lead("first_at").over(Window.partitionBy("id").orderBy("first_at"))
    found = joined_runs(runs, silence_ms).withColumn("resumed", after).where(
        F.col("resumed").isNotNull() | (F.lit(now) - F.col("last.event_time") > silence_ms))
    return found.select("id", epoch_ms_to_timestamp("last.event_time").alias("silent_since"), epoch_ms_to_timestamp("resumed").alias("resumed_at"),
                        "last.routeId", "last.lat", "last.lon")


def watch_batch(reports: DataFrame, batch_id: int, table: str, silence_ms: int = SILENCE_MS) -> None:
    """Add one micro-batch, and raise an alert for each vehicle that has fallen silent and has no alert for it yet."""
    spark = reports.sparkSession
    runs, alerts = os.path.join(table, "runs"), os.path.join(table, "alerts")
    write_batch_partition(runs_of_reports(reports, silence_ms), runs, batch_id)
    raised = read_or_empty(spark, alerts, ALERTS).where(F.col("batch_id") < batch_id).select("id", "silent_since")
    now_silent = silences(read_or_empty(spark, runs, RUNS), silence_ms).where(F.col("resumed_at").isNull()).drop("resumed_at")
    write_batch_partition(now_silent.join(raised, ["id", "silent_since"], "left_anti"), alerts, batch_id)


def start_watch(reports: DataFrame, table: str, checkpoint: str, available_now: bool = False, name: str = "silent_vehicles") -> StreamingQuery:
    """Start watching; alerts appear below `table` while the vehicle is silent. `checkpoint` is where a restart resumes."""
    writer = (
        reports.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: watch_batch(df, bid, table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_raised(spark: SparkSession, table: str) -> DataFrame:
    """The alerts in the order of batches that raised them, as they were raised."""
    return read_or_empty(spark, os.path.join(table, "alerts"), ALERTS)


def read_silences(spark: SparkSession, table: str) -> DataFrame:
    """All silences, by the reports that have arrived so far."""
    return silences(read_or_empty(spark, os.path.join(table, "runs"), RUNS))
