"""Five-minute route speed windows over the position stream, with a lateness watermark.

Positions are deduplicated within the watermark, grouped into tumbling event-time
windows per route and emitted in append mode: each window is written once, after
the watermark passes its end, and its state is then dropped. Reports later than
the watermark are left out of the streamed windows by design; the batch form of
this report counts every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators import cdc
from tallyline.sources.schemas import POSITION_COLUMNS


def windowed_speeds(changes: DataFrame, lateness: str = "10 minutes", width: str = "5 minutes") -> DataFrame:
    parsed = cdc.parse_changes(changes)
    pos = (
        cdc.after_image(parsed)
        .where((F.col("event_time") > 0) & F.col("id").isNotNull())
        .select(*POSITION_COLUMNS)
        .withColumn("event_ts", F.timestamp_millis("event_time"))
        .withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(POSITION_COLUMNS)
    )
    return pos.groupBy("routeId", F.window("event_ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.approx_count_distinct("id").alias("vehicles_approx"),
        F.avg("kph").cast("double").alias("avg_kph"),
    ).select(
        "routeId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "positions", "vehicles_approx", "avg_kph",
    )


def start_windows(changes: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                  lateness: str = "10 minutes", name: str = "route_speed_windows") -> StreamingQuery:
    writer = (
        windowed_speeds(changes, lateness).writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
