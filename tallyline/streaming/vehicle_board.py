"""Every vehicle's current position, kept up to date from API responses as they arrive.

A vehicle's row is its latest report by its own clock: the time of the poll less the age
that the vehicle gives. A response that arrives late never replaces a newer report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from tallyline.operators import polls
from tallyline.sinks.tables import read_or_empty, write_batch_partition
from tallyline.sources.schemas import POSITION

BOARD_COLUMNS = ["id", "routeId", "directionId", "reported_at", "kph", "heading", "lat", "lon"]
TABLE_SCHEMA = StructType(
    [StructField("reported_at", TimestampType()) if name == "reported_at" else POSITION[name] for name in BOARD_COLUMNS]
    + [StructField("poll_id", LongType()), StructField("seq", IntegerType())]
)


def newest_reports(reports: DataFrame) -> DataFrame:
    """The latest report of each vehicle; of reports of the same moment, that of the last poll and place in it."""
    others = [name for name in TABLE_SCHEMA.names if name != "id"]
    best = reports.groupBy("id").agg(F.max_by(F.struct(*others), F.struct("reported_at", "poll_id", "seq")).alias("best"))
    return best.select("id", "best.*").select(*TABLE_SCHEMA.names)


def reports(responses: DataFrame) -> DataFrame:
    """All usable vehicle reports of the responses, with the time at which the vehicle made them."""
    records = polls.records(polls.classify_polls(polls.distinct_polls(responses))).where(F.col("reason").isNull())
    polled = F.unix_micros(F.col("polled_at").cast("timestamp"))
    return records.withColumn("reported_at", F.timestamp_micros(polled - F.col("secsSinceReport").cast("long") * 1_000_000))


def add_responses(responses: DataFrame, batch_id: int, table: str) -> None:
    """Append the newest report of each vehicle in one micro-batch of responses."""
    write_batch_partition(newest_reports(reports(responses)), table, batch_id)


def start_board(responses: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                name: str = "vehicle_board") -> StreamingQuery:
    """Start keeping the board at `table`; `checkpoint` holds the place in the stream it resumes from."""
    writer = (
        responses.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: add_responses(df, bid, table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_board(spark: SparkSession, table: str) -> DataFrame:
    """The latest report of every vehicle over all batches."""
    return newest_reports(read_or_empty(spark, table, TABLE_SCHEMA)).select(*BOARD_COLUMNS)
