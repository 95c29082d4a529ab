"""Continuous ingestion of landed API responses into the positions table.

Each micro-batch keeps one row per poll_id, drops polls already ingested by an
earlier batch (a ledger of poll ids is kept beside the table by the day of the
poll, and only the days that the batch holds are read), classifies the rest, and writes accepted rows, rejects with reasons, outcome counts and the
ledger entries as that batch's own partitions. A replayed batch overwrites its
own partitions, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tallyline.operators import polls
from tallyline.sinks.tables import read_or_empty, write_batch_partition

LEDGER_SCHEMA = StructType([StructField("poll_id", LongType()), StructField("polled_on", DateType()), StructField("batch_id", LongType())])


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    ledger_path = os.path.join(out, "ledger")
    polled_on = F.to_date("polled_at")
    first, last = batch.agg(F.min(polled_on), F.max(polled_on)).first()
    same_days = F.col("polled_on").isNull() | F.col("polled_on").between(F.lit(first), F.lit(last))
    seen = read_or_empty(spark, ledger_path, LEDGER_SCHEMA).where((F.col("batch_id") != batch_id) & same_days)
    fresh = polls.distinct_polls(batch).join(seen.select("poll_id"), "poll_id", "left_anti")
    classified = polls.classify_polls(fresh).persist()
    try:
        write_batch_partition(polls.accepted_rows(classified), os.path.join(out, "positions"), batch_id)
        write_batch_partition(polls.rejects(classified), os.path.join(out, "rejects"), batch_id)
        write_batch_partition(polls.outcome_counts(classified), os.path.join(out, "outcomes"), batch_id)
        write_batch_partition(classified.select("poll_id", polled_on.alias("polled_on")), ledger_path, batch_id, within=("polled_on",))
    finally:
        classified.unpersist()


def start_ingest(responses: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                 processing_time: str | None = None, name: str = "poll_ingest") -> StreamingQuery:
    """Start ingestion; the reference cadence is a poll every 120 seconds."""
    writer = (
        responses.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_positions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "positions")).select(*polls.ROW_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "rejects"))


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "outcomes"))
