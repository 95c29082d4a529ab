"""Running daily sales totals maintained from a stream of sales lines.

Each micro-batch adds its own sums per store, product and day to a month-partitioned
table, and readers add up what the batches brought. Lines for old dates may arrive at any
time and still count, and no state is held in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tallyline.operators.retail import daily_sales
from tallyline.sinks.tables import read_or_empty, write_batch_partition
from tallyline.sources.schemas import MONEY

KEY = ["store_key", "prod_key", "sales_date"]
SUMS = ["lines", "qty", "amount", "cost"]
TABLE_SCHEMA = StructType(
    [StructField("store_key", LongType()), StructField("prod_key", LongType()), StructField("sales_date", DateType()),
     StructField("lines", LongType()), *[StructField(name, MONEY) for name in SUMS[1:]], StructField("sales_month", DateType())]
)


def add_lines(lines: DataFrame, batch_id: int, table: str) -> None:
    """Append the sums of one micro-batch of sales lines to the table of totals."""
    sums = daily_sales(lines).withColumn("sales_month", F.trunc("sales_date", "month")).select(TABLE_SCHEMA.names)
    write_batch_partition(sums.hint("rebalance", "sales_month"), table, batch_id, ("sales_month",))


def start_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                 name: str = "sales_daily_totals") -> StreamingQuery:
    writer = (
        lines.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: add_lines(df, bid, table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Totals of every store, product and day over all batches."""
    return read_or_empty(spark, table, TABLE_SCHEMA).groupBy(*KEY).agg(*[F.sum(name).alias(name) for name in SUMS])
