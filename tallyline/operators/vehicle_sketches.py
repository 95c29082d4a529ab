"""How many different vehicles served a route in any range of days, from one small summary for each day.

A summary is a sketch of the vehicles seen, of bounded size however many there are. Sketches
of several days merge to that of the range, in which a vehicle counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import utc_day

#: Logarithm of a sketch's number of counters; its error is about 0.8 % with 14.
PRECISION = 14


def day_sketches(reports: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(routeId, day, vehicles): one sketch for each route and UTC day with reports."""
    timed = reports.where((F.col("event_time") > 0) & F.col("routeId").isNotNull())
    return timed.groupBy("routeId", utc_day("event_time").alias("day")).agg(F.hll_sketch_agg("id", precision).alias("vehicles"))


def write_day_sketches(reports: DataFrame, folder: str) -> None:
    """Store the summaries of all days in `reports`, each day in a partition that replaces what was there."""
    day_sketches(reports).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def vehicles_in_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """(routeId, from_day, to_day, vehicles_approx) of every range between two stored days of a route."""
    days = spark.read.parquet(folder).select("routeId", F.col("day").cast("date").alias("to_day"), "vehicles")
    starts = days.select("routeId", F.col("to_day").alias("from_day"))
    # Each range adds one day's summary to the range before it.
    so_far = Window.partitionBy("routeId", "from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)
    return starts.join(days, "routeId").where("from_day <= to_day").select(
        "routeId", "from_day", "to_day", F.hll_sketch_estimate(F.hll_union_agg("vehicles").over(so_far)).alias("vehicles_approx"))
