"""Sales lines with the latest stock known on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.retail import sales_lines

ITEM = ["store_key", "prod_key"]
LEVELS = {"on_hand": "inventory_on_hand_qty", "on_order": "inventory_on_order_qty", "out_of_stock_flg": "out_of_stock_flg"}


def sales_with_last_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Each attributable sales line with the stock of the latest day on or before it that has a stock row.

    A day stated several times takes the greatest of each value. Lines without such a day
    keep nulls. Stock is looked up once for each store, product and day with a sale, so a
    window holds at most one row for each day of an item, however often the item was sold.
    """
    stated = stock.select(*ITEM, F.col("cal_dt").alias("day"), F.col("cal_dt").alias("stock_dt"), *[F.col(c).alias(name) for name, c in LEVELS.items()])
    asked = sales_lines(sales).select(*ITEM, F.col("trans_dt").alias("day"), F.lit(True).alias("sold"))
    days = (
        stated.where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull())
        .unionByName(asked, allowMissingColumns=True)
        .groupBy(*ITEM, "day").agg(F.max("stock_dt").alias("stock_dt"), F.bool_or("sold").alias("sold"), *[F.max(name).alias(name) for name in LEVELS])
    )
    level = F.when(F.col("stock_dt").isNotNull(), F.struct("stock_dt", *LEVELS))
    so_far = Window.partitionBy(*ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.withColumn("known", F.last(level, ignorenulls=True).over(so_far)).where("sold").select(
        *ITEM, F.col("day").alias("trans_dt"), "known")
    return sales_lines(sales).select("trans_id", *ITEM, "trans_dt", "sales_qty").join(known, [*ITEM, "trans_dt"]).select(
        "trans_id", *ITEM, "trans_dt", "sales_qty", "known.stock_dt", F.datediff("trans_dt", "known.stock_dt").alias("stock_age_days"),
        *[F.col(f"known.{name}") for name in LEVELS])
