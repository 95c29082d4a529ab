"""Retail building blocks: cleaned fact grains and the reduced dimensions.

The raw tables repeat rows and restate stock, so every report starts from one of
these grains:

* sales lines: rows with a store, product and date (repeats are real sales and stay);
* stock days: one row per (store, product, day), taking the greatest on-hand,
  on-order and flag among the day's rows (exact repeats fall out of a maximum);
* calendar days: one row per date;
* dimensions: one row per key, column by column the greatest value.

All reductions are hash aggregates, so Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import zero_if_null

STOCK_KEY = ["store_key", "prod_key", "cal_dt"]


def sales_lines(sales: DataFrame) -> DataFrame:
    """Sales rows that can be attributed: store, product and date all present."""
    return sales.where(
        F.col("store_key").isNotNull() & F.col("prod_key").isNotNull() & F.col("trans_dt").isNotNull()
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """One calendar row per date; a date stated twice takes the greatest value per column.

    The result holds at most one row per day, so it stays a few thousand rows
    whatever the size of the facts and is safe to broadcast.
    """
    cols = [c for c in calendar.columns if c != "cal_dt"]
    return calendar.where(F.col("cal_dt").isNotNull()).groupBy("cal_dt").agg(*[F.max(c).alias(c) for c in cols])


def with_calendar(df: DataFrame, calendar: DataFrame, date_col: str, *cols: str) -> DataFrame:
    """Attach calendar attributes to dated rows; rows whose date has no calendar row drop out."""
    cal = calendar_days(calendar).select(F.col("cal_dt").alias("_cal_dt"), *cols)
    return df.join(F.broadcast(cal), F.col(date_col) == F.col("_cal_dt"), "inner").drop("_cal_dt")


def stock_days(stock: DataFrame) -> DataFrame:
    """One row per (store, product, day) of stock.

    on_hand, on_order and the out-of-stock flag are the greatest of the day's rows;
    waste is the greatest non-null waste, the promotion flag is true when any row
    says so (null when none states it), next delivery is the latest stated date.
    """
    return stock.groupBy(*STOCK_KEY).agg(
        F.max("inventory_on_hand_qty").alias("on_hand"),
        F.max("inventory_on_order_qty").alias("on_order"),
        F.max("out_of_stock_flg").alias("out_of_stock_flg"),
        F.max("waste_qty").alias("waste_qty"),
        F.bool_or("promotion_flg").alias("promotion_flg"),
        F.max("next_delivery_dt").alias("next_delivery_dt"),
    )


def dimension_rows(dim: DataFrame, key: str) -> DataFrame:
    """One row per non-null key; a key stated differently takes, per column, the greatest value.

    Exact repeats do not change a maximum, so no separate distinct pass is needed.
    String maxima follow code-point order; nulls are the lowest value.
    """
    cols = [c for c in dim.columns if c != key]
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max(c).alias(c) for c in cols])


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sales per (store, product, day): lines, and sums of quantity, amount and cost (nulls as 0)."""
    return (
        sales_lines(sales)
        .groupBy("store_key", "prod_key", F.col("trans_dt").alias("sales_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(zero_if_null("sales_qty")).alias("qty"),
            F.sum(zero_if_null("sales_amt")).alias("amount"),
            F.sum(zero_if_null("sales_cost")).alias("cost"),
        )
    )


def stock_day_exists(stock: DataFrame) -> DataFrame:
    """Distinct (store, product, day) keys that have a stock row."""
    return stock.select(*STOCK_KEY).where(
        F.col("store_key").isNotNull() & F.col("prod_key").isNotNull() & F.col("cal_dt").isNotNull()
    ).distinct()


def sales_without_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Daily sales groups with no stock row for the same store, product and day."""
    keys = stock_day_exists(stock).withColumnRenamed("cal_dt", "sales_date")
    return daily_sales(sales).join(keys, ["store_key", "prod_key", "sales_date"], "left_anti")


def stock_without_sales(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock days with no sales row of the same store, product and day."""
    sold = sales.select("store_key", "prod_key", F.col("trans_dt").alias("cal_dt")).where(
        F.col("store_key").isNotNull() & F.col("prod_key").isNotNull() & F.col("cal_dt").isNotNull()
    ).distinct()
    return (
        stock_days(stock)
        .join(sold, STOCK_KEY, "left_anti")
        .select(*STOCK_KEY, "on_hand", "out_of_stock_flg")
    )


def sales_inventory_join(sales: DataFrame, stock: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each attributable sales line with its stock day and ISO week, flagged for low and no stock.

    Stock is reduced to one row per day first, so a line matches at most one stock row.
    """
    lines = with_calendar(sales_lines(sales), calendar, "trans_dt", "yr_wk_num")
    days = stock_days(stock).select(
        "store_key", "prod_key", F.col("cal_dt").alias("trans_dt"), "on_hand", "on_order", "out_of_stock_flg"
    )
    joined = lines.join(days, ["store_key", "prod_key", "trans_dt"], "inner")
    return joined.select(
        "trans_id", "store_key", "prod_key", "trans_dt", "sales_qty", "sales_amt", "sales_cost",
        "on_hand", "on_order", "out_of_stock_flg", "yr_wk_num",
        (F.col("on_hand") < F.col("sales_qty")).alias("low_stock"),
        F.coalesce(F.col("out_of_stock_flg") == 1, F.lit(False)).alias("out_of_stock"),
    )


def week_end_stock(stock: DataFrame, calendar: DataFrame) -> DataFrame:
    """Closing stock per ISO week, store and product: the last stock day of the week."""
    days = with_calendar(stock_days(stock), calendar, "cal_dt", "yr_wk_num")
    last = F.max_by(F.struct("on_hand", "on_order", "out_of_stock_flg"), F.col("cal_dt"))
    return (
        days.groupBy("yr_wk_num", "store_key", "prod_key")
        .agg(
            F.max("cal_dt").alias("last_stock_date"),
            last.alias("_last"),
            F.count(F.lit(1)).alias("stock_days"),
            F.count_if(F.col("out_of_stock_flg") == 1).alias("out_of_stock_days"),
        )
        .select(
            "yr_wk_num", "store_key", "prod_key", "last_stock_date",
            F.col("_last.on_hand").alias("on_hand"),
            F.col("_last.on_order").alias("on_order"),
            F.col("_last.out_of_stock_flg").alias("out_of_stock_flg"),
            "stock_days", "out_of_stock_days",
        )
    )


def stock_movements(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Each day's change of stock next to what was sold and wasted; the rest is `unexplained`.

    A positive rest means goods received, a negative one a loss. Days without stock on
    the day before have no row. Every stock day counts as its own closing and as the next
    day's opening, so one aggregate brings openings, closings and sales together.
    """
    amount = "decimal(38,2)"
    known = lambda df, day: df.where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull() & F.col(day).isNotNull())
    today = F.col("later") == 0
    levels = known(stock, "cal_dt").withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "store_key", "prod_key", F.date_add("cal_dt", F.col("later")).alias("cal_dt"),
        today.alias("has_closing"), (~today).alias("has_opening"),
        F.when(~today, F.col("inventory_on_hand_qty")).alias("opening"), F.when(today, F.col("inventory_on_hand_qty")).alias("closing"),
        F.when(today, F.col("waste_qty")).alias("wasted"), F.lit(None).cast(amount).alias("sold"))
    sold = known(sales, "trans_dt").select(
        "store_key", "prod_key", F.col("trans_dt").alias("cal_dt"), F.lit(False).alias("has_closing"), F.lit(False).alias("has_opening"),
        *[F.lit(None).cast(amount).alias(name) for name in ("opening", "closing", "wasted")], F.col("sales_qty").alias("sold"))
    days = levels.unionByName(sold).groupBy(*STOCK_KEY).agg(
        F.bool_or("has_closing").alias("has_closing"), F.bool_or("has_opening").alias("has_opening"), F.max("opening").alias("opening"),
        zero_if_null(F.sum("sold")).cast(amount).alias("sold"), zero_if_null(F.max("wasted")).alias("wasted"), F.max("closing").alias("closing"))
    rest = F.col("closing") - F.col("opening") + F.col("sold") + F.col("wasted")
    return days.where("has_closing and has_opening").select(*STOCK_KEY, "opening", "sold", "wasted", "closing", rest.cast(amount).alias("unexplained"))


def checked_sales(sales: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct sales lines with their week, month, region and category, or the reason to reject them.

    `reject_reason` names the first of date, store and product that its table does not
    know, and is null for accepted lines. Rejected lines carry no attributes.
    """
    found = lambda df, key, *cols: df.select(F.col(key).alias(f"known_{key}"), *cols)
    days = found(calendar_days(calendar), "cal_dt", "yr_wk_num", "yr_mnth_num")
    shops = found(dimension_rows(stores, "store_key"), "store_key", "region")
    items = found(dimension_rows(products, "prod_key"), "prod_key", "category_key", "category_name")
    lines = (
        sales.distinct()
        .join(F.broadcast(days), F.col("trans_dt") == F.col("known_cal_dt"), "left")
        .join(shops, F.col("store_key") == F.col("known_store_key"), "left")
        .join(items, F.col("prod_key") == F.col("known_prod_key"), "left")
    )
    reason = (
        F.when(F.col("known_cal_dt").isNull(), "date").when(F.col("known_store_key").isNull(), "store")
        .when(F.col("known_prod_key").isNull(), "product")
    )
    attributes = ["yr_wk_num", "yr_mnth_num", "region", "category_key", "category_name"]
    return lines.withColumn("reject_reason", reason).select(
        *sales.columns, *[F.when(F.col("reject_reason").isNull(), F.col(c)).alias(c) for c in attributes], "reject_reason")
