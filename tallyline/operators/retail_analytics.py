"""Retail analytics over sales lines, stock days and the product and store dimensions.

Facts are pre-aggregated to the grain a report needs before any dimension join,
so joins see one row per (period, store, product) instead of one per line. The
dimensions grow with the business, so their joins are left to the planner: with
adaptive execution a dimension that turns out small at run time is broadcast,
otherwise both sides shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import as_double_ratio, zero_if_null
from tallyline.operators.retail import (
    calendar_days,
    daily_sales,
    dimension_rows,
    sales_lines,
    stock_days,
    with_calendar,
)

_DEC = "decimal(38,2)"


def _sums(*cols: str) -> list[Column]:
    names = {"sales_qty": "qty", "sales_amt": "amount", "sales_cost": "cost"}
    return [F.sum(zero_if_null(c)).alias(names[c]) for c in cols]


def calendar_lines(sales: DataFrame, calendar: DataFrame, *attrs: str) -> DataFrame:
    """Attributable sales lines whose date is in the calendar, with calendar attributes."""
    return with_calendar(sales_lines(sales), calendar, "trans_dt", *attrs)


def weekly_sales_by_category(sales: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    grain = calendar_lines(sales, calendar, "yr_wk_num").groupBy("yr_wk_num", "store_key", "prod_key").agg(
        *_sums("sales_qty", "sales_amt", "sales_cost")
    )
    prod = dimension_rows(products, "prod_key").select("prod_key", "category_key", "category_name")
    return (
        grain.join(prod, "prod_key", "left")
        .groupBy("yr_wk_num", "category_key")
        .agg(
            F.max("category_name").alias("category_name"),
            F.sum("qty").alias("qty"),
            F.sum("amount").alias("amount"),
            F.sum("cost").alias("cost"),
            F.count_distinct("prod_key").alias("products"),
            F.count_distinct("store_key").alias("stores"),
        )
    )


def weekly_sales_by_region(sales: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    grain = calendar_lines(sales, calendar, "yr_wk_num").groupBy("yr_wk_num", "store_key").agg(
        *_sums("sales_qty", "sales_amt", "sales_cost")
    )
    st = dimension_rows(stores, "store_key").select("store_key", "region", "store_type_cd")
    return (
        grain.join(st, "store_key", "left")
        .groupBy("yr_wk_num", "region", "store_type_cd")
        .agg(
            F.sum("qty").alias("qty"),
            F.sum("amount").alias("amount"),
            F.sum("cost").alias("cost"),
            F.count_distinct("store_key").alias("stores"),
        )
    )


def monthly_sales_rollup(sales: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly sales with subtotals by region and category and a grand total (ROLLUP).

    level 3 = (month, region, category), 2 = (month, region), 1 = (month), 0 = all.
    """
    grain = calendar_lines(sales, calendar, "yr_mnth_num").groupBy("yr_mnth_num", "store_key", "prod_key").agg(
        *_sums("sales_qty", "sales_amt"), F.count(F.lit(1)).alias("lines")
    )
    st = dimension_rows(stores, "store_key").select("store_key", "region")
    prod = dimension_rows(products, "prod_key").select("prod_key", "category_name")
    joined = grain.join(st, "store_key", "left").join(prod, "prod_key", "left")
    rolled = joined.rollup("yr_mnth_num", "region", "category_name").agg(
        F.sum("qty").alias("qty"),
        F.sum("amount").alias("amount"),
        F.sum("lines").cast("bigint").alias("lines"),
        (F.grouping("yr_mnth_num") + F.grouping("region") + F.grouping("category_name")).alias("rolled"),
    )
    return rolled.select(
        (F.lit(3) - F.col("rolled")).cast("int").alias("level"),
        "yr_mnth_num", "region", "category_name", "qty", "amount", "lines",
    )


def weekly_store_product(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    return calendar_lines(sales, calendar, "yr_wk_num").groupBy("store_key", "prod_key", "yr_wk_num").agg(
        *_sums("sales_qty", "sales_amt")
    )


def top_products_per_store_week(sales: DataFrame, calendar: DataFrame, n: int = 5) -> DataFrame:
    """The n best-selling products by amount per (ISO week, store); ties by product key."""
    weekly = weekly_store_product(sales, calendar)
    w = Window.partitionBy("yr_wk_num", "store_key").orderBy(F.desc("amount"), F.asc("prod_key"))
    return (
        weekly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("yr_wk_num", "store_key", "rank", "prod_key", "amount", "qty")
    )


def week_index(calendar: DataFrame) -> DataFrame:
    """Consecutive ordinal of each calendar ISO week (one row per week, a few hundred rows)."""
    weeks = calendar_days(calendar).select("yr_wk_num").where(F.col("yr_wk_num").isNotNull()).distinct()
    return weeks.withColumn("wk_idx", F.dense_rank().over(Window.orderBy("yr_wk_num")))


def sales_week_over_week(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    weekly = weekly_store_product(sales, calendar).join(F.broadcast(week_index(calendar)), "yr_wk_num")
    w = Window.partitionBy("store_key", "prod_key").orderBy("wk_idx")
    prev_idx = F.lag("wk_idx").over(w)
    prev_amt = F.lag("amount").over(w)
    out = weekly.withColumn("prev_amount", F.when(prev_idx == F.col("wk_idx") - 1, prev_amt))
    change = F.when(
        F.col("prev_amount") != 0,
        F.lit(100.0) * (F.col("amount") - F.col("prev_amount")).cast("double") / F.col("prev_amount").cast("double"),
    )
    return out.select("store_key", "prod_key", "yr_wk_num", "amount", "prev_amount", change.alias("change_pct"))


def rolling_four_week_sales(sales: DataFrame, calendar: DataFrame, weeks: int = 4) -> DataFrame:
    weekly = weekly_store_product(sales, calendar).join(F.broadcast(week_index(calendar)), "yr_wk_num")
    w = Window.partitionBy("store_key", "prod_key").orderBy("wk_idx").rangeBetween(-(weeks - 1), 0)
    return weekly.select(
        "store_key", "prod_key", "yr_wk_num",
        F.sum("amount").over(w).alias("amount_4w"),
        F.sum("qty").over(w).alias("qty_4w"),
        F.count(F.lit(1)).over(w).cast("int").alias("weeks_with_sales"),
    )


def stockout_streaks(stock: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days flagged out of stock, per store and product."""
    flagged = stock_days(stock).where(F.col("out_of_stock_flg") == 1)
    w = Window.partitionBy("store_key", "prod_key").orderBy("cal_dt")
    island = F.unix_date("cal_dt") - F.row_number().over(w)
    return (
        flagged.withColumn("island", island)
        .groupBy("store_key", "prod_key", "island")
        .agg(F.min("cal_dt").alias("start_date"), F.max("cal_dt").alias("end_date"), F.count(F.lit(1)).alias("days"))
        .select("store_key", "prod_key", "start_date", "end_date", F.col("days").cast("int").alias("days"))
    )


def days_of_supply(sales: DataFrame, stock: DataFrame, days: int = 28) -> DataFrame:
    """Stock cover per stock day: on-hand over the mean daily quantity of the trailing `days` days.

    Daily sales and stock days are merged into one timeline per store and product
    and a range window sums the trailing days; no range join is needed. Stock rows
    with a null key are kept and have no sales.
    """
    sold = daily_sales(sales).select("store_key", "prod_key", F.col("sales_date").alias("cal_dt"), "qty",
                                     F.lit(None).cast(_DEC).alias("on_hand"), F.lit(False).alias("is_stock"))
    held = stock_days(stock).select(
        "store_key", "prod_key", "cal_dt", F.lit(None).cast(_DEC).alias("qty"), "on_hand", F.lit(True).alias("is_stock")
    )
    timeline = sold.unionByName(held).groupBy("store_key", "prod_key", "cal_dt").agg(
        F.sum("qty").alias("qty"), F.max("on_hand").alias("on_hand"), F.bool_or("is_stock").alias("is_stock")
    )
    w = Window.partitionBy("store_key", "prod_key").orderBy(F.unix_date("cal_dt")).rangeBetween(-(days - 1), 0)
    avg = (F.coalesce(F.sum("qty").over(w), F.lit(0).cast(_DEC)).cast("double") / F.lit(float(days)))
    out = timeline.withColumn("avg_daily_qty", avg).where(F.col("is_stock"))
    return out.select(
        "store_key", "prod_key", "cal_dt", "on_hand", "avg_daily_qty",
        F.when(F.col("avg_daily_qty") > 0, F.col("on_hand").cast("double") / F.col("avg_daily_qty")).alias("days_of_supply"),
    )


def promotion_lift(sales: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    days = stock_days(stock).where(F.col("promotion_flg").isNotNull())
    sold = daily_sales(sales).select("store_key", "prod_key", F.col("sales_date").alias("cal_dt"), "qty")
    prod = dimension_rows(products, "prod_key").select("prod_key", "category_key")
    per_day = days.join(sold, ["store_key", "prod_key", "cal_dt"], "left").select(
        "prod_key", "promotion_flg", zero_if_null("qty").cast("double").alias("qty")
    )
    # Reduce to (product, promotion) before the dimension join.
    per_prod = per_day.groupBy("prod_key", "promotion_flg").agg(F.count(F.lit(1)).alias("d"), F.sum("qty").alias("q"))
    agg = per_prod.join(prod, "prod_key", "left").groupBy("category_key").agg(
        F.sum(F.when(F.col("promotion_flg"), F.col("d")).otherwise(0)).cast("bigint").alias("promo_days"),
        F.sum(F.when(~F.col("promotion_flg"), F.col("d")).otherwise(0)).cast("bigint").alias("other_days"),
        F.sum(F.when(F.col("promotion_flg"), F.col("q"))).alias("q_promo"),
        F.sum(F.when(~F.col("promotion_flg"), F.col("q"))).alias("q_other"),
    )
    avg_promo = F.try_divide(F.col("q_promo"), F.col("promo_days").cast("double"))
    avg_other = F.try_divide(F.col("q_other"), F.col("other_days").cast("double"))
    return agg.select(
        "category_key", "promo_days", "other_days",
        avg_promo.alias("avg_qty_promo"), avg_other.alias("avg_qty_other"),
        F.when(avg_other != 0, avg_promo / avg_other).alias("lift"),
    )


def returns_by_store_month(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    lines = calendar_lines(sales, calendar, "yr_mnth_num")
    is_return = F.col("sales_qty") < 0
    return lines.groupBy("store_key", "yr_mnth_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, zero_if_null("sales_amt")).otherwise(F.lit(0).cast(_DEC))).alias("return_amount"),
    ).withColumn("return_share", as_double_ratio(F.col("return_lines"), F.col("lines")))


def waste_by_store_month(stock: DataFrame, calendar: DataFrame) -> DataFrame:
    days = with_calendar(stock_days(stock), calendar, "cal_dt", "yr_mnth_num")
    return days.groupBy("store_key", "yr_mnth_num").agg(
        F.count(F.lit(1)).alias("stock_days"),
        F.sum(zero_if_null("waste_qty")).alias("waste_qty"),
        F.count_if(F.col("waste_qty") > 0).alias("waste_days"),
        F.count_if(F.col("waste_qty").isNull()).alias("unknown_days"),
    )


def delivery_wait(stock: DataFrame) -> DataFrame:
    rows = stock.distinct().where((F.col("out_of_stock_flg") == 1) & F.col("next_delivery_dt").isNotNull())
    wait = F.datediff("next_delivery_dt", "cal_dt")
    return rows.withColumn("wait_days", wait).groupBy("store_key").agg(
        F.count(F.lit(1)).alias("stockout_rows"),
        F.avg("wait_days").cast("double").alias("avg_wait_days"),
        F.max("wait_days").cast("int").alias("max_wait_days"),
        F.count_if(F.col("wait_days") < 0).alias("overdue_rows"),
    )


def basket_stats(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per store and month: baskets, lines and mean basket size and value.

    Lines are first reduced to one row per (store, month, basket), so the distinct
    basket count is a plain count over a partial aggregate.
    """
    lines = calendar_lines(sales, calendar, "yr_mnth_num")
    per_basket = lines.groupBy("store_key", "yr_mnth_num", "trans_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(zero_if_null("sales_amt")).alias("amount")
    )
    agg = per_basket.groupBy("store_key", "yr_mnth_num").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("lines").cast("bigint").alias("lines"), F.sum("amount").alias("amount")
    )
    return agg.select(
        "store_key", "yr_mnth_num", "baskets", "lines",
        as_double_ratio(F.col("lines"), F.col("baskets")).alias("avg_lines"),
        as_double_ratio(F.col("amount"), F.col("baskets")).alias("avg_basket_amount"),
    )


def product_pair_affinity(sales: DataFrame, min_baskets: int = 20, block_items: int = 500) -> DataFrame:
    """Product pairs found together in at least `min_baskets` baskets, with support and confidence.

    A pair can only reach the threshold if both products do, so baskets are first
    cut down to their frequent products. Each basket is cut into blocks of about
    `block_items` products, one for most baskets, and each of its products meets the
    greater ones block by block. So no task holds a very large basket, and pair counts
    combine map-side before the shuffle on the pair.
    """
    items = sales.where(F.col("prod_key").isNotNull()).select("trans_id", "prod_key").distinct()
    support = items.groupBy("prod_key").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = support.where(F.col("baskets") >= min_baskets)
    kept = items.join(frequent.select("prod_key"), "prod_key", "left_semi")
    sizes = kept.groupBy("trans_id").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    rows = kept.join(sizes, "trans_id")
    blocks = rows.groupBy("trans_id", F.pmod(F.xxhash64("prod_key"), "blocks").cast("int").alias("block")).agg(
        F.collect_list("prod_key").alias("items"))
    visits = rows.select("trans_id", "prod_key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = visits.join(blocks, ["trans_id", "block"]).select(
        F.col("prod_key").alias("prod_a"),
        F.explode(F.filter("items", lambda y: y > F.col("prod_key"))).alias("prod_b"),
    )
    both = pairs.groupBy("prod_a", "prod_b").agg(F.count(F.lit(1)).alias("baskets_both")).where(
        F.col("baskets_both") >= min_baskets
    )
    sa = frequent.select(F.col("prod_key").alias("prod_a"), F.col("baskets").alias("baskets_a"))
    sb = frequent.select(F.col("prod_key").alias("prod_b"), F.col("baskets").alias("baskets_b"))
    out = both.join(sa, "prod_a").join(sb, "prod_b")
    return out.select(
        "prod_a", "prod_b", "baskets_both", "baskets_a", "baskets_b",
        as_double_ratio(F.col("baskets_both"), F.col("baskets_a")).alias("confidence_ab"),
        as_double_ratio(F.col("baskets_both"), F.col("baskets_b")).alias("confidence_ba"),
    )


def approx_distinct_products_sold(sales: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    lines = calendar_lines(sales, calendar, "yr_mnth_num")
    return lines.groupBy("store_key", "yr_mnth_num").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("prod_key", rsd).alias("products_approx")
    )


def sales_amount_quantiles(sales: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Median and 95th-percentile line amount per product category; lines without an amount only count as lines.

    Lines are counted by product and amount before anything is joined, and a quantile is the
    first amount up to which enough lines have been counted.
    """
    counts = calendar_lines(sales, calendar).groupBy("prod_key", "sales_amt").agg(F.count(F.lit(1)).alias("n"))
    prod = dimension_rows(products, "prod_key").select("prod_key", "category_key")
    amounts = counts.join(prod, "prod_key", "left").groupBy("category_key", "sales_amt").agg(F.sum("n").alias("n"))
    category = Window.partitionBy("category_key")
    known = F.when(F.col("sales_amt").isNotNull(), F.col("n"))
    ranked = amounts.select(
        "category_key", "sales_amt", "n", F.sum(known).over(category).alias("total"),
        F.sum(known).over(category.orderBy("sales_amt").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("up_to") >= F.ceil(q * F.col("total")), F.col("sales_amt"))).cast(_DEC)

    return ranked.groupBy("category_key").agg(
        F.sum("n").alias("lines"), quantile(0.5).alias("amount_p50"), quantile(0.95).alias("amount_p95"))
