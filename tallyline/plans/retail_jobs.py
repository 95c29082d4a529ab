"""Retail analytics and audit jobs over the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import retail_analytics as ra
from tallyline.operators import retail_audit as audit
from tallyline.operators import assortment, hidden_demand, last_stock, models, name_matches, restated_stock, retail
from tallyline.plans.inputs import Tables
from tallyline.session import work_dir
from tallyline.sources.schemas import SNAPSHOT_TABLES
from tallyline.sources.tables import name_tables, read_table


def weekly_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.weekly_sales_by_category(t.store_sales, t.products, t.retail_calendar)


def weekly_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.weekly_sales_by_region(t.store_sales, t.stores, t.retail_calendar)


def monthly_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.monthly_sales_rollup(t.store_sales, t.stores, t.products, t.retail_calendar)


def top_products_per_store_week(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.top_products_per_store_week(t.store_sales, t.retail_calendar)


def sales_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.sales_week_over_week(t.store_sales, t.retail_calendar)


def rolling_four_week_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.rolling_four_week_sales(t.store_sales, t.retail_calendar)


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    return ra.stockout_streaks(Tables(spark, root).stock_levels)


def days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.days_of_supply(t.store_sales, t.stock_levels)


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.promotion_lift(t.store_sales, t.stock_levels, t.products)


def returns_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.returns_by_store_month(t.store_sales, t.retail_calendar)


def waste_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.waste_by_store_month(t.stock_levels, t.retail_calendar)


def delivery_wait(spark: SparkSession, root: str) -> DataFrame:
    return ra.delivery_wait(Tables(spark, root).stock_levels)


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.basket_stats(t.store_sales, t.retail_calendar)


def product_pair_affinity(spark: SparkSession, root: str, min_baskets: int = 20) -> DataFrame:
    return ra.product_pair_affinity(Tables(spark, root).store_sales, min_baskets)


def approx_distinct_products_sold(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.approx_distinct_products_sold(t.store_sales, t.retail_calendar)


def sales_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ra.sales_amount_quantiles(t.store_sales, t.products, t.retail_calendar)


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.calendar_coverage(t.store_sales, t.stock_levels, t.retail_calendar)


def sales_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.sales_repeat_audit(Tables(spark, root).store_sales)


def stock_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audit.stock_key_conflicts(Tables(spark, root).stock_levels)


def margin_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.margin_audit(Tables(spark, root).store_sales)


def stock_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.stock_flag_audit(Tables(spark, root).stock_levels)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.orphan_keys(t.store_sales, t.stock_levels, t.products, t.stores)


def dimension_conform(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.dimension_conform(t.products, t.stores)


def retail_load_validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.load_validation({"store": t.stores, "calendar": t.retail_calendar})


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.demand_forecast(t.store_sales, t.stock_levels)


def stock_movement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retail.stock_movements(t.stock_levels, t.store_sales)


def retail_sql_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Name the retail tables calendar, inventory, product, sales and store in SQL, and profile their columns."""
    names = {sql_name: table for sql_name, (_, table) in SNAPSHOT_TABLES.items()}
    name_tables(spark, root, names)
    return audit.column_profiles(spark, list(names))


def sales_fact_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write checked sales below `out`: accepted lines to accepted=true, rejected ones to accepted=false. Returns both."""
    t = Tables(spark, root)
    lines = retail.checked_sales(t.store_sales, t.stores, t.products, t.retail_calendar)
    out = out or work_dir(spark, "sales_fact")
    lines.withColumn("accepted", F.col("reject_reason").isNull()).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("accepted").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).select(lines.columns)


def stockout_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.stockout_risk(read_table(spark, root, "shelf_stock"))


def sales_with_last_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return last_stock.sales_with_last_stock(t.store_sales, t.stock_levels)


def product_name_matches(spark: SparkSession, root: str) -> DataFrame:
    return name_matches.name_matches(read_table(spark, root, "supplier_items"))


def lost_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    return hidden_demand.lost_sales(read_table(spark, root, "shelf_stock"))


def demand_change_points(spark: SparkSession, root: str) -> DataFrame:
    return hidden_demand.demand_change_points(read_table(spark, root, "shelf_stock"))


def restated_stock_reports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the weekly stock report as it was made, correct the weeks that later loads changed, and return what was wrong."""
    folder = folder or work_dir(spark, "weekly-stock")
    closing = restated_stock.closing_stock(read_table(spark, root, "stock_statements"))
    restated_stock.write_report(closing, folder)
    restated_stock.correct_report(spark, closing, folder)
    return restated_stock.restated(closing)


def assortment_gaps(spark: SparkSession, root: str) -> DataFrame:
    return assortment.assortment_gaps(Tables(spark, root).store_sales)
