"""Data-quality audits of the retail tables and the cleaned dimensions built on them.

Each audit is one or two aggregates keyed on what it reports, so it scales with
the table it reads. Checks that look at many columns do so in a single pass: all
rule counts of a table are computed in one aggregate and unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.retail import calendar_days, dimension_rows
from tallyline.sources.schemas import MAX_LENGTHS, NOT_NULL

# Limits are declared per source table; the project tables carry the same rows.
AUDITED_TABLES = {"store": "stores", "calendar": "retail_calendar"}


def calendar_coverage(sales: DataFrame, stock: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact dates with no calendar row, with the number of fact rows on each."""
    days = F.broadcast(calendar_days(calendar).select(F.col("cal_dt").alias("fact_date")))
    s = sales.where(F.col("trans_dt").isNotNull()).groupBy(F.col("trans_dt").alias("fact_date")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("source", F.lit("sales"))
    k = stock.where(F.col("cal_dt").isNotNull()).groupBy(F.col("cal_dt").alias("fact_date")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("source", F.lit("stock"))
    return s.unionByName(k).join(days, "fact_date", "left_anti").select("source", "fact_date", "rows")


def sales_repeat_audit(sales: DataFrame) -> DataFrame:
    """Groups of sales rows equal in every column (nulls equal), with more than one row."""
    return sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def stock_key_conflicts(stock: DataFrame) -> DataFrame:
    """Store-product-days stated by two or more distinct stock rows."""
    return (
        stock.distinct()
        .groupBy("cal_dt", "store_key", "prod_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("inventory_on_hand_qty").alias("min_on_hand"),
            F.max("inventory_on_hand_qty").alias("max_on_hand"),
        )
        .where(F.col("versions") >= 2)
    )


def margin_audit(sales: DataFrame) -> DataFrame:
    expected = F.col("sales_amt") - F.col("sales_cost")
    return sales.where(
        F.col("sales_amt").isNotNull() & F.col("sales_cost").isNotNull() & F.col("sales_mgrn").isNotNull()
        & (F.col("sales_mgrn") != expected)
    ).select("trans_id", "prod_key", "trans_dt", "sales_amt", "sales_cost", "sales_mgrn", expected.cast("decimal(38,2)").alias("expected"))


def stock_flag_audit(stock: DataFrame) -> DataFrame:
    """One row per issue of each distinct stock row; a row can carry two issues."""
    on_hand, flag = F.col("inventory_on_hand_qty"), F.col("out_of_stock_flg")
    issues = F.array(
        F.when((flag == 1) & (on_hand > 0), F.lit("flag_with_stock")),
        F.when((flag == 0) & (on_hand == 0), F.lit("no_flag_no_stock")),
        F.when(flag.isNull(), F.lit("flag_missing")),
        F.when(on_hand < 0, F.lit("negative_on_hand")),
    )
    return (
        stock.distinct()
        .select("*", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
        .select("issue", "cal_dt", "store_key", "prod_key", on_hand.alias("on_hand"), "out_of_stock_flg")
    )


def orphan_keys(sales: DataFrame, stock: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact keys with no dimension row, with the number of fact rows carrying each."""
    out = None
    for source, fact in (("sales", sales), ("stock", stock)):
        for dimension, key, dim in (("product", "prod_key", products), ("store", "store_key", stores)):
            counts = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
                F.count(F.lit(1)).alias("rows")
            )
            known = dim.select(F.col(key).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
            part = counts.join(known, "key_value", "left_anti").select(
                F.lit(source).alias("source"), F.lit(dimension).alias("dimension"), "key_value", "rows"
            )
            out = part if out is None else out.unionByName(part)
    return out


_WS = r"(?U)\s+"


def clean_label(c: Column | str) -> Column:
    """Trim white space (Unicode-aware) and collapse inner runs to one blank."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), _WS, " ")


def dimension_conform(products: DataFrame, stores: DataFrame) -> DataFrame:
    prod = dimension_rows(products, "prod_key").select(
        F.lit("product").alias("kind"), F.col("prod_key").alias("key_value"),
        clean_label("prod_name").alias("label"),
        F.lower(clean_label("status_code_name")).alias("status"),
        F.col("category_name").alias("group_name"),
    )
    st = dimension_rows(stores, "store_key").select(
        F.lit("store").alias("kind"), F.col("store_key").alias("key_value"),
        clean_label("store_desc").alias("label"),
        F.lit(None).cast("string").alias("status"),
        F.col("region").alias("group_name"),
    )
    return prod.unionByName(st)


def load_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking declared length and not-null limits, per table, column and rule.

    `tables` maps a source table name (store, calendar) to its rows; the output
    names the project table that holds them. Lengths count Unicode characters.
    """
    out = None
    for source, df in tables.items():
        rules: list[tuple[str, str, Column]] = []
        for column, limit in MAX_LENGTHS.get(source, {}).items():
            rules.append((column, "max_length", F.count_if(F.length(column) > limit)))
        for column in NOT_NULL.get(source, []):
            rules.append((column, "not_null", F.count_if(F.col(column).isNull())))
        if not rules:
            continue
        counts = df.agg(*[expr.alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
        stacked = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("violations"))
                for i, (c, r, _) in enumerate(rules)
            ])).alias("v")
        ).select(
            F.lit(AUDITED_TABLES.get(source, source)).alias("table_name"),
            "v.column_name", "v.rule", F.col("v.violations").cast("bigint").alias("violations"),
        ).where(F.col("violations") > 0)
        out = stacked if out is None else out.unionByName(stacked)
    return out


def column_profiles(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows, nulls and different values of every column of the tables or views with these SQL names.

    Values are counted before they are compared, so a frequent value is one row by the
    time it is shuffled. Columns of empty tables are listed with zeros.
    """
    counts = []
    for name in names:
        table = spark.table(name)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns]))
        counts.append(table.select(cells.alias("cell")).select(F.lit(name).alias("table_name"), "cell.*").groupBy(
            "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        counts.append(spark.createDataFrame([(name, c, None, 0) for c in table.columns], "table_name string, column_name string, value string, n long"))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_values"))
