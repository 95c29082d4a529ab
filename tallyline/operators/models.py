"""Learned expectations: next week's demand, the risk that an item runs out tomorrow, and usual speeds along routes."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import utc_day

#: Full weeks, the last ones, that the demand model is not trained on.
HELD_OUT_WEEKS = 8
DEMAND_INPUTS = ["last_4", "last_13", "all_weeks", "promoted", "out_lately", "has_stock"]

#: Days of cover that the risk model tells apart.
COVER_STEPS = [0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 2.5, 3.0, 4.0, 6.0, 10.0]
#: Share of the days, the last ones, that the risk model is not trained on.
HELD_OUT_SHARE = 0.2

#: Reports that a parent's mean is worth against an hour's own.
PRIOR_REPORTS = 10.0
#: A segment is slow below this share of its expected speed, if it has enough reports.
SLOW_SHARE = 0.6
LEAST_REPORTS = 3


def demand_weeks(sales: DataFrame, stock: DataFrame, last: dt.date, ahead: int) -> DataFrame:
    """One row per store, product and week from its first sale to the week of `last`, with what the demand model reads.

    Weeks without sales count as 0. `target` is the quantity sold `ahead` weeks later, null after the end.
    """
    item = ["store_key", "prod_key"]
    week = lambda day: F.trunc(day, "week")
    known = lambda df, day: df.where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull() & F.col(day).isNotNull())
    sold = known(sales, "trans_dt").groupBy(*item, week("trans_dt").alias("week")).agg(F.sum("sales_qty").cast("double").alias("qty"))
    shelf = known(stock, "cal_dt").groupBy(*item, week("cal_dt").alias("week")).agg(
        F.avg(F.col("promotion_flg").cast("double")).alias("promoted"), F.avg((F.col("out_of_stock_flg") == 1).cast("double")).alias("out"),
        (F.max_by("inventory_on_hand_qty", "cal_dt") > 0).cast("double").alias("has_stock"))
    first = F.least(F.min("week"), F.lit(last))
    weeks = sold.groupBy(*item).agg(first.alias("first")).select(*item, F.explode(F.sequence("first", F.lit(last), F.expr("interval 7 days"))).alias("week"))
    rows = weeks.join(sold, [*item, "week"], "left").join(shelf, [*item, "week"], "left").fillna(0.0, ["qty", "promoted", "out", "has_stock"])
    so_far = Window.partitionBy(*item).orderBy("week")
    mean = lambda column, n: F.avg(column).over(so_far.rowsBetween(1 - n, 0))
    return rows.select(*item, "week", "promoted", "has_stock", mean("qty", 4).alias("last_4"), mean("qty", 13).alias("last_13"),
                       F.avg("qty").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("all_weeks"),
                       mean("out", 4).alias("out_lately"), F.lead("qty", ahead).over(so_far).alias("target"))


def demand_forecast(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Quantity that each product will sell at each store in the week after the last sale.

    A linear regression on recent and long-run sales, promotions and stock, for every pair
    with sales. A last week that has not ended is left out. Returns store_key, prod_key,
    week_start, forecast_qty, and the root mean square errors of the model and of a plain
    four-week mean (held_out_error, four_week_error) over the last full weeks, which the
    model has not seen; they are null for pairs without sales before those.
    """
    schema = "store_key long, prod_key long, week_start date, forecast_qty double, held_out_error double, four_week_error double"
    end = sales.where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull()).agg(F.max("trans_dt")).first()[0]
    if end is None:
        return sales.sparkSession.createDataFrame([], schema)
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    coming, last = monday(end) + dt.timedelta(weeks=1), monday(end + dt.timedelta(days=1)) - dt.timedelta(weeks=1)
    ahead = (coming - last).days // 7
    weeks = demand_weeks(sales, stock, last, ahead)
    seen_until = last - dt.timedelta(weeks=ahead + HELD_OUT_WEEKS)
    known = weeks.where(F.col("week") <= F.lit(seen_until))
    forecast = F.col("last_4")
    if not known.isEmpty():
        inputs = VectorAssembler(inputCols=DEMAND_INPUTS, outputCol="features")
        model = LinearRegression(labelCol="target", regParam=1e-3, solver="normal").fit(inputs.transform(known))
        forecast = F.lit(float(model.intercept)) + sum(F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, DEMAND_INPUTS))
    held_out = (F.col("week") > F.lit(seen_until)) & F.col("target").isNotNull()
    error = lambda value: F.sqrt(F.avg(F.when(held_out, (value - F.col("target")) ** 2)))
    return weeks.withColumn("forecast", F.greatest(F.lit(0.0), forecast)).groupBy("store_key", "prod_key").agg(
        F.lit(coming).alias("week_start"), F.max_by("forecast", "week").alias("forecast_qty"),
        error(F.col("forecast")).alias("held_out_error"), error(F.col("last_4")).alias("four_week_error"))


def stockout_days(stock: DataFrame) -> DataFrame:
    """One row per store, product and day with what the risk model reads, and whether the item was out the next day.

    `out_next_day` is null where the next day is missing or its flag is null.
    """
    days = stock.where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull() & F.col("cal_dt").isNotNull()).groupBy(
        "store_key", "prod_key", "cal_dt").agg(
        F.max("inventory_on_hand_qty").cast("double").alias("on_hand"), F.max("sold_qty").cast("double").alias("sold"),
        F.max("out_of_stock_flg").alias("out"), F.bool_or("promotion_flg").alias("promotion"), F.max("next_delivery_dt").alias("delivery"))
    item = Window.partitionBy("store_key", "prod_key").orderBy(F.unix_date("cal_dt"))
    rate = F.coalesce(F.avg("sold").over(item.rangeBetween(-27, 0)), F.lit(0.0))
    follows = F.lead("cal_dt").over(item) == F.date_add("cal_dt", 1)
    return days.select(
        "store_key", "prod_key", "cal_dt", F.when(follows, F.lead("out").over(item)).alias("out_next_day"),
        F.greatest(F.lit(0.0), F.coalesce("on_hand", F.lit(0.0)) / F.greatest(rate, F.lit(0.05))).alias("cover"),
        F.coalesce(F.col("promotion").cast("double"), F.lit(0.0)).alias("promotion_now"),
        F.coalesce((F.col("delivery") <= F.date_add("cal_dt", 1)).cast("double"), F.lit(0.0)).alias("delivery_due"))


def stockout_risk(stock: DataFrame) -> DataFrame:
    """Risk from 0 to 1 that an item is out of stock the next day, for every store, product and day.

    A logistic regression on days of cover, promotion and due deliveries, trained on all
    but the last days. Returns store_key, prod_key, cal_dt, risk, out_next_day, held_out.
    Without an example of both outcomes the risk is null.
    """
    days = stockout_days(stock)
    first, last = days.agg(F.min("cal_dt"), F.max("cal_dt")).first()
    split = last and last - (last - first) * HELD_OUT_SHARE
    step = sum((F.col("cover") >= limit).cast("double") for limit in COVER_STEPS)
    days = days.withColumn("held_out", F.col("cal_dt") > F.lit(split).cast("date")).withColumn("step", step)
    known = days.where(~F.col("held_out") & F.col("out_next_day").isNotNull()).withColumn("label", F.col("out_next_day").cast("double"))
    columns = ["store_key", "prod_key", "cal_dt", "risk", "out_next_day", "held_out"]
    if known.select("label").distinct().count() < 2:
        return days.withColumn("risk", F.lit(None).cast("double")).select(columns)
    kinds = OneHotEncoder(inputCol="step", outputCol="steps", handleInvalid="keep", dropLast=False)
    inputs = VectorAssembler(inputCols=["steps", "promotion_now", "delivery_due"], outputCol="features")
    model = Pipeline(stages=[kinds, inputs, LogisticRegression(regParam=1e-4, maxIter=50)]).fit(known).stages[-1]
    *by_step, promotion, delivery = map(float, model.coefficients)
    step = F.least(F.col("step").cast("int"), F.lit(len(by_step) - 1))  # the last weight is for steps not seen in training
    score = F.lit(float(model.intercept)) + F.get(F.array(*map(F.lit, by_step)), step)
    score += F.lit(promotion) * F.col("promotion_now") + F.lit(delivery) * F.col("delivery_due")
    return days.withColumn("risk", 1 / (1 + F.exp(-score))).select(columns)


def expected_speeds(reports: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Speed of each route segment by day and hour, against what other days lead one to expect.

    A segment is a grid cell along a route and direction. The expected speed is the
    segment's mean at that hour of the day, drawn towards its mean at all hours and
    further towards the route's the fewer reports there are; the day in question never
    counts. One row per routeId, directionId, cell_y, cell_x, day, hour: reports, mean_kph,
    expected_kph (null without any other day) and whether the segment was slow.
    """
    cell = lambda c: F.floor(F.col(c).cast("double") * cells_per_degree).cast("long")
    rows = reports.where(F.col("kph").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("event_time") > 0)).dropDuplicates(
        ["record_id"]).select("routeId", "directionId", cell("lat").alias("cell_y"), cell("lon").alias("cell_x"), utc_day("event_time").alias("day"),
                              F.floor(F.col("event_time") / 3_600_000 % 24).cast("int").alias("hour"), F.col("kph").cast("double").alias("kph"))
    keys = ["routeId", "directionId", "cell_y", "cell_x", "hour"]
    hours = rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("kph").alias("s"))
    expected = F.lit(None).cast("double")
    for level in (["routeId"], keys[:4], keys):  # sums without the day itself, from coarse to fine
        by_day = hours.groupBy(*level, "day").agg(F.sum("n").alias("day_n"), F.sum("s").alias("day_s"))
        whole = Window.partitionBy(*level)
        others = by_day.select(*[F.col(k).alias(f"o_{k}") for k in [*level, "day"]], (F.sum("day_n").over(whole) - F.col("day_n")).alias(f"n{len(level)}"),
                               (F.sum("day_s").over(whole) - F.col("day_s")).alias(f"s{len(level)}"))
        same = [F.col(k).eqNullSafe(F.col(f"o_{k}")) for k in [*level, "day"]]
        hours = hours.join(others, same).drop(*[f"o_{k}" for k in [*level, "day"]])
        n, s = F.col(f"n{len(level)}"), F.col(f"s{len(level)}")
        own = F.try_divide(s, n)
        expected = F.coalesce((s + PRIOR_REPORTS * expected) / (n + PRIOR_REPORTS), own)
    mean = F.col("s") / F.col("n")
    return hours.select(*keys[:4], "day", "hour", F.col("n").alias("reports"), mean.alias("mean_kph"), expected.alias("expected_kph")).withColumn(
        "slow", (F.col("reports") >= LEAST_REPORTS) & F.coalesce(F.col("mean_kph") < SLOW_SHARE * F.col("expected_kph"), F.lit(False)))
