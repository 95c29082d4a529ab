"""Demand that stock-outs hid, and the weeks in which demand moved to a new level.

Both work on one item's days or weeks at a time. Spark gathers them to arrays, one row for
each store and product, whose length is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

ITEM = ["store_key", "prod_key"]
#: Days after this one are cut off on purpose where they sold more than usual, to measure the estimate.
LAST_KNOWN_DAY = dt.date(2024, 10, 31)
#: Days of a kind (promotion or not) from which its own distribution is estimated; with fewer, all days count.
LEAST_DAYS = 30
ROUNDS = 200
#: Weeks of the shortest stretch on one level, and how many cuts' worth of noise a cut has to save.
LEAST_WEEKS = 4
CUT_COST = 3.0
_CUT = StructType([StructField("place", IntegerType()), StructField("level_before", DoubleType()), StructField("level_after", DoubleType())])


def sold_days(stock: DataFrame) -> DataFrame:
    """One row per store, product and day with a known quantity sold; copies of a day count once."""
    return stock.groupBy(*ITEM, "cal_dt").agg(
        F.max("sold_qty").alias("sold_qty"), F.max("inventory_on_hand_qty").alias("on_hand"),
        F.coalesce(F.bool_or("promotion_flg"), F.lit(False)).alias("promoted")).where(F.col("sold_qty").isNotNull())


def likely_demand(known: np.ndarray, is_least: np.ndarray) -> np.ndarray:
    """Expected demand of each day, where `is_least` says that demand was the known quantity or more.

    Expectation-maximisation without an assumed form: such a day is spread over all
    quantities seen from its own upwards, as often as they are thought to occur; the spread
    days change how often that is, until nothing moves.
    """
    values, place = np.unique(known, return_inverse=True)
    seen = np.bincount(place[~is_least], minlength=len(values)).astype(float)
    least = np.bincount(place[is_least], minlength=len(values)).astype(float)
    share = (seen + least) / len(known)
    above = lambda x: np.cumsum(x[::-1])[::-1]
    for _ in range(ROUNDS):
        spread = share * np.cumsum(np.divide(least, above(share), out=np.zeros(len(values)), where=above(share) > 0))
        after = (seen + spread) / len(known)
        if np.abs(after - share).max() < 1e-9:
            break
        share = after
    mean = np.divide(above(share * values), above(share), out=values.astype(float), where=above(share) > 1e-12)
    return np.where(is_least, np.maximum(mean[place], known), known)


@F.pandas_udf(ArrayType(DoubleType()))
def _expected(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for known, is_least, promoted in columns:
        rows = []
        for quantities, least, promotion in zip(known, is_least, promoted):
            out = likely_demand(quantities, least)
            for kind in (promotion, ~promotion):
                if kind.sum() >= LEAST_DAYS and not least[kind].all():
                    out[kind] = likely_demand(quantities[kind], least[kind])
            rows.append(out)
        yield pd.Series(rows, dtype=object)


def lost_sales(stock: DataFrame, last_known_day: dt.date = LAST_KNOWN_DAY) -> DataFrame:
    """Likely demand on days that sold out, and what was lost: store_key, prod_key, cal_dt, known_qty, true_qty, expected_qty, lost_qty.

    A day without stock at closing shows the least that demand can have been. To measure the
    estimate, later days that were not sold out are treated as sold out at the item's usual
    quantity (its mean, rounded down) where they sold more; only these have a `true_qty`,
    which the estimate does not use.
    """
    sold_out = F.col("on_hand") <= 0
    usual = F.floor(F.avg(F.when(~sold_out & (F.col("cal_dt") <= F.lit(last_known_day)), F.col("sold_qty"))).over(Window.partitionBy(*ITEM)))
    days = sold_days(stock).withColumn("sold_out", F.coalesce(sold_out, F.lit(False))).withColumn("usual", usual.cast("decimal(38,2)"))
    cut_off = F.coalesce(~F.col("sold_out") & (F.col("cal_dt") > F.lit(last_known_day)) & (F.col("sold_qty") > F.col("usual")), F.lit(False))
    known = F.when(cut_off, F.col("usual")).otherwise(F.col("sold_qty"))
    items = days.groupBy(*ITEM).agg(F.array_sort(F.collect_list(F.struct(
        "cal_dt", known.alias("known_qty"), F.when(cut_off, F.col("sold_qty")).alias("true_qty"), (F.col("sold_out") | cut_off).alias("is_least"),
        "promoted"))).alias("days"))
    guessed = items.withColumn("expected", _expected(F.col("days.known_qty").cast("array<double>"), F.col("days.is_least"), F.col("days.promoted")))
    each = guessed.select(*ITEM, F.explode(F.arrays_zip("days", "expected")).alias("d")).where("d.days.is_least")
    return each.select(*ITEM, "d.days.cal_dt", "d.days.known_qty", "d.days.true_qty", F.col("d.expected").alias("expected_qty"),
                       (F.col("d.expected") - F.col("d.days.known_qty").cast("double")).alias("lost_qty"))


def change_points(series: np.ndarray, least: int = LEAST_WEEKS, cost: float = CUT_COST) -> list[int]:
    """Where to cut a series into runs of at least `least` values around a level of their own.

    The cuts with the least squared deviation in all, plus a price for each cut that follows
    from how much successive values differ. Of equally good ones the fewest, then the earliest.
    """
    n = len(series)
    if n < 2 * least:
        return []
    price = cost * np.log(n) * np.mean(np.diff(series) ** 2) / 2
    sums, squares = (np.append(0, np.cumsum(x)) for x in (series - series.mean(), (series - series.mean()) ** 2))
    near = 1e-9 * (squares[-1] + price)  # differences below this are rounding
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())] * (n + 1)
    totals = np.full(n + 1, np.inf)
    totals[0] = -price
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = totals[starts] + spread + price
        totals[end] = total.min()
        ties = np.flatnonzero(total <= totals[end] + near)
        cuts = min(((*best[i][1], int(i)) if i else () for i in ties), key=lambda c: (len(c), c))
        best[end] = (totals[end], cuts)
    return list(best[n][1])


@F.pandas_udf(ArrayType(_CUT))
def _levels(series: pd.Series) -> pd.Series:
    rows = []
    for values in series:
        cuts = [0, *change_points(values), len(values)]
        levels = [float(values[a:b].mean()) for a, b in zip(cuts, cuts[1:])]
        rows.append([{"place": at, "level_before": x, "level_after": y} for at, x, y in zip(cuts[1:-1], levels, levels[1:])])
    return pd.Series(rows, dtype=object)


def demand_change_points(stock: DataFrame) -> DataFrame:
    """(store_key, prod_key, week_start, level_before, level_after): weeks from which an item's mean daily demand is another.

    Weeks run from Monday; those without a day of known sales are skipped.
    """
    weeks = sold_days(stock).groupBy(*ITEM, F.trunc("cal_dt", "week").alias("week")).agg(F.avg(F.col("sold_qty").cast("double")).alias("level"))
    items = weeks.groupBy(*ITEM).agg(F.array_sort(F.collect_list(F.struct("week", "level"))).alias("weeks"))
    return items.select(*ITEM, "weeks", F.explode(_levels("weeks.level")).alias("cut")).select(
        *ITEM, F.get("weeks.week", F.col("cut.place")).alias("week_start"), "cut.level_before", "cut.level_after")
