"""Small Column -> Column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Mean radius of the Earth in kilometres, used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def money(c: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """Cast to a fixed-point amount; the cast rounds half up."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal({precision},{scale})")


def zero_if_null(c: Column | str, dtype: str = "decimal(38,2)") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(dtype))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null (ANSI-safe)."""
    return F.try_divide(numerator, denominator)


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Decimal quotient rounded half up to `scale` places, null on a zero divisor.

    Operands are narrowed to decimal(28, s) first so Spark keeps ten fraction
    digits in the intermediate quotient instead of six; the final cast then rounds
    the (practically exact) quotient half up.
    """
    num = numerator.cast("decimal(28,2)")
    den = denominator.cast("decimal(28,2)")
    return F.try_divide(num, den).cast(f"decimal(18,{scale})")


def as_double_ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(ms)


def utc_hour_start(ms: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant (time-zone independent)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(F.floor(ms / MS_PER_HOUR) * MS_PER_HOUR)


def utc_window_start(ms: Column | str, seconds: int) -> Column:
    ms = F.col(ms) if isinstance(ms, str) else ms
    width = seconds * 1000
    return F.timestamp_millis(F.floor(ms / width) * width)


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant (time-zone independent)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp; accepts timestamps with and without zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts.cast("timestamp"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of the Earth's mean radius; null if a coordinate is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dlat / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlon / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))
