"""Calendar fields and display names."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English weekday names, Monday first (day_of_week 0..6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English month names and their three-letter forms, January first (month 1..12).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
MONTH_SHORT = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _lookup(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index.cast("int") + 1)


def day_name(day_of_week: Column) -> Column:
    """English weekday name of a Monday-0 weekday number."""
    return _lookup(DAY_NAMES, day_of_week)


def month_name(month: Column) -> Column:
    return _lookup(MONTH_NAMES, month - 1)


def month_short(month: Column) -> Column:
    return _lookup(MONTH_SHORT, month - 1)


def hour_label(hour: Column) -> Column:
    """'HH:00 – HH+1:00' with two-digit hours (23 gives '23:00 – 24:00')."""
    return F.format_string("%02d:00 – %02d:00", hour, hour + 1)


def add_calendar(df: DataFrame, ts: str = "ts", day_of_year: bool = False) -> DataFrame:
    """Hour 0-23, weekday with Monday 0, month, weekend flag (and day of year)."""
    t = F.col(ts)
    out = df.withColumns({
        "hour": F.hour(t),
        "day_of_week": F.weekday(t),
        "month": F.month(t),
    })
    if day_of_year:
        out = out.withColumn("day_of_year", F.dayofyear(t))
    return out.withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int"))


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2 pi value / period."""
    angle = value.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def seasonal_temperature(day_of_year: Column, hour: Column) -> Column:
    """Expected outdoor temperature: yearly and daily sine cycles around 15 degrees."""
    return (F.lit(15.0)
            + F.lit(15.0) * F.sin(F.lit(2.0 * math.pi) * (day_of_year - 80) / F.lit(365.0))
            + F.lit(3.0) * F.sin(F.lit(2.0 * math.pi) * (hour - 6) / F.lit(24.0)))


def expected_humidity(temperature: Column) -> Column:
    """Humidity falling with temperature, clipped to 20-95 %."""
    return F.least(F.greatest(F.lit(60.0) - temperature / 2.0, F.lit(20.0)), F.lit(95.0))
