"""Silent periods in each meter's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.operators import series


def reading_outages(v: DataFrame, min_gap_hours: float = 6.0) -> DataFrame:
    """Silent periods: consecutive readings of a meter more than ``min_gap_hours`` apart.

    One row per gap with the readings on either side and its length in hours.  The
    previous reading comes from a one-row lag over the bucketed series, so a meter's
    history is never ordered in one task.
    """
    b = series.framed(v.select("reading_id", "meter_id", "ts", "seq"), lookback=1)
    w = series.bucket_window()
    b = b.withColumns({"_prev_ts": F.lag("ts").over(w), "_prev_id": F.lag("reading_id").over(w)}).filter("_own")
    hours = (F.unix_micros("ts") - F.unix_micros("_prev_ts")) / F.lit(3_600_000_000.0)
    out = b.withColumn("gap_hours", hours).filter(F.col("gap_hours") > min_gap_hours)
    return out.select("meter_id", F.col("_prev_id").alias("before_reading_id"), F.col("_prev_ts").alias("silent_from"),
                      F.col("reading_id").alias("after_reading_id"), F.col("ts").alias("silent_until"), "gap_hours")
