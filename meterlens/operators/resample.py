"""Hourly resampling, gap interpolation and outlier capping.

Readings are first aggregated per (meter, hour) with partial aggregates, then placed
on a spine of every hour from a meter's first to last occupied hour.  A meter's spine
has one row per hour of its span, however many readings fall in each hour, so the
per-meter windows that interpolate gaps work on calendar-bounded partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import add_calendar
from meterlens.functions.numeric import text_to_double

HOUR_MICROS = 3_600_000_000
SENSOR_MEASURES = ["global_reactive_power", "voltage", "global_intensity",
                   "sub_metering_1", "sub_metering_2", "sub_metering_3"]


def hourly_buckets(df: DataFrame, value: str, extra_means: Sequence[str] = (), key: str = "meter_id") -> DataFrame:
    """Left-closed hour buckets: mean, sample std, max, min and count of ``value``; means of extras."""
    aggs = [F.avg(value).alias("energy_kwh"), F.stddev_samp(value).alias("energy_std"),
            F.max(value).alias("energy_max"), F.min(value).alias("energy_min"),
            F.count(value).alias("readings")]
    aggs += [F.avg(c).alias(f"{c}_mean") for c in extra_means]
    return df.groupBy(key, F.date_trunc("hour", "ts").alias("ts")).agg(*aggs)


def complete_hours(buckets: DataFrame, key: str = "meter_id") -> DataFrame:
    """Every hour from each meter's first to last bucket; empty hours carry nulls (count 0)."""
    span = buckets.groupBy(key).agg(F.min("ts").alias("_a"), F.max("ts").alias("_b"))
    spine = span.select(key, F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    out = spine.join(buckets, [key, "ts"], "left")
    return out.withColumns({"filled": F.col("readings").isNull(),
                            "readings": F.coalesce(F.col("readings"), F.lit(0)).cast("bigint"),
                            "energy_std": F.coalesce(F.col("energy_std"), F.lit(0.0))})


def interpolate_gaps(df: DataFrame, columns: Sequence[str], limit: int = 6, key: str = "meter_id") -> DataFrame:
    """Fill the first ``limit`` nulls of each gap on the line spanning the whole gap.

    Nulls after a column's last value take that value (up to ``limit``); leading nulls stay.
    Positions are hour numbers, so the line is drawn over time on the complete spine.
    """
    h = F.floor(F.unix_micros("ts") / F.lit(HOUR_MICROS))
    df = df.withColumn("_h", h)
    back = Window.partitionBy(key).orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(key).orderBy(F.desc("_h")).rowsBetween(Window.unboundedPreceding, 0)
    exprs = {}
    for c in columns:
        at = F.when(F.col(c).isNotNull(), F.col("_h"))
        p_val, p_at = F.last(c, ignorenulls=True).over(back), F.last(at, ignorenulls=True).over(back)
        n_val, n_at = F.last(c, ignorenulls=True).over(ahead), F.last(at, ignorenulls=True).over(ahead)
        step = F.col("_h") - p_at
        line = p_val + (n_val - p_val) * step / (n_at - p_at)
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(p_at.isNull() | (step > limit), F.lit(None))
                  .when(n_at.isNull(), p_val)
                  .otherwise(line))
        exprs[c] = filled
    return df.withColumns(exprs).drop("_h")


def resample_readings_hourly(v: DataFrame, limit: int = 6) -> DataFrame:
    """Continuous hourly series per meter: bucket means and spread, gaps filled, empty hours dropped."""
    hours = complete_hours(hourly_buckets(v, "energy_kwh"))
    hours = interpolate_gaps(hours, ["energy_kwh", "energy_max", "energy_min"], limit)
    return hours.filter(F.col("energy_kwh").isNotNull()).select(
        "meter_id", "ts", "energy_kwh", "energy_std", "energy_max", "energy_min", "readings", "filled")


def cap_outliers(df: DataFrame, low: float = 0.01, high: float = 0.99, factor: float = 1.5,
                 key: str = "meter_id") -> DataFrame:
    """Clip energy_kwh to [max(0, p1 - 1.5d), p99 + 1.5d], d = p99 - p1, marking values outside the fences.

    The exact interpolated percentiles are one small aggregate per meter (its hourly
    values), joined back on the meter key.
    """
    q = df.groupBy(key).agg(F.percentile("energy_kwh", F.array(F.lit(low), F.lit(high))).alias("_q"))
    q = q.select(key, F.col("_q")[0].alias("_p1"), F.col("_q")[1].alias("_p99"))
    out = df.join(q, key)
    d = F.col("_p99") - F.col("_p1")
    lo, hi = F.col("_p1") - factor * d, F.col("_p99") + factor * d
    e = F.col("energy_kwh")
    return out.withColumns({
        "was_capped": (e < lo) | (e > hi),
        "energy_kwh": F.least(F.greatest(e, F.greatest(F.lit(0.0), lo)), hi),
    }).drop("_p1", "_p99")


def parse_sensor_minutes(raw: DataFrame) -> DataFrame:
    """Minute rows with a day-first timestamp and numeric measures; rows without a time are dropped."""
    text = F.concat_ws(" ", F.trim("date"), F.trim("time"))
    ts = F.try_to_timestamp(text, F.lit("d/M/yyyy H:mm:ss"))
    cols = {c: text_to_double(c) for c in ["global_active_power", *SENSOR_MEASURES]}
    return raw.select("meter_id", "seq", ts.alias("ts"), *[v.alias(k) for k, v in cols.items()]) \
        .filter(F.col("ts").isNotNull())


SENSOR_COLUMNS = ["meter_id", "ts", "energy_kwh", "energy_std", "energy_max", "energy_min",
                  *[f"{c}_mean" for c in SENSOR_MEASURES], "was_capped", "hour", "day_of_week", "month",
                  "day_of_year", "is_weekend"]


def sensor_export_preprocess(raw: DataFrame, limit: int = 6) -> DataFrame:
    """Minute sensor exports to a gap-filled, outlier-capped hourly series per meter."""
    minutes = parse_sensor_minutes(raw)
    hours = complete_hours(hourly_buckets(minutes, "global_active_power", SENSOR_MEASURES))
    fill = ["energy_kwh", "energy_max", "energy_min", *[f"{c}_mean" for c in SENSOR_MEASURES]]
    hours = interpolate_gaps(hours, fill, limit)
    hours = hours.filter(F.col("energy_kwh").isNotNull() & (F.col("energy_kwh") > 0))
    capped = add_calendar(cap_outliers(hours), day_of_year=True)
    return capped.select(*SENSOR_COLUMNS)
