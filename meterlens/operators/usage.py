"""Usage aggregates per meter: daily, hourly and weekday profiles, months, appliances, fleet.

All are partial-then-final aggregates: a meter with a large share of the rows is
pre-aggregated inside every map task, so no task ever sees its raw rows alone.
Inputs are valid readings (see ``operators.readings.valid_readings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import day_name, hour_label, month_name
from meterlens.functions.numeric import round_half_even
from meterlens.sources.tables import APPLIANCES


def E():
    """The energy column."""
    return F.col("energy_kwh")


def hour_cells(v: DataFrame) -> DataFrame:
    """One row per meter and hour: its time, energy, appliance sums and number of ``readings``.

    Analyses that need sums and means only take these rows in place of readings.  Where
    several run on the same readings, they share them and read the readings once.
    """
    sums = [F.sum(c).alias(c) for c in ("energy_kwh", *APPLIANCES)]
    return v.groupBy("meter_id", F.date_trunc("hour", "ts").alias("ts")).agg(*sums, F.count(F.lit(1)).alias("readings"))


def readings_in(rows: DataFrame):
    """How many readings a row stands for: one, or those of an hour cell."""
    return F.col("readings") if "readings" in rows.columns else F.lit(1)


def mean_reading(rows: DataFrame, where=None):
    """Mean energy of a reading, over readings or hour cells; of those for which ``where`` holds."""
    where = F.lit(True) if where is None else where
    if "readings" not in rows.columns:
        return F.avg(F.when(where, E()))
    return F.sum(F.when(where, E())) / F.sum(F.when(where, readings_in(rows)))


def daily_usage(v: DataFrame) -> DataFrame:
    """Sum of energy per meter and calendar day present."""
    return v.groupBy("meter_id", F.to_date("ts").alias("date")).agg(F.sum(E()).alias("kwh"))


def hourly_profile(v: DataFrame) -> DataFrame:
    """Mean reading per hour of day."""
    return v.groupBy("meter_id", F.hour("ts").alias("hour")).agg(mean_reading(v).alias("avg_kwh"))


def weekday_profile(v: DataFrame) -> DataFrame:
    """Mean reading (not mean daily total) per weekday, Monday 0."""
    out = v.groupBy("meter_id", F.weekday("ts").alias("day_of_week")).agg(F.avg(E()).alias("avg_kwh"))
    return out.select("meter_id", "day_of_week", day_name(F.col("day_of_week")).alias("day_name"), "avg_kwh")


def monthly_usage(v: DataFrame) -> DataFrame:
    """Sum of energy per month number, years pooled."""
    out = v.groupBy("meter_id", F.month("ts").alias("month")).agg(F.sum(E()).alias("kwh"))
    return out.select("meter_id", "month", month_name(F.col("month")).alias("month_name"), "kwh")


def calendar_cells(v: DataFrame) -> DataFrame:
    """Sum and count of readings per meter, hour, weekday and month (at most 2,016 cells a meter)."""
    return v.groupBy("meter_id", F.hour("ts").alias("_h"), F.weekday("ts").alias("_d"),
                     F.month("ts").alias("_mo")).agg(F.sum(E()).alias("_s"), F.sum(readings_in(v)).alias("_c"))


def _peak(cells: DataFrame, key: str, name: str) -> DataFrame:
    """The key value with the highest mean reading; the lowest key wins ties."""
    means = cells.groupBy("meter_id", F.col(key).alias(name)).agg((F.sum("_s") / F.sum("_c")).alias("_m"))
    return means.groupBy("meter_id").agg(
        F.max_by(F.col(name), F.struct(F.col("_m"), -F.col(name))).alias(name))


def efficiency_score(std_kwh, avg_daily_kwh):
    """floor(clip(100 - 10 s / a, 70, 95) + 0.5) on s, a rounded to 3 and 2 decimals."""
    s, a = round_half_even(std_kwh, 3), round_half_even(avg_daily_kwh, 2)
    raw = F.lit(100.0) - F.lit(10.0) * F.try_divide(s, a)
    clipped = F.least(F.greatest(raw, F.lit(70.0)), F.lit(95.0))
    return F.when(s.isNull() | (a == 0), F.lit(None)).otherwise(F.floor(clipped + 0.5)).cast("int")


def summary_statistics(v: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Headline figures per meter with peak hour, weekday and month and the efficiency score.

    The peaks come from ``cells`` (see ``hour_cells``) if they are given.
    """
    base = v.groupBy("meter_id").agg(
        F.sum(E()).alias("total_kwh"),
        F.count_distinct(F.to_date("ts")).alias("days"),
        F.avg(E()).alias("mean_kwh"), F.max(E()).alias("max_kwh"), F.min(E()).alias("min_kwh"),
        F.stddev_samp(E()).alias("std_kwh"), F.count(F.lit(1)).alias("records"))
    cells = calendar_cells(v if cells is None else cells)
    peaks = (_peak(cells, "_h", "peak_hour")
             .join(_peak(cells, "_d", "_dow"), "meter_id")
             .join(_peak(cells, "_mo", "_month"), "meter_id"))
    out = base.join(peaks, "meter_id").withColumn(
        "avg_daily_kwh", F.col("total_kwh") / F.col("days"))
    return out.select(
        "meter_id", "total_kwh", "days", "avg_daily_kwh", "mean_kwh", "max_kwh", "min_kwh",
        "std_kwh", "records", "peak_hour", hour_label(F.col("peak_hour")).alias("peak_hour_label"),
        day_name(F.col("_dow")).alias("peak_day"), month_name(F.col("_month")).alias("peak_month"),
        efficiency_score(F.col("std_kwh"), F.col("avg_daily_kwh")).alias("efficiency_score"))


def _appliance_long(v: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(a).alias(a) for a in APPLIANCES] + [F.count(a).alias("n_" + a) for a in APPLIANCES]
    wide = v.groupBy(*keys).agg(*sums)
    stack = F.explode(F.array(*[
        F.struct(F.lit(a).alias("appliance"), F.col(a).alias("kwh"), F.col("n_" + a).alias("_n"),
                 F.lit(i).alias("_pos"))
        for i, a in enumerate(APPLIANCES)]))
    return (wide.select(*keys, stack.alias("_s")).select(*keys, "_s.*")
            .filter(F.col("_n") > 0).drop("_n"))


def appliance_breakdown(v: DataFrame) -> DataFrame:
    """Energy per reported appliance and its share of the meter's appliance total."""
    long = _appliance_long(v, ["meter_id"])
    total = F.sum("kwh").over(Window.partitionBy("meter_id"))
    return long.select("meter_id", "appliance", "kwh",
                       F.when(total == 0, F.lit(None)).otherwise(F.col("kwh") * 100.0 / total)
                       .alias("share_pct"))


def appliance_monthly(v: DataFrame) -> DataFrame:
    """Energy per appliance per month number (years pooled)."""
    long = _appliance_long(v.withColumn("month", F.month("ts")), ["meter_id", "month"])
    return long.select("meter_id", "month", "appliance", "kwh")


def hourly_rollup(v: DataFrame) -> DataFrame:
    """Per meter, date and hour: energy sum, reading count, largest and smallest reading."""
    return v.groupBy("meter_id", F.to_date("ts").alias("date"), F.hour("ts").alias("hour")).agg(
        F.sum(E()).alias("kwh"), F.count(F.lit(1)).alias("readings"),
        F.max(E()).alias("max_kwh"), F.min(E()).alias("min_kwh"))


def fleet_daily_usage(v: DataFrame, meters: DataFrame) -> DataFrame:
    """Daily energy, reporting meters and readings per region (null for unregistered meters).

    The per-meter-day partial aggregate is joined to the small meters table, so the join
    sees one row per meter and day instead of one per reading.
    """
    per_meter_day = v.groupBy("meter_id", F.to_date("ts").alias("date")).agg(
        F.sum(E()).alias("kwh"), F.count(F.lit(1)).alias("readings"))
    regions = meters.select("meter_id", "region").dropDuplicates(["meter_id"])
    joined = per_meter_day.join(regions, "meter_id", "left")
    return joined.groupBy("region", "date").agg(
        F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("meters_reporting"),
        F.sum("readings").alias("readings"))


def fleet_scorecard(v: DataFrame, meters: DataFrame, default_rate: float = 6.5,
                    months: int = 12) -> DataFrame:
    """One line per registered meter: usage, days covered and monthly bill at its own tariff."""
    usage = v.groupBy("meter_id").agg(
        F.sum(E()).alias("_kwh"), F.count_distinct(F.to_date("ts")).alias("_days"))
    out = meters.select("meter_id", "region", "tariff_per_kwh").join(usage, "meter_id", "left")
    total = F.coalesce(F.col("_kwh"), F.lit(0.0))
    days = F.coalesce(F.col("_days"), F.lit(0)).cast("bigint")
    rate = F.coalesce(F.col("tariff_per_kwh"), F.lit(default_rate))
    return out.select(
        "meter_id", "region", total.alias("total_kwh"), days.alias("days"),
        F.when(days == 0, F.lit(None)).otherwise(total / days).alias("avg_daily_kwh"),
        rate.alias("rate"), (total / F.lit(float(months)) * rate).alias("monthly_cost"))


def monthly_bill(v: DataFrame, meters: DataFrame, default_rate: float = 6.5) -> DataFrame:
    """Energy and bill per meter and calendar month (year and month), at the meter's own tariff.

    Unlike the pooled monthly chart, months of different years stay apart; meters absent
    from the register, or without a tariff, are billed at the default rate.
    """
    per_month = v.groupBy("meter_id", F.date_trunc("month", "ts").cast("date").alias("month_start")).agg(
        F.sum(E()).alias("kwh"), F.count_distinct(F.to_date("ts")).alias("days"))
    rates = meters.select("meter_id", "tariff_per_kwh").dropDuplicates(["meter_id"])
    out = per_month.join(rates, "meter_id", "left")
    rate = F.coalesce(F.col("tariff_per_kwh"), F.lit(default_rate))
    return out.select("meter_id", "month_start", "kwh", "days", rate.alias("rate"), (F.col("kwh") * rate).alias("bill"))


def approx_usage_quantiles(v: DataFrame, accuracy: int = 10000) -> DataFrame:
    """1st, 50th and 99th percentiles of each meter's readings from a bounded-memory sketch."""
    q = F.percentile_approx(E(), [0.01, 0.5, 0.99], accuracy)
    out = v.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("meter_id", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p99"))


def approx_active_meters(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting meters per day by HyperLogLog++, with exact reading counts."""
    return v.groupBy(F.to_date("ts").alias("date")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("active_meters"),
        F.count(F.lit(1)).alias("readings"))
