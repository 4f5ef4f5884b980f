"""Bills that look beyond a closed month: the month under way, and months that changed after their bill.

Meters that are missing from the register or have no tariff there are billed at a default rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.operators.readings import is_number
from meterlens.plans.forecast import PERIOD, holt_winters_daily

# Longest rest of a month, in days, after its first day.
REST_OF_MONTH = 30
DEFAULT_RATE = 6.5


def month_of(time: Column) -> Column:
    """First day of a date's or time's month."""
    return F.trunc(time, "month")


def with_rate(bills: DataFrame, meters: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Add each meter's own ``rate``."""
    rates = meters.select("meter_id", "tariff_per_kwh").dropDuplicates(["meter_id"])
    rated = bills.join(rates, "meter_id", "left")
    return rated.withColumn("rate", F.coalesce("tariff_per_kwh", F.lit(default_rate))).drop("tariff_per_kwh")


def bill_forecast(daily: DataFrame, meters: DataFrame, min_days: int = 2 * PERIOD) -> DataFrame:
    """Expected bill of the month in which each meter's last day lies.

    ``daily`` holds the totals of ``usage.daily_usage``; it is read twice.  The energy used so far
    is carried on to the end of the month by the daily forecast, in which no day counts below 0.
    Meters with fewer than ``min_days`` days have no forecast and no row.
    """
    months = daily.groupBy("meter_id", month_of(F.col("date")).alias("month")).agg(
        F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("days"))
    used = months.groupBy("meter_id").agg(
        F.max("month").alias("month"), F.max_by("kwh", "month").alias("used_kwh"), F.sum("days").alias("days"))
    used = used.filter(F.col("days") >= min_days).drop("days")
    ahead = holt_winters_daily(daily, REST_OF_MONTH, min_days)
    ahead = ahead.groupBy("meter_id", month_of(F.col("date")).alias("month")).agg(
        F.sum(F.greatest("forecast", F.lit(0.0))).alias("rest_kwh"))
    bills = with_rate(used.join(ahead, ["meter_id", "month"], "left"), meters)
    expected = F.col("used_kwh") + F.coalesce("rest_kwh", F.lit(0.0))
    return bills.select("meter_id", "month", "used_kwh", expected.alias("expected_kwh"), "rate",
                        (expected * F.col("rate")).alias("expected_cost"))


def bill_restatement(readings: DataFrame, meters: DataFrame, issue_hours: int = 48) -> DataFrame:
    """Monthly bills with readings that came after the bill: as issued and as they stand now.

    A bill goes out ``issue_hours`` after its month ends.  Of several readings of a meter at one
    time, the one received last counts: among those there at issue for the issued bill, among all
    for the current one.  Rows are dealt by meter and time once, which serves both the removal of
    re-deliveries and the choice among corrections, so a busy meter is spread over its times.
    """
    issue = F.add_months(month_of(F.col("ts")), 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(issue_hours))
    version = F.struct("received_at", "seq", "reading_id", "energy_kwh")
    known = F.col("received_at") <= issue
    rows = readings.filter(F.col("ts").isNotNull() & is_number("energy_kwh")).select(
        "meter_id", "ts", "reading_id", version.alias("now"), F.when(known, version).alias("then"), (~known).alias("late"))
    rows = rows.repartition("meter_id", "ts").dropDuplicates(["meter_id", "ts", "reading_id"])
    times = rows.groupBy("meter_id", "ts").agg(
        F.max("now").alias("now"), F.max("then").alias("then"), F.count_if("late").alias("late"))
    bills = times.groupBy("meter_id", month_of(F.col("ts")).alias("month")).agg(
        F.coalesce(F.sum("then.energy_kwh"), F.lit(0.0)).alias("issued_kwh"),
        F.sum("now.energy_kwh").alias("current_kwh"), F.sum("late").alias("late_readings"))
    bills = with_rate(bills.filter(F.col("late_readings") > 0), meters)
    return bills.select("meter_id", "month", "issued_kwh", "current_kwh", "late_readings",
                        (F.col("issued_kwh") * F.col("rate")).alias("issued_cost"),
                        (F.col("current_kwh") * F.col("rate")).alias("current_cost"))
