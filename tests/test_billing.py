"""Bills of the month under way and of months that changed, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlens.operators.usage import daily_usage
from meterlens.plans import billing

READINGS = "reading_id long, meter_id string, ts timestamp, energy_kwh double, received_at timestamp, seq long"


@pytest.fixture(scope="module")
def meters(spark):
    return spark.createDataFrame([("a", 2.0), ("b", None)], "meter_id string, tariff_per_kwh double")


def days(first: dt.date, n: int, kwh: float, meter: str):
    times = [dt.datetime.combine(first + dt.timedelta(days=i), dt.time(5)) for i in range(n)]
    return [(i, meter, t, kwh, t, i) for i, t in enumerate(times)]


def test_forecast_fills_the_rest_of_the_month(spark, meters):
    rows = (days(dt.date(2025, 1, 10), 23, 3.0, "a")        # ends on 1 February: 27 days are left
            + days(dt.date(2025, 1, 1), 31, 1.0, "b")       # ends with its month
            + days(dt.date(2025, 1, 1), 13, 1.0, "short"))  # too few days for a forecast
    found = billing.bill_forecast(daily_usage(spark.createDataFrame(rows, READINGS)), meters).orderBy("meter_id").collect()
    assert [(r.meter_id, r.month, r.used_kwh, r.rate) for r in found] == [
        ("a", dt.date(2025, 2, 1), 3.0, 2.0), ("b", dt.date(2025, 1, 1), 31.0, 6.5)]
    assert [r.expected_kwh for r in found] == pytest.approx([28 * 3.0, 31.0])
    assert [r.expected_cost for r in found] == pytest.approx([2 * 28 * 3.0, 6.5 * 31.0])


def test_only_late_readings_restate_a_bill(spark, meters):
    t, issue = dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 3)
    late = issue + dt.timedelta(microseconds=1)
    rows = [
        (1, "a", t, 5.0, issue, 1), (2, "a", t, 7.0, late, 0), (2, "a", t, 7.0, late, 0),       # corrected, delivered twice
        (3, "a", t, float("nan"), late, 9), (4, "a", None, 1.0, late, 9),                         # no values, so no corrections
        (5, "b", t, 5.0, issue, 1),                                                               # just in time
        (6, "c", dt.datetime(2024, 1, 1), 4.0, late, 1),                                          # nothing was there at issue
    ]
    found = billing.bill_restatement(spark.createDataFrame(rows, READINGS), meters).orderBy("meter_id").collect()
    assert [tuple(r) for r in found] == [
        ("a", dt.date(2025, 1, 1), 5.0, 7.0, 1, 10.0, 14.0), ("c", dt.date(2024, 1, 1), 0.0, 4.0, 1, 0.0, 26.0)]


def test_no_readings_no_bills(spark, meters):
    none = spark.createDataFrame([], READINGS)
    assert billing.bill_forecast(daily_usage(none), meters).count() == 0
    assert billing.bill_restatement(none, meters).count() == 0


def test_restatement_moves_readings_once(spark, meters, tiny):
    rows = spark.read.parquet(f"{tiny}/readings.parquet")
    plan = billing.bill_restatement(rows, meters)._jdf.queryExecution().executedPlan().toString()
    # Readings by meter and time; then sums per meter and month; then the tariffs' own exchanges.
    assert sum("Exchange hashpartitioning(meter_id" in line and "ts" in line for line in plan.splitlines()) == 1
