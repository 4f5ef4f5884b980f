"""Hand-computed cases for frame edges, ties, caps, gaps and zero denominators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlens.operators import  features, readings, resample, usage
from meterlens.plans import maintenance, splits
from meterlens.sources import uploads

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "reading_id long, meter_id string, seq long, ts timestamp, received_at timestamp, energy_kwh double"


def frame(spark, values, step_hours=1.0, start=T0, meter="m1", first_id=1):
    rows = [(first_id + i, meter, i, start + dt.timedelta(hours=step_hours * i), start + dt.timedelta(days=400),
             float(e) if e is not None else None) for i, e in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def daily_frame(spark, totals, start=T0):
    """One reading per day carrying the day's total."""
    return frame(spark, totals, step_hours=24, start=start)


def test_short_lines_are_padded_and_long_lines_dropped(spark):
    lines = spark.createDataFrame([(1, 1, "a,b,c"), (1, 2, "1,2,3"), (1, 3, "4,5"), (1, 4, "6,7,8,9"),
                                   (1, 5, "6,7,8,,9")], "upload_id long, line_no long, line string")
    got = {r.line_no: tuple(r.fields) for r in uploads.bad_line_filter(lines).collect()}
    assert got == {2: ("1", "2", "3"), 3: ("4", "5", None)}


@pytest.mark.parametrize("n,kept", [(19, 19), (20, 10), (25, 13)])
def test_stride_sample(spark, n, kept):
    assert maintenance.stride_sample(frame(spark, [1] * n), max_rows=10).count() == kept


def test_appliance_allocation_without_split(spark):
    df = frame(spark, [2.0]).withColumn("temperature_c", F.lit(None).cast("double")) \
        .withColumn("humidity_pct", F.lit(None).cast("double"))
    for a in ["ac_kwh", "lighting_kwh", "kitchen_kwh", "fan_kwh", "entertainment_kwh", "other_kwh"]:
        df = df.withColumn(a, F.lit(None).cast("double"))
    r = readings.canonical_readings(df).first()
    assert [r.ac_kwh, r.lighting_kwh, r.kitchen_kwh, r.fan_kwh, r.entertainment_kwh, r.other_kwh] == \
        pytest.approx([0.8, 0.3, 0.4, 0.2, 0.2, 0.1])


def test_hourly_buckets_mean_and_std(spark):
    rows = [(1, "m", 0, T0, T0, 1.0), (2, "m", 1, T0 + dt.timedelta(minutes=30), T0, 3.0),
            (3, "m", 2, T0 + dt.timedelta(hours=1), T0, 5.0)]
    out = resample.resample_readings_hourly(spark.createDataFrame(rows, SCHEMA)).orderBy("ts").collect()
    assert [r.energy_kwh for r in out] == [2.0, 5.0]
    assert out[0].energy_std == pytest.approx(1.41421356) and out[1].energy_std == 0.0


def test_gap_interpolation(spark):
    values = [None, 1.0] + [None] * 9 + [11.0, None, None]
    rows = [("m", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "meter_id string, ts timestamp, energy_kwh double")
    got = [r.energy_kwh for r in resample.interpolate_gaps(df, ["energy_kwh"]).orderBy("ts").collect()]
    assert got == [None, 1, 2, 3, 4, 5, 6, 7, None, None, None, 11, 11, 11]


def test_peak_hour_tie_takes_lowest_hour(spark):
    df = spark.createDataFrame([(1, "m", 0, T0.replace(hour=1), T0, 5.0), (2, "m", 1, T0.replace(hour=3), T0, 5.0),
                                (3, "m", 2, T0.replace(hour=2), T0, 1.0)], SCHEMA)
    assert usage.summary_statistics(df).first().peak_hour == 1


def test_rolling_frames_exclude_current_row(spark):
    exprs = features.rolling_exprs(means=(3,), stds=(3,))
    out = features.windowed(frame(spark, [1, 2, 3, 4]), exprs, 3).orderBy("pos").collect()
    assert [r.rolling_3_mean for r in out] == [None, None, None, 2.0]
    assert [r.rolling_3_std for r in out] == [0.0, 0.0, 0.0, 1.0]


def test_chrono_split_uses_binary_products(spark):
    out = splits.chrono_split(frame(spark, [1] * 90), cuts=(0.70, 0.85)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 62, "validation": 14, "test": 14}


def test_spread_of_large_readings_that_vary_little(spark):
    """Made-up readings near a million; where they are equal, their spread is exactly 0."""
    import datetime as dt

    import numpy as np

    from meterlens.operators import features

    x = 1e6 + np.random.default_rng(0).integers(0, 9, 700) * 1e-3
    x[250:450] = 1e6
    start = dt.datetime(2025, 1, 1)
    rows = [(i, "m", i, start + dt.timedelta(hours=i), float(e)) for i, e in enumerate(x)]
    v = spark.createDataFrame(rows, "reading_id long, meter_id string, seq long, ts timestamp, energy_kwh double")
    found = features.rolling_window_features(v).orderBy("reading_id").toPandas()
    for n in features.ROLLING_STDS:
        want = [np.std(x[i - n : i] - 1e6, ddof=1) if i >= n else 0 for i in range(700)]
        assert np.allclose(found[f"rolling_{n}_std"], want, rtol=1e-6, atol=0)
