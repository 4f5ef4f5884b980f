"""Forecasts against plain loops, and their structural laws."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from meterlens import jobs


def loop_holt_winters(y, a, b, c, period=7):
    """Additive Holt-Winters written as a plain loop (level, trend, season)."""
    level = sum(y[:period]) / period
    trend = (sum(y[period:2 * period]) / period - level) / period
    season = [y[j] - level for j in range(period)]
    sse = 0.0
    for t in range(period, len(y)):
        s_prev = season[t - period]
        sse += (y[t] - (level + trend + s_prev)) ** 2
        new_level = a * (y[t] - s_prev) + (1 - a) * (level + trend)
        season.append(c * (y[t] - level - trend) + (1 - c) * s_prev)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
    return sse, level, trend, season


def loop_fit(y):
    grid = [round(0.1 * i, 1) for i in range(1, 10)]
    best = None
    for a, b, c in itertools.product(grid, grid, grid):
        sse, lvl, tr, s = loop_holt_winters(y, a, b, c)
        if best is None or sse < best[0]:
            best = (sse, a, b, c, lvl, tr, s)
    return best


def _daily(folder):
    r = pd.read_parquet(os.path.join(folder, "readings.parquet"))
    r = r.drop_duplicates("reading_id")
    r = r[r.ts.notna() & r.energy_kwh.notna()]
    r["date"] = pd.to_datetime(r.ts).dt.date
    return r.groupby(["meter_id", "date"])["energy_kwh"].sum().reset_index()


def test_holt_winters_job_matches_loop(spark, sf001):
    daily = _daily(sf001)
    got = jobs.holt_winters_fit(spark, sf001).toPandas()
    for meter, g in daily.groupby("meter_id"):
        y = g.sort_values("date")["energy_kwh"].tolist()
        rows = got[got.meter_id == meter].sort_values("h")
        if len(y) < 14:
            assert rows.empty
            continue
        sse, a, b, c, lvl, tr, s = loop_fit(y)
        assert rows.alpha.iloc[0] == a and rows.beta.iloc[0] == b and rows.gamma.iloc[0] == c
        expected = [lvl + h * tr + s[len(y) - 7 + (h - 1) % 7] for h in range(1, 15)]
        assert np.allclose(rows.forecast.to_numpy(), expected, rtol=1e-9, atol=1e-9)
        last = g["date"].max()
        assert list(rows.date) == [last + dt.timedelta(days=h) for h in range(1, 15)]


def test_backtest_matches_loop(spark, sf001):
    daily = _daily(sf001)
    got = jobs.forecast_backtest(spark, sf001).toPandas().set_index("meter_id")
    for meter, g in daily.groupby("meter_id"):
        y = g.sort_values("date")["energy_kwh"].tolist()
        n, k = len(y), math.floor(len(y) * 0.8)
        if k < 14 or k == n:
            assert meter not in got.index
            continue
        _, a, b, c, lvl, tr, s = loop_fit(y[:k])
        f = np.array([lvl + h * tr + s[k - 7 + (h - 1) % 7] for h in range(1, n - k + 1)])
        err = np.array(y[k:]) - f
        row = got.loc[meter]
        assert row.train_days == k and row.test_days == n - k
        assert row.mae == pytest.approx(np.abs(err).mean(), rel=1e-9)
        assert row.rmse == pytest.approx(math.sqrt((err ** 2).mean()), rel=1e-9)


def test_daily_forecast_is_floored_and_stored(spark, sf001):
    out = jobs.forecast_daily(spark, sf001).toPandas()
    assert (out.predicted_kwh >= 0).all()
    assert set(out.method) == {"holt_winters"}
    assert out.groupby("meter_id").size().eq(14).all()


def test_lookback_forecast_shape(spark, sf001):
    out = jobs.forecast_lookback(spark, sf001).toPandas()
    daily = _daily(sf001)
    long_enough = {m for m, g in daily.groupby("meter_id") if len(g) >= 15}
    assert set(out.meter_id) == long_enough
    assert out.groupby("meter_id").size().eq(14).all()
    assert (out.predicted_kwh >= 0).all()
    assert out.test_mae_kwh.dropna().ge(0).all()
