"""Properties and brute-force checks for queries without a SQL statement of their result."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from compare import duck, frames_match, run_sql

from meterlens import jobs
from meterlens.operators import resample
from meterlens.reference_sql import reference_sql


def _valid(folder):
    r = pd.read_parquet(os.path.join(folder, "readings.parquet")).drop_duplicates("reading_id")
    return r[r.ts.notna() & r.energy_kwh.notna()].copy()


def test_isolation_flags_two_percent_in_the_tails(spark, sf001):
    flags = jobs.isolation_anomalies(spark, sf001).toPandas()
    v = _valid(sf001)
    joined = flags.merge(v[["reading_id", "energy_kwh"]], on="reading_id")
    assert len(joined) == len(v)
    for meter, g in joined.groupby("meter_id"):
        if len(g) < 500:
            continue
        share = g.iso_anomaly.mean()
        assert 0.01 <= share <= 0.03, (meter, share)
        lo, hi = np.percentile(g.energy_kwh, [10, 90])
        flagged = g[g.iso_anomaly]
        assert ((flagged.energy_kwh < lo) | (flagged.energy_kwh > hi)).all()
        assert g.score.between(0, 1).all()
    again = jobs.isolation_anomalies(spark, sf001).toPandas()
    assert again.set_index("reading_id").iso_anomaly.equals(flags.set_index("reading_id").iso_anomaly.loc[
        again.reading_id])


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_usage_quantiles(spark, sf001).toPandas().set_index("meter_id")
    for meter, g in _valid(sf001).groupby("meter_id"):
        e = np.sort(g.energy_kwh.to_numpy())
        n = len(e)
        row = got.loc[meter]
        assert row.n == n and row.p01 <= row.p50 <= row.p99
        for q, val in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.nonzero(e == val)[0]
            assert len(ranks) and np.min(np.abs(ranks + 1 - q * n)) <= 0.01 * n + 1


def test_approx_active_meters_within_five_percent(spark, sf001):
    got = jobs.approx_active_meters(spark, sf001).toPandas().set_index("date")
    v = _valid(sf001)
    v["date"] = pd.to_datetime(v.ts).dt.date
    exact = v.groupby("date").agg(m=("meter_id", "nunique"), n=("reading_id", "size"))
    assert set(got.index) == set(exact.index)
    for d, row in exact.iterrows():
        assert abs(got.loc[d, "active_meters"] - row.m) <= 0.05 * row.m + 1e-9
        assert got.loc[d, "readings"] == row.n


def test_features_with_history_brute_force(spark, tiny):
    v = _valid(tiny)
    cutoff = v.received_at.quantile(0.7)
    got = jobs.features_with_history(spark, tiny, cutoff=cutoff.to_pydatetime()).toPandas().set_index("reading_id")
    rows = []
    for meter, g in v.groupby("meter_id"):
        hist = g[g.received_at <= cutoff].sort_values(["ts", "seq", "reading_id"])
        new = g[g.received_at > cutoff].sort_values(["ts", "seq", "reading_id"])
        s = pd.concat([hist, new])
        e = s.energy_kwh.reset_index(drop=True)
        prev = e.shift(1)
        frame_mean = prev.rolling(24).mean()
        frame_std = prev.rolling(24).std().fillna(0.0)
        for i in range(len(hist), len(s)):
            rows.append((s.reading_id.iloc[i], prev.iloc[i], e.shift(24).iloc[i], frame_mean.iloc[i], frame_std.iloc[i]))
    assert len(rows) == len(got)
    for rid, l1, l24, m, sd in rows:
        r = got.loc[rid]
        for a, b in ((r.lag_1, l1), (r.lag_24, l24), (r.rolling_24_mean, m), (r.rolling_24_std, sd)):
            assert (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_sensor_preprocess_brute_force(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "sensor_minutes.parquet"))
    got = resample.sensor_export_preprocess(spark.createDataFrame(raw)).toPandas()
    cols = ["global_active_power", *resample.SENSOR_MEASURES]

    def num(s):
        s = s.astype("string").str.strip()
        return pd.to_numeric(s.where(~s.str.lower().isin(["?", "", "nan"])), errors="coerce")

    out = []
    for meter, g in raw.groupby("meter_id"):
        ts = pd.to_datetime(g.date.str.strip() + " " + g.time.str.strip(), format="%d/%m/%Y %H:%M:%S", errors="coerce")
        d = pd.DataFrame({c: num(g[c]) for c in cols}).assign(ts=ts.values).dropna(subset=["ts"])
        if d.empty:
            continue
        hourly = d.set_index("ts").resample("h")
        h = pd.DataFrame({"energy_kwh": hourly.global_active_power.mean(),
                          "energy_std": hourly.global_active_power.std().fillna(0.0),
                          "energy_max": hourly.global_active_power.max(), "energy_min": hourly.global_active_power.min(),
                          **{f"{c}_mean": hourly[c].mean() for c in resample.SENSOR_MEASURES}})
        for c in h.columns:
            if c != "energy_std":
                h[c] = h[c].interpolate(limit=6)
        h = h[h.energy_kwh.notna() & (h.energy_kwh > 0)]
        p1, p99 = np.percentile(h.energy_kwh, [1, 99])
        dd = p99 - p1
        h["was_capped"] = (h.energy_kwh < p1 - 1.5 * dd) | (h.energy_kwh > p99 + 1.5 * dd)
        h["energy_kwh"] = h.energy_kwh.clip(max(0, p1 - 1.5 * dd), p99 + 1.5 * dd)
        out.append(h.assign(meter_id=meter).reset_index())
    expected = pd.concat(out)
    assert len(got) == len(expected)
    m = got.merge(expected, on=["meter_id", "ts"], suffixes=("", "_x"))
    assert len(m) == len(expected)
    for c in ["energy_kwh", "energy_std", "energy_max", "energy_min", "voltage_mean", "sub_metering_3_mean"]:
        assert np.allclose(m[c].astype(float), m[c + "_x"].astype(float), rtol=1e-9, atol=1e-12, equal_nan=True), c
    assert (m.was_capped == m.was_capped_x).all()
