"""Streams fed in arrival order across restarts end where the batch statement of their result ends."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from compare import duck, frames_match, run_sql

from meterlens.reference_sql import reference_sql
from meterlens.sources.tables import read_table
from meterlens.streaming import readings as streams


@pytest.fixture()
def landing(spark, data_root):
    """A fresh folder with the odd-rows tables, readings cut into four files by arrival time."""
    src = os.path.join(data_root, "sf0.001")
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    base = odd if os.path.isdir(odd) else src
    r = pd.read_parquet(os.path.join(base, "readings.parquet")).sort_values("received_at", kind="stable")
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    parts = [r.iloc[i * len(r) // 4:(i + 1) * len(r) // 4] for i in range(4)]
    for t in ("meters", "alert_settings"):
        pd.read_parquet(os.path.join(base, f"{t}.parquet")).to_parquet(os.path.join(folder, f"{t}.parquet"))
    return base, folder, parts


def _feed(folder, parts, upto):
    for i in range(upto):
        path = os.path.join(folder, f"readings-{i:03d}.parquet")
        if not os.path.exists(path):
            parts[i].to_parquet(path, index=False)


def _check(spark, base, name, got):
    expected = run_sql(duck(base), reference_sql(name))
    ok, msg = frames_match(got, expected, rel=1e-7, abs_tol=1e-9)
    assert ok, f"{name}: {msg}"


@pytest.mark.parametrize("name", ["stream_ingest_readings", "stream_hourly_usage", "stream_daily_alerts",
                                  "stream_hourly_alerts"])
def test_stream_restarts_match_batch(spark, landing, name):
    base, folder, parts = landing
    work = tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")
    out, ck = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    settings = read_table(spark, folder, "alert_settings")

    def run():
        if name == "stream_ingest_readings":
            return streams.ingest(spark, folder, out, ck)
        if name == "stream_hourly_usage":
            return streams.hourly_usage(spark, folder, out, ck)
        if name == "stream_daily_alerts":
            return streams.daily_alerts(spark, folder, settings, out, ck)
        return streams.hourly_alerts(spark, folder, settings, out, ck)

    _feed(folder, parts, 2)
    run()
    _feed(folder, parts, 4)
    first = run()
    second = run()
    if name == "stream_daily_alerts":
        # Only days whose 48-hour window closed before the last arrival are final.
        last_arrival = pd.concat(parts).received_at.max()
        watermark = last_arrival - pd.Timedelta(hours=1)
        expected = run_sql(duck(base), reference_sql(name))
        expected = expected[pd.to_datetime(expected.date) + pd.Timedelta(hours=72) < watermark]
        ok, msg = frames_match(first, expected, rel=1e-7, abs_tol=1e-9)
        assert ok, msg
    else:
        _check(spark, base, name, first)
    assert second.count() == first.count()


def test_daily_alerts_count_late_copies_once_without_state(spark):
    """Readings made up for the test: one copy comes a batch later, the last arrival closes the day."""
    folder, work = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    settings = spark.sql("SELECT 1L setting_id, 'm' meter_id, TIMESTAMP '2024-01-01' set_at, "
                         "10.0D daily_threshold_kwh, 5.0D hourly_threshold_kwh")
    first, copy = (1, "m", "2024-03-01 08:00", "2024-03-01 09:00", 7.0), (2, "m", "2024-03-01 10:00", "2024-03-01 11:00", 4.0)
    for i, rows in enumerate([[first, copy], [copy], [(3, "m", "2024-03-09 08:00", "2024-03-09 09:00", 1.0)]]):
        df = pd.DataFrame(rows, columns=["reading_id", "meter_id", "ts", "received_at", "energy_kwh"])
        df = df.astype({"ts": "datetime64[us]", "received_at": "datetime64[us]"})
        df.to_parquet(os.path.join(folder, f"readings-{i}.parquet"), index=False)
        alerts = streams.daily_alerts(spark, folder, settings, f"{work}/out", f"{work}/checkpoint").collect()
        assert [(str(a.date), a.total_kwh, a.severity) for a in alerts] == ([("2024-03-01", 11.0, "warning")] if i == 2 else [])
    assert not os.path.exists(f"{work}/checkpoint/state")
