"""Table maintenance: merges are order-independent and idempotent, rollups rewrite only touched
dates, the upload store keeps each meter's newest upload and resumes without doubling."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlens import jobs
from meterlens.operators import features
from meterlens.operators import readings as rd
from meterlens.operators.usage import hourly_rollup
from meterlens.plans import maintenance
from meterlens.session import fresh_folder
from meterlens.sources import tables, uploads
from meterlens.streaming import readings as streams


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_is_order_independent_and_idempotent(spark, sf001):
    raw = tables.readings(spark, sf001)
    cut = raw.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early, late = raw.filter(F.col("received_at") <= cut), raw.filter(F.col("received_at") > cut)
    cols = ["meter_id", "ts", "reading_id", "received_at", "versions"]
    expected = _rows(rd.merge_versions(raw), cols)
    a, b = fresh_folder(spark, "merge-a"), fresh_folder(spark, "merge-b")
    maintenance.merge_readings(early, a)
    forward = _rows(maintenance.merge_readings(late, a), cols)
    maintenance.merge_readings(late, b)
    backward = _rows(maintenance.merge_readings(early, b), cols)
    again = _rows(maintenance.merge_readings(late, b), cols)
    assert forward == expected and backward == expected and again == expected


def test_merging_reads_a_first_batch_once(spark, tiny):
    raw, read = tables.readings(spark, tiny), spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    batch, table = raw.mapInPandas(counted, raw.schema), fresh_folder(spark, "merge-once")
    maintenance.merge_readings(batch, table)
    assert read.value == raw.count()
    # Later batches are read once more, for the dates whose history they touch.
    maintenance.merge_readings(batch, table)
    assert read.value == 3 * raw.count()


def test_merging_keeps_odd_readings(spark):
    """Made-up readings: repeated rows, a correction, and missing times, meters and values."""
    day, hour = dt.datetime(2025, 1, 1), dt.timedelta(hours=1)
    held = [(1, "a", 0, day, day, 1.0), (1, "a", 0, day, day, 1.0), (2, "a", 1, None, day, 2.0), (3, None, 2, day, day, 3.0),
            (4, "a", 3, day + hour, day, None), (5, "b", 4, day + 30 * hour, day, float("nan"))]
    later = [(6, "a", 5, day, day + hour, None), (7, "a", 6, day + hour, day - hour, 7.0)]
    schema, table = "reading_id long, meter_id string, seq long, ts timestamp, received_at timestamp, energy_kwh double", fresh_folder(spark, "merge-odd")
    cols = ["meter_id", "ts", "reading_id", "energy_kwh", "versions"]
    maintenance.merge_readings(spark.createDataFrame(held, schema), table)
    for _ in range(2):
        found = maintenance.merge_readings(spark.createDataFrame(later, schema), table)
        assert sorted(str(tuple(r[c] for c in cols)) for r in found.collect()) == sorted(map(str, [
            ("a", day, 6, None, 2), ("a", day + hour, 4, None, 2), ("b", day + 30 * hour, 5, float("nan"), 1), (None, day, 3, 3.0, 1)]))


def test_rollup_rewrites_only_dates_with_new_readings(spark, sf001):
    raw = tables.readings(spark, sf001)
    cut = raw.agg(F.percentile_approx("received_at", 0.8)).first()[0]
    table = fresh_folder(spark, "rollup")
    maintenance.update_hourly_rollup(raw.filter(F.col("received_at") <= cut), table)
    data = os.path.join(table.replace("file:", ""), "data")
    before = {d: os.path.getmtime(os.path.join(data, d)) for d in os.listdir(data) if d.startswith("date=")}
    out = maintenance.update_hourly_rollup(raw, table)
    cols = ["meter_id", "date", "hour", "kwh", "readings", "max_kwh", "min_kwh"]
    expected = _rows(hourly_rollup(rd.valid_readings(raw)), cols)
    got = _rows(out, cols)
    assert len(got) == len(expected)
    assert all(g[:3] == e[:3] and abs(g[3] - e[3]) < 1e-9 and g[4:] == e[4:] for g, e in zip(got, expected))
    touched = {f"date={d}" for (d,) in rd.valid_readings(raw.filter(F.col("received_at") > cut))
               .select(F.to_date("ts")).distinct().collect()}
    after = {d: os.path.getmtime(os.path.join(data, d)) for d in os.listdir(data) if d.startswith("date=")}
    unchanged = [d for d in before if d not in touched]
    assert unchanged and all(after[d] == before[d] for d in unchanged)


def test_an_empty_newer_upload_hides_nothing_and_uploads_replace_deliveries(spark, tmp_path):
    """Made-up readings of two meters and three uploads for one of them, the last one without rows."""
    start = dt.datetime(2025, 3, 1)
    delivered = [(i, "ab"[i % 2], i, start, start, 1.0 + i, None, None, *[None] * 6) for i in range(6)]
    spark.createDataFrame(delivered, tables.READINGS_SCHEMA).write.parquet(f"{tmp_path}/readings.parquet")
    ups = [(n, "a", "x.csv", start + dt.timedelta(days=n), 9) for n in (1, 2, 3)]
    spark.createDataFrame(ups, "upload_id long, meter_id string, file_name string, uploaded_at timestamp, byte_size long").write.parquet(f"{tmp_path}/uploads.parquet")
    texts = {1: ["datetime,energy_kwh", "2025-01-01 00:00,9"], 3: ["datetime,energy_kwh", "?,?"],
             2: [" DateTime ,Energy_kWh, AC_kwh,temperature_c,humidity_pct", "2025-01-01 00:00,4,2,?,50", "2025-01-02 00:00,6,x,7"]}
    lines = [(u, n, line) for u, text in texts.items() for n, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "upload_id long, line_no long, line string").write.parquet(f"{tmp_path}/upload_lines.parquet")
    found = {(r.source, r.source_id, r.seq): r for r in jobs.upload_to_analysis(spark, str(tmp_path)).collect()}
    assert sorted(found) == [("delivered", i, i) for i in (1, 3, 5)] + [("upload", 2, 2), ("upload", 2, 3)]
    first, second = found["upload", 2, 2], found["upload", 2, 3]
    assert first.humidity_pct == 50 and first.temperature_c is not None and second.temperature_c == 7
    assert first.ac_kwh + first.lighting_kwh + first.kitchen_kwh + first.fan_kwh + first.entertainment_kwh + first.other_kwh == pytest.approx(4)
    assert first.ac_kwh > second.ac_kwh * 4 / 6
    usage = jobs.daily_usage(spark, jobs.uploaded_data_dir(spark, str(tmp_path))).collect()
    assert sorted((r.meter_id, str(r.date), r.kwh) for r in usage) == [("a", "2025-01-01", 4), ("a", "2025-01-02", 6), ("b", "2025-03-01", 12)]


def test_features_are_computed_once_for_the_same_readings(spark, tiny, tmp_path, monkeypatch):
    table = str(tmp_path / "readings.parquet")
    raw = tables.readings(spark, tiny)
    meter = raw.where(raw.energy_kwh > 0).groupBy("meter_id").count().where("count between 300 and 9000").first().meter_id
    raw.where(raw.meter_id == meter).write.parquet(table)
    held = jobs.training_table(spark, str(tmp_path))
    compute = features.all_features
    monkeypatch.setattr(features, "all_features", lambda v: 1 / 0)
    assert jobs.align_features(spark, str(tmp_path)).count() == held.count() > 0
    # Further readings make a new table; the result held before can still be read.
    raw.where(raw.meter_id == meter).limit(1).write.mode("append").parquet(table)
    with pytest.raises(ZeroDivisionError):
        jobs.training_table(spark, str(tmp_path))
    monkeypatch.setattr(features, "all_features", compute)
    assert jobs.training_table(spark, str(tmp_path)).count() == held.count()


def test_validation_splits_clean_and_quarantine(spark, sf001):
    raw = tables.readings(spark, sf001)
    base = fresh_folder(spark, "validate")
    status = maintenance.validate_and_split(raw, tables.meters(spark, sf001), f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean")
    quarantine = spark.read.parquet(f"{base}/quarantine")
    n_ids = raw.select("reading_id").distinct().count()
    assert status.count() == n_ids == clean.count() + quarantine.count()
    assert clean.join(quarantine, "reading_id").count() == 0
    assert quarantine.filter(F.col("status") == "ok").count() == 0
    assert clean.filter(F.col("ts").isNull() | F.isnan("energy_kwh") | F.col("energy_kwh").isNull()).count() == 0


def test_load_fails_without_any_time(spark):
    # Made-up readings whose times are all missing.
    rows = [(1, "m", 0, None, None, 1.0, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, tables.READINGS_SCHEMA)
    with pytest.raises(ValueError, match="parsable time"):
        maintenance.load_readings(df, fresh_folder(spark, "canonical"))


def test_hourly_stream_sends_late_rows_aside(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    pd.read_parquet(os.path.join(sf001, "readings.parquet")).to_parquet(src / "readings.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    hours = streams.hourly_usage(spark, str(src), out, ck)
    v = rd.valid_readings(tables.readings(spark, sf001))
    deadline = F.date_trunc("hour", "ts") + F.expr("INTERVAL 49 HOURS")
    late_ids = {r.reading_id for r in v.filter(F.col("received_at") > deadline).select("reading_id").collect()}
    got_late = {r.reading_id for r in spark.read.parquet(f"{out}/late").select("reading_id").collect()}
    assert late_ids and got_late == late_ids
    counted = v.filter(F.col("received_at") <= deadline).count()
    assert hours.agg(F.sum("readings")).first()[0] == counted
