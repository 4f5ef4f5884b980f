"""Bucketed row windows equal whole-series windows; positions are exact; EWM matches pandas."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterlens.operators import series


def _series_df(spark, sizes, seed=7, ties=True):
    """Made-up readings for the tests: random steps (with equal times) and values per meter."""
    rng = random.Random(seed)
    rows, rid = [], 0
    base = dt.datetime(2025, 1, 1)
    for m, n in sizes.items():
        t = base
        for i in range(n):
            step = rng.choice([0, 60, 3600, 7200]) if ties else 3600
            t = t + dt.timedelta(seconds=step)
            rid += 1
            rows.append((m, rid, i % 3, t, float(rng.randint(0, 50)) / 8))
    return spark.createDataFrame(rows, "meter_id string, reading_id long, seq long, ts timestamp, energy_kwh double")


def test_positions_match_row_number(spark):
    df = _series_df(spark, {"a": 900, "b": 37, "hot": 3000})
    got = series.with_positions(df)
    w = Window.partitionBy("meter_id").orderBy("ts", "seq", "reading_id")
    expected = df.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))
    diff = got.select("reading_id", "pos").exceptAll(expected.select("reading_id", "pos"))
    assert diff.count() == 0
    counts = {r["meter_id"]: r["n"] for r in got.select("meter_id", "n").distinct().collect()}
    assert counts == {"a": 900, "b": 37, "hot": 3000}


@pytest.mark.parametrize("bucket_rows", [64, 200, 4096])
def test_bucketed_frames_match_whole_series(spark, bucket_rows):
    df = _series_df(spark, {"a": 700, "b": 5, "c": 130})
    p = series.with_positions(df)
    b = series.bucketed(p, lookback=30, lookahead=11, bucket_rows=bucket_rows)
    bw = series.bucket_window()
    got = (b.withColumns({
        "lag_30": F.lag("energy_kwh", 30).over(bw),
        "m": F.avg("energy_kwh").over(bw.rowsBetween(-12, 11)),
        "c": F.count("energy_kwh").over(bw.rowsBetween(-12, 11)),
    }).filter("_own").select("reading_id", "lag_30", "m", "c"))
    w = Window.partitionBy("meter_id").orderBy("pos")
    expected = p.select("reading_id", F.lag("energy_kwh", 30).over(w).alias("lag_30"),
                        F.avg("energy_kwh").over(w.rowsBetween(-12, 11)).alias("m"),
                        F.count("energy_kwh").over(w.rowsBetween(-12, 11)).alias("c"))
    g = got.toPandas().sort_values("reading_id").reset_index(drop=True)
    e = expected.toPandas().sort_values("reading_id").reset_index(drop=True)
    assert len(g) == len(e) == 835
    pd.testing.assert_frame_equal(g, e, check_exact=False, rtol=1e-12)


def test_rows_near_a_bucket_edge_are_copied_next_door(spark):
    rows = spark.range(9).select(F.lit("m").alias("meter_id"), F.col("id").alias("pos"))
    out = series.bucketed(rows, lookback=1, lookahead=2, bucket_rows=4)
    found = sorted((r._bucket, r.pos, r._own) for r in out.collect())
    assert found == sorted([(i // 4, i, True) for i in range(9)] + [(1, 3, False), (2, 7, False)]
                           + [(0, 4, False), (0, 5, False), (1, 8, False)])
    assert series.bucketed(rows.limit(0), lookback=1, bucket_rows=4).count() == 0


@pytest.mark.parametrize("span", [12, 24])
def test_ewm_matches_pandas_recursion(spark, span):
    df = _series_df(spark, {"a": 2500, "b": 3}, ties=False)
    p = series.with_positions(df)
    b = series.bucketed(p, lookback=400, bucket_rows=512)
    got = (b.withColumn("ewm", series.ewm_previous("energy_kwh", span, 400, bucket_rows=512))
           .filter("_own").select("meter_id", "pos", "ewm").toPandas()
           .sort_values(["meter_id", "pos"]).reset_index(drop=True))
    vals = p.select("meter_id", "pos", "energy_kwh").toPandas().sort_values(["meter_id", "pos"])
    expected = []
    for _, g in vals.groupby("meter_id", sort=True):
        shifted = g["energy_kwh"].shift(1)
        expected.extend(shifted.ewm(span=span, adjust=False).mean().tolist())
    exp = pd.Series(expected)
    assert got["ewm"].isna().tolist() == exp.isna().tolist()
    mask = exp.notna()
    assert ((got["ewm"][mask] - exp[mask]).abs() <= 1e-9 * (1 + exp[mask].abs())).all()


def test_ewm_small_case(spark):
    # Made-up values 13, 26, 39, 52 with span 12: null, 13, 15, 18.6923...
    rows = [("m", i, 0, dt.datetime(2025, 1, 1, i), v) for i, v in enumerate([13.0, 26.0, 39.0, 52.0])]
    df = spark.createDataFrame(rows, "meter_id string, reading_id long, seq long, ts timestamp, energy_kwh double")
    p = series.bucketed(series.with_positions(df), lookback=400)
    out = (p.withColumn("e", series.ewm_previous("energy_kwh", 12, 400)).filter("_own")
           .orderBy("pos").select("e").toPandas()["e"].tolist())
    assert pd.isna(out[0])
    assert out[1] == pytest.approx(13.0)
    assert out[2] == pytest.approx(15.0)
    assert out[3] == pytest.approx(18.692307692, rel=1e-9)


def test_positions_of_a_sparse_meter(spark):
    # Made-up meter with two readings ten years apart: one chunk, positions 0 and 1.
    rows = [("sparse", 1, 0, dt.datetime(2015, 1, 1), 1.0), ("sparse", 2, 1, dt.datetime(2025, 1, 1), 2.0)]
    df = spark.createDataFrame(rows, "meter_id string, reading_id long, seq long, ts timestamp, energy_kwh double")
    got = sorted((r.reading_id, r.pos, r.n) for r in series.with_positions(df).collect())
    assert got == [(1, 0, 2), (2, 1, 2)]


@pytest.mark.parametrize("bucket_rows", [40, 64, 4096])
def test_framed_matches_whole_series(spark, bucket_rows):
    df = _series_df(spark, {"a": 700, "b": 5, "c": 130, "d": 1})
    got = series.framed(df, lookback=30, lookahead=11, bucket_rows=bucket_rows)
    bw = series.bucket_window()
    got = (got.withColumns({
        "lag_30": F.lag("energy_kwh", 30).over(bw),
        "m": F.avg("energy_kwh").over(bw.rowsBetween(-12, 11)),
        "c": F.count("energy_kwh").over(bw.rowsBetween(-12, 11)),
    }).filter("_own").select("reading_id", "pos", "n", "lag_30", "m", "c"))
    w = Window.partitionBy("meter_id").orderBy("ts", "seq", "reading_id")
    exp = df.withColumns({"pos": (F.row_number().over(w) - 1).cast("long"),
                          "n": F.count(F.lit(1)).over(Window.partitionBy("meter_id"))})
    pw = Window.partitionBy("meter_id").orderBy("pos")
    exp = exp.select("reading_id", "pos", "n", F.lag("energy_kwh", 30).over(pw).alias("lag_30"),
                     F.avg("energy_kwh").over(pw.rowsBetween(-12, 11)).alias("m"),
                     F.count("energy_kwh").over(pw.rowsBetween(-12, 11)).alias("c"))
    g = got.toPandas().sort_values("reading_id").reset_index(drop=True)
    e = exp.toPandas().sort_values("reading_id").reset_index(drop=True)
    assert len(g) == len(e) == 836
    pd.testing.assert_frame_equal(g, e, check_exact=False, rtol=1e-12, check_dtype=False)


def test_framed_ewm_matches_recursion(spark):
    df = _series_df(spark, {"a": 2500, "b": 3}, ties=False)
    got = (series.framed(df, lookback=400, bucket_rows=512)
           .withColumn("e", series.ewm_previous("energy_kwh", 12, 400, bucket_rows=512))
           .filter("_own").select("reading_id", "e").toPandas().set_index("reading_id").e)
    vals = df.toPandas().sort_values(["meter_id", "ts", "seq", "reading_id"])
    ref = vals.groupby("meter_id")["energy_kwh"].transform(lambda s: s.shift(1).ewm(span=12, adjust=False).mean())
    ref = pd.Series(ref.to_numpy(), index=vals.reading_id.to_numpy()).loc[got.index]
    assert (ref.isna() == got.isna()).all()
    assert ((got - ref).abs().dropna() <= 1e-9 * (1 + ref.abs().dropna())).all()
