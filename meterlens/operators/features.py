"""Model features counted in readings: calendar, cyclical, lags, rolling, EWM, differences.

All frames of one call share one window specification over
``(meter_id, _bucket)`` ordered by ``pos``, so Spark evaluates every lag and frame in a
single sort and window pass per bounded bucket (see ``operators.series``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import add_calendar, cyclical
from meterlens.operators import series

LAGS = (1, 2, 3, 6, 12, 24, 48, 168)
ROLLING_MEANS = (3, 6, 12, 24, 48, 168)
ROLLING_STDS = (12, 24, 48, 168)
EWM_SPANS = (12, 24)
DIFFS = (1, 24)
# Rows carried before each bucket; 400 previous rows bound the EWM truncation below 1e-14.
EWM_LOOKBACK = 400

CALENDAR = ["hour", "day_of_week", "month", "day_of_year", "is_weekend"]
CYCLICAL = ["hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos"]
LAG_COLUMNS = [f"lag_{n}" for n in LAGS]
MEAN_COLUMNS = [f"rolling_{n}_mean" for n in ROLLING_MEANS]
STD_COLUMNS = [f"rolling_{n}_std" for n in ROLLING_STDS]
EWM_COLUMNS = [f"ewm_{s}" for s in EWM_SPANS]
DIFF_COLUMNS = [f"diff_{n}" for n in DIFFS]
# The feature list of the model-ready table, in model input order.
FEATURES = CALENDAR + CYCLICAL + LAG_COLUMNS + MEAN_COLUMNS + STD_COLUMNS + EWM_COLUMNS + DIFF_COLUMNS
WARM_UP = max(LAGS)


def cyclical_columns(df: DataFrame) -> DataFrame:
    """hour, month and weekday sine/cosine; expects hour, month and day_of_week columns."""
    cols = {}
    for name, src, period in (("hour", "hour", 24), ("month", "month", 12), ("dow", "day_of_week", 7)):
        cols[f"{name}_sin"], cols[f"{name}_cos"] = cyclical(F.col(src), period)
    return df.withColumns(cols)


def lag_exprs(value: str = "energy_kwh", lags=LAGS, diffs=DIFFS) -> dict:
    w = series.bucket_window()
    out = {f"lag_{n}": F.lag(value, n).over(w) for n in lags}
    for n in diffs:
        out[f"diff_{n}"] = F.lag(value, 1).over(w) - F.lag(value, 1 + n).over(w)
    return out


def rolling_exprs(value: str = "energy_kwh", means=ROLLING_MEANS, stds=ROLLING_STDS) -> dict:
    """Frames of the N previous rows, the current row excluded; mean null and std 0 until full.

    A frame is full exactly when the row's series position is at least N (the bucket
    halo supplies the rows before a bucket).  Means come from one running sum per
    bucket, ``(S[i-1] - S[i-1-N]) / N``, which costs the same for every N.  For frames of
    whole multiples of ``BASE`` rows the result holds the mean and squared deviations of
    each stretch of ``BASE`` rows, once for all frames; ``with_long_stds`` puts them together.
    """
    out = {}
    w = series.bucket_window()
    running = F.col(RUNNING)
    for n in means:
        before = F.lag(running, 1).over(w)
        start = F.coalesce(F.lag(running, n + 1).over(w), F.lit(0.0))
        out[f"rolling_{n}_mean"] = F.when(F.col("pos") >= n, (before - start) / F.lit(float(n)))
    for n in stds:
        if n % BASE:
            std = F.stddev_samp(value).over(w.rowsBetween(-n, -1))
            out[f"rolling_{n}_std"] = F.when(F.col("pos") >= n, std).otherwise(F.lit(0.0))
        else:
            out |= {f"{c}_{k}": F.lag(c, k).over(w) if k else F.col(c)
                    for k in range(0, n, BASE) for c in (BASE_MEAN, BASE_SQUARES)}
    return out


def with_long_stds(df: DataFrame, stds=ROLLING_STDS) -> DataFrame:
    """Add the standard deviations of long frames, from the stretches that ``rolling_exprs`` gives.

    The squared deviations of stretches that lie one after another add up, with the squared
    distances of their means.  Unlike differences of running squares this loses no digits where
    readings are large and vary little, and equal readings give exactly 0.  Each frame's mean is
    a column of its own: written out at every use, it would make the generated code too long to compile.
    """
    frames = {n: range(0, n, BASE) for n in stds if n % BASE == 0}
    means, out = {}, {}
    for n, ks in frames.items():
        mean = F.col(f"{BASE_MEAN}_of_{n}")
        means[f"{BASE_MEAN}_of_{n}"] = sum((F.col(f"{BASE_MEAN}_{k}") for k in ks), F.lit(0.0)) / F.lit(float(len(ks)))
        squares = F.lit(0.0)
        for k in ks:
            away = F.col(f"{BASE_MEAN}_{k}") - mean
            squares = squares + (F.col(f"{BASE_SQUARES}_{k}") + F.lit(float(BASE)) * away * away)
        out[f"rolling_{n}_std"] = F.when(F.col("pos") >= n, F.sqrt(squares / F.lit(n - 1.0))).otherwise(F.lit(0.0))
    df = df.withColumns(means)
    return df.withColumns(out).drop(*[c for c in df.columns if c.startswith((BASE_MEAN, BASE_SQUARES))])


def ewm_exprs(value: str = "energy_kwh", spans=EWM_SPANS, lookback: int = EWM_LOOKBACK) -> dict:
    return {f"ewm_{s}": series.ewm_previous(value, s, lookback) for s in spans}


RUNNING = "_running_sum"
# Rows of the short frames that longer ones are put together from, with their mean and squared deviations.
BASE = 24
BASE_MEAN, BASE_SQUARES = "_base_mean", "_base_squares"


def windowed(rows: DataFrame, exprs: dict, lookback: int, value: str = "energy_kwh",
             positioned: bool = False) -> DataFrame:
    """Evaluate window expressions over framed series (see ``series.framed``), one row each.

    ``positioned`` inputs already carry ``pos`` and ``n`` and are bucketed by position.
    The running sum of ``value`` within each bucket, and the mean and squared deviations of
    the ``BASE`` previous rows, are added first for the rolling expressions; Spark leaves
    out those that no expression uses.
    """
    b = series.bucketed(rows, lookback) if positioned else series.framed(rows, lookback)
    running = F.sum(value).over(series.bucket_window().rowsBetween(Window.unboundedPreceding, 0))
    base = series.bucket_window().rowsBetween(-BASE, -1)
    b = b.withColumns({RUNNING: running, BASE_MEAN: F.avg(value).over(base),
                       BASE_SQUARES: F.var_samp(value).over(base) * F.lit(BASE - 1.0)})
    return b.withColumns(exprs).filter(F.col("_own")).drop("_bucket", "_own", RUNNING, BASE_MEAN, BASE_SQUARES)


def lag_features(v: DataFrame) -> DataFrame:
    p = v.select("reading_id", "meter_id", "ts", "seq", "energy_kwh")
    out = windowed(p, lag_exprs(), max(max(LAGS), 1 + max(DIFFS)))
    return out.select("reading_id", "meter_id", *LAG_COLUMNS, *DIFF_COLUMNS)


def rolling_window_features(v: DataFrame) -> DataFrame:
    p = v.select("reading_id", "meter_id", "ts", "seq", "energy_kwh")
    out = with_long_stds(windowed(p, rolling_exprs(), max(ROLLING_MEANS + ROLLING_STDS)))
    return out.select("reading_id", "meter_id", *MEAN_COLUMNS, *STD_COLUMNS)


def ewm_features(v: DataFrame) -> DataFrame:
    p = v.select("reading_id", "meter_id", "ts", "seq", "energy_kwh")
    out = windowed(p, ewm_exprs(), EWM_LOOKBACK)
    return out.select("reading_id", "meter_id", *EWM_COLUMNS)


def cyclical_features(v: DataFrame) -> DataFrame:
    out = cyclical_columns(add_calendar(v))
    return out.select("reading_id", "meter_id", "hour", "month", "day_of_week", *CYCLICAL)


def interaction_columns(df: DataFrame, default_temperature: float = 20.0) -> DataFrame:
    """Temperature (default when missing) times hour and times the weekend flag."""
    t = F.coalesce(F.col("temperature_c"), F.lit(default_temperature))
    return df.withColumns({"temp_x_hour": t * F.col("hour"),
                           "temp_x_weekend": t * F.col("is_weekend")})


def interaction_features(v: DataFrame) -> DataFrame:
    out = interaction_columns(add_calendar(v))
    return out.select("reading_id", "meter_id", "temp_x_hour", "temp_x_weekend")


def all_features(rows: DataFrame) -> DataFrame:
    """Every model feature for readings (reading_id, meter_id, ts, seq, energy_kwh), with pos and n."""
    exprs = {**lag_exprs(), **rolling_exprs(), **ewm_exprs()}
    out = with_long_stds(windowed(rows, exprs, EWM_LOOKBACK))
    return cyclical_columns(add_calendar(out, day_of_year=True))


def training_table(v: DataFrame, min_rows: int = 10) -> DataFrame:
    """Target plus all features, warm-up rows (position < 168) and too-short meters removed.

    Rows with position >= 168 have every feature; a meter keeps its rows only when at
    least ``min_rows`` of them remain, which ``n`` decides without another pass.
    """
    cols = v.select("reading_id", "meter_id", "ts", "seq", "energy_kwh")
    out = all_features(cols).filter((F.col("n") - WARM_UP >= min_rows) & (F.col("pos") >= WARM_UP))
    return out.select("reading_id", "meter_id", "ts", "energy_kwh", *FEATURES)


def features_with_history(v: DataFrame, cutoff, lookback: int = 24) -> DataFrame:
    """Features of readings received after ``cutoff``, seeded from earlier readings.

    Each meter's series is its history (received at or before the cutoff) in time order,
    followed by the new rows in time order.  Only the last ``lookback`` history rows can
    reach a new row's frame, so the rest of the history never enters the window.
    """
    cols = v.select("reading_id", "meter_id", "ts", "seq", "received_at", "energy_kwh")
    is_new = F.col("received_at") > F.lit(cutoff).cast("timestamp")
    hist = series.with_positions(cols.filter(~is_new))
    new = series.with_positions(cols.filter(is_new))
    hist_n = hist.select("meter_id", F.col("n").alias("_h")).distinct()
    new = (new.join(hist_n, "meter_id", "left")
           .withColumn("pos", F.col("pos") + F.coalesce(F.col("_h"), F.lit(0)))
           .drop("_h").withColumn("_new", F.lit(True)))
    hist = hist.filter(F.col("pos") >= F.col("n") - lookback).withColumn("_new", F.lit(False))
    series_rows = hist.unionByName(new)
    w = series.bucket_window()
    frame = w.rowsBetween(-24, -1)
    full = F.count("energy_kwh").over(frame) == 24
    exprs = {
        "lag_1": F.lag("energy_kwh", 1).over(w),
        "lag_24": F.lag("energy_kwh", 24).over(w),
        "rolling_24_mean": F.when(full, F.avg("energy_kwh").over(frame)),
        "rolling_24_std": F.when(full, F.stddev_samp("energy_kwh").over(frame)).otherwise(F.lit(0.0)),
    }
    out = windowed(series_rows, exprs, lookback, positioned=True).filter(F.col("_new"))
    return out.select("reading_id", "meter_id", "lag_1", "lag_24", "rolling_24_mean", "rolling_24_std")
