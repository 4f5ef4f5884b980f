"""Row positions and bounded row-counted windows over each meter's series.

The analyses count frames in rows ("the 24 previous readings"), per meter, in
``(ts, seq, reading_id)`` order.  A plain ``Window.partitionBy("meter_id")`` would send a
meter's whole history to one task; a feeder meter can hold a large share of all rows,
so that task would not fit.  Every window here runs over a bounded partition instead:

* ``with_positions`` numbers each meter's rows 0..n-1 without a per-meter task: rows are
  counted per meter and day by a partial aggregate, a running sum over that small table
  gives each day's offset, and a row_number inside the ``(meter_id, day)`` partition
  completes the position.
* ``bucketed`` copies positioned rows into position buckets of ``bucket_rows`` and, as
  read-only halo rows, into the neighbouring bucket when they lie within ``lookback``
  rows before it (or ``lookahead`` rows after).  Frames reaching at most that far see the
  same rows as over the whole series.
* ``framed`` does both from raw rows, in the same way at every size.

Windows use ``bucket_window()`` and keep the ``_own`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators.readings import READING_ORDER

KEY = "meter_id"
# Values of an integer order column that are numbered together; a time column goes by days.
CHUNK_VALUES = 1 << 16
# Rows per window bucket; halos add lookback / bucket_rows extra rows.
BUCKET_ROWS = 4096


def _chunk(df: DataFrame, col: str) -> Column:
    if isinstance(df.schema[col].dataType, T.IntegralType):
        return F.floor(F.col(col) / CHUNK_VALUES)
    return F.to_date(col)


def with_positions(df: DataFrame, order: Sequence[str] = READING_ORDER, key: str = KEY) -> DataFrame:
    """Add ``pos`` (0-based rank in ``order`` within the key) and ``n`` (rows of the key).

    ``order`` must be a total order within a key; its first column must be a time, date
    or integer column, whose days or stretches of values are numbered one by one.
    """
    tagged = df.withColumn("_chunk", _chunk(df, order[0]))
    counts = tagged.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    whole = Window.partitionBy(key)
    before = whole.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_chunk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(whole).alias("n"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    pos = F.col("_off") + F.row_number().over(in_chunk) - 1
    ranked = tagged.join(offsets, [key, "_chunk"]).withColumn("pos", pos.cast("long"))
    return ranked.select(*df.columns, "n", "pos")


def bucketed(df: DataFrame, lookback: int, lookahead: int = 0, key: str = KEY,
             bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Copy positioned rows into position buckets with halos (adds the window columns).

    For inputs that already carry ``pos`` (for example a series stitched from two
    parts); ``framed`` does the same from raw rows.
    """
    if lookback > bucket_rows or lookahead > bucket_rows:
        raise ValueError("halo larger than a bucket")
    out = _sub_buckets(df, F.col("pos"), F.lit(True), lookback, lookahead, bucket_rows)
    start = F.greatest(F.lit(0), F.col("_bucket") * F.lit(bucket_rows) - F.lit(lookback))
    return out.withColumn("_part", F.lit(0)).withColumn("_start", start.cast("long"))


def _sub_buckets(df: DataFrame, index: Column, own: Column, lookback: int, lookahead: int,
                 bucket_rows: int) -> DataFrame:
    """Explode rows into buckets of ``bucket_rows`` consecutive indexes, copying the last
    ``lookback`` rows of a bucket into the next and the first ``lookahead`` into the previous."""
    home = F.floor(index / F.lit(bucket_rows))
    first = F.greatest(F.lit(0), F.floor((index - F.lit(lookahead)) / F.lit(bucket_rows)))
    last = F.floor((index + F.lit(lookback)) / F.lit(bucket_rows))
    return (df.withColumn("_bucket", F.explode(F.sequence(first, last)))
            .withColumn("_own", own & (F.col("_bucket") == home)))


def framed(df: DataFrame, lookback: int, lookahead: int = 0, order: Sequence[str] = READING_ORDER,
           key: str = KEY, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Rows ready for frames reaching ``lookback`` rows back and ``lookahead`` ahead.

    Adds ``pos``, ``n``, ``_own`` (the copy to keep) and the columns of ``bucket_window()``.
    """
    return bucketed(with_positions(df, order, key), lookback, lookahead, key, bucket_rows)


def bucket_window(key: str = KEY) -> Window:
    """Window over one bucket of a meter's series (halo rows included), in series order."""
    return Window.partitionBy(key, "_part", "_bucket").orderBy("pos")


def ewm_previous(col: str, span: int, lookback: int, key: str = KEY,
                 bucket_rows: int = BUCKET_ROWS) -> Column:
    """Exponentially weighted mean of the previous values, the current value excluded.

    Row 0 has none, row 1 takes value 0, later rows ``(1-a) ewm[i-1] + a x[i-1]`` with
    ``a = 2 / (span + 1)``.  Unrolled, ``ewm[i] = r^(i-1) x0 + sum_j a r^(i-1-j) x_j``
    (``r = 1 - a``), a running sum of ``x_j r^-j`` scaled back by ``r^(i-1)``; exponents
    are taken relative to the middle of the bucket so they stay within double range.
    Buckets after the first start their recursion at the first halo row, an error of
    ``r^lookback`` relative to the value, below 1e-14 for the halos used here.
    """
    a = 2.0 / (span + 1)
    log_r = math.log(1.0 - a)
    t = (F.col("pos") - F.col("_start")).cast("double")
    centre = (bucket_rows + lookback) / 2.0
    if (bucket_rows + lookback) * -log_r / 2.0 > 650:
        raise ValueError("bucket too long for this span")
    weight = F.when(t == 0, F.lit(1.0)).otherwise(F.lit(a))
    term = F.col(col) * weight * F.exp(-(t - F.lit(centre)) * F.lit(log_r))
    running = F.sum(term).over(bucket_window(key).rowsBetween(Window.unboundedPreceding, -1))
    return running * F.exp((t - F.lit(1.0) - F.lit(centre)) * F.lit(log_r))
