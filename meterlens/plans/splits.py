"""Time-ordered splits, expanding folds and training-only standardisation.

Splits cut each meter's series by position, never shuffling, so that every held-out
row lies after the rows a model learns from.  Positions come from
``operators.series.with_positions``, which never puts a whole meter in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.operators import series


def cut(n: Column, fraction: float) -> Column:
    """floor(n x fraction) in binary double arithmetic (90 x 0.7 floors to 62)."""
    return F.floor(n.cast("double") * F.lit(float(fraction)))


def split_label(pos: Column, n: Column, cuts: Sequence[float] = (0.8, 0.9)) -> Column:
    return (F.when(pos < cut(n, cuts[0]), "train").when(pos < cut(n, cuts[1]), "validation")
            .otherwise("test"))


def chrono_split(v: DataFrame, cuts: Sequence[float] = (0.8, 0.9)) -> DataFrame:
    """Train, validation and test by position in each meter's (ts, seq, reading_id) order."""
    p = series.with_positions(v.select("reading_id", "meter_id", "ts", "seq"))
    return p.select("reading_id", "meter_id", F.col("pos").alias("position"),
                    split_label(F.col("pos"), F.col("n"), cuts).alias("split"))


def time_folds(v: DataFrame, folds: int = 3) -> DataFrame:
    """Expanding folds: fold k tests block k of the last ``folds`` blocks of n // (folds + 1) rows."""
    p = series.with_positions(v.select("reading_id", "meter_id", "ts", "seq"))
    b = F.floor(F.col("n") / F.lit(folds + 1))
    roles = []
    for k in range(1, folds + 1):
        start = F.col("n") - F.lit(folds + 1 - k) * b
        role = (F.when(F.col("pos") < start, "train")
                .when(F.col("pos") < start + b, "test"))
        roles.append(F.struct(F.lit(k).alias("fold"), role.alias("role")))
    out = p.filter(b > 0).select("reading_id", "meter_id",
                                 F.explode(F.filter(F.array(*roles), lambda r: r["role"].isNotNull())).alias("_f"))
    return out.select("reading_id", "meter_id", F.col("_f.fold").alias("fold"), F.col("_f.role").alias("role"))


def fit_scaler(df: DataFrame, columns: Sequence[str], train: Column) -> dict[str, tuple[float, float]]:
    """Mean and population std of each column over training rows; std 1 when 0 or undefined.

    Returns a small dict (two numbers per column), like fitting any scaler.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(F.when(train, F.col(c))).alias(f"m_{c}"),
                 F.stddev_pop(F.when(train, F.col(c))).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {}
    for c in columns:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        stats[c] = (m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0)
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "") -> DataFrame:
    return df.withColumns({f"{prefix}{c}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def standardize(v: DataFrame, columns: Sequence[str] = ("energy_kwh", "temperature_c", "humidity_pct"),
                train_fraction: float = 0.8) -> DataFrame:
    """Centre and scale with statistics from training rows only, pooled over meters."""
    p = series.with_positions(v.select("reading_id", "meter_id", "ts", "seq", *columns))
    train = F.col("pos") < cut(F.col("n"), train_fraction)
    stats = fit_scaler(p, columns, train)
    out = apply_scaler(p, stats, prefix="z_")
    return out.select("reading_id", "meter_id", *[f"z_{c}" for c in columns])
