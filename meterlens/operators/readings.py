"""The readings view every analysis starts from, and the jobs that clean readings.

Readings arrive with whole-row re-deliveries (same ``reading_id``), missing times,
missing or NaN energy, negatives and corrections (a new ``reading_id`` for an existing
meter and time).  ``valid_readings`` is the view the analyses share: one row per
``reading_id`` with a time and a usable energy value; negatives and corrections stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import add_calendar, expected_humidity, seasonal_temperature
from meterlens.functions.numeric import is_number, round_half_even
from meterlens.sources.tables import APPLIANCES

# Default share of energy of each appliance, in the order ac, lighting, kitchen, fan,
# entertainment, other, used when a reading lacks the appliance split.
APPLIANCE_SHARES = [0.40, 0.15, 0.20, 0.10, 0.10, 0.05]

# Total order of a meter's readings: time, then input position, then delivery id.
READING_ORDER = ("ts", "seq", "reading_id")


def valid_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id with ts set and energy_kwh neither null nor NaN.

    Re-deliveries are identical rows, so any copy may stand for the reading; the filter
    runs before the de-duplicating shuffle so bad rows never cross the network.  The key
    includes meter_id (equal in every copy) so that the remaining columns are all
    fixed-width and the de-duplication runs as a hash aggregate rather than a sort.
    """
    return distinct_readings(readings.filter(F.col("ts").isNotNull() & is_number("energy_kwh")))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id, whatever its values.

    Rows are dealt out by id before copies are removed.  Most ids occur once, so looking for
    copies within each file first would find few and hold all of the file's rows in memory.
    """
    key = ["reading_id", "meter_id"]
    return readings.repartition(*key).dropDuplicates(key)


def fill_weather(df: DataFrame) -> DataFrame:
    """Impute missing temperature from the seasonal cycle and humidity from temperature."""
    doy, hour = F.dayofyear("ts"), F.hour("ts")
    temp = F.coalesce(F.col("temperature_c"), round_half_even(seasonal_temperature(doy, hour), 1))
    df = df.withColumn("temperature_c", temp)
    hum = F.coalesce(F.col("humidity_pct"), round_half_even(expected_humidity(F.col("temperature_c")), 1))
    return df.withColumn("humidity_pct", hum)


def allocate_appliances(df: DataFrame, shares=APPLIANCE_SHARES) -> DataFrame:
    """Complete the appliance split so that the six appliances sum to energy_kwh.

    A reading with every appliance present is left alone.  Otherwise each missing
    appliance takes ``max(0, e x share)`` and all six are rescaled to sum to ``e``
    (a zero sum scales by 1).
    """
    e = F.col("energy_kwh")
    any_missing = F.lit(False)
    for a in APPLIANCES:
        any_missing = any_missing | F.col(a).isNull()
    filled = {a: F.coalesce(F.col(a), F.greatest(F.lit(0.0), e * F.lit(s)))
              for a, s in zip(APPLIANCES, shares)}
    df = df.withColumn("_any_missing", any_missing).withColumns(
        {a: F.when(F.col("_any_missing"), c).otherwise(F.col(a)) for a, c in filled.items()})
    total = sum((F.col(a) for a in APPLIANCES[1:]), F.col(APPLIANCES[0]))
    factor = F.when(total == 0, F.lit(1.0)).otherwise(F.try_divide(e, total))
    return df.withColumns(
        {a: F.when(F.col("_any_missing"), F.col(a) * factor).otherwise(F.col(a)) for a in APPLIANCES}
    ).drop("_any_missing")


CANONICAL_COLUMNS = ["reading_id", "meter_id", "seq", "ts", "energy_kwh", "hour", "day_of_week",
                     "month", "is_weekend", "temperature_c", "humidity_pct", *APPLIANCES]


def canonical_readings(readings: DataFrame) -> DataFrame:
    """Valid readings with calendar fields, imputed weather and a complete appliance split."""
    return completed(valid_readings(readings)).select(*CANONICAL_COLUMNS)


def completed(v: DataFrame) -> DataFrame:
    """Readings with calendar fields added and missing weather and appliances filled in."""
    return allocate_appliances(fill_weather(add_calendar(v)))


def require_parsable_time(readings: DataFrame) -> None:
    """Fail when no reading carries a time: nothing downstream could be computed."""
    if readings.filter(F.col("ts").isNotNull()).limit(1).count() == 0:
        raise ValueError("no reading has a parsable time")


def classified_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Each distinct reading_id with all its columns, its status, deliveries and lateness.

    Copies of a reading share their meter and time, and so do the readings that supersede it.
    Rows are therefore dealt out once by meter and time; copies and later versions are then
    found where the rows are, without another shuffle.
    """
    # Readings without a time supersede none, so each is spread out as a group of its own.
    alone = F.when(F.col("ts").isNull(), F.col("reading_id"))
    place = ["meter_id", "ts", "_alone"]
    others = [c for c in readings.columns if c not in ("reading_id", *place)]
    per_id = (readings.withColumn("_alone", alone).repartition(*place)
              .groupBy(*place, "reading_id")
              .agg(F.count(F.lit(1)).cast("int").alias("deliveries"), *[F.first(c).alias(c) for c in others]))
    order_key = F.struct("received_at", "seq")
    per_id = per_id.withColumn("_latest", F.max(order_key).over(Window.partitionBy(*place)))
    superseded = F.col("ts").isNotNull() & (order_key < F.col("_latest"))
    known = meters.select("meter_id").distinct().withColumn("_known", F.lit(True))
    per_id = per_id.join(known, "meter_id", "left")
    status = (F.when(F.col("ts").isNull(), "no_time")
              .when(~is_number("energy_kwh"), "no_energy")
              .when(F.col("_known").isNull(), "unknown_meter")
              .when(F.col("energy_kwh") < 0, "negative")
              .when(superseded, "superseded")
              .otherwise("ok"))
    late = F.coalesce(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS"), F.lit(False))
    return per_id.select(*readings.columns, status.alias("status"), "deliveries", late.alias("late"))


def validate_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Classify each distinct reading_id as ok or rejected with the first reason that applies."""
    return classified_readings(readings, meters).select("reading_id", "meter_id", "deliveries", "status", "late")


def merge_versions(candidates: DataFrame) -> DataFrame:
    """One current version per (meter_id, ts): latest received_at, then seq, then reading_id.

    ``candidates`` may repeat rows and may hold versions from any number of batches; the
    result does not depend on their order, so merging is idempotent.
    """
    c = candidates.filter(F.col("ts").isNotNull())
    per_id = c.groupBy("meter_id", "ts", "reading_id").agg(
        F.max(F.struct("received_at", "seq", "energy_kwh")).alias("_v"))
    latest = F.max(F.struct(F.col("_v.received_at"), F.col("_v.seq"), F.col("reading_id"),
                            F.col("_v.energy_kwh")))
    merged = per_id.groupBy("meter_id", "ts").agg(
        latest.alias("_best"), F.count(F.lit(1)).cast("int").alias("versions"))
    return merged.select(
        "meter_id", "ts", F.col("_best.reading_id").alias("reading_id"),
        F.col("_best.received_at").alias("received_at"),
        F.col("_best.energy_kwh").alias("energy_kwh"), "versions")


def data_quality_report(readings: DataFrame) -> DataFrame:
    """Per meter counts of re-deliveries, missing values, negatives, corrections, late rows and hour gaps."""
    rows = readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("rows"))
    d = distinct_readings(readings)
    e = F.col("energy_kwh")
    per_meter = d.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("ts").isNull()).alias("no_time"),
        F.count_if(e.isNull() | F.isnan(e)).alias("bad_energy"),
        F.count_if(e < 0).alias("negative"),
        F.count_if(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS")).alias("late"),
        F.count("ts").alias("_with_ts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    times = d.filter(F.col("ts").isNotNull()).groupBy("meter_id").agg(
        F.count_distinct("ts").alias("_distinct_ts"),
        F.count_distinct(F.date_trunc("hour", "ts")).alias("_hours_held"))
    out = rows.join(per_meter, "meter_id").join(times, "meter_id", "left")
    span_hours = F.floor((F.unix_micros(F.date_trunc("hour", "last_ts"))
                          - F.unix_micros(F.date_trunc("hour", "first_ts"))) / F.lit(3_600_000_000)) + 1
    return out.select(
        "meter_id", "rows", "readings", "no_time", "bad_energy", "negative", "late",
        (F.col("_with_ts") - F.coalesce(F.col("_distinct_ts"), F.lit(0))).alias("corrections"),
        "first_ts", "last_ts",
        F.when(F.col("first_ts").isNull(), F.lit(None).cast("bigint"))
        .otherwise(span_hours - F.col("_hours_held")).cast("bigint").alias("gap_hours"))
