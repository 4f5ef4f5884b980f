"""Jobs that keep the readings tables: canonical load, validation split, merge, rollup, thinning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.operators import readings as rd
from meterlens.operators import series
from meterlens.operators.usage import hourly_rollup
from meterlens.session import materialize
from meterlens.sources import store, versions


def load_readings(raw: DataFrame, path: str) -> DataFrame:
    """Write the canonical readings table, replacing its contents; fail if no time parses."""
    rd.require_parsable_time(raw)
    return versions.write(rd.canonical_readings(raw), path)


def validate_and_split(raw: DataFrame, meters: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Classify readings, write ok rows to the clean table and the others to quarantine."""
    rows = versions.write(rd.classified_readings(raw, meters), f"{quarantine_path}-status")
    rows.filter(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(clean_path)
    rows.filter(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine_path)
    return rows.select("reading_id", "meter_id", "deliveries", "status", "late")


VERSION_COLUMNS = ["meter_id", "ts", "reading_id", "received_at", "seq", "energy_kwh"]


def merge_readings(batch: DataFrame, table: str) -> DataFrame:
    """Upsert a batch of readings into the current-version table keyed by (meter_id, ts).

    Every version ever seen is kept in ``<table>/versions`` (partitioned by date), so the
    current version and the version count are recomputed from the full history of the
    touched dates: merging is idempotent and independent of batch order, and an older
    version never replaces a newer one.  Only dates present in the batch are rewritten.
    The first batch has no history, so what it touches is the whole table.
    """
    spark = batch.sparkSession
    versions_path, current_path = f"{table}/versions", f"{table}/current"
    cands = (batch.filter(F.col("ts").isNotNull()).select(*VERSION_COLUMNS)
             .withColumn("date", F.to_date("ts")))
    touched = None
    if store.exists(spark, versions_path):
        touched = materialize(cands.select("date").distinct())
        cands = spark.read.parquet(versions_path).join(touched, "date", "left_semi").unionByName(cands)
    # Only versions that come from the table itself have to be written elsewhere first.
    store.replace_partitions(cands.dropDuplicates(["reading_id"]), versions_path, "date",
                             stage_root=None if touched is None else table)
    held = spark.read.parquet(versions_path)
    if touched is not None:
        held = held.join(touched, "date", "left_semi")
    store.replace_partitions(rd.merge_versions(held).withColumn("date", F.to_date("ts")), current_path, "date")
    return spark.read.parquet(current_path).drop("date")


def update_hourly_rollup(raw: DataFrame, table: str) -> DataFrame:
    """Maintain the (meter, date, hour) aggregate, rewriting only dates with new readings.

    Readings received after the last run's high-water mark name the dates to redo; each
    such date is recomputed from all its valid readings and its partition replaced.
    """
    spark = raw.sparkSession
    mark_path, data_path = f"{table}/_progress", f"{table}/data"
    v = rd.valid_readings(raw)
    mark = spark.read.parquet(mark_path).first()["received_at"] if store.exists(spark, mark_path) else None
    if mark is not None and store.exists(spark, data_path):
        fresh = raw.filter(F.col("received_at") > F.lit(mark))
        dates = rd.valid_readings(fresh).select(F.to_date("ts").alias("date")).distinct()
        v = v.join(dates, F.to_date(v["ts"]) == dates["date"], "left_semi")
    high = raw.agg(F.max("received_at").alias("received_at"))
    rollup = hourly_rollup(v)
    store.replace_partitions(rollup, data_path, "date")
    high.write.mode("overwrite").parquet(mark_path)
    return spark.read.schema(rollup.schema).parquet(data_path).select("meter_id", "date", "hour", "kwh", "readings", "max_kwh", "min_kwh")


def stride_sample(v: DataFrame, max_rows: int = 150_000) -> DataFrame:
    """Keep every floor(n / max_rows)-th reading of meters with more than ``max_rows`` rows.

    Rows are numbered 1..n per meter by (seq, reading_id) without a per-meter sort.
    """
    p = series.with_positions(v.select("reading_id", "meter_id", "seq", "ts", "energy_kwh"),
                              order=("seq", "reading_id"))
    step = F.floor(F.col("n") / F.lit(max_rows))
    keep = (F.col("n") <= max_rows) | (F.pmod(F.col("pos"), step) == 0)
    return p.filter(keep).select("reading_id", "meter_id", "seq", "ts", "energy_kwh")
