"""Streaming jobs over readings as they arrive.

The stream is read from a folder of Parquet files in arrival (``received_at``) order.
Re-deliveries are identical rows, so de-duplication keys on (reading_id, received_at)
under a watermark on ``received_at``: the state for a reading is dropped once arrival
time has moved past it, which keeps state bounded.

Jobs that maintain keyed results (hourly usage, daily alerts, per-reading alerts)
write each micro-batch to its own ``batch=<id>`` folder with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it; with the
checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.functions.numeric import is_number
from meterlens.operators.alerts import DAILY_CRITICAL, HOURLY_CRITICAL, settings_by_day
from meterlens.operators.readings import distinct_readings
from meterlens.sources import store
from meterlens.sources.tables import normalise_times, use_utc

LATENESS = dt.timedelta(hours=48)
DEDUP_DELAY = "1 hour"


def read_stream(spark: SparkSession, folder: str, table: str = "readings", schema=None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``.

    The table is a folder ``<table>.parquet`` of part files, or files named ``<table>*.parquet``.
    """
    use_utc(spark)
    path, files = f"{folder.rstrip('/')}/{table}.parquet", {}
    if not store.is_folder(spark, path):
        path, files = folder, {"pathGlobFilter": f"{table}*.parquet"}
    if schema is None:
        schema = spark.read.options(**files).parquet(path).schema
    return normalise_times(spark.readStream.schema(schema).options(**files).parquet(path))


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each reading_id once; copies share received_at, so state expires with arrival time."""
    return (stream.withWatermark("received_at", DEDUP_DELAY)
            .dropDuplicates(["reading_id", "received_at"]))


def ingest(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Append de-duplicated readings to ``table``; rows with bad values are kept unchanged."""
    q = (deduplicated(read_stream(spark, source)).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(table))
    q.awaitTermination()
    return spark.read.parquet(table)


def _batch_writer(out: str, parts: dict):
    """A foreachBatch function writing each named part of a batch to ``<out>/<part>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, select in parts.items():
            select(batch).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        batch.unpersist()
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The row of each key from the highest batch that wrote it."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch")


# --- hourly usage ---------------------------------------------------------------------

def hourly_usage(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Hourly energy per meter, updated as readings arrive; readings arriving more than 48 hours
    after their hour ends go to ``<out>/late``.

    ``<out>/updates`` holds what each batch adds to its hours, so that no state is kept for
    them; an hour gets no more once arrival time passes its deadline."""
    s = deduplicated(read_stream(spark, source))
    s = s.filter(F.col("ts").isNotNull() & is_number("energy_kwh")).select(
        "meter_id", F.date_trunc("hour", "ts").alias("hour_start"), "reading_id", "energy_kwh", "received_at")
    in_time = F.col("received_at") <= F.col("hour_start") + F.lit(dt.timedelta(hours=1) + LATENESS)
    keys = ["meter_id", "hour_start"]
    writer = _batch_writer(out, {
        "updates": lambda b: b.filter(in_time).groupBy(*keys).agg(
            F.sum("energy_kwh").alias("kwh"), F.count(F.lit(1)).alias("readings")),
        "late": lambda b: b.filter(~in_time),
    })
    q = (s.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/updates").groupBy(*keys).agg(
        F.sum("kwh").alias("kwh"), F.sum("readings").alias("readings"))


# --- daily alerts ---------------------------------------------------------------------

OPEN_READINGS = "reading_id long, meter_id string, date date, energy_kwh double"


def daily_alerts(spark: SparkSession, source: str, settings: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Daily totals finalised 48 hours after each day ends, alerted against the user's
    threshold in force that day; each alert is written once, in the batch that finalises it.

    Each batch writes the latest arrival so far to ``<out>/arrival`` and the readings of the days
    that aren't final to ``<out>/open_readings``; the next batch goes on from there.  Copies of a
    reading belong to the same day, so they are removed when its day is added up, and no state
    is kept for readings of final days."""
    s = read_stream(spark, source).select("reading_id", "meter_id", "ts", "energy_kwh", "received_at")
    deadline = F.col("date").cast("timestamp") + F.lit(dt.timedelta(days=1) + LATENESS)

    def is_final(latest: dt.datetime | None) -> Column:
        # Copies of a reading may trail by DEDUP_DELAY; only arrivals before that are complete.
        return F.coalesce(deadline < F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {DEDUP_DELAY}"), F.lit(False))

    def alerts(final: DataFrame) -> DataFrame:
        with_setting = settings_by_day(final, settings)
        t = F.col("_in_force.daily_threshold_kwh")
        hit = with_setting.filter(t.isNotNull() & (F.col("total_kwh") > t))
        return hit.select("meter_id", "date", "total_kwh", t.alias("threshold"),
                          F.when(F.col("total_kwh") > DAILY_CRITICAL * t, "critical").otherwise("warning")
                          .alias("severity"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrival = batch.agg(F.max("received_at").alias("received_at"))
        counted = (batch.filter(F.col("ts").isNotNull() & is_number("energy_kwh"))
                   .withColumn("date", F.to_date("ts")).filter(F.col("received_at") <= deadline)
                   .select("reading_id", "meter_id", "date", "energy_kwh"))
        if batch_id > 0:
            before = session.read.parquet(f"{out}/arrival/batch={batch_id - 1}")
            counted = counted.filter(~is_final(before.first()["received_at"])).unionByName(
                session.read.schema(OPEN_READINGS).parquet(f"{out}/open_readings/batch={batch_id - 1}"))
            arrival = arrival.unionByName(before).agg(F.max("received_at").alias("received_at"))
        arrival.write.mode("overwrite").parquet(f"{out}/arrival/batch={batch_id}")
        final = is_final(session.read.parquet(f"{out}/arrival/batch={batch_id}").first()["received_at"])
        distinct_readings(counted.filter(~final)).write.mode("overwrite").parquet(
            f"{out}/open_readings/batch={batch_id}")
        totals = (distinct_readings(counted.filter(final))
                  .groupBy("meter_id", "date").agg(F.sum("energy_kwh").alias("total_kwh"))).persist()
        alerts(totals).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        totals.unpersist()

    q = (s.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_per_key(spark, f"{out}/alerts", ["meter_id", "date"])


# --- per-reading alerts ---------------------------------------------------------------

def thresholds_at(readings: DataFrame, settings: DataFrame, column: str = "hourly_threshold_kwh") -> DataFrame:
    """Attach the threshold in force at each reading's time: the latest change with
    set_at <= ts (higher setting_id on ties).

    Each change is valid from its set_at until the next change.  Closed spans are
    spread over the days they touch and matched on (meter_id, date), so a busy meter's
    readings spread over many join keys; each meter's open last span is matched on
    meter_id alone.  Every reading matches at most one span.
    """
    w = Window.partitionBy("meter_id").orderBy("set_at", "setting_id")
    spans = settings.select("meter_id", "set_at", F.col(column).alias("threshold"),
                            F.lead("set_at").over(w).alias("until"))
    closed = (spans.filter(F.col("until").isNotNull())
              .withColumn("date", F.explode(F.sequence(F.to_date("set_at"), F.to_date("until")))))
    r = readings.withColumn("date", F.to_date("ts"))
    in_closed = (r.join(closed, ["meter_id", "date"])
                 .filter((F.col("set_at") <= F.col("ts")) & (F.col("ts") < F.col("until"))))
    open_spans = spans.filter(F.col("until").isNull()).drop("until")
    in_open = r.join(open_spans, "meter_id").filter(F.col("set_at") <= F.col("ts"))
    cols = [*readings.columns, "threshold"]
    return in_closed.select(*cols).unionByName(in_open.select(*cols))


def hourly_alerts(spark: SparkSession, source: str, settings: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Alert on each arriving reading above the per-reading threshold in force at its time."""
    s = deduplicated(read_stream(spark, source))
    s = s.filter(F.col("ts").isNotNull() & is_number("energy_kwh")).select(
        "reading_id", "meter_id", "ts", F.col("energy_kwh").alias("value"))

    def alerts(batch: DataFrame) -> DataFrame:
        hit = thresholds_at(batch, settings).filter(
            F.col("threshold").isNotNull() & (F.col("value") > F.col("threshold")))
        return hit.select("reading_id", "meter_id", "ts", "value", "threshold",
                          F.when(F.col("value") > HOURLY_CRITICAL * F.col("threshold"), "critical")
                          .otherwise("warning").alias("severity"))

    q = (s.writeStream.foreachBatch(_batch_writer(out, {"alerts": alerts}))
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_per_key(spark, f"{out}/alerts", ["reading_id"])
