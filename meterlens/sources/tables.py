"""Readers for the meter tables.

Times are stored as zone-less wall-clock microseconds; they are read as
``timestamp_ntz`` and cast once to ``timestamp`` in the session zone (UTC), so the
instant equals the stored wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_COLUMNS = {"ts", "received_at", "installed_at", "uploaded_at", "set_at"}

APPLIANCES = ["ac_kwh", "lighting_kwh", "kitchen_kwh", "fan_kwh", "entertainment_kwh", "other_kwh"]

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("energy_kwh", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    *[T.StructField(a, T.DoubleType()) for a in APPLIANCES],
])


def normalise_times(df: DataFrame) -> DataFrame:
    """Cast zone-less time columns to session-zone timestamps."""
    casts = {f.name: F.col(f.name).cast("timestamp") for f in df.schema.fields
             if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(casts) if casts else df


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Stored times are zone-less wall-clock values read as UTC; calendar fields (hour, date)
    then equal the stored wall clock, with no daylight-saving gaps."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Bytes of a stored table for each shuffle partition, about, before small ones are joined together.
PARTITION_BYTES = 4 << 20
PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffled bytes up to which adaptive execution joins partitions for one task. They are compressed;
# removing copies or sorting them takes ten to thirty times as much memory.
TASK_BYTES = 8 << 20
TASK_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def spread_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles have enough partitions for the table at ``path``, and tasks small shares of it.

    A fixed number of partitions would make each task's share grow with the table.
    Adaptive execution joins small partitions together, so that a large number costs little;
    a larger one that the session has already is kept. So is a smaller share for each task.
    """
    share = spark.conf.get(TASK_BYTES_CONF)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(share) > TASK_BYTES:
        spark.conf.set(TASK_BYTES_CONF, str(TASK_BYTES))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    size = fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0
    now = spark.conf.get(PARTITIONS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if size > int(now) * PARTITION_BYTES:
        spark.conf.set(PARTITIONS_CONF, str(-(-size // PARTITION_BYTES)))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data folder as ``<base>/<name>.parquet``."""
    use_utc(spark)
    spread_shuffles(spark, table_path(base, name))
    return normalise_times(spark.read.parquet(table_path(base, name)))


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings")


def meters(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "meters")
