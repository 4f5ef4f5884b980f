"""Session construction and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every meterlens job relies on: UTC wall-clock times, ANSI arithmetic,
# adaptive execution (runtime broadcast choice, skew-join splitting, partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "meterlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


WORK_CONF = "spark.meterlens.workDir"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for tables a job writes, under storage that the whole cluster shares.

    ``spark.checkpoint.dir`` names the shared folder, or else ``spark.meterlens.workDir``.
    With neither, a local session takes a folder in its warehouse; so does a cluster whose
    warehouse is on shared storage, while a machine-local warehouse is an error there.
    ``DataFrame.checkpoint()`` writes to the same place.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_CONF, None)
    sc = spark.sparkContext
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        local = warehouse.startswith("file:") or ":/" not in warehouse
        if local and not sc.master.startswith("local["):
            raise ValueError(f"the warehouse {warehouse} is on one machine only; name a shared folder in spark.checkpoint.dir")
        base = warehouse.rstrip("/") + "/meterlens-work"
        spark.conf.set(WORK_CONF, base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return "/".join([base.rstrip("/"), *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    For inputs that a job reads several times, such as the de-duplicated readings view
    behind counts, offsets and windows.  The written copy also cuts the lineage, so that
    what a lost executor held is read again rather than computed again.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the workspace for one run of a job."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])
