"""Tables the jobs keep: partition-wise replacement, existence checks, progress markers.

Tables are Parquet folders partitioned by a key column.  Replacing a subset of
partitions uses Spark's dynamic partition overwrite, so only the partitions present
in the new data are rewritten.  When new partitions are computed from the same
table, they are first staged in a fresh folder so the table is never read while it
is being overwritten.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_PER_PARTITION = 4


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for the dataset a job reads."""
    base = os.path.basename(data_dir.rstrip("/")) or "data"
    return f"{base}-{hashlib.sha1(data_dir.encode()).hexdigest()[:8]}"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def replace_partitions(df: DataFrame, path: str, partition_col: str, stage_root: str | None = None) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for.

    With ``stage_root`` the rows are written to a new folder under it first and copied
    from there, which allows ``df`` to depend on the table being replaced.
    """
    spark = df.sparkSession
    source = df
    stage = None
    if stage_root is not None:
        stage = f"{stage_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
        df.write.parquet(stage)
        source = spark.read.parquet(stage)
    # A partition's rows meet in a few tasks, so that it gets a few files however many tasks write.
    salt = F.pmod(F.xxhash64(*[c for c, kind in source.dtypes if not kind.startswith("map")]), F.lit(FILES_PER_PARTITION))
    source = source.repartition(F.col(partition_col), salt)
    (source.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    if stage is not None:
        remove_own(spark, stage)
