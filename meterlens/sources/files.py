"""Uploaded files on storage, and the readings writer.

``read_upload_files`` turns `.csv` / `.txt` files into the two tables the upload jobs
read: one row per file (``uploads``) and one row per text line (``upload_lines``).
Each file is read whole into one row (uploads are bounded in size), so its lines keep
their order and number exactly, and lines are then split out with ``posexplode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOAD_SUFFIXES = (".csv", ".txt")


def read_upload_files(spark: SparkSession, paths: str | Sequence[str], meter_id: str | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """(uploads, upload_lines) for the given files or folders; other extensions are skipped.

    ``upload_id`` is derived from the file path; ``meter_id`` is the given one, else the
    file's parent folder name (one folder per meter).
    """
    raw = (spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
           .withColumn("path", F.input_file_name()))
    name = F.element_at(F.split("path", "/"), -1)
    raw = raw.filter(F.lower(name).endswith(UPLOAD_SUFFIXES[0]) | F.lower(name).endswith(UPLOAD_SUFFIXES[1]))
    folder = F.element_at(F.split("path", "/"), -2)
    files = raw.select(
        F.xxhash64("path").alias("upload_id"),
        (F.lit(meter_id) if meter_id is not None else folder).alias("meter_id"),
        name.alias("file_name"), F.current_timestamp().alias("uploaded_at"),
        F.octet_length("value").cast("bigint").alias("byte_size"), "value")
    uploads = files.drop("value")
    text = F.regexp_replace("value", "\n\\z", "")
    lines = files.select("upload_id", F.posexplode(F.split(text, "\n")).alias("_i", "line"))
    lines = lines.select("upload_id", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")
    return uploads, lines


def write_readings(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the readings at ``path`` as Parquet, or as comma-separated text with a header."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def read_readings_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read readings written by ``write_readings(..., fmt='csv')`` with their schema."""
    return spark.read.option("header", "true").schema(schema).csv(path)
