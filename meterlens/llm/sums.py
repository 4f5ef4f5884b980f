"""Running sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_before(rows: DataFrame, group: Sequence[str], bucket: str, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the earlier rows of the same group.

    ``bucket`` must never fall from one row of a group to the next.  Rows are sorted within
    their bucket only, and a table with one row for each bucket adds what lies before it,
    so that a group may hold any share of the rows.  No column may be null in ``group``.
    """
    totals = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    passed = F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return rows.join(totals, [*group, bucket]).withColumn(name, passed).drop("_offset")
