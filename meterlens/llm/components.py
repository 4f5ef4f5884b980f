"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.session import workspace


def connected(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b``, comparable values of one type.  Edges with a
    null end and loops are left out, repeated edges count once.  Each turn points every
    node at the smallest node around it, first from the larger neighbours and then from
    the smaller ones, until all edges lead to the smallest node of their component; the
    number of turns grows with the logarithm of the component's size.  The edges of a hub
    are joined to its minimum, which Spark can split, and are never gathered in one row.
    """
    spark = edges.sparkSession
    workspace(spark)
    found = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    found, before = found.checkpoint(), None
    while (now := _signature(found)) != before:
        before = now
        both = found.union(found.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        found = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = found.groupBy("a").agg(F.min("b").alias("m"))
        linked = found.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        found = linked.union(least).distinct().checkpoint()
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(found.select("b", "b").distinct())


def _signature(edges: DataFrame) -> tuple:
    """Number and hash of the edges: equal when a turn changed nothing."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.hash("a", "b").cast("long"))).first())
