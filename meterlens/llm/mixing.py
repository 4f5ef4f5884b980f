"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight, so that better
documents tend to come first (Efraimidis and Spirakis).  A source whose target exceeds
its size is taken whole as often as it fits; the rest of the target goes to the
documents with the smallest keys, whose sizes are summed until the budget is reached.

The sums run within buckets of neighbouring keys, and the offset of a bucket comes from a
small table of bucket totals, so that no task sorts a whole source.

Defined results: null text has size 0, a null source is a source of its own that comes
last, a null or non-positive quality weight counts as 1, and rows that repeat are taken
each on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.columns import unused
from meterlens.llm.sums import sum_before

WORD = r"[^\x20\x09-\x0D]+"
# Rows that a task sums in order, about.
BUCKET_ROWS = 4_000
# Up to so many sources, their targets are broadcast.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What exceeds a source's limit is shared again by weight among the others.
    """
    found, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            found[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(found[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return found


def bucket_of(key: Column, levels: Column, buckets: Column) -> Column:
    """The bucket of a key, from 0, in the order of keys.

    ``levels`` holds the source's weights, rounded down to powers of two (``weight``), with their
    share of its rows.  They give the share of keys below this one, so that no bucket is expected
    to hold more than twice its share of the rows, however far the weights are apart.
    """
    below = F.aggregate(levels, F.lit(0.0), lambda sum_, level: sum_ + level["share"] * (1 - F.exp(-key * level["weight"])))
    return F.floor(below * buckets)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0,
        seed: int = 0, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    ``docs`` has doc_id, source, size and quality (a positive weight).  Sources in order of
    their code points, null last, get ``weights`` in turn.  All targets together are
    ``budget`` times all sizes.  ``copies`` is the number of times the document is taken.
    """
    label = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    weight = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    level = F.pow(F.lit(2.0), F.floor(F.log2(weight)))
    levels = docs.groupBy(label.alias("label"), level.alias("level")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sources = levels.groupBy("label").agg(F.sum("size").alias("size"), F.sum("n").alias("n"), F.collect_list(F.struct("level", "n")).alias("levels")).orderBy("label").collect()
    shares = targets([s.size for s in sources], [weights[i % len(weights)] for i in range(len(sources))], budget * sum(s.size for s in sources), most)
    plan = [(s.label.none, s.label.name, s.size, t, max(1, s.n // bucket_rows), sorted((v.level, v.n / s.n) for v in s.levels)) for s, t in zip(sources, shares)]
    few = len(plan) <= BROADCAST_SOURCES
    plan = docs.sparkSession.createDataFrame(plan, "none boolean, name string, source_size long, target double, buckets long, levels array<struct<weight: double, share: double>>")
    plan = F.broadcast(plan) if few else plan
    draw = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    keyed = docs.select("doc_id", "source", F.col("size").cast("long").alias("size"), (-F.log(draw) / weight).alias("key"))
    keyed = keyed.join(plan, (F.col("source").isNull() == F.col("none")) & (F.coalesce("source", F.lit("")) == F.col("name")))
    keyed = keyed.withColumn("bucket", bucket_of(F.col("key"), F.col("levels"), F.col("buckets"))).drop("levels")
    keyed = sum_before(keyed, ["none", "name"], "bucket", ["key", "doc_id"], "size", "passed")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    # The document on the edge is taken if more than half of it fits.
    copies = F.col("epochs") + (F.col("passed") + F.col("size") / 2 < rest).cast("long")
    return keyed.withColumn("epochs", epochs).withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeated(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``plan`` (a result of ``mix``) takes its document.

    The added column ``copy`` numbers the copies of a row from 1; it replaces a column of that name.
    """
    key, number = unused(docs, "_id"), unused(docs, "_copies")
    copies = plan.where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(number))
    taken = docs.join(copies, F.col("doc_id") == F.col(key))
    return taken.select(*[c for c in docs.columns if c.lower() != "copy"], F.explode(F.sequence(F.lit(1), F.col(number))).alias("copy"))
