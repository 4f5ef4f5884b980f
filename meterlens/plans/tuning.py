"""Random search of boosted-tree settings over expanding time folds, then a refit of the best.

Each fold trains on every tuning row of each meter before the fold's test block, so no
setting is ever scored on rows older than the rows it learned from.  The fits are
independent Spark jobs; a small thread pool submits several at once, as MLlib's own
cross-validator does with its ``parallelism`` setting.
"""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.plans.splits import cut
from meterlens.plans.training import assemble

# The search space: rounds, learning rate, depth, row sampling, feature sampling, rows per leaf.
GRID = {
    "rounds": [300, 500],
    "rate": [0.03, 0.05, 0.1],
    "depth": [8, 10, 12],
    "row_sampling": [0.8, 0.9],
    "feature_sampling": [0.8, 0.9],
    "min_leaf": [3, 5, 10, 20],
}
TRIAL_SCHEMA = ("trial int, rounds int, rate double, depth int, row_sampling double, feature_sampling double, "
                "min_leaf int, mean_r2 double, best boolean")


def draw_settings(draws: int = 15, seed: int = 42) -> list[dict]:
    """``draws`` distinct settings drawn uniformly from the grid, reproducibly."""
    keys = list(GRID)
    combos = list(itertools.product(*(GRID[k] for k in keys)))
    return [dict(zip(keys, c)) for c in random.Random(seed).sample(combos, draws)]


def regressor(s: dict, seed: int = 42) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="energy_kwh", maxIter=s["rounds"], stepSize=s["rate"],
                        maxDepth=s["depth"], subsamplingRate=s["row_sampling"],
                        featureSubsetStrategy=str(s["feature_sampling"]), minInstancesPerNode=s["min_leaf"],
                        seed=seed)


def tuning_folds(table: DataFrame, tuning_fraction: float = 0.70, folds: int = 3) -> DataFrame:
    """Tuning rows with, per fold, a role: 'train' before the fold's block, 'test' in it."""
    m = cut(F.col("rows"), tuning_fraction)
    t = table.filter(F.col("position") < m).withColumn("_m", m)
    b = F.floor(F.col("_m") / F.lit(folds + 1))
    roles = []
    for k in range(1, folds + 1):
        start = F.col("_m") - F.lit(folds + 1 - k) * b
        roles.append(F.struct(F.lit(k).alias("fold"),
                              F.when(F.col("position") < start, "train").when(F.col("position") < start + b, "test")
                              .alias("role")))
    return (t.filter(b > 0).withColumn("_f", F.explode(F.filter(F.array(*roles), lambda r: r["role"].isNotNull())))
            .withColumn("fold", F.col("_f.fold")).withColumn("role", F.col("_f.role")).drop("_f", "_m"))


def r_squared(pred: DataFrame) -> float | None:
    err = F.col("energy_kwh") - F.col("prediction")
    row = pred.agg(F.sum(err * err).alias("sse"), (F.var_pop("energy_kwh") * F.count(F.lit(1))).alias("sst")).first()
    if row["sst"] in (None, 0.0):
        return None
    return 1.0 - row["sse"] / row["sst"]


def notebook_tuning(table: DataFrame, model_path: str, draws: int = 15, seed: int = 42, folds: int = 3,
                    parallelism: int = 4, settings: list[dict] | None = None) -> DataFrame:
    """Score each drawn setting by mean test R-squared over the folds, refit and save the best."""
    spark = table.sparkSession
    data = assemble(tuning_folds(table, folds=folds)).select("fold", "role", "features", "energy_kwh").cache()
    trials = settings if settings is not None else draw_settings(draws, seed)

    def score(job):
        trial, fold = job
        model = regressor(trials[trial], seed).fit(data.filter((F.col("fold") == fold) & (F.col("role") == "train")))
        return trial, fold, r_squared(model.transform(data.filter((F.col("fold") == fold) & (F.col("role") == "test"))))

    jobs = [(t, k) for t in range(len(trials)) for k in range(1, folds + 1)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(score, jobs))
    means = []
    for t in range(len(trials)):
        vals = [r for (tt, _, r) in results if tt == t and r is not None]
        means.append(sum(vals) / len(vals) if vals else None)
    ranked = [(m, t) for t, m in enumerate(means) if m is not None]
    best = max(ranked, key=lambda mt: (mt[0], -mt[1]))[1] if ranked else None
    if best is not None:
        tuning_rows = assemble(table.filter(F.col("position") < cut(F.col("rows"), 0.70)))
        regressor(trials[best], seed).fit(tuning_rows).write().overwrite().save(model_path)
    data.unpersist()
    rows = [(t + 1, s["rounds"], float(s["rate"]), s["depth"], float(s["row_sampling"]), float(s["feature_sampling"]),
             s["min_leaf"], means[t], t == best) for t, s in enumerate(trials)]
    return spark.createDataFrame(rows, TRIAL_SCHEMA)
