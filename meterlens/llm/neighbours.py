"""Approximate nearest neighbours over a few stable projections.

Vectors are projected on a few random Gaussian directions and kept in a kd-tree over
these.  A query visits the tree's leaves in the order of their projected distance and
verifies the vectors in them, in each block ``k`` of them at least; queries that visit the
same leaf are verified together.  The squared projected distance of a vector, divided by its
squared true distance, follows a chi-square distribution; once the next leaf lies so far
that a better neighbour would very likely have been met before, the search stops.

Nearness is the inner product.  An additional coordinate gives all stored vectors the same
length, after which the nearest vector is the one with the largest inner product.

The upper levels of the tree deal the vectors to cells, which tasks search on their own;
a crowded cell is split by a hash.  Defined results: vectors that are null, zero, of another
length than most, or hold a null or non-finite component take no part; of rows that repeat
a vec_id with the same vector one counts; equal scores are ranked by vec_id.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 6
# Rows of a cell, about: the fewest and the most; a table has CELLS cells in between. Rows of a leaf at most.
CELL_ROWS, MOST_CELL_ROWS, CELLS, LEAF_ROWS = 8_192, 65_536, 12, 128
# Queries that a task receives, about, that it searches for at once, and results it holds before it trims them.
QUERY_ROWS, QUERY_BATCH, FOUND_ROWS = 65_536, 1_024, 1_000_000
# Vectors that the upper tree and the first bound of each query are taken from, at most.
SAMPLE_ROWS = 4_096
# Rounding errors of squared distances, as a share of the squared lengths, stay below this.
ROUNDING = 1e-9


def stop_ratio(confidence: float, directions: int = DIRECTIONS) -> float:
    """Chi-square quantile (Wilson and Hilferty's formula)."""
    spread = 2 / (9 * directions)
    return directions * (1 - spread + NormalDist().inv_cdf(confidence) * spread**0.5) ** 3


def leaves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that is cut at medians of the widest direction."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        wide = int(np.ptp(points[rows], axis=0).argmax())
        order = np.argpartition(points[rows, wide], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def boxes(points: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([points[g].min(axis=0) for g in groups]), np.array([points[g].max(axis=0) for g in groups])


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for at, start, end in zip(points.T[:, :, None], low.T, high.T):
        total += np.maximum(0, np.maximum(start - at, at - end)) ** 2
    return total


def below(scores: np.ndarray) -> np.ndarray:
    """Somewhat less than the scores, so that rounding hides no row."""
    return scores - np.where(np.isinf(scores), 0, ROUNDING * (1 + np.abs(scores)))


class Nearest:
    """The ``k`` best rows found so far for each of some queries, with the ``k``-th score."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.k, self.least = k, bounds.copy()
        self.last = np.full(len(bounds), np.inf)
        self.kept = (np.array([], dtype=np.int64), np.array([], dtype=np.int64), np.array([]))
        self.new, self.size = [], 0

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray, always: np.ndarray) -> None:
        """Note rows that may be among the best, and those to note ``always``."""
        ahead = always[query] | (scores > self.least[query]) | ((scores == self.least[query]) & (ids <= self.last[query]))
        self.new.append((query[ahead], ids[ahead], scores[ahead]))
        self.size += int(ahead.sum())
        if self.size > FOUND_ROWS:
            self.trim()

    def trim(self) -> None:
        """Keep the ``k`` best of each query: higher scores, then smaller ids; a repeated row counts once."""
        query, ids, scores = (np.concatenate(x) for x in zip(self.kept, *self.new))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        fresh = np.ones(len(query), dtype=bool)
        fresh[1:] = (np.diff(query) != 0) | (np.diff(ids) != 0) | (np.diff(scores) != 0)
        query, ids, scores = query[fresh], ids[fresh], scores[fresh]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = (rank == self.k - 1) & (scores >= self.least[query])
        self.least[query[full]], self.last[query[full]] = scores[full], ids[full]
        self.kept = tuple(x[rank < self.k] for x in (query, ids, scores))
        self.new, self.size = [], 0


class Space:
    """Projection directions, the length that all stored vectors get, and the cells of the upper tree."""

    def __init__(self, sample: np.ndarray, longest: float, cells: int, k: int, confidence: float, seed: int):
        self.directions = np.random.default_rng(seed).normal(size=(sample.shape[1] + 1, DIRECTIONS))
        self.longest, self.k, self.ratio = longest, k, stop_ratio(confidence)
        self.sample = sample
        points = self.project(sample)
        groups = leaves(points, max(1, -(-len(points) // cells)))
        self.centres = np.array([points[g].mean(axis=0) for g in groups])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))
        return np.c_[vectors, rest] @ self.directions

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        """The cell with the nearest centre."""
        points = self.project(vectors)
        return ((points[:, None, :] - self.centres) ** 2).sum(axis=2).argmin(axis=1)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """A score that the ``k``-th neighbour of each query reaches, from the sample."""
        if len(self.sample) <= self.k:
            return np.full(len(queries), -np.inf)
        bounds = np.empty(len(queries))
        for i in range(0, len(queries), QUERY_BATCH):
            scores = queries[i : i + QUERY_BATCH] @ self.sample.T
            bounds[i : i + QUERY_BATCH] = np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1]
        return bounds

    def search(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray | None = None) -> pd.DataFrame:
        """The nearest of some vectors to each query, by incremental search of their kd-tree."""
        bounds = self.bounds(queries) if bounds is None else bounds
        points = self.project(vectors)
        groups = leaves(points, LEAF_ROWS)
        tree = [(ids[g], vectors[g]) for g in groups], *boxes(points, groups)
        copies = np.sort(ids)
        out = []
        for i in range(0, len(queries), QUERY_BATCH):
            batch = slice(i, i + QUERY_BATCH)
            own = np.searchsorted(copies, query_ids[batch], "right") - np.searchsorted(copies, query_ids[batch])
            query, found, scores = self._search(*tree, query_ids[batch], queries[batch], bounds[batch], self.k + own)
            out.append(pd.DataFrame({"query_id": query_ids[batch][query], "vec_id": found, "score": scores}))
        return pd.concat(out, ignore_index=True)

    def _search(self, tree, low, high, query_ids, queries, bounds, needed):
        """One batch of queries; each visits its leaves by distance, in rounds that double their number."""
        lengths = (queries**2).sum(axis=1)
        distance = box_distance(queries @ self.directions[:-1], low, high)
        order = np.argsort(distance, axis=1)
        place = np.argsort(order, axis=1)
        sizes = np.array([len(ids) for ids, _ in tree])[order]
        # Leaves that a query visits in any case, to verify as many vectors as it needs.
        due = np.take_along_axis(np.cumsum(sizes, axis=1) - sizes < needed[:, None], place, axis=1)
        nearest = Nearest(below(bounds), self.k)
        start, end = 0, 4
        while start < len(tree):
            # The squared true distance of the k-th neighbour so far; that of a copy is 0 but for rounding.
            reach = np.maximum(0, self.longest + lengths - 2 * nearest.least) + ROUNDING * (self.longest + lengths)
            visits = (place >= start) & (place < end) & (due | (distance <= self.ratio * reach[:, None]))
            if not visits.any():
                break
            for leaf in np.flatnonzero(visits.any(axis=0)):
                ids, vectors = tree[leaf]
                asking = np.flatnonzero(visits[:, leaf])
                least = np.where(due[asking, leaf], -np.inf, nearest.least[asking])
                rough = queries[asking] @ vectors.T
                query, row = np.nonzero(rough >= below(least)[:, None])
                query = asking[query]
                other = ids[row] != query_ids[query]
                query, row = query[other], row[other]
                # Summed in the same way for every row, so that copies score the same.
                nearest.add(query, ids[row], (vectors[row] * queries[query]).sum(axis=1), due[:, leaf])
            nearest.trim()
            start, end = end, 2 * end
        return nearest.kept


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.8, cell_rows: int | None = None, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors found for each query, its own excepted: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  ``confidence`` is that of the stopping test for
    each neighbour.
    """
    result = "query_id long, vec_id long, score double"
    usable = "embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    clean = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    sizes = clean.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("embedding") == most["size"])
    asked = queries.where(usable).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = asked.where(F.size("embedding") == most["size"])
    sample = clean.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toPandas()
    cell_rows = cell_rows or min(MOST_CELL_ROWS, max(CELL_ROWS, most["n"] // CELLS))
    cells = min(len(sample), -(-most["n"] // cell_rows))
    space = Space(_matrix(sample["embedding"]), most["longest"], cells, k, confidence, seed)
    cell = F.pandas_udf(lambda v: pd.Series(space.cell(_matrix(v))) if len(v) else pd.Series([], dtype="int64"), "long")
    placed = clean.withColumn("cell", cell("embedding")).checkpoint()
    parts = {c: -(-n // (2 * cell_rows)) for c, n in placed.groupBy("cell").count().collect()}
    split = F.create_map(*[F.lit(x) for c in parts.items() for x in c])
    placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), split[F.col("cell")]))
    blocks = F.array(*[F.struct(F.lit(c).cast("long").alias("cell"), F.lit(p).cast("long").alias("part")) for c, n in parts.items() for p in range(n)])
    bound = F.pandas_udf(lambda v: pd.Series(space.bounds(_matrix(v))) if len(v) else pd.Series([], dtype="float64"), "double")
    # Many queries are dealt to several tasks for each block of vectors.
    deals = -(-asked.count() // QUERY_ROWS)
    asked = asked.withColumn("bound", bound("embedding")).withColumn("deal", F.pmod(F.xxhash64("query_id"), F.lit(max(1, deals))))
    asked = asked.select("query_id", "embedding", "bound", "deal", F.inline(blocks))
    placed = placed.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, deals) - 1).cast("long"))))

    def searched(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return space.search(rows["vec_id"].to_numpy(), _matrix(rows["embedding"]), asked["query_id"].to_numpy(), _matrix(asked["embedding"]), asked["bound"].to_numpy())

    block = ["cell", "part", "deal"]
    found = placed.groupBy(*block).cogroup(asked.groupBy(*block)).applyInPandas(searched, result).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
