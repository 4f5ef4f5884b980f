"""Quality scores from a generalised additive model with pairwise interactions.

A text is reduced to a few measures.  For each measure the model has a lookup table over
its bins, and for the pairs that matter most a table over both measures' bins.  Shallow
trees, boosted in turn on one measure after the other, build the tables up, so that each
table shows what its measure contributes.  A score adds up the looked-up values.

Defined results: null text counts as empty; empty and very long texts are scored like any
other.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("length", "letters", "capitals", "digits", "stops", "exclaims", "symbols", "spaces", "lines", "entropy", "distinct_words", "distinct_lines", "marked_words")
BINS, COARSE, PAIRS = 32, 8, 8
# Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000


def _bytes_in(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, dtype=np.uint8)).astype(np.float64)


KINDS = np.stack([
    _bytes_in(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") + (np.arange(256) >= 128) / 2,
    _bytes_in(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in(b"0123456789"), _bytes_in(b".,;:"), _bytes_in(b"!?"),
    _bytes_in(b"#$%&*|<>{}[]=+~^_\\/@"), _bytes_in(b" \t"), _bytes_in(b"\n")], axis=1)


def measures(text: str | None) -> np.ndarray:
    """The numbers that a text is judged by, in the order of ``MEASURES``."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    share = counts / max(1, len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    used = share[share > 0]
    marked = sum(not (w[-1:].isalnum() or w[-1] >= 128) for w in words)
    return np.r_[np.log1p(len(raw)), share @ KINDS, -(used * np.log(used)).sum(), len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines), marked / max(1, len(words))]


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values of a shallow regression tree over ordered bins, one for each bin."""
    value = np.full(len(slope), slope.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(slope) < 2:
        return value
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = s**2 / (w + 1.0) + (slope.sum() - s) ** 2 / (weight.sum() - w + 1.0)
    cut = int(gain.argmax()) + 1
    return np.r_[tree(slope[:cut], weight[:cut], depth - 1), tree(slope[cut:], weight[cut:], depth - 1)]


def pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The same over two measures: one cut along the first, then one along the second on either side."""
    best = (-np.inf, slope)
    for cut in range(1, len(slope)):
        halves = [(part, tree(slope[part].sum(axis=0), weight[part].sum(axis=0), 1)) for part in (slice(None, cut), slice(cut, None))]
        gain = sum((2 * v * slope[p].sum(axis=0) - v**2 * (weight[p].sum(axis=0))).sum() for p, v in halves)
        if gain > best[0]:
            table = np.empty_like(slope)
            for part, values in halves:
                table[part] = values
            best = (gain, table)
    return best[1]


@dataclass
class QualityModel:
    """Bin edges and lookup tables; ``pairs`` maps two measures to their common table."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probabilities of good quality for rows of measures."""
        bins = self.bins(values)
        total = self.base + sum(self.tables[j][bins[:, j]] for j in range(bins.shape[1]))
        coarse = bins * COARSE // BINS
        for (i, j), table in self.pairs.items():
            total = total + table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, labels: np.ndarray, turns: int = 150, rate: float = 0.1) -> QualityModel:
    """Fit the tables to rows of measures and their labels (1 good, 0 bad)."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    n = len(MEASURES)
    cuts = np.arange(1, BINS) / BINS
    edges = [np.quantile(values[:, j], cuts) if len(values) else np.zeros(BINS - 1) for j in range(n)]
    model = QualityModel(float(np.log(prior / (1 - prior))), edges, np.zeros((n, BINS)), {})
    if not len(values):
        return model
    bins = model.bins(values)
    coarse = bins * COARSE // BINS
    total = np.full(len(labels), model.base)

    def binned(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(turns):
        for j in range(n):
            step = rate * tree(*binned(bins[:, j], BINS))
            model.tables[j] += step
            total += step[bins[:, j]]
    both = {(i, j): coarse[:, i] * COARSE + coarse[:, j] for i, j in combinations(range(n), 2)}
    gains = {}
    for pair, at in both.items():
        slope, weight = binned(at, COARSE**2)
        gains[pair] = float((slope**2 / (weight + 1.0)).sum())
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros((COARSE, COARSE)) for pair in chosen}
    for _ in range(turns // 2):
        for pair in chosen:
            slope, weight = (x.reshape(COARSE, COARSE) for x in binned(both[pair], COARSE**2))
            step = rate * pair_tree(slope, weight)
            model.pairs[pair] += step
            total += step.ravel()[both[pair]]
    return model


def fit_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 0) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, drawn by a hash of their doc_id.

    ``labels`` has doc_id and quality (0 or 1; other values and nulls are left out).
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)
    measured = F.pandas_udf(lambda texts: pd.Series([measures(t) for t in texts]), "array<double>")
    found = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", measured("text").alias("m")).collect()
    found = sorted(found, key=lambda r: (r.doc_id, r.m))
    return fit(np.array([r.m for r in found]).reshape(-1, len(MEASURES)), np.array([r.quality for r in found], dtype=float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality."""

    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t) for t in texts]).reshape(-1, len(MEASURES))))

    return F.pandas_udf(scored, "double")(text)
