"""Substring dedup: passages that an earlier document has too, found with an FM-index.

A passage counts when 13 or more consecutive words also stand in a document with a smaller
doc_id.  To compare only what may match, every window of 13 words has an anchor, the group
of six words in it with the smallest hash.  Equal windows have equal anchors, so a window
whose anchor occurs in one document only is left out at once.  Windows around the other
anchors are dealt to shards by their anchor.  Each shard indexes its stretches of words and
searches the index backwards for their windows; the interval found holds all occurrences,
and with them the first document.

An anchor that very many documents share would crowd one shard.  Its windows are counted
by Spark instead, which adds up equal windows before it moves them.

Defined results: null text has no words; a text shorter than a window keeps all its words;
rows that repeat a doc_id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.fmindex import FMIndex
from meterlens.session import workspace

WINDOW, ANCHOR = 13, 6
# Stretches in a shard, about; documents that may share an anchor within one shard.
SHARD_STRETCHES, CROWD = 40_000, 5_000


# A random number for each byte, 0 for ASCII white space, and an odd base with its inverse.
LETTERS = np.random.default_rng(13).integers(1, 1 << 64, 256, dtype=np.uint64)
LETTERS[[9, 10, 11, 12, 13, 32]] = 0
BASE = 0x5851F42D4C957F2D
# Bytes of a text that are hashed at once, but for longer words.
HASHED_BYTES = 1 << 20


@lru_cache(maxsize=2)
def powers(digits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**digits`` powers of the base and of its inverse, modulo ``2**64``."""
    bases = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
    table = np.repeat(bases, 1 << digits, axis=1)
    table[:, 0] = 1
    return tuple(np.cumprod(table, axis=1, dtype=np.uint64))


def word_codes(text: str | None) -> np.ndarray:
    """A hash of each word; words are separated by ASCII white space."""
    raw, found = (text or "").encode(), [np.empty(0, dtype=np.uint64)]
    while raw:
        size = HASHED_BYTES
        if len(raw) > size:  # cut behind a word
            size = next((i for i in range(size, len(raw)) if LETTERS[raw[i]] == 0), len(raw))
        letters, raw = LETTERS[np.frombuffer(raw[:size], dtype=np.uint8)], raw[size:]
        up, down = powers(max(12, len(letters).bit_length()))
        edges = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
        total = np.append(np.uint64(0), np.cumsum(letters * up[: len(letters)], dtype=np.uint64))
        found.append((total[edges[1::2]] - total[edges[::2]]) * down[edges[::2]])
    codes = np.concatenate(found)
    return (codes ^ codes >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)


def grams(codes: np.ndarray, n: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    found = np.zeros(max(0, len(codes) - n + 1), dtype=np.uint64)
    for i in range(n):
        found = found * np.uint64(factor) + codes[i : i + len(found)]
    return (found ^ found >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(codes: np.ndarray) -> np.ndarray:
    """Hash of the anchor of each window."""
    least, width, wanted = grams(codes, ANCHOR), 1, WINDOW - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least.view(np.int64)


def shared_anchors(docs: DataFrame) -> DataFrame:
    """Anchors of each document that others have too: doc_id, anchors, crowds (those that very many have)."""
    def listed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            found = [np.unique(anchors(word_codes(text))) for text in rows["text"]]
            ids = np.repeat(rows["doc_id"].to_numpy(), [len(f) for f in found])
            yield pd.DataFrame({"doc_id": ids, "anchor": np.concatenate([np.empty(0, dtype=np.int64), *found])})

    # Texts are hashed twice, which takes less than writing all anchors down.
    every = docs.select("doc_id", "text").mapInPandas(listed, "doc_id long, anchor long")
    shared = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", (F.col("n") > CROWD).alias("crowded"))
    return every.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowds"))


def stretches(docs: DataFrame, shards: int, crowded: bool) -> DataFrame:
    """Words around the shared anchors: shard, doc_id, start, words (4 bytes for each).

    A stretch joins neighbouring windows with the same anchor.  For crowded anchors each
    window is a row of its own, with a digest of 16 bytes for its words.
    """
    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            out = []
            for doc_id, text, wanted in zip(rows["doc_id"], rows["text"], rows["anchors"]):
                codes = word_codes(text)
                found = anchors(codes)
                taken = np.isin(found, np.asarray(wanted, dtype=np.int64))
                if crowded:
                    digests = np.stack([grams(codes, WINDOW), grams(codes, WINDOW, BASE)], axis=1)
                    out += [(0, doc_id, a, digests[a].tobytes()) for a in np.flatnonzero(taken).tolist()]
                    continue
                short = (codes >> np.uint64(32)).astype("<u4") | np.uint32(1)  # 0 is left for the ends
                begins = np.flatnonzero(np.diff(found, prepend=~found[:1]))
                ends = np.append(begins[1:], len(found)) + WINDOW - 1
                for a, b in zip(begins[taken[begins]].tolist(), ends[taken[begins]].tolist()):
                    out.append((int(found[a]) % shards, doc_id, a, short[a:b].tobytes()))
            yield pd.DataFrame(out, columns=["shard", "doc_id", "start", "words"])

    chosen = docs.select("doc_id", "text", F.col("crowds" if crowded else "anchors").alias("anchors")).where(F.size("anchors") > 0)
    return chosen.mapInPandas(cut, "shard long, doc_id long, start long, words binary")


def repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of a shard's stretches that a smaller doc_id has too, as intervals: doc_id, start, stop."""
    first = rows.groupby("words", sort=False)["doc_id"].min()
    pieces = [np.frombuffer(w, dtype="<u4") for w in first.index]
    size = np.array([len(p) for p in pieces])
    text = np.concatenate([x for p in pieces for x in (p, np.zeros(1, dtype="<u4"))]).astype(np.int64)
    begins = np.cumsum(size + 1) - size - 1
    index = FMIndex(text)
    windows = size - WINDOW + 1
    number = np.repeat(np.arange(len(pieces)), windows)
    offset = np.arange(len(number)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[number] + offset
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(text, WINDOW)[at], least=2)
    # A window found once stands in its own piece only.  The intervals of the others don't
    # overlap, so that each has its first document by one pass.
    earliest, often = first.to_numpy()[number], high > low
    if often.any():
        docs = np.append(np.repeat(first.to_numpy(), size + 1)[index.suffixes], 0)
        distinct, at = np.unique(low[often], return_index=True)
        ends = high[often][at]
        least = np.minimum.reduceat(docs, np.stack([distinct, ends], axis=1).ravel())[::2]
        earliest[often] = least[np.searchsorted(distinct, low[often])]
    # Back to all rows: each has the windows of its piece.
    piece = pd.Series(np.arange(len(pieces)), index=first.index)[rows["words"]].to_numpy()
    row = np.repeat(np.arange(len(rows)), windows[piece])
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows[piece]) - windows[piece], windows[piece])
    found = earliest[(np.cumsum(windows) - windows)[piece[row]] + offset] < rows["doc_id"].to_numpy()[row]
    row, start = row[found], (rows["start"].to_numpy()[row] + offset)[found]
    new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][: len(row)]
    last = np.r_[np.flatnonzero(new)[1:], len(row)][: new.sum()] - 1
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[new]], "start": start[new], "stop": start[last] + WINDOW})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of words that a document with a smaller doc_id has too: doc_id, start, stop (in words)."""
    workspace(docs.sparkSession)
    result = "doc_id long, start long, stop long"
    wanted = shared_anchors(docs).checkpoint()
    total = wanted.agg(F.sum(F.size("anchors") + F.size("crowds"))).first()[0] or 0
    marked = docs.select("doc_id", "text").join(wanted.where(F.size("anchors") > 0).select("doc_id", "anchors"), "doc_id")
    found = stretches(marked, max(1, -(-total // SHARD_STRETCHES)), False).groupBy("shard").applyInPandas(repeats, result)
    crowd = wanted.where(F.size("crowds") > 0).select("doc_id", "crowds")
    windows = stretches(docs.select("doc_id", "text").join(crowd, "doc_id"), 1, True).select("doc_id", "start", "words")
    first = windows.groupBy("words").agg(F.min("doc_id").alias("first"))
    counted = windows.join(first, "words").where("first < doc_id").select("doc_id", "start", (F.col("start") + WINDOW).alias("stop"))
    return found.union(counted)


def without_passages(text: Column, passages: Column) -> Column:
    """A text's words without those in ``passages`` (array of start and stop), as a struct.

    n_words, n_removed, and kept: the other words, joined by one space.
    """
    def removed(texts: pd.Series, passages: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, passages):
            words = (text or "").encode().split()
            keep = np.ones(len(words), dtype=bool)
            for passage in found if found is not None else ():
                keep[passage["start"] : passage["stop"]] = False
            kept = b" ".join(words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k])
            out.append((len(words), int(len(words) - keep.sum()), kept.decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return F.pandas_udf(removed, "n_words long, n_removed long, kept string")(text, passages)


def dedup(docs: DataFrame) -> DataFrame:
    """Each document without the passages that an earlier one has: doc_id, n_words, n_removed, kept."""
    found = repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("passages"))
    whole = docs.select("doc_id", "text").join(found, "doc_id", "left")
    return whole.select("doc_id", without_passages(F.col("text"), F.col("passages")).alias("r")).select("doc_id", "r.*")
