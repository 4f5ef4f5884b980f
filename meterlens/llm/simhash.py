"""SimHash near-duplicates by a self-join of a binary trie over the fingerprints.

A fingerprint has 64 bits; two texts are linked when theirs differ in few bits.  The
distinct fingerprints form a binary trie.  The join walks pairs of nodes down the trie
together, adds up the bits in which they differ, and leaves a pair as soon as it exceeds
the budget.  The upper levels are dealt out by Spark: a task gets the two subtries of one
pair of prefixes.  It returns the links as a spanning forest, so that a crowd of near
copies gives one link for each fingerprint and not one for each pair.

Defined results: null text, empty text and text of white space have the fingerprint 0 and
are linked like any other; a text with fewer words than a shingle is one shingle; rows
that repeat are rows of one component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.columns import unused
from meterlens.llm.components import connected
from meterlens.session import workspace

# Fingerprints below one prefix at most, where the first 16 bits can tell them apart.
SUBTRIE = 20_000
# Node pairs that a task walks at once; bounds its memory.
FRONTIER = 1_000_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles: a bit is 1 if it is set in over half of their hashes."""
    import xxhash

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())]
    counts = np.zeros(64, dtype=np.int64)
    values = np.array(hashes, dtype="<u8")
    for part in range(0, len(values), 1 << 16):
        bits = np.unpackbits(values[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(values), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """The fingerprint of every text, as a signed long."""

    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return F.pandas_udf(signed, "long")(text)


def near_pairs(a: np.ndarray, b: np.ndarray | None, depth: int, errors: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of fingerprints that differ in at most ``budget`` bits.

    Both are sorted and distinct and share their first ``depth`` bits but for ``errors`` of
    them; without ``b`` the pairs lie within ``a``.
    """
    within = b is None
    b = a if within else b
    stack = [(depth, np.array([[0, len(a), 0, len(b), errors]]))]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > FRONTIER:
            stack += [(depth, half) for half in np.array_split(nodes, 2)]
            continue
        sizes = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        few = (sizes <= 16) | (depth == 64)
        if few.any():
            at = np.repeat(np.flatnonzero(few), sizes[few])
            k = np.arange(len(at)) - np.repeat(np.cumsum(sizes[few]) - sizes[few], sizes[few])
            wide = nodes[at, 3] - nodes[at, 2]
            x, y = nodes[at, 0] + k // wide, nodes[at, 2] + k % wide
            near = (np.bitwise_count(a[x] ^ b[y]) <= budget) & ((x < y) | (not within))
            yield x[near], y[near]
            nodes = nodes[~few]
        if not len(nodes):
            continue
        shift = np.uint64(63 - depth)
        ones = [np.r_[0, np.cumsum((v >> shift & np.uint64(1)).astype(np.int64))] for v in (a, b)]
        a0, a2, b0, b2, e = nodes.T
        a1, b1 = a2 - (ones[0][a2] - ones[0][a0]), b2 - (ones[1][b2] - ones[1][b0])
        below = [(a0, a1, b0, b1, e), (a1, a2, b1, b2, e), (a0, a1, b1, b2, e + 1), (a1, a2, b0, b1, e + 1)]
        children = np.concatenate([np.stack(c, axis=1) for c in below])
        lives = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= budget)
        if within:  # a pair of different nodes is met once
            lives &= children[:, 0] <= children[:, 2]
        stack.append((depth + 1, children[lives]))


def forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest position linked to each of ``n`` positions."""
    root = np.arange(n)
    for x, y in pairs:
        while len(x):
            x, y = root[x], root[y]
            x, y = x[x != y], y[x != y]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != root[root]).any():
                root = root[root]
    return root


def links(distinct: DataFrame, budget: int, subtrie: int = SUBTRIE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most ``budget`` bits.

    ``distinct`` has the column ``fp``.  At most 65,536 counts, one for each 16-bit prefix,
    tell how many levels to deal out.
    """
    prefix = F.shiftrightunsigned("fp", 48)
    counts = np.zeros(1 << 16, dtype=np.int64)
    for p, n in distinct.groupBy(prefix.alias("p")).count().collect():
        counts[p] = n
    depth = next((d for d in range(4, 16) if counts.reshape(1 << d, -1).sum(axis=1).max() <= subtrie), 16)
    flips = [sum(1 << bit for bit in bits) for k in range(min(budget, depth) + 1) for bits in combinations(range(depth), k)]
    own = F.shiftrightunsigned("fp", 64 - depth)
    dealt = distinct.select("fp", own.alias("own"), F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    dealt = dealt.select("fp", F.least("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("p"), F.greatest("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("q"))

    def joined(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        p, q = key
        values = np.sort(rows["fp"].to_numpy().view(np.uint64))
        cut = len(values) if p == q else int(np.searchsorted(values, np.uint64(q << 64 - depth)))
        if p == q:
            pairs = near_pairs(values, None, depth, 0, budget)
        elif 0 < cut < len(values):
            found = near_pairs(values[:cut], values[cut:], depth, (p ^ q).bit_count(), budget)
            pairs = ((x, y + cut) for x, y in found)
        else:
            pairs = iter(())
        root = forest(len(values), pairs)
        linked = np.flatnonzero(root != np.arange(len(root)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    return dealt.groupBy("p", "q").applyInPandas(joined, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, budget: int = 2) -> DataFrame:
    """Fingerprint and component of every row: doc_id, fp (signed long), component_id.

    ``component_id`` is the smallest doc_id that can be reached over links of at most
    ``budget`` differing bits, the row's own included.
    """
    workspace(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(F.col("text"), words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = connected(links(distinct.select("fp"), budget)).select(F.col("node").alias("fp"), "component")
    placed = distinct.join(linked, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(least, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def own_id() -> Column:
    """The doc_id, or where it is null a number from 2**62 on, taken from a hash of the text.

    Rows without an id are thus documents of their own, and copies of one if their texts are equal.
    """
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))


def keep_first(docs: DataFrame, words: int = 3, budget: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest doc_id of each component stays.

    Rows that repeat a doc_id are copies of one document, of which one stays.  Rows without
    a doc_id go by ``own_id``.
    """
    key = unused(docs, "_id")
    keyed = docs.withColumn(key, own_id())
    found = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), words, budget).select("doc_id", "component_id").checkpoint()
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(copies, key, "left_anti")
    repeated = found.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return (kept.dropDuplicates([key]) if repeated else kept).select(*docs.columns)
