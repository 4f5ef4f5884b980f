"""Phrases whose words occur together far more often than by chance, by Toivonen's mining.

A sample of the documents proposes frequent phrases.  One pass over all documents then
counts these and their negative border exactly: every phrase that wasn't proposed but whose
two parts of one word less were.  Where phrases of the border turn out to be frequent, the
sample has missed something, and longer phrases over them must be counted as well.  The
second pass takes in all phrases that can still be frequent by what is known of their
parts, so it closes the search; it counts by text, together with the phrases found before.

Counts travel between tasks as sorted arrays of 64-bit keys.  What tasks must know of other
phrases is a table of bits, one for each frequent phrase at the place that its key says.
Its size is fixed, however many phrases there are.  Two phrases can share a bit, which
makes a task count a phrase for nothing but never miss one.

Defined results: null text counts as empty, a null language as ``und``; rows that repeat
are counted as often as they occur; an empty table gives an empty result.  Texts may be of
any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.pieces import blocks
from meterlens.session import workspace

LONGEST = 5
# The table of frequent phrases has 2**27 bits, or 16 MB.
TABLE_BITS = 27
SHIFT = np.uint64(64 - TABLE_BITS)
# Characters, keys and words that a task holds at once; they bound its memory.
BLOCK_CHARS = 2_000_000
BLOCK_KEYS = 6_000_000
REMEMBERED = 300_000
# Share of the documents that proposes phrases, and how far below its part of the threshold it does so.
SAMPLE = 1 / 8
CAUTION = 0.55
# Marks that end a phrase become full stops; a word never holds one.
STOPS = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
TURN = np.uint64(0x9E3779B97F4A7C15)
NONE = np.zeros(0, dtype=np.uint64)


class Hashes(dict):
    """Odd 64-bit hashes of words; 0 for the end of a phrase."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if word == b".":
            return 0
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word) | 1
        return found


@dataclass
class Block:
    """The words of some documents in a row, full stops between phrases, and keys of the phrases."""

    words: list[bytes]
    hashes: np.ndarray
    langs: np.ndarray
    owner: list[str]
    sizes: np.ndarray

    def keys(self, size: int, at: np.ndarray) -> np.ndarray:
        """Keys of the phrases of ``size`` words at the places ``at``."""
        found = self.langs[at]
        for k in range(size):
            found = (found ^ self.hashes[at + k]) * TURN
            found ^= found >> np.uint64(32)
        return found * (TURN + np.uint64(2 * size))

    def starts(self) -> np.ndarray:
        return np.flatnonzero(self.hashes)


def read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """Blocks of whole documents; ``text`` and ``lang`` are their columns."""
    hashes = Hashes()
    for batch in batches:
        texts, langs = batch["text"].tolist(), batch["lang"].tolist()
        for part in blocks(texts, BLOCK_CHARS):
            words, sizes = [], []
            for text in texts[part]:
                before = len(words)
                words += (text or "").encode().lower().translate(STOPS).replace(b".", b" . ").split()
                words.append(b".")
                sizes.append(len(words) - before)
            words += [b"."] * LONGEST
            sizes[-1] += LONGEST
            coded = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
            numbers = np.array([hashes[f"lang {lang}".encode()] for lang in langs[part]], dtype=np.uint64)
            yield Block(words, coded, np.repeat(numbers, sizes), langs[part], np.array(sizes))


def held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table has the bits of these keys."""
    slot = keys >> SHIFT
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def pairs_of(at: np.ndarray) -> np.ndarray:
    """Places whose next place is there too: where two phrases overlap to one a word longer."""
    return at[:-1][at[1:] == at[:-1] + 1]


def tally(docs: DataFrame, choose: Callable[[Block], list[np.ndarray]], buckets: int) -> DataFrame:
    """Keys that ``choose`` takes from each block, with their counts, as arrays by bucket."""
    edges = np.arange(1, buckets, dtype=np.uint64) << np.uint64(65 - buckets.bit_length())

    def packed(keys: list[np.ndarray]) -> pd.DataFrame:
        row = np.sort(np.concatenate(keys))
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, dtype=np.int64)
        counts = np.diff(np.r_[first, len(row)]).astype(np.uint32)
        distinct = row[first]
        cuts = np.r_[0, np.searchsorted(distinct, edges), len(distinct)]
        full = np.flatnonzero(np.diff(cuts))
        spans = [slice(cuts[b], cuts[b + 1]) for b in full]
        return pd.DataFrame({"bucket": full.astype(np.int32), "keys": [distinct[s].tobytes() for s in spans], "counts": [counts[s].tobytes() for s in spans]})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [NONE], 0
        for block in read_blocks(batches):
            waiting += choose(block)
            size += sum(map(len, waiting[-LONGEST:]))
            if size >= BLOCK_KEYS:
                yield packed(waiting)
                waiting, size = [NONE], 0
        yield packed(waiting)

    return docs.mapInPandas(counted, "bucket int, keys binary, counts binary")


def frequent(tallied: DataFrame, least: int, buckets: int) -> np.ndarray:
    """The table of all keys that occur ``least`` times or more; a bucket gives its stretch of the table."""
    width = (1 << TABLE_BITS) // buckets

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"bucket": [], "keys": [], "counts": []}), *batches])
        keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.uint64)
        counts = np.frombuffer(b"".join(rows["counts"]), dtype=np.uint32)
        if not len(keys):
            return
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        often = np.add.reduceat(counts[order].astype(np.int64), first) >= least
        slots = np.unique(keys[first[often]] >> SHIFT).astype(np.int64)
        found, cuts = np.unique(slots // width, return_index=True)
        for bucket, some in zip(found.tolist(), np.split(slots, cuts[1:])):
            bits = np.zeros(width, dtype=np.uint8)
            bits[some - bucket * width] = 1
            yield pd.DataFrame({"bucket": [bucket], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    table = np.zeros((buckets, width // 8), dtype=np.uint8)
    for row in tallied.repartition("bucket").mapInPandas(merged, "bucket int, bits binary").toLocalIterator():
        table[row.bucket] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.reshape(-1)


def proposed(docs: DataFrame, least: int, buckets: int) -> np.ndarray:
    """Phrases that are frequent in a sample of the documents: words and pairs first, then longer ones over them."""
    some, enough = docs.sample(SAMPLE, seed=7), max(1, int(least * SAMPLE * CAUTION))

    def short(block: Block) -> list[np.ndarray]:
        at = block.starts()
        return [block.keys(1, at), block.keys(2, pairs_of(at))]

    pairs = frequent(tally(some, short, buckets), enough, buckets)
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def longer(block: Block) -> list[np.ndarray]:
        at, found = pairs_of(block.starts()), []
        at = at[held(shared.value, block.keys(2, at))]
        for size in range(3, LONGEST + 1):
            at = pairs_of(at)
            found.append(block.keys(size, at))
        return found

    return pairs | frequent(tally(some, longer, buckets), enough, buckets)


def with_border(proposals: Broadcast) -> Callable[[Block], list[np.ndarray]]:
    """Takes all words, and each phrase whose two parts of one word less were proposed."""

    def choose(block: Block) -> list[np.ndarray]:
        at = block.starts()
        found = [block.keys(1, at)]
        for size in range(2, LONGEST + 1):
            at = pairs_of(at[held(proposals.value, found[-1])])
            found.append(block.keys(size, at))
        return found

    return choose


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """Every phrase of 1 to 5 words that occurs ``least`` times in its language: lang, phrase, count.

    The row of a language with an empty phrase has the number of all its words.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    sc = docs.sparkSession.sparkContext
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(1 << TABLE_BITS - 3, max(256, 1 << (8 * partitions).bit_length()))
    proposals = sc.broadcast(proposed(docs, least, buckets))
    known = sc.broadcast(frequent(tally(docs, with_border(proposals), buckets), least, buckets))

    def told(block: Block) -> Iterator[pd.DataFrame]:
        owner, ends = np.repeat(np.arange(len(block.sizes)), block.sizes), np.cumsum(block.sizes)
        words = np.diff(np.r_[0, np.cumsum(block.hashes != 0)[ends - 1]])
        yield pd.DataFrame({"lang": block.owner, "phrase": "", "count": words}).groupby(["lang", "phrase"], as_index=False).sum()
        at = block.starts()
        counted = np.ones(len(at), dtype=bool)
        for size in range(1, LONGEST + 1):
            keys = block.keys(size, at)
            # A counted phrase is frequent or out; one that wasn't counted may be frequent.
            possible = ~counted | held(known.value, keys)
            at, keys, counted = at[possible], keys[possible], counted[possible]
            _, first, number = np.unique(keys, return_index=True, return_counts=True)
            first = at[first].tolist()
            phrases = [b" ".join(block.words[i : i + size]).decode() for i in first]
            yield pd.DataFrame({"lang": [block.owner[o] for o in owner[first].tolist()], "phrase": phrases, "count": number})
            # The next size is counted where both of its parts were proposed.
            was_proposed = counted & held(proposals.value, keys)
            follows = np.flatnonzero(at[1:] == at[:-1] + 1)
            at, counted = at[follows], was_proposed[follows] & was_proposed[follows + 1]

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in read_blocks(batches):
            yield from told(block)

    found = docs.mapInPandas(texts, "lang string, phrase string, count long")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to 5 words that occurs ``a`` times is cut in two where this gives the
    lowest score 1000 * a * n / (l * r), rounded down; ``l`` and ``r`` are the counts of the
    parts and ``n`` that of all words.  Phrases that only occur within a longer one are left out.
    """
    workspace(docs.sparkSession)
    return ranked(phrase_counts(docs, least).checkpoint(), top)


def ranked(counts: DataFrame, top: int) -> DataFrame:
    """The result of ``collocations`` from the counts of all frequent phrases."""
    words = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    several = words.where("size(words) > 1")
    cut = several.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, LONGEST), " ").alias("right"),
    )
    left = words.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = words.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    # Decimals of 38 digits keep the products exact.
    exact = "cast(cast(1000 * cast(a as decimal(16, 0)) as decimal(20, 0)) * cast(n as decimal(18, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0))) as long)"
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang").withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ends = F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, LONGEST))
    inner = several.where("size(words) > 2").select("lang", F.explode(ends).alias("part"), F.col("count").alias("a"))
    inner = inner.select("lang", F.array_join("part", " ").alias("phrase"), "a")
    kept = lowest.join(inner, ["lang", "phrase", "a"], "left_anti")
    ranks = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.expr("cast(row_number() over (partition by lang order by score desc, a desc, phrase) as long)")
    )
    return ranks.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
