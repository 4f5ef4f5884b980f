"""Token counts of a byte-level byte-pair encoding, without making the tokens.

Every word starts as a row of bytes in a linked list.  A heap holds the adjacent pairs that
the vocabulary can merge; the pair of lowest rank is taken from it and merged, until none is
left.  The tokens of a word are then as many as its bytes less its merges, so no token is
ever looked up or written.

Defined results: null and empty text have no tokens; special strings inside a text (such as
an end-of-text mark) count as one token each; rows that repeat count alike; an empty table
gives an empty result.  Texts and words may be of any length.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level encodings split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words whose counts a Python worker remembers, and the length of the longest of them; both bound its memory.
REMEMBERED = 400_000
LONG = 40


@dataclass(frozen=True)
class Merges:
    """The merges of an encoding in order of rank, as pairs of tokens, and its special strings."""

    pairs: tuple[tuple[bytes, bytes], ...]
    special: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> Merges:
        """Read a tokenizer file in JSON form, of a byte-level encoding without prefix space."""
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        # Such files write a byte that can't be printed as a letter from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        spelled = [pair.split(" ") if isinstance(pair, str) else pair for pair in told["model"]["merges"]]
        pairs = tuple((bytes(map(byte.__getitem__, a)), bytes(map(byte.__getitem__, b))) for a, b in spelled)
        return cls(pairs, tuple(token["content"] for token in told["added_tokens"]))


def default_merges() -> str:
    """The byte-level encoding in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Counter(dict):
    """Number of tokens by word; counts a word when it is first asked for."""

    def __init__(self, merges: Merges):
        import regex

        number = {bytes([b]): b for b in range(256)}
        for a, b in merges.pairs:
            number.setdefault(a + b, len(number))
        self.width = len(number).bit_length()
        self.rank = {number[a] << self.width | number[b]: r for r, (a, b) in enumerate(merges.pairs)}
        self.merged = [number[a + b] for a, b in merges.pairs]
        self.words = regex.compile(WORDS).findall
        self.special = re.compile("|".join(map(re.escape, merges.special))) if merges.special else None

    def __missing__(self, word: str) -> int:
        found = self.merge(word.encode())
        if len(word) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def merge(self, word: bytes) -> int:
        """Bytes less merges.  Of pairs with the same rank the leftmost is merged first."""
        parts, n, width, rank = list(word), len(word), self.width, self.rank.get
        agenda = [r << 32 | i for i in range(n - 1) if (r := rank(parts[i] << width | parts[i + 1])) is not None]
        if not agenda:
            return n
        heapify(agenda)
        after, before, tokens = list(range(1, n + 1)), list(range(-1, n - 1)), n
        while agenda:
            best = heappop(agenda)
            r, left = best >> 32, best & 0xFFFFFFFF
            right = after[left]
            # A pair whose left or right part has been merged since is no longer there.
            if right >= n or parts[left] < 0 or rank(parts[left] << width | parts[right]) != r:
                continue
            parts[left], parts[right] = self.merged[r], -1
            tokens -= 1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (r := rank(parts[left] << width | parts[following])) is not None:
                    heappush(agenda, r << 32 | left)
            if (previous := before[left]) >= 0 and (r := rank(parts[previous] << width | parts[left])) is not None:
                heappush(agenda, r << 32 | previous)
        return tokens

    def count(self, text: str | None) -> int:
        """Number of tokens of a text."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(part))) for part in parts)


@lru_cache(maxsize=1)
def counter(merges: Merges) -> Counter:
    """Kept by a Python worker from task to task."""
    return Counter(merges)


def token_count(text: Column, merges: Merges) -> Column:
    """Number of tokens of ``text`` (long), without begin, end or other added tokens."""

    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([*map(counter(merges).count, texts)], dtype="int64")

    return F.pandas_udf(counted, "long")(text)


def document_tokens(docs: DataFrame, merges: Merges, limit: int = 512) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counts = docs.select("doc_id", size.alias("n_bytes"), token_count(F.col("text"), merges).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
