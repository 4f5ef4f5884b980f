"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

``encode`` segments text with the merges of a SentencePiece BPE model.  Candidate merges
wait in an agenda ordered by merge priority; when one is taken from it, a keyed hash
decides whether the merge is skipped.  The result is one of
many valid segmentations, which decodes to the same text.  With ``dropout=0`` the
segmentation is the model's own.

The hash depends on the seed, the row key and the place in the text, so reruns and
retried tasks give the same tokens, while each occurrence of a word draws merges to skip
of its own.  Occurrences of a word that skip the same ones are segmented once in a block.

Defined results: null text gives null ids, empty text gives no ids, a null key counts as
0, and a text may be of any length.  A literal U+2581 (the model's mark for a space) is
written as its three byte pieces, so that it survives the round trip.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Characters that a task segments at once; bounds its memory.
BLOCK_CHARS = 500_000
# No piece of the model spans a line end or goes from a letter to a space mark, so that
# these chunks can be segmented one by one.
CHUNK = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
# A chunk of more letters has a heap of its own.
LONG = 200
NONE = np.iinfo(np.int64).max
PLACE = (1 << 31) - 1
WORD = (1 << 32) - 1


def drawn(key, turn):
    """A hash of a key and a turn, from 0 to 2**32 - 1; for numbers and arrays of uint32."""
    h = (key + (turn * 0x9E3779B1 & WORD)) & WORD
    h = (h ^ h >> 16) * 0x21F0AAAD & WORD
    h = (h ^ h >> 15) * 0x735A2D97 & WORD
    return h ^ h >> 15


def skips(keys: np.ndarray, merges: np.ndarray, limit: int) -> np.ndarray:
    """The turns in which chunks skip a merge, as bits; all bits set where 63 turns are too few.

    ``merges`` is the number of merges that a chunk can take at most.  Turns after the last
    of them don't count, so chunks of the same text and bits are segmented alike.
    """
    found, at, left = np.zeros(len(keys), dtype=np.uint64), np.flatnonzero(merges > 0), merges[merges > 0]
    keys = keys[at]
    for turn in range(63):
        skipped = drawn(keys, turn) < limit
        found[at[skipped]] |= np.uint64(1 << turn)
        left = left - ~skipped
        going = left > 0
        at, left, keys = at[going], left[going], keys[going]
    found[at] = np.iinfo(np.uint64).max
    return found


class Positions:
    """Finds numbers in an array of distinct ones by hashing; those that share a slot go to a next, smaller table."""

    def __init__(self, numbers: np.ndarray):
        self.numbers, self.tables = numbers, []
        left = np.arange(len(numbers), dtype=np.int32)
        while len(left):
            shift = np.uint64(60 - len(left).bit_length())
            table = np.full(1 << int(64 - shift), left[0], dtype=np.int32)
            turn = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            slots = self.slots(numbers[left], turn, shift)
            table[slots] = left
            self.tables.append((table, turn, shift))
            left = left[table[slots] != left]

    @staticmethod
    def slots(numbers: np.ndarray, turn: np.uint64, shift: np.uint64) -> np.ndarray:
        return (numbers.view(np.uint64) * turn >> shift).view(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted number, or -1."""
        found, left = np.full(len(wanted), -1, dtype=np.int32), None
        for table, turn, shift in self.tables:
            asked = wanted if left is None else wanted[left]
            at = table[self.slots(asked, turn, shift)]
            same = self.numbers[at] == asked
            if left is None:
                found, left = np.where(same, at, -1), np.flatnonzero(~same)
            else:
                found[left[same]] = at[same]
                left = left[~same]
        return found


@dataclass(frozen=True)
class Pieces:
    """The vocabulary of a BPE model: pieces in id order, their scores and the byte pieces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece BPE model file with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        first = next(i for i in ids if model.is_byte(i))
        return cls(tuple(model.id_to_piece(i) for i in ids), tuple(model.get_score(i) for i in ids), first)


def default_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Merger:
    """Segments many chunks at once; every chunk has an agenda of candidate merges of its own."""

    def __init__(self, vocabulary: Pieces):
        pieces, first = vocabulary.pieces, vocabulary.first_byte
        ids = {pieces[i]: i for i in range(first + 256, len(pieces))}
        self.first_byte, self.known = first, None
        self.letter = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letter[ord(piece)] = i
        splits = [(ids[p[:k]] << 32 | ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        self.pairs, self.merged = np.array(sorted(splits), dtype=np.int64).T.copy()
        self.by_rank = np.array(sorted(ids.values(), key=lambda i: -vocabulary.scores[i]))
        rank = np.full(len(pieces), -1, dtype=np.int64)
        rank[self.by_rank] = np.arange(len(self.by_rank))
        self.positions = Positions(self.pairs)
        self.ranks = np.r_[rank[self.merged], NONE >> 31]  # the last one for pairs that don't merge

    def candidates(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Agenda entries for merges of neighbours: rank and place in one number, or NONE."""
        code = left.astype(np.int64) << 32 | right
        rank = self.ranks[self.positions.find(code)]
        return np.where(rank < NONE >> 31, rank << 31 | place, NONE)

    def segment(self, chunks: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all chunks in a row, and the number of ids of each chunk.

        ``keys`` holds the hash key of each chunk, as uint32.  In every turn the best
        candidate leaves each chunk's agenda and is merged, or dropped for good if the
        hash says so.  Of candidates with the same rank the leftmost comes first.
        """
        size = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        letters = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype=np.uint32)
        result = self.letter[letters]  # -1: no piece, -2: merged into a piece before it
        limit = int(dropout * (1 << 32))
        ends = np.cumsum(size)
        for i in np.flatnonzero(size > LONG):
            self.merge_long(result[ends[i] - size[i] : ends[i]], int(keys[i]), limit)
        short = np.repeat(size <= LONG, size)
        place, owner = np.flatnonzero(short), np.repeat(np.arange(len(chunks)), size)[short]
        agenda = np.full(len(place), NONE)

        def renew(left: np.ndarray, right: np.ndarray) -> None:
            same = right < len(place)
            same[same] = owner[left[same]] == owner[right[same]]
            left, right = left[same], right[same]
            agenda[left] = self.candidates(result[place[left]], result[place[right]], place[left])

        renew(np.arange(len(place)), np.arange(1, len(place) + 1))
        turn = -1
        while len(place):
            turn += 1
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(agenda, starts)
            going = best < NONE
            kept = np.repeat(going, np.diff(np.r_[starts, len(place)]))
            best = best[going]
            first = np.searchsorted(place, best & PLACE)
            agenda[first] = NONE
            if limit:
                taken = drawn(keys[owner[first]], turn) >= limit
                best, first = best[taken], first[taken]
            result[place[first]] = self.by_rank[best >> 31]
            result[place[first + 1]] = -2
            kept[first + 1] = False
            renew(first, first + 2)
            renew(first[first > 0] - 1, first[first > 0])
            place, owner, agenda = place[kept], owner[kept], agenda[kept]
        width = np.where(result == -2, 0, 1)
        unknown = np.flatnonzero(result == -1)
        raw = [chr(c).encode() for c in letters[unknown]]
        width[unknown] = [len(r) for r in raw]
        ids = np.repeat(result, width)
        ids[ids == -1] = self.first_byte + np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.int32)
        total = np.r_[0, np.cumsum(width)]
        return ids, total[ends] - total[ends - size]

    def merge_long(self, result: np.ndarray, key: int, limit: int) -> None:
        """The same for one long chunk, whose agenda is a heap; writes into ``result``."""
        n = len(result)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = dict(zip(self.pairs.tolist(), self.ranks[:-1].tolist())) if self.known is None else self.known
        self.known, parts = pairs, result.tolist()

        def entry(left: int, right: int) -> list[tuple[int, int, int, int]]:
            rank = pairs.get(parts[left] << 32 | parts[right]) if left >= 0 and right < n else None
            return [] if rank is None else [(rank, left, parts[left], parts[right])]

        agenda = [e for i in range(n - 1) for e in entry(i, i + 1)]
        heapify(agenda)
        turn = -1
        while agenda:
            rank, left, a, b = heappop(agenda)
            right = after[left]
            if right >= n or (parts[left], parts[right]) != (a, b):
                continue
            turn += 1
            if drawn(key, turn) < limit:
                continue
            parts[left], parts[right] = int(self.by_rank[rank]), -2
            after[left] = following = after[right]
            if following < n:
                before[following] = left
            for e in (*entry(left, following), *entry(before[left], left)):
                heappush(agenda, e)
        result[:] = parts


@lru_cache(maxsize=1)
def merger(vocabulary: Pieces) -> Merger:
    """Kept by a Python worker from task to task."""
    return Merger(vocabulary)


def blocks(texts: Sequence[str | None], most: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of rows that hold about ``most`` characters together, one row at least."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= most:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def segmenter(vocabulary: Pieces, dropout: float = 0.1, seed: int = 0) -> Callable[[list[str | None], list[int]], Iterator[np.ndarray | None]]:
    """A function from texts and their row keys to the piece ids of each text."""
    if not 0 <= dropout < 1:
        raise ValueError("dropout must be at least 0 and below 1")
    limit = int(dropout * (1 << 32))
    mark = [vocabulary.first_byte + b for b in SPACE.encode()]

    def segmented(texts: list[str | None], keys: list[int]) -> Iterator[np.ndarray | None]:
        known: defaultdict[str | None, int] = defaultdict(count().__next__)
        rows = []
        for text in texts:
            first, *others = (part.replace(" ", SPACE) for part in (text or "").split(SPACE))
            chunks = CHUNK.findall(SPACE + first if text else "")
            for part in others:
                chunks += [None, *CHUNK.findall(part)]  # None: a space mark of the text itself
            rows.append(np.fromiter(map(known.__getitem__, chunks), dtype=np.int64, count=len(chunks)))
        distinct = ["" if c is None else c for c in known]
        numbers, counts = np.concatenate(rows), [len(r) for r in rows]
        own = np.zeros(len(distinct), dtype=np.uint32)
        if limit and len(numbers):
            row_keys = [drawn(drawn(drawn(seed & WORD, key & WORD), key >> 32 & WORD), seed >> 32 & WORD) for key in keys]
            places = np.concatenate([np.arange(n, dtype=np.uint32) for n in counts])
            own = drawn(np.repeat(np.array(row_keys, dtype=np.uint32), counts), places)
            merges = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct)) - 1
            skipped = skips(own, merges[numbers], limit)
            # Chunks that skip nothing need no sorting; those with too many turns stay apart by their place.
            several = np.flatnonzero(skipped)
            apart = np.where(skipped[several] == np.iinfo(np.uint64).max, several + 1, 0)
            order = np.lexsort((apart, skipped[several], numbers[several]))
            several, apart = several[order], apart[order]
            new = np.ones(len(several), dtype=bool)
            new[1:] = (np.diff(numbers[several]) != 0) | (np.diff(skipped[several]) != 0) | (np.diff(apart) != 0)
            plain = np.flatnonzero(skipped == 0)
            used, first_of, plain_numbers = np.unique(numbers[plain], return_index=True, return_inverse=True)
            chosen = np.r_[plain[first_of], several[new]]
            distinct = [distinct[i] for i in numbers[chosen].tolist()]
            own = own[chosen]
            numbers[plain] = plain_numbers
            numbers[several] = len(used) + np.cumsum(new) - 1
        ids, width = merger(vocabulary).segment(distinct, own, dropout)
        starts = np.cumsum(width) - width
        for text, numbers in zip(texts, np.split(numbers, np.cumsum(counts)[:-1])):
            if text is None:
                yield None
                continue
            lengths = width[numbers]
            before = np.cumsum(lengths) - lengths
            found = ids[np.arange(lengths.sum()) + np.repeat(starts[numbers] - before, lengths)]
            if SPACE in text:
                found = np.insert(found, np.repeat(before[lengths == 0], len(mark)), mark * int((lengths == 0).sum()))
            yield found

    return segmented


def speller(vocabulary: Pieces) -> Callable[[np.ndarray], str]:
    """A function from piece ids to the text that they stand for."""
    first = vocabulary.first_byte
    raw = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
    raw[:first] = [b""] * first
    raw[first : first + 256] = [bytes([b]) for b in range(256)]
    return lambda ids: b"".join(map(raw.__getitem__, ids.tolist())).decode()[1:]


def encode(text: Column, key: Column, vocabulary: Pieces, dropout: float = 0.1, seed: int = 0) -> Column:
    """Piece ids of ``text`` (array of int), with merges skipped at the rate ``dropout``."""
    segmented = segmenter(vocabulary, dropout, seed)

    def encoded(texts: pd.Series, keys: pd.Series) -> pd.Series:
        texts, keys = texts.tolist(), keys.tolist()
        return pd.Series([ids for part in blocks(texts) for ids in segmented(texts[part], keys[part])], dtype=object)

    return F.pandas_udf(encoded, "array<int>")(text, F.coalesce(key.cast("long"), F.lit(0)))


def decode(ids: Column, vocabulary: Pieces) -> Column:
    """The text that piece ids stand for; null stays null."""
    spelled = speller(vocabulary)

    def texts(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else spelled(x) for x in ids], dtype=object)

    return F.pandas_udf(texts, "string")(ids)


def encode_documents(docs: DataFrame, vocabulary: Pieces, dropout: float = 0.1, seed: int = 0, key: Column | None = None) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, token_ids, and whether they decode to its text.

    ``key`` tells rows apart whose merges are drawn on their own; it is the doc_id by default.
    A block of texts is encoded once, decoded, and given back before the next one is taken up.
    Rows that repeat are encoded alike; an empty table gives an empty result.
    """
    key = F.col("doc_id") if key is None else key
    segmented, spelled = segmenter(vocabulary, dropout, seed), speller(vocabulary)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["key"].tolist()
            for part in blocks(texts):
                ids = list(segmented(texts[part], keys[part]))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part],
                    "n_tokens": [0 if x is None else len(x) for x in ids],
                    "token_ids": pd.Series(ids, dtype=object, index=batch.index[part]),
                    "lossless": [text is None if x is None else spelled(x) == text for x, text in zip(ids, texts[part])],
                })

    rows = docs.select("doc_id", "text", F.coalesce(key.cast("long"), F.lit(0)).alias("key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(coded, f"doc_id {id_type}, n_tokens int, token_ids array<int>, lossless boolean")
