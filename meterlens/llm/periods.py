"""Stretches of a text that repeat a few words over and over, found and cut to one repetition.

A run is a stretch of words with a period: words that far apart are equal.  It holds its
period at least four times and can't be made longer.  For each period, places on a grid are
compared with the word one period on; the grid is so narrow that every run has one of its
places.  A grammar of the text by recompression then tells exactly how far each run reaches.

Defined results: null text, empty text and text of white space have no words and no runs;
rows that repeat have the same runs; an empty table gives an empty result.  Texts may be of
any length; each is searched as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.pieces import blocks
from meterlens.llm.recompression import Grammar

# A run holds its period so often, and so many words, at least.
TIMES = 4
WORDS = 6
# A run that holds its period so often is remembered while multiples of the period are searched.
OFTEN = 40
# Characters of text, and places to compare, that a task takes up at once; they bound its memory.
BLOCK_CHARS = 1_000_000
BLOCK_PLACES = 2_000_000


def grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare in texts that lie one after another, the longest first.

    Equal words a period apart go on for three periods in a run, so every third period is
    enough.  A period is tried in texts that can hold it four times.
    """
    ends = np.cumsum(sizes)
    periods = np.arange(1, sizes[0] // TIMES + 1)
    reach = ends[np.searchsorted(-sizes, -TIMES * periods, side="right") - 1]
    spacing = (TIMES - 1) * periods
    number = -(-reach // spacing)
    total = np.cumsum(number)
    start = 0
    while start < len(periods):
        end = max(start + 1, int(np.searchsorted(total, total[start] - number[start] + BLOCK_PLACES, side="right")))
        some = number[start:end]
        turn = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        yield turn * np.repeat(spacing[start:end], some), np.repeat(periods[start:end], some)
        start = end


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as word numbers: rows of start, length and period, in that order."""
    none = np.empty((0, 3), dtype=np.int64)
    found = [none] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found
    sizes = np.array([len(texts[i]) for i in order])
    words, owner = np.concatenate([texts[i] for i in order]), np.repeat(np.arange(len(order)), sizes)
    likely = []
    for place, period in grid(sizes):
        inside = place + period < len(words)
        place, period = place[inside], period[inside]
        equal = words[place] == words[place + period]
        place, period = place[equal], period[equal]
        # Within a run the next pair of words is equal too, or the one before.
        after, before = np.minimum(place + period + 1, len(words) - 1), np.maximum(place - 1, 0)
        equal = (words[after - period] == words[after]) | (words[before] == words[before + period])
        equal &= owner[place] == owner[place + period]
        likely.append((place[equal], period[equal]))
    place, period = (np.concatenate(x) for x in zip(*likely))
    if not len(place):
        return found
    # The grammar covers the texts with likely runs; a mark of its own stands around each.
    asked, within = np.unique(owner[place], return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = [np.array([-1])]
    for number, i in enumerate(asked):
        marked += [texts[order[i]] + number * (words.max() + 1), np.array([-2 - number])]
    opens = np.cumsum(sizes[asked] + 1) - sizes[asked]
    grammar = Grammar(np.concatenate(marked))
    place = place - starts[asked][within] + opens[within]
    rows = [np.empty((0, 4), dtype=np.int64)]
    # Short periods come first; their long runs spare the search for multiples of the period.
    covered, until = np.ones((2, len(grammar.symbols(0))), dtype=np.int64)
    cuts = np.searchsorted(period, 1 << np.arange(int(period[-1]).bit_length() + 1))
    for start, end in zip(cuts[:-1], cuts[1:]):
        for part in range(start, end, BLOCK_PLACES):
            x, p, text = (v[part : min(end, part + BLOCK_PLACES)] for v in (place, period, within))
            new = (x + p >= until[x]) | (p % covered[x] != 0)
            x, p, text = x[new], p[new], text[new]
            back = grammar.agree(x - 1, x + p - 1, -1)
            length = back + grammar.agree(x, x + p, 1) + p
            long = length >= np.maximum(WORDS, TIMES * p)
            rows.append(np.unique(np.stack([text, x - back - opens[text], length, p], axis=1)[long], axis=0))
            for number, first, size, q in rows[-1][rows[-1][:, 2] >= OFTEN * rows[-1][:, 3]].tolist():
                stretch = slice(opens[number] + first, opens[number] + first + size)
                covered[stretch], until[stretch] = q, stretch.stop
    runs = np.unique(np.concatenate(rows), axis=0)
    # A run found with a multiple of its period is the same stretch; the smallest period counts.
    smallest = np.r_[True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1)][: len(runs)]
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    for number, part in zip(asked, np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(asked))))):
        found[order[number]] = part
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document and its text without their repetitions: doc_id, runs, collapsed.

    ``runs`` is an array of start (word number from 0), length and period, all in words, by
    start and period.  In ``collapsed`` one space joins the words that are left.
    """

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(texts, BLOCK_CHARS):
                known: defaultdict[bytes, int] = defaultdict(count().__next__)
                words = [(text or "").encode().split() for text in texts[part]]
                runs = find_runs([np.fromiter(map(known.__getitem__, w), dtype=np.int64, count=len(w)) for w in words])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                    "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in runs],
                    "collapsed": [b" ".join(collapsed(w, r) if len(r) else w).decode() for w, r in zip(words, runs)],
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInPandas(searched, result)


def strongest(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first, null if there is none."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))
