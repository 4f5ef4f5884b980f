"""Language identification with a linear-chain conditional random field over words.

Every word has a score for each language: the weights of its character n-grams, of which
those at the word's ends act as affixes, and a weight of its own if it is in the lexicon.
Learned transitions say how likely the next word keeps or changes the language.
Forward-backward then gives each word's language probabilities in its context, so that
text that switches between languages is labelled word by word.  A text's language is the
one with the largest share of its words.

Defined results: null text and text without a letter is ``und`` with score 0.  Very long
texts are one chain like any other.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.pieces import blocks

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
GRAM_BITS = 16
# The sample that the model is fitted on: documents for each language, their longest text
# in characters, and words of each document.
SAMPLE_DOCS, SAMPLE_CHARS, SAMPLE_WORDS = 300, 50_000, 120


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; none if no letter is among them, as in fractions or raised digits."""
    words = WORD.findall((text or "").lower())
    return words if any(any(map(str.isalpha, word)) for word in words) else []


def word_features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in a row, the number of n-grams of each, and a hash of each word."""
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    letters = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    starts = np.cumsum(size) - size
    offset = np.arange(len(letters)) - np.repeat(starts, size)
    room = np.repeat(size, size) - offset
    gram, out = letters.copy(), np.full((len(letters), 3), -1, dtype=np.int64)
    for n in (2, 3, 4):
        gram = gram * np.uint64(0x100000001B3) + np.r_[letters[n - 1 :], np.zeros(min(n - 1, len(letters)), dtype=np.uint64)]
        hashed = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAM_BITS)
        out[:, n - 2] = np.where(room >= n, hashed, 1 << GRAM_BITS)  # the last weight stays 0
    powers = np.cumprod(np.full(int(size.max(initial=1)), 0x5851F42D4C957F2D, dtype=np.uint64))
    whole = np.add.reduceat(letters * powers[offset], starts) if len(words) else letters
    return out, starts, whole


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` has the words of all chains in a row, ``moves`` the transition scores.
    Returns each word's label probabilities and the expected number of each transition.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), side="left")  # chains longer than t
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    state = np.full((len(lengths), scores.shape[1]), 1.0) @ np.eye(scores.shape[1])
    for t, n in enumerate(active):
        at = starts[:n] + t
        state = (state[:n] @ step if t else state[:n]) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    expected = np.zeros_like(step)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        later = emit[at] * behind[at]
        back = later @ step.T
        before = ahead[at - 1]
        expected += before.T @ (later / (before * back).sum(axis=1, keepdims=True))
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), expected * step


@dataclass
class LanguageModel:
    """Weights of a fitted field; ``lexicon`` holds the sorted hashes of the known words."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    known: np.ndarray
    moves: np.ndarray

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """Language scores of distinct words."""
        grams, starts, whole = word_features(words)
        return self._scores(grams, starts, self._entry(whole))

    def _entry(self, whole: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.lexicon, whole), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == whole, at, len(self.lexicon))

    def _scores(self, grams: np.ndarray, starts: np.ndarray, entry: np.ndarray) -> np.ndarray:
        summed = self.grams[grams[:, 0]] + self.grams[grams[:, 1]] + self.grams[grams[:, 2]]
        return np.add.reduceat(summed, starts, axis=0) + self.known[entry]

    def label_words(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """For each text, the language probabilities of its words, in the order of the text."""
        distinct: dict[str, int] = {}
        words = [[distinct.setdefault(w, len(distinct)) for w in words_of(t)] for t in texts]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        if not distinct:
            return [np.empty((0, len(self.languages)))] * len(texts)
        scores = self.scores(list(distinct))[np.concatenate([np.array(w, dtype=np.int64) for w in words])]
        return np.split(marginals(scores, lengths, self.moves)[0], np.cumsum(lengths)[:-1])


def fit(texts: Sequence[str], labels: Sequence[str], turns: int = 30, seed: int = 0) -> LanguageModel:
    """Fit the field by gradient steps on its likelihood.

    The texts have one language each.  Stretches of 5 to 40 words from texts of different
    languages are put side by side, which shows the model how text switches.
    """
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    stretches = []
    for text, label in zip(texts, labels):
        words = words_of(text)
        begin = int(draw.integers(0, max(1, len(words) - SAMPLE_WORDS + 1)))
        words = words[begin : begin + SAMPLE_WORDS]
        while words:
            cut = int(draw.integers(5, 41))
            stretches.append((words[:cut], languages.index(label)))
            words = words[cut:]
    draw.shuffle(stretches)
    distinct: dict[str, int] = {}
    at = np.array([distinct.setdefault(w, len(distinct)) for words, _ in stretches for w in words], dtype=np.int64)
    truth = np.array([label for words, label in stretches for _ in words], dtype=np.int64)
    sizes = [sum(len(w) for w, _ in stretches[i : i + 8]) for i in range(0, len(stretches), 8)]
    k = len(languages)
    if not distinct:
        return LanguageModel(languages, np.zeros(((1 << GRAM_BITS) + 1, max(k, 1))), np.zeros(1, np.uint64), np.zeros((2, max(k, 1))), np.zeros((max(k, 1),) * 2))
    grams, starts, whole = word_features(list(distinct))
    often = np.bincount(at, minlength=len(distinct)) >= 3
    lexicon = np.unique(np.r_[np.uint64(0), whole[often]])
    model = LanguageModel(languages, np.zeros(((1 << GRAM_BITS) + 1, k)), lexicon, np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))
    entry = model._entry(whole)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(grams)]))
    chain = np.repeat(np.arange(len(sizes)), sizes)
    same = chain[1:] == chain[:-1]
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:-1][same], truth[1:][same]), 1)
    squares = [np.full_like(w, 1e-8) for w in (model.grams, model.known, model.moves)]
    for _ in range(turns):
        found, expected = marginals(model._scores(grams, starts, entry)[at], np.array(sizes), model.moves)
        found = -found
        found[np.arange(len(at)), truth] += 1
        by_word = np.stack([np.bincount(at, found[:, j], len(distinct)) for j in range(k)], axis=1)
        slopes = [np.zeros_like(model.grams), np.zeros_like(model.known), seen - expected]
        for j in range(k):
            for n in range(3):
                slopes[0][:, j] += np.bincount(grams[:, n], by_word[owner, j], (1 << GRAM_BITS) + 1)
            slopes[1][:, j] = np.bincount(entry, by_word[:, j], len(lexicon) + 1)
        slopes[0][-1], slopes[1][-1] = 0, 0
        for weights, slope, square in zip((model.grams, model.known, model.moves), slopes, squares):
            slope -= 0.1 * weights
            square += slope**2
            weights += 0.3 * slope / np.sqrt(square)
    return model


def fit_sample(docs: DataFrame, per_language: int = SAMPLE_DOCS, seed: int = 0) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language of ``docs`` (doc_id, text, lang)."""
    fit_for = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text", "lang")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    ids = fit_for.select("doc_id", "lang").withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= per_language).select("doc_id").distinct()
    rows = fit_for.join(F.broadcast(ids), "doc_id").collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, r.lang, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows], seed=seed)


def identify(text: Column, model: LanguageModel) -> Column:
    """Language and score (its share of the text, 0 to 1) of every text, as a struct."""

    def found(texts: pd.Series) -> pd.DataFrame:
        texts, out = texts.tolist(), []
        for part in blocks(texts):
            for words in model.label_words(texts[part]):
                if len(words) and model.languages:
                    share = words.mean(axis=0)
                    out.append((model.languages[int(share.argmax())], float(min(1.0, share.max()))))
                else:
                    out.append((UNDETERMINED, 0.0))
        return pd.DataFrame(out, columns=["lang", "score"])

    return F.pandas_udf(found, "lang string, score double")(text)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text is mostly in one language; their columns stay as they are."""
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), identify(F.col("text"), model).alias("found"))
    return marked.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= least)).select("row.*")
