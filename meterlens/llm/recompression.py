"""A run-length grammar of a sequence by recompression, and common extensions over it.

Two steps alternate until no symbol occurs twice.  Block compression gives each stretch of
one repeated symbol a name.  Pair compression parts the symbols at random into left and
right ones, and names each left one that a right one follows.  Both look at neighbours
only, so equal stretches are named alike but for their ends.  How far two places agree is
therefore found by climbing to the level where their symbols differ and down again, in
steps as many as there are levels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd


class Level(NamedTuple):
    """Symbols of a level; for each its place in the next level, and for each place there the first and last one here."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    blocks: bool


class Grammar:
    """The levels over ``text``, an array of numbers whose first and last occur nowhere else."""

    def __init__(self, text: np.ndarray):
        draw = np.random.default_rng(0)
        names, distinct = pd.factorize(text)
        self.levels: list[Level] = []
        blocks = True
        while len(distinct) < len(names):
            if blocks:
                opens = np.r_[True, names[1:] != names[:-1]]
            else:
                left = draw.integers(0, 2, len(distinct), dtype=np.int8)[names] == 0
                opens = np.r_[True, ~left[:-1] | left[1:]]
            if not opens.all():
                first = np.flatnonzero(opens)
                last = np.r_[first[1:], len(names)] - 1
                more = last - first if blocks else np.where(last > first, names[last] + 1, 0)
                self.levels.append(Level(names, np.cumsum(opens) - 1, first, last, blocks))
                names, distinct = pd.factorize(names[first] * (more.max() + 1) + more)
            blocks = not blocks
        self.top = names

    def agree(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """Number of equal symbols from places ``x`` and ``y`` on, onwards (step 1) or back (step -1)."""
        a, b = x.copy(), y.copy()
        reached = np.zeros(len(x), dtype=np.int64)
        at = np.flatnonzero(self.symbols(0)[x] == self.symbols(0)[y])
        for number, level in enumerate(self.levels):
            if not len(at):
                break
            edge = level.first if step > 0 else level.last
            i, j = a[at], b[at]
            inside = (edge[level.parent[i]] != i) | (edge[level.parent[j]] != j)
            # Where one of the two lies within a symbol of the next level, both go on to its end.
            k = np.flatnonzero(inside)
            moved = self.shared(level, i[k], j[k], step) * step
            i[k] += moved
            j[k] += moved
            up, other = level.parent[i], level.parent[j]
            rises = (edge[up] == i) & (edge[other] == j)
            a[at], b[at] = np.where(rises, up, i), np.where(rises, other, j)
            at = at[rises]
            reached[at] = number + 1
            above = self.symbols(number + 1)
            at = at[above[a[at]] == above[b[at]]]
        for number in range(len(self.levels), 0, -1):
            at = np.flatnonzero(reached >= number)
            level = self.levels[number - 1]
            edge = level.first if step > 0 else level.last
            i, j = edge[a[at]], edge[b[at]]
            same = np.flatnonzero(level.symbols[i] == level.symbols[j])
            moved = self.shared(level, i[same], j[same], step) * step
            i[same] += moved
            j[same] += moved
            a[at], b[at] = i, j
        return (a - x) * step

    def symbols(self, number: int) -> np.ndarray:
        return self.levels[number].symbols if number < len(self.levels) else self.top

    @staticmethod
    def shared(level: Level, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
        """How many symbols two places with equal ones share within a symbol of the next level."""
        if not level.blocks:
            return np.ones(len(i), dtype=np.int64)
        if step > 0:
            return np.minimum(level.last[level.parent[i]] - i, level.last[level.parent[j]] - j) + 1
        return np.minimum(i - level.first[level.parent[i]], j - level.first[level.parent[j]]) + 1
