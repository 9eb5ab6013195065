"""Gradient-boosted trees for a yes-or-no label, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth over binned features; :meth:`scores` are log-odds."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = self._bin(x)
        self.depth, self.base = depth, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.features = np.zeros((trees, 2**depth - 1), dtype=int)
        self.cuts = np.full((trees, 2**depth - 1), bins)
        self.leaves = np.zeros((trees, 2**depth))
        now = np.full(len(y), self.base)
        for t in range(trees):
            chance = 1 / (1 + np.exp(-now))
            slope, bend = y - chance, chance * (1 - chance)
            place = np.zeros(len(y), dtype=int)  # the node of the current level, then the leaf
            for level in range(depth):
                for node in range(2**level):
                    mine = np.flatnonzero(place == node)
                    if len(mine):
                        at = 2**level - 1 + node
                        self.features[t, at], self.cuts[t, at] = self._split(binned[mine], slope[mine], bend[mine], bins)
                at = 2**level - 1 + place
                place = 2 * place + (binned[np.arange(len(y)), self.features[t, at]] > self.cuts[t, at])
            up, down = np.bincount(place, slope, 2**depth), np.bincount(place, bend, 2**depth)
            self.leaves[t] = rate * up / (down + 1)
            now = now + self.leaves[t][place]

    @staticmethod
    def _split(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, bins: int) -> tuple[int, int]:
        best = (1e-6, 0, bins)
        for f in range(binned.shape[1]):
            left = np.cumsum(np.bincount(binned[:, f], slope, bins + 1))[:-1]
            weight = np.cumsum(np.bincount(binned[:, f], bend, bins + 1))[:-1]
            total, heavy = slope.sum(), bend.sum()
            gain = left**2 / (weight + 1) + (total - left) ** 2 / (heavy - weight + 1) - total**2 / (heavy + 1)
            cut = int(gain.argmax())
            best = max(best, (float(gain[cut]), f, cut))
        return best[1], best[2]

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column, side="left") for edges, column in zip(self.edges, x.T)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of a yes for every row."""
        binned, out, every = self._bin(x), np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            place = np.zeros(len(x), dtype=int)
            for level in range(self.depth):
                at = 2**level - 1 + place
                place = 2 * place + (binned[every, features[at]] > cuts[at])
            out += leaves[place]
        return out
