"""An FM-index over a sequence of whole numbers: find where given phrases occur.

The index holds the Burrows-Wheeler transform of the sequence in a wavelet tree
and every ``SAMPLE``-th suffix position. Phrases are looked up from their last
symbol to their first, all together, one array operation per step.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = steps
        if steps[-1] == n - 1:
            return order
        width *= 2


class WaveletTree:
    """Counts how often a symbol occurs before a position; one level for each bit, highest first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.zeros = bits, []
        for level in reversed(range(bits)):
            one = (symbols >> level) & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(end)
        for level, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (symbol >> level) & 1 == 1
            begin = np.where(one, zeros[-1] + begin - zeros[begin], zeros[begin])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - begin


class FMIndex:
    """``symbols``: positive whole numbers below ``limit``."""

    def __init__(self, symbols: np.ndarray, limit: int):
        text = np.append(symbols, 0).astype(np.int64)  # the end is the one smallest symbol
        order = suffix_array(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(limit - 1).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=limit))])
        self.sampled = np.where(order % SAMPLE == 0, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, a row each, the range of suffixes that start with them."""
        begin = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), len(self.last))
        live = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            s = symbol[live]
            begin[live] = self.first[s] + self.tree.rank(s, begin[live])
            end[live] = self.first[s] + self.tree.rank(s, end[live])
            live = live[begin[live] < end[live]]
        return begin, np.maximum(begin, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in the given rows: step back to a sampled one and count the steps."""
        found, row, steps = np.empty(len(rows), np.int64), rows.copy(), 0
        live = np.arange(len(rows))
        while len(live):
            at = self.sampled[row[live]]
            done = at >= 0
            found[live[done]] = at[done] + steps
            live = live[~done]
            s = self.last[row[live]]
            row[live] = self.first[s] + self.tree.rank(s, row[live])
            steps += 1
        return found
