"""FM-index over a sequence of word numbers: backward search with wavelet-tree ranks."""

from __future__ import annotations

import numpy as np

#: Every so many places of the text, its row in the index is remembered.
SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of the suffixes that start there (prefix doubling)."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step, size = 1, len(text)
    while True:
        after = np.zeros(size, np.int64)
        after[: size - step] = rank[step:] + 1
        pair = rank * (size + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) > 0)
        rank[order] = new
        if new[-1] == size - 1 or step >= size:
            return order
        step *= 2


class WaveletTree:
    """Ranks in a sequence of numbers: one bit row per binary digit, highest first, zeros before ones in the next."""

    def __init__(self, sequence: np.ndarray):
        self.digits = max(1, int(sequence.max(initial=0)).bit_length())
        self._ones, self._zeros = [], []
        for digit in reversed(range(self.digits)):
            bits = (sequence >> digit) & 1
            self._ones.append(np.concatenate([[0], np.cumsum(bits)]).astype(np.int32))
            self._zeros.append(len(bits) - int(self._ones[-1][-1]))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before each ``place``."""
        start, stop = np.zeros(len(place), np.int64), place.astype(np.int64)
        for level, (ones, zeros) in enumerate(zip(self._ones, self._zeros)):
            high = ((symbol >> (self.digits - 1 - level)) & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            stop = np.where(high, zeros + ones[stop], stop - ones[stop])
        return stop - start

    def at(self, place: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        symbol, place = np.zeros(len(place), np.int64), place.astype(np.int64)
        for ones, zeros in zip(self._ones, self._zeros):
            high = ones[place + 1] > ones[place]
            symbol = 2 * symbol + high
            place = np.where(high, zeros + ones[place], place - ones[place])
        return symbol


class FmIndex:
    """Finds phrases in ``text``, an array of numbers of at least 1, all phrases at a time."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text, [0]]).astype(np.int64)
        order = suffix_order(text)
        last = text[order - 1]
        self._tree = WaveletTree(last)
        self._first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        sampled = order % SAMPLE_EVERY == 0
        self._sampled = np.concatenate([[0], np.cumsum(sampled)])
        self._places = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows ``low`` to ``high`` of the suffixes that begin with each phrase.

        ``phrases`` has a phrase per row, padded at the end; none is empty.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._first[-1])
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbol = phrases[live, column]
            known = symbol < len(self._first) - 1
            live, symbol = live[known], symbol[known]
            unknown = (column < lengths) & (phrases[:, column] >= len(self._first) - 1)
            high[unknown] = low[unknown]
            low[live] = self._first[symbol] + self._tree.rank(symbol, low[live])
            high[live] = self._first[symbol] + self._tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place in the text of each row, walking back to the nearest sampled place."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.arange(len(rows))
        while True:
            at = rows[walking]
            walking = walking[self._sampled[at + 1] == self._sampled[at]]
            if not len(walking):
                return self._places[self._sampled[rows]] + steps
            symbol = self._tree.at(rows[walking])
            rows[walking] = self._first[symbol] + self._tree.rank(symbol, rows[walking])
            steps[walking] += 1
