"""A compressed full-text index over sequences of words, searched backward."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def sorted_suffixes(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes of a sequence start, in the order of their first `depth` codes, and a number
    for each in that order, which those with the same first `depth` codes share."""
    rank, step = codes.astype(np.int64), 1
    while True:
        more = min(step, depth - step)
        after = np.zeros_like(rank)
        after[: max(0, len(rank) - more)] = rank[more:] + 1
        key = rank * (len(codes) + 2) + after
        order = np.argsort(key)
        group = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        step += more
        if step >= depth or group[-1] == len(codes) - 1:
            return order, group
        rank[order] = group


class FMIndex:
    """The Burrows-Wheeler transform of some texts in a wavelet matrix of packed bits.

    `texts` is one array of 64-bit words, `sizes` the length of each text. Patterns of up to `depth`
    words can be counted. A text counts as often as its weight says, by default once.
    """

    def __init__(self, texts: np.ndarray, sizes: np.ndarray, depth: int, weights: np.ndarray | None = None):
        self.words, codes = np.unique(texts, return_inverse=True)
        ends = np.cumsum(sizes)
        codes = np.insert(codes + 1, ends, 0)  # 0 parts texts
        order, group = sorted_suffixes(codes, depth)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        self.depth, self.first, self.end = depth, starts[group], np.append(starts, len(order))[group + 1]
        weights = np.ones(len(sizes), np.int64) if weights is None else weights
        self.weight = np.concatenate(([0], np.cumsum(np.repeat(weights, sizes + 1)[order])))
        last = codes[order - 1]
        count = np.bincount(codes, minlength=len(self.words) + 1)
        self.levels = []
        for bit in reversed(range(int(len(self.words)).bit_length())):
            ones = last >> bit & 1
            packed = np.packbits(ones.astype(bool), bitorder="little")
            blocks = np.zeros(len(last) // 64 + 1, np.uint64)
            blocks.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)[:-1]))
            self.levels.append((bit, blocks, before, len(last) - int(ones.sum())))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        self.size, self.shift = len(codes), np.zeros(len(count), np.int64)
        every = np.arange(len(count))
        self.shift = np.cumsum(count) - count - self._follow(every, np.zeros_like(every))

    def _follow(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the codes before each position lie in the last level, moved by a constant per code."""
        for bit, blocks, before, zeros in self.levels:
            block = at >> 6
            low = (_ONE << (at & 63).astype(np.uint64)) - _ONE
            ones = before[block] + np.bitwise_count(blocks[block] & low)
            at = np.where(codes >> bit & 1, zeros + ones, at - ones)
        return at + self.shift[codes]

    def _extend(self, codes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put the word at `at` before each match: which of them the texts still hold, and where those lie."""
        code = np.where(at >= 0, codes[at], 0)
        both = self._follow(np.concatenate((code, code)), np.concatenate((low, high)))
        low, high = both[: len(at)], both[len(at) :]
        held = (code > 0) & (high > low)
        return held, low[held], high[held]

    def _search(self, codes: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
        """The longest match before each end, found word by word, and where the suffixes with it lie."""
        length, first, last = (np.zeros(len(ends), np.int64) for _ in range(3))
        alive = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(1, longest + 1):
            held, low, high = self._extend(codes, ends[alive] - step, low, high)
            alive = alive[held]
            length[alive], first[alive], last[alive] = step, low, high
            if not alive.size:
                break
        return length, first, last

    def matches(self, stream: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics: for the words of `stream` before each end, how many of them, up to
        `longest`, the texts hold in a row, and how often they hold these.

        Neighbouring ends share their search. From a match of `depth` words, that of the end before takes
        one step: the word before is put in front, and the last word is dropped by taking all suffixes
        that agree in `depth` words. At least every `longest`-th end is searched on its own, so that long
        rows of ends are worked on side by side, and so is each that no full match leads to.
        """
        length, times = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        if not self.words.size or not len(ends):
            return length, times
        codes = np.searchsorted(self.words, stream)
        known = self.words[np.minimum(codes, len(self.words) - 1)] == stream
        codes = np.where(known, codes + 1, 0)
        last_of_row = np.flatnonzero(np.append(np.diff(ends) != 1, True))
        to_last = np.repeat(last_of_row, np.diff(last_of_row, prepend=-1)) - np.arange(len(ends))
        led_to = (to_last % longest > 0) & (longest == self.depth)
        at = np.flatnonzero(~led_to)
        length[at], low, high = self._search(codes, ends[at], longest)
        times[at] = self.weight[high] - self.weight[low]
        full = length[at] == longest
        at, low, high = at[full], low[full], high[full]
        while at.size:
            on = (at > 0) & led_to[at - 1]
            at, low, high = at[on] - 1, low[on], high[on]
            held, low, _ = self._extend(codes, ends[at] - longest, low, high)
            at, low, high = at[held], self.first[low], self.end[low]
            length[at], times[at] = longest, self.weight[high] - self.weight[low]
        rest = np.flatnonzero(led_to & (length == 0))
        length[rest], low, high = self._search(codes, ends[rest], longest)
        times[rest] = self.weight[high] - self.weight[low]
        return length, times
