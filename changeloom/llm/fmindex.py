"""A full-text index over numbered words, built and searched with array operations."""

from __future__ import annotations

import numpy as np

#: Every so many positions of a run, and its first, the position is stored.
SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of the suffixes, by prefix doubling; ``symbols`` must end in a unique one."""
    rank, step, n = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1, len(symbols)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        changed = np.diff(key[order]) != 0
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changed)])
        if changed.all() or step >= n:
            return order
        step *= 2


class FmIndex:
    """Index of runs of words; words are numbered from 1, and no match crosses a run's end."""

    def __init__(self, words: np.ndarray, run_starts: np.ndarray):
        """``words`` holds the runs one after another; ``run_starts`` are the places where they begin."""
        runs, n = len(run_starts), len(words)
        run = np.zeros(n, dtype=np.int64)
        run[run_starts[1:]] = 1
        at = np.arange(n) + np.cumsum(run)  # each run is followed by an end mark of its own
        ends = np.concatenate([run_starts[1:], [n]]) + np.arange(runs)
        text = np.zeros(n + runs, dtype=np.int64)
        text[at], text[ends] = words + runs, np.arange(runs)
        self.place = np.full(n + runs, -1)
        self.place[at] = np.arange(n)

        order = suffix_array(text)
        symbols = np.where(text < runs, 0, text - runs)
        last = symbols[order - 1]  # the symbol before each suffix
        first = np.zeros(n + runs, dtype=bool)
        first[at[run_starts]] = True
        sampled = first | (np.arange(n + runs) % SAMPLE == 0)
        self.sampled = sampled[order]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=int(symbols.max()) + 2))])

        # Wavelet matrix: at each bit, from the highest, ones seen so far; then zeros go before ones.
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = last >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), int((ones == 0).sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the suffixes before its row."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            row = np.where(one, zeros + ones[row], row - ones[row])
            low = np.where(one, zeros + ones[low], low - ones[low])
        return row - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol that precedes the suffix of each row."""
        found = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = ones[row + 1] > ones[row]
            found |= one.astype(np.int64) << bit
            row = np.where(one, zeros + ones[row], row - ones[row])
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each phrase (one phrase a line, all of one length)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.place), dtype=np.int64)
        live = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            known = word[live] < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            symbol = word[live]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
            live = live[high[live] > low[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in ``words`` where the suffixes of the rows start: walk back to the next stored position."""
        rows, found, steps, todo = rows.copy(), np.empty(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        while len(todo):
            here = rows[todo]
            hit = self.sampled[here]
            found[todo[hit]] = self.samples[self.sample_rank[here[hit]]] + steps
            todo, here = todo[~hit], here[~hit]
            symbol = self.symbol(here)
            rows[todo] = self.before[symbol] + self.rank(symbol, here)
            steps += 1
        return self.place[found]
