"""A minimal automaton for many sets of strings, and its composition with one edit and itself.

Every set has a state of its own to start from. States that accept the same endings are one
state, whichever sets they come from; they are told apart by a hash of what they accept.
Transitions are flat arrays, so the composed machine advances in all sets at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyline.llm.text_arrays import cut_hash, running_hash

#: Sets the empty ending apart from none, as its own hash is zero.
_SALT = np.uint64(0x9E3779B97F4A7C15)
_NO_LETTER = 256


def _fan_out(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of sum(counts) items, the row that it belongs to and its number within that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


class Acceptor:
    """Accepts strings of single bytes, given one after the other in order of set and string, without repeats.

    A path knows which string it spells: each transition says how many strings of the state
    come before those that go on with it.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, sets: np.ndarray):
        """There must be at least one string; `offsets` has one entry more than there are strings."""
        starts, ends, lengths = offsets[:-1], offsets[1:], np.diff(offsets)
        sums, row, depth = running_hash(data), np.arange(len(starts)), 0
        opens, edges, final = _changes(sets), [], []
        while len(row):
            first, node = np.flatnonzero(opens), np.cumsum(opens) - 1
            accepted = np.add.reduceat(cut_hash(sums, starts[row] + depth, ends[row]) ^ _SALT, first)
            if depth:
                up = above[first]
                edges.append((states[up], letters[first], accepted, row[first] - begins[up]))
            else:
                initial = accepted
                self.starts = row[first]  # of each set, its first string
            final.append(accepted[lengths[row[first]] == depth])
            states, begins, onward = accepted, row[first], lengths[row] > depth
            row, above = row[onward], node[onward]
            letters = data[starts[row] + depth]
            opens, depth = _changes(above, letters), depth + 1
        froms, letter, onto, before = (np.concatenate(c) for c in zip(*edges)) if edges else (np.zeros(0, np.uint64),) * 4
        known = np.unique(np.concatenate([initial, onto]))
        self.initial = np.searchsorted(known, initial)
        self.accepts = np.zeros(len(known), bool)
        self.accepts[np.searchsorted(known, np.concatenate(final))] = True
        self.keys, one = np.unique(np.searchsorted(known, froms) * 256 + letter.astype(np.int64), return_index=True)
        self.letters, self.targets, self.before = self.keys & 255, np.searchsorted(known, onto[one]), before[one].astype(np.int64)
        self.first = np.searchsorted(self.keys, np.arange(len(known) + 1) * 256)

    def _onward(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions of some states, and the row of the state that each leaves."""
        row, number = _fan_out(self.first[state + 1] - self.first[state])
        return row, self.first[state[row]] + number

    def _both(self, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The transitions that two states share, and the row of the states."""
        row, step = self._onward(one)
        wanted = other[row] * 256 + self.letters[step]
        at = np.minimum(np.searchsorted(self.keys, wanted), max(len(self.keys) - 1, 0))
        same = self.keys[at] == wanted
        return row[same], step[same], at[same]

    def _same_endings(self, p, i, q, j, skipped, at_end) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of strings i and j that go on alike from states p and q, but not first with the letter `skipped`."""
        while len(p):
            done = self.accepts[p] & self.accepts[q] & at_end
            yield i[done], j[done]
            row, a, b = self._both(p, q)
            new = self.letters[a] != skipped[row]
            row, a, b = row[new], a[new], b[new]
            p, i, q, j = self.targets[a], i[row] + self.before[a], self.targets[b], j[row] + self.before[b]
            skipped, at_end = np.full(len(p), _NO_LETTER), np.ones(len(p), bool)

    def replaced(self, sets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of all pairs of strings within the sets that differ by one replaced letter."""
        p, i = self.initial[sets], self.starts[sets]
        while len(p):
            row, a = self._onward(p)
            one, number = _fan_out(self.first[p[row] + 1] - a - 1)
            a1, b = a[one], a[one] + 1 + number
            start = i[row[one]]
            yield from self._same_endings(self.targets[a1], start + self.before[a1], self.targets[b], start + self.before[b],
                                          np.full(len(b), _NO_LETTER), np.ones(len(b), bool))
            p, i = self.targets[a], i[row] + self.before[a]

    def inserted(self, sets: np.ndarray, others: np.ndarray, at_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of all pairs of a string in a set and one in the other set beside it that has a letter more.

        Of equal letters in a row, the last counts as the new one. Pairs whose new letter ends
        the string only count where `at_end` is true.
        """
        p, i, q, j = self.initial[sets], self.starts[sets], self.initial[others], self.starts[others]
        while len(p):
            row, b = self._onward(q)
            yield from self._same_endings(p[row], i[row], self.targets[b], j[row] + self.before[b], self.letters[b], at_end[row])
            row, a, b = self._both(p, q)
            p, i, q, j = self.targets[a], i[row] + self.before[a], self.targets[b], j[row] + self.before[b]
            at_end = at_end[row]
