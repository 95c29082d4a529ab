"""A word list as a minimal acyclic transducer: words in, their token ids out.

States that accept the same endings are one state. Every transition carries a number, and
the numbers along a word's path add up to its place in the list, where its ids stand. All
of it is one flat integer array, which workers map from a file and walk for many words at
a time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_HEADER = 4  # transitions, states, words, initial state


def compile_words(entries: Iterable[tuple[bytes, list[int]]]) -> np.ndarray:
    """Compile distinct words, each with its ids, into one array of 32-bit numbers."""
    words = sorted(entries)
    known: dict[tuple, int] = {}  # finished states by what they accept
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    before = b""

    def finish(depth: int) -> None:
        while len(path) - 1 > depth:
            accepts, onward = path.pop()
            state = known.setdefault((accepts[0], tuple(onward)), len(known))
            path[-1][1].append((before[len(path) - 1], state))

    for word, _ in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        finish(shared)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        before = word
    finish(0)
    initial = known.setdefault((path[0][0][0], tuple(path[0][1])), len(known))
    endings, keys, targets, places = [], [], [], []
    for state, (accepts, onward) in enumerate(known):
        passed = int(accepts)
        for byte, target in onward:
            keys.append(state * 256 + byte)
            targets.append(target)
            places.append(passed)
            passed += endings[target]
        endings.append(passed)
    starts = np.cumsum([0, *(len(ids) for _, ids in words)])
    return np.concatenate([
        [len(keys), len(known), len(words), initial], keys, targets, places, [a for a, _ in known], starts,
        [i for _, ids in words for i in ids],
    ]).astype(np.int32)


class Lexicon:
    """Reads the array that `compile_words` makes."""

    def __init__(self, flat: np.ndarray):
        edges, states, words, self.initial = map(int, flat[:_HEADER])
        sizes = [edges, edges, edges, states, words + 1]
        cuts = np.cumsum([_HEADER, *sizes])
        self.keys, self.targets, self.places, self.accepts, self.starts = (flat[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = flat[cuts[-1] :]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each word's place in the list, or -1. The words lie one after the other in `data`."""
        lengths = np.diff(offsets)
        found = np.full(len(lengths), -1, np.int64)
        if not len(self.keys):
            return found
        word = np.arange(len(lengths))
        state, place = np.full(len(word), self.initial), np.zeros(len(word), np.int64)
        step = 0
        while len(word):
            ended = lengths[word] == step
            done = ended & (self.accepts[state] != 0)
            found[word[done]] = place[done]
            word, state, place = word[~ended], state[~ended], place[~ended]
            key = state * 256 + data[offsets[word] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes = self.keys[at] == key
            word, state, place = word[goes], self.targets[at[goes]].astype(np.int64), place[goes] + self.places[at[goes]]
            step += 1
        return found
