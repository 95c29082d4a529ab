"""Suffix arrays by induced sorting, and common prefixes in text order, in numpy.

Suffixes are classified as smaller or larger than their successor. Those where a smaller
one follows a larger one are sorted first, over a string of names for what lies between
them; the order of all others is induced from theirs, bucket by bucket, in linear time.
"""

from __future__ import annotations

import numpy as np

from tallyline.llm.text_arrays import cut_hash, running_hash


def _classify(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one. The last suffix counts as smaller."""
    place = np.arange(len(text) - 1)
    differs = text[1:] != text[:-1]
    next_change = np.minimum.accumulate(np.where(differs, place, len(text))[::-1])[::-1]
    smaller = np.ones(len(text), bool)
    known = next_change < len(text)
    at = next_change[known]
    smaller[:-1][known] = text[at] < text[at + 1]
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, leading: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the order of the leftmost-smaller ones."""

    def deal(found: np.ndarray, rows: list[list[np.ndarray]], own: int) -> np.ndarray:
        """Put suffixes into the buckets of their first letters; returns those of bucket `own`."""
        letters = text[found]
        order = np.argsort(letters, kind="stable")
        found, letters = found[order], letters[order]
        cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        here = found[:0]
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)]):
            if a < b:
                rows[letters[a]].append(found[a:b])
                if letters[a] == own:
                    here = found[a:b]
        return here

    def before(known: np.ndarray, kind: bool) -> np.ndarray:
        found = known[known > 0] - 1
        return found[smaller[found] == kind]

    start = np.argsort(text[leading], kind="stable")
    bounds = np.searchsorted(text[leading][start], np.arange(257))
    larger_rows: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller_rows: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger: list[np.ndarray] = []
    deal(before(np.array([len(text)]), False), larger_rows, -1)  # the empty suffix comes first of all
    for letter in range(256):
        new = np.concatenate(larger_rows[letter]) if larger_rows[letter] else leading[:0]
        while len(new):
            new = deal(before(new, False), larger_rows, letter)
        larger.append(np.concatenate(larger_rows[letter]) if larger_rows[letter] else leading[:0])
        deal(before(leading[start[bounds[letter] : bounds[letter + 1]]], False), larger_rows, -1)
    deal(before(np.array([len(text)]), True), smaller_rows, -1)
    for letter in range(255, -1, -1):
        new = np.concatenate(smaller_rows[letter]) if smaller_rows[letter] else leading[:0]
        while len(new):
            new = deal(before(new, True), smaller_rows, letter)
        deal(before(larger[letter][::-1], True), smaller_rows, -1)
    # Smaller suffixes were found from the last to the first.
    return np.concatenate([
        part for letter in range(256) for part in (larger[letter], *(row[::-1] for row in reversed(smaller_rows[letter])))])


def _rank(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by the ranks of ever longer pieces of it.

    Pieces that are told apart keep their place; only ties are sorted again, by what follows.
    """
    order = np.argsort(names, kind="stable")
    first = np.append(True, names[order][1:] != names[order][:-1])
    rank = np.empty(len(names), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(names)), 0))
    alone = first & np.append(first[1:], True)
    tied, ahead = order[~alone], 1
    while len(tied):
        next_rank = np.where(tied + ahead < len(names), rank[np.minimum(tied + ahead, len(names) - 1)] + 1, 0)
        sort = np.argsort(rank[tied] << 32 | next_rank, kind="stable")
        tied, next_rank, old = tied[sort], next_rank[sort], rank[tied[sort]]
        place = np.arange(len(tied))
        group = np.append(True, old[1:] != old[:-1])
        part = group | np.append(True, next_rank[1:] != next_rank[:-1])
        rank[tied] = old + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        tied, ahead = tied[~(part & np.append(part[1:], True))], ahead * 2
    out = np.empty(len(names), np.int64)
    out[rank] = np.arange(len(names))
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of some bytes in alphabetical order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _classify(text)
    smaller[-1] = False  # the empty suffix that follows is smaller still
    tail = np.flatnonzero(text != text[-1])
    smaller[(tail[-1] + 1 if len(tail) else 0) :] = False
    leading = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leading):
        order = _induce(text, smaller, leading)
        is_leading = np.zeros(len(text), bool)
        is_leading[leading] = True
        order = order[is_leading[order]]  # sorted by what lies up to the next leading one
        ends = np.minimum(np.append(leading[1:], len(text) - 1) + 1, len(text))
        place = (np.cumsum(is_leading) - 1)[order]
        between = cut_hash(running_hash(text), order, ends[place]) ^ (ends[place] - order).astype(np.uint64)
        names = np.empty(len(leading), np.int64)
        names[place] = np.cumsum(np.append(False, between[1:] != between[:-1]))
        leading = leading[_rank(names)]
    return _induce(text, smaller, leading)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, in text order: the one that sorts just before it (or -1), and how many bytes they share.

    Where the byte before both suffixes is the same, one shares a byte less than the suffix
    before it; only the other places are compared.
    """
    size = len(text)
    previous = np.full(size, -1)
    if size < 2:
        return previous, np.zeros(size, np.int64)
    previous[order[1:]] = order[:-1]
    place = np.arange(size)
    same = (previous > 0) & (text[place - 1] == text[previous - 1])
    same[0] = False
    at = np.flatnonzero(~same & (previous >= 0))
    shared = np.zeros(size, np.int64)
    padded = np.append(text, np.zeros(16, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)  # eight bytes at each place, compared as one number
    while len(at):
        a, b = at + shared[at], previous[at] + shared[at]
        differ = words[a].view("<u8").ravel() ^ words[b].view("<u8").ravel()
        equal = sum((differ & np.uint64(2 ** (8 * k) - 1) == 0).astype(np.int64) for k in range(1, 9))
        shared[at] += np.minimum(equal, size - np.maximum(a, b))
        at = at[(equal == 8) & (np.maximum(a, b) + 8 < size)]
    last = np.maximum.accumulate(np.where(~same, place, 0))
    return previous, np.maximum(shared[last] - (place - last), 0)
