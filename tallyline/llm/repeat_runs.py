"""Cutting texts so that equal stretches of a given length meet, wherever they occur.

Every window of `length` bytes is filed under the least hash of the short sequences inside
it. That depends on nothing but the window, so equal windows are filed alike. Neighbouring
windows mostly share their least hash and are kept together as one run. Windows can be
counted in words too; each word then stands for a code of a few bytes.
"""

from __future__ import annotations

import numpy as np

from tallyline.llm.text_arrays import WHITE_SPACE, cut_hash, running_hash

#: Bytes of the short sequences whose hashes are compared.
SEQUENCE = 32
#: Bytes of a word's code.
CODE = 4
#: First two bytes of characters whose scripts put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x9FFF)):
    _UNSPACED[[int.from_bytes(chr(c).encode()[:2], "big") for c in range(_first, _last + 1, 32)]] = True


def _sliding(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """Least or greatest of each `width` neighbours, in three passes."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, worst, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    behind = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:count], ahead[width - 1 : width - 1 + count])


def _same_least(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of `width` sequences with the same least hash: that hash, first and last window, and
    whether the least sequence occurs more than once in the run, without which no window can recur there.
    """
    least = _sliding(hashes, width, np.minimum, 2**64 - 1)
    start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(start[1:], len(least)) - 1
    # Places of sequences that are the least of some window, sorted by hash and place.
    reach = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width, np.maximum, 0)
    chosen = np.flatnonzero(reach == hashes)
    names, name = np.unique(hashes[chosen], return_inverse=True)
    keys = np.sort(name * (1 << 40) + chosen)
    own = np.searchsorted(names, least[start]) * (1 << 40)
    found = np.searchsorted(keys, own + last + width) - np.searchsorted(keys, own + start)
    return least[start], start, last, found > 1


def _none() -> dict[str, np.ndarray]:
    return {k: np.zeros(0, np.int64) for k in ("file", "start", "size", "content", "again")}


def runs(text: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows of one text with the same least hash.

    Returns arrays: `file` (the least hash), `start` (of the first window), `size` (bytes
    that the run's windows cover), `content` (a hash of these bytes) and `again` (whether a
    window may recur in them).
    """
    if len(text) < length:
        return _none()
    sums = running_hash(text)
    begins = np.arange(len(text) - SEQUENCE + 1)
    least, start, last, again = _same_least(cut_hash(sums, begins, begins + SEQUENCE), length - SEQUENCE + 1)
    return {
        "file": least.view(np.int64), "start": start, "size": last - start + length,
        "content": cut_hash(sums, start, last + length).view(np.int64), "again": again,
    }


def word_places(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run without ASCII white space, or a character of a script without spaces."""
    inside = np.zeros(len(text) + 2, bool)
    np.logical_not(WHITE_SPACE[text], out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    if len(text) and text.max() >= 0xE0:
        high = np.flatnonzero(text[:-2] >= 0xE0)
        alone = high[_UNSPACED[text[high].astype(np.int64) << 8 | text[high + 1]]]
        starts[alone] = ends[alone] = ends[alone + 3] = True
        starts[alone + 3] |= inside[alone + 4]
        ends[alone] &= inside[alone]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_codes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CODE bytes for each word, equal for equal words. No byte is 255."""
    return np.minimum(cut_hash(sums, starts, ends).view(np.uint8).reshape(-1, 8)[:, :CODE], 254).ravel()


def word_runs(text: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """As `runs`, for windows of `length` words. White space between words makes no difference to `file`."""
    starts, ends = word_places(text)
    if len(starts) < length:
        return _none()
    sums = running_hash(text)
    words = SEQUENCE // CODE
    begins = np.arange(len(starts) - words + 1) * CODE
    hashes = cut_hash(running_hash(word_codes(sums, starts, ends)), begins, begins + SEQUENCE)
    least, first, last, again = _same_least(hashes, length - words + 1)
    start, end = starts[first], ends[last + length - 1]
    return {"file": least.view(np.int64), "start": start, "size": end - start, "content": cut_hash(sums, start, end).view(np.int64), "again": again}
