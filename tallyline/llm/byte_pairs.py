"""Byte-pair vocabularies from tokenizer JSON files: splitting texts into pieces, and merging them.

Covers byte-level models, with or without an end-of-word mark. The rules that a file
states are followed exactly, so ids equal those of the library the file is made for.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

#: How byte-level models cut text into pieces, with and without the space before a word.
#: L, N and S stand for the letters, numbers and white space of the tokenizers' Unicode version.
SPACED_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"
BARE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[L]+|[N]|[^SLN]+"
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@lru_cache(maxsize=8)
def _ranges(kind: str, end: int) -> str:
    """All characters below `end` whose Unicode category starts with `kind`, as ranges of a pattern."""
    found = [c for c in range(end) if unicodedata.category(chr(c))[0] == kind]
    starts = [c for c, before in zip(found, [-2, *found]) if c != before + 1]
    ends = [c for c, after in zip(found, [*found[1:], -1]) if c + 1 != after]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))


@lru_cache(maxsize=8)
def _pattern(rule: str, end: int) -> re.Pattern:
    classes = {"L": _ranges("L", end), "N": _ranges("N", end), "S": WHITE_SPACE}
    return re.compile(re.sub("[LNS]", lambda m: classes[m[0]], rule))


_BEYOND_BASIC = re.compile("[\U00010000-\U0010ffff]")


def cut(rule: str, text: str) -> list[str]:
    """The pieces of a text. Patterns for fewer characters are faster, so texts get the smallest that serves."""
    end = 0x80 if text.isascii() else 0x110000 if _BEYOND_BASIC.search(text) else 0x10000
    return _pattern(rule, end).findall(text)


#: Bits that hold an id, and a number above all merges.
ID_BITS = 24
NO_MERGE = 1 << 62
#: Bytes from which on a piece is merged with a queue.
LONG_PIECE = 100


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable in Latin-1, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class BytePairs:
    """The vocabulary, merges and special tokens of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.mark: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # What each pair becomes, below its place in the merge list, so that the least number is merged first.
        self.merges = {
            (self.ids[a], self.ids[b]): rank << ID_BITS | self.ids[a + b] for rank, (a, b) in enumerate(map(tuple, model["merges"]))
        }
        letters = byte_letters()
        self.first = [self.ids[c] for c in letters]
        self.last = [self.ids[c + self.mark] for c in letters]
        self._byte = {c: b for b, c in enumerate(letters)}
        self.pattern = BARE_PIECES if self.mark else SPACED_PIECES

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens; every second part is one."""
        return self._special.split(text)

    def symbols(self, piece: bytes, closed: bool = True) -> list[int]:
        """Ids of a piece's single bytes; the last carries the end-of-word mark if the piece is closed."""
        out = [self.first[b] for b in piece]
        if closed and out:
            out[-1] = self.last[piece[-1]]
        return out

    def merged(self, symbols: list[int]) -> list[int]:
        """Join neighbours, always the pair that comes first in the merge list, leftmost first, until none is left."""
        if len(symbols) > LONG_PIECE:
            return self._merged_long(symbols)
        get, ids = self.merges.get, list(symbols)
        steps = [get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while steps and (step := min(steps)) != NO_MERGE:
            i = steps.index(step)
            ids[i : i + 2] = [step & (1 << ID_BITS) - 1]
            del steps[i]
            if i:
                steps[i - 1] = get((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(steps):
                steps[i] = get((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merged_long(self, symbols: list[int]) -> list[int]:
        """The same with a queue of pairs, whose time hardly grows faster than the piece."""
        merges, ids, end = self.merges, list(symbols), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapify(queue)
        while queue:
            step, i, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j >= end or ids[j] != b:
                continue
            ids[i], ids[j] = step & (1 << ID_BITS) - 1, -1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
            h = before[i]
            for left, right in ((h, i), (i, k)):
                if left >= 0 and right < end and (pair := (ids[left], ids[right])) in merges:
                    heappush(queue, (merges[pair], left, *pair))
        return [x for x in ids if x >= 0]

    def token_bytes(self) -> list[bytes]:
        """What each id stands for, without end-of-word marks."""
        out = [b""] * (1 + max(max(self.ids.values()), *self.special.values()))
        for token, number in self.ids.items():
            body = token.removesuffix(self.mark) if self.mark else token
            out[number] = bytes(self._byte[c] for c in body) if all(c in self._byte for c in body) else body.encode()
        for token, number in self.special.items():
            out[number] = token.encode()
        return out


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """The rules of a tokenizer file, read once in each Python process."""
    return BytePairs(path)
