"""Token counts at every prefix, by dynamic programming over the pieces of a text.

The encoding of a prefix ends in some token; what stands before it is the encoding of a
shorter prefix, and the two fit if merging their meeting tokens would leave them as they
are. So each prefix needs one step back, and a text that is cut anywhere, or has to fit a
budget, is never encoded again.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tallyline.llm.byte_pairs import BytePairs, cut, load

#: Pieces and token pairs that a Python worker remembers before it starts over.
REMEMBERED = 400_000

#: Letters that str.lower() does not treat as the tokenizers do: sigma, whose form depends on
#: its place there, and capitals of Unicode 16 and 17.
LOWER = {
    0x03A3: 0x03C3, 0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
    0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}
_OWN_LOWER = re.compile(f"[{''.join(chr(c) for c in LOWER if c < 0x10000)}\U00010000-\U0010ffff]")


class PrefixCounts(dict):
    """Number of tokens of each piece, worked out over its prefixes when first asked for."""

    def __init__(self, rules: BytePairs):
        self.rules = rules
        spelled = rules.token_bytes()
        marked = {i for t, i in rules.ids.items() if rules.mark and t.endswith(rules.mark)}
        own = {i: rules.symbols(spelled[i], i in marked) for i in rules.ids.values() if i not in rules.special.values()}
        reached = {i for i, symbols in own.items() if rules.merged(symbols) == [i]}
        self.symbols = own
        self.open = {spelled[i]: i for i in reached if i not in marked}
        self.closed = {spelled[i]: i for i in reached if i in marked} if rules.mark else self.open
        self.fits: dict[int, bool] = {}

    def _fit(self, a: int, b: int) -> bool:
        """Whether two tokens stay as they are when one follows the other."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        fit = (a, b) not in self.rules.merges and self.rules.merged(self.symbols[a] + self.symbols[b]) == [a, b]
        self.fits[a << 32 | b] = fit
        return fit

    def _step(self, piece: bytes, end: int, tokens: dict[bytes, int], lasts: list[int], counts: list[int]) -> tuple[int, int]:
        """Last token and number of tokens of piece[:end], from what shorter prefixes have.

        Exactly one token fits. It tends to be short, so short ones are tried first.
        """
        fits = self.fits
        for start in range(end - 1, 0, -1):
            token = tokens.get(piece[start:end])
            if token is not None:
                last = lasts[start]
                fit = fits.get(last << 32 | token)
                if self._fit(last, token) if fit is None else fit:
                    return token, counts[start] + 1
        return tokens[piece[:end]], 1

    def _prefixes(self, piece: bytes) -> tuple[list[int], list[int]]:
        """Last token and number of tokens of every prefix, were the piece to go on after it."""
        lasts, counts = [-1], [0]
        for end in range(1, len(piece) + 1):
            last, count = self._step(piece, end, self.open, lasts, counts)
            lasts.append(last)
            counts.append(count)
        return lasts, counts

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        spelled = piece.encode()
        lasts, counts = self._prefixes(spelled[:-1])
        found = self[piece] = self._step(spelled, len(spelled), self.closed, lasts, counts)[1]
        return found

    def at_cuts(self, piece: str) -> list[int]:
        """Number of tokens if the piece is cut after its first 1, 2, ... characters."""
        spelled = piece.encode()
        lasts, counts = self._prefixes(spelled)
        ends = accumulate(len(c.encode()) for c in piece)
        out = [self._step(spelled, end, self.closed, lasts, counts)[1] for end in ends]
        if piece in ("'re", "'ve", "'ll"):
            out[1] = self["'"] + self[piece[1]]  # cut in two, these are a sign and a letter
        return out


def normal_form(text: str) -> str:
    """Composed characters in lower case, each letter by itself."""
    composed = unicodedata.normalize("NFC", text)
    if not composed.isascii() and _OWN_LOWER.search(composed):
        composed = composed.translate(LOWER)
    return composed.lower()


def count(text: str, known: PrefixCounts) -> int:
    """Tokens of a whole text."""
    total = 0
    for i, part in enumerate(known.rules.parts(text)):
        total += 1 if i % 2 else sum(map(known.__getitem__, cut(known.rules.pattern, normal_form(part))))
    return total


def at_every_prefix(text: str, known: PrefixCounts) -> list[int]:
    """Tokens of the normal form's first 1, 2, ... characters. A special token counts once it is complete."""
    out, before = [], 0
    for i, part in enumerate(known.rules.parts(text)):
        if i % 2:
            out += [before] * (len(part) - 1) + [before + 1]
        else:
            normal, place = normal_form(part), 0
            for piece in cut(known.rules.pattern, normal):
                found = normal.index(piece, place)
                out += [before] * (found - place)
                out += [before + n for n in known.at_cuts(piece)]
                before, place = out[-1], found + len(piece)
            out += [before] * (len(normal) - place)
        before = out[-1] if out else 0
    return out


def longest_prefix(counts: list[int], budget: int) -> int:
    """How many characters fit a budget of tokens, from the counts at every prefix."""
    return bisect_right(list(accumulate(reversed(counts), min))[::-1], budget)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text; null and empty texts have none."""

    @F.pandas_udf(LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = PrefixCounts(load(tokenizer))
        for batch in batches:
            yield pd.Series([count(x, known) if x else 0 for x in batch], dtype="int64")

    return counted(text)


def prefix_token_counts(text: Column, tokenizer: str) -> Column:
    """Array with the number of tokens after each character of a text's normal form."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = PrefixCounts(load(tokenizer))
        for batch in batches:
            yield pd.Series([at_every_prefix(x or "", known) for x in batch])

    return counted(text)


def count_documents(documents: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) of every row."""
    return documents.select(
        F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col(text), tokenizer).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
