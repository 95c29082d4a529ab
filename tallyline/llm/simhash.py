"""SimHash near-duplicate detection with deletion-variant keys.

Fingerprints are cut into so few segments that, between two fingerprints to be linked,
one segment differs by at most one bit. Each segment is indexed as it is and once for
each bit with that bit left out; equality joins on these keys find all candidates, which
are then checked on their whole distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyline.operators.graph import components
from tallyline.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Seed of the shingle hash.
HASH_SEED = 42
BITS = 64


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority of that bit in the hashes of its shingles.

    A-Z count as a-z; words are runs without ASCII white space. A text of fewer words is
    one shingle, one without words has the fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) <= words:
        return xxhash.xxh64_intdigest(b" ".join(found), HASH_SEED)
    digest = xxhash.xxh64_intdigest
    rows = zip(*(found[k:] for k in range(words)))
    hashes = np.fromiter((digest(b" ".join(row), HASH_SEED) for row in rows), np.uint64, len(found) - words + 1)
    ones = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), 4096):
        block = hashes[a : a + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints, as signed 64-bit numbers."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, words) for x in texts], np.uint64).view(np.int64))

    return of(text)


def as_hex(print_: Column) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))


def _segment_keys(print_: Column, max_bits: int, side: int) -> Column:
    """Keys of a fingerprint's segments: one for each whole segment, and one for each left-out bit that equals `side`.

    Two segments that differ in one bit meet once, under that bit's key, on opposite sides.
    """
    count = max_bits // 2 + 1
    keys, low = [], 0
    for segment in range(count):
        width = (BITS - low) // (count - segment)
        part = F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        keys.append(F.struct(F.lit(segment * 65).alias("rule"), part.alias("value")))
        for bit in range(width):
            one = 1 << bit if bit < 63 else -(1 << 63)
            rest = part.bitwiseAND(F.lit(~one))
            here = part.bitwiseAND(F.lit(one)) != 0
            keys.append(F.when(here == F.lit(bool(side)), F.struct(F.lit(segment * 65 + bit + 1).alias("rule"), rest.alias("value"))))
        low += width
    return F.filter(F.array(*keys), lambda k: k.isNotNull())


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints in column `print` that differ in at most `max_bits` bits."""
    sides = [prints.select(F.explode(_segment_keys(F.col("print"), max_bits, s)).alias("k"), F.col("print").alias(name))
             .select("k.rule", "k.value", name) for s, name in ((0, "a"), (1, "b"))]
    whole = F.col("rule") % 65 == 0
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # The planner takes the keys for as small as the fingerprints they are made from, and would broadcast them all.
    return sides[0].hint("merge").join(sides[1].hint("merge"), ["rule", "value"]).where(near & (~whole | (F.col("a") < F.col("b")))).select(
        F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")
    ).distinct()


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(print, key, label) of each fingerprint in rows (key, print): its smallest key, and the group that links reach."""
    classes = rows.groupBy("print").agg(F.min("key").alias("key"))
    labels = components(links(classes.select("print"), max_bits)).withColumnRenamed("vertex", "print")
    return classes.join(labels, "print", "left").select("print", "key", F.coalesce("label", "print").alias("label"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) of every row: the smallest key that links of at most `max_bits` bits reach.

    Equal fingerprints are one vertex, so a group of copies costs one row whatever its
    size. Null and empty texts have fingerprint 0 and link like any other. Rows with a
    null key take part; a component without any key has a null component_id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), fingerprint(F.col(text), words).alias("print")).checkpoint()
    classes = _groups(rows, max_bits)
    least = classes.groupBy("label").agg(F.min("key").alias("component_id"))
    reached = classes.join(least, "label").select("print", "component_id")
    return rows.join(reached, "print").select(F.col("key").alias(key), as_hex(F.col("print")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each group, a row with the smallest key stays.

    Rows that share a key but belong to different groups are told apart by their texts, so
    each group keeps a row of its own. Rows without a key cannot be told apart and stay.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    content = F.xxhash64(F.col(text))
    rows = documents.select(F.col(key).alias("key"), fingerprint(F.col(text), words).alias("print"), content.alias("content")).checkpoint()
    first = _groups(rows, max_bits).where(F.col("key").isNotNull()).groupBy("label").agg(
        F.min(F.struct("key", "print")).alias("first")).select("first.key", "first.print")
    kept = rows.join(first, ["key", "print"]).groupBy("key", "print").agg(F.min("content").alias("content")).select("key", "content")
    whole = F.struct(*[documents[c] for c in documents.columns]).alias("row")  # its columns may have any name
    one_of_each = documents.select(whole, F.col(key).alias("key"), content.alias("content")).join(
        kept, ["key", "content"], "left_semi").dropDuplicates(["key", "content"])
    return one_of_each.select("row.*").unionByName(documents.where(F.col(key).isNull()))
