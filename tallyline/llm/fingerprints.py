"""Document fingerprints: MinHash signatures over word shingles, and the near copies they find.

A fingerprint keeps, for each of many permutations of the 32-bit numbers, sixteen bits
of the least shingle hash. The share of equal places estimates the Jaccard similarity of
two texts' shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from tallyline.llm.text_arrays import blocks, cut_hash, mixed, running_hash, utf8, word_bounds
from tallyline.operators.graph import components

PERMUTATIONS = 128
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Rows of a signature that make up a band. With 25 bands of 5 rows, texts of similarity 0.8
#: miss each other in one of 20,000 cases.
BAND_ROWS = 5

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, PERMUTATIONS, np.uint32)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some texts, and the first shingle of each text.

    A shingle is `words` words in a row, A-Z taken as a-z; a text of fewer words is one
    shingle, one without words has none.
    """
    lowered = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, first = word_bounds(data, offsets)
    hashes = cut_hash(running_hash(lowered), starts, ends)
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    place = np.arange(len(hashes))
    heads = np.flatnonzero((place + words <= last) | (place == np.repeat(first[:-1], counts)))
    sums, padded = np.zeros(len(heads), np.uint64), np.append(hashes, np.zeros(words, np.uint64))
    for k in range(words):
        sums += np.where(heads + k < last[heads], padded[heads + k] * _WORD_FACTORS[k], np.uint64(0))
    return mixed(sums), np.searchsorted(heads, first)


def signatures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of PERMUTATIONS 16-bit numbers for each text; all ones where a text has no word."""
    out = np.full((len(offsets) - 1, PERMUTATIONS), 0xFFFF, np.uint16)
    for a, b in blocks(offsets):
        lo, hi = offsets[a], offsets[b]
        hashes, first = shingle_hashes(data[lo:hi], offsets[a : b + 1] - lo)
        full = np.flatnonzero(np.diff(first))
        if not len(full):
            continue
        short, at = (hashes >> np.uint64(32)).astype(np.uint32), first[:-1][full]
        for p in range(PERMUTATIONS):
            least = np.minimum.reduceat(short * _FACTORS[p] + _SHIFTS[p], at)
            out[a + full, p] = least & np.uint32(0xFFFF)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places of signatures, row by row."""
    return (a == b).mean(axis=1)


def as_hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u2")]


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(as_hex(signatures(*utf8(pa.array(texts, pa.large_string())))))


@F.pandas_udf(ArrayType(LongType()))
def _shingle_set(texts: pd.Series) -> pd.Series:
    data, offsets = utf8(pa.array(texts, pa.large_string()))
    hashes, first = shingle_hashes(data, offsets)
    return pd.Series([np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first, first[1:])])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every row; null and empty texts share one fingerprint."""
    return documents.select(F.col(key), _fingerprint(F.col(text)).alias("fingerprint"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """(key, component_id): rows whose texts share at least `similarity` of their shingles, joined up.

    Texts are first reduced to distinct shingle sets, so copies cost one row. Signature
    bands propose pairs of sets, each pair is checked on the sets themselves, and
    components of what remains give each row the smallest key it can reach. Texts
    without a word are like each other and unlike all others.
    """
    rows = documents.select(
        F.col(key).alias("key"), _fingerprint(F.col(text)).alias("print"), _shingle_set(F.col(text)).alias("shingles")
    ).select("key", "print", "shingles", F.sha2(F.to_json("shingles"), 256).alias("of"))
    keyed = rows.select("key", "of")
    sets = rows.groupBy("of").agg(F.first("print").alias("print"), F.first("shingles").alias("shingles"))
    digits = BAND_ROWS * 4
    bands = sets.select("of", F.posexplode(F.array(*[
        F.substring("print", 1 + b * digits, digits) for b in range(PERMUTATIONS // BAND_ROWS)
    ])).alias("band", "part"))
    pairs = bands.alias("a").join(
        bands.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.of") < F.col("b.of"))
    ).select(F.col("a.of").alias("src"), F.col("b.of").alias("dst")).distinct()
    shared = F.size(F.array_intersect("x", "y"))
    links = (
        pairs.join(sets.select(F.col("of").alias("src"), F.col("shingles").alias("x")), "src")
        .join(sets.select(F.col("of").alias("dst"), F.col("shingles").alias("y")), "dst")
        .where(shared >= similarity * (F.size("x") + F.size("y") - shared))
        .select("src", "dst")
    )
    labels = components(links).select(F.col("vertex").alias("of"), "label")
    classes = keyed.join(labels, "of", "left").select("key", F.coalesce("label", "of").alias("label"))
    least = classes.groupBy("label").agg(F.min("key").alias("component_id"))
    return classes.join(least, "label").select(F.col("key").alias(key), "component_id")


def with_following(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows dealt out and sorted so that each row's successor by `key` comes right after it.

    Returns (part, guest, key, text). A part is a range of keys; it ends with a guest, the
    first row of the next range (of the first range, at the end), which belongs to that
    other part. Each text is moved once; only range bounds, one for each part, reach the
    driver. Rows with a null key come first, rows with equal keys are ordered by text.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("place"),
                            F.col(key).alias("key"), F.col(text).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(np.array(rows.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts), float).astype(np.int64))

    @F.pandas_udf("int")
    def part(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(), "right"))

    heads = dict(rows.groupBy(part("place").alias("part")).agg(F.min("place")).collect())
    order = sorted(heads)
    before = {heads[b]: a for a, b in zip([order[-1], *order], order)} if order else {}

    @F.pandas_udf("int")
    def part_before(places: pd.Series) -> pd.Series:
        return places.map(before).astype("Int32")

    stays = F.struct(part("place").alias("part"), F.lit(False).alias("guest"))
    visits = F.struct(part_before("place").alias("part"), F.lit(True).alias("guest"))
    return (
        rows.select(F.explode(F.array(stays, visits)).alias("at"), "key", "text")
        .select("at.part", "at.guest", "key", "text")
        .where(F.col("part").isNotNull())
        .repartition("part")
        .sortWithinPartitions("part", "guest", "key", "text")
    )


def half_replaced(text: str, following: str) -> str:
    """The text with its last half, rounded down, replaced by as much of the following text's start."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edit_likeness(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react to an edit: each text against itself half replaced, and against the next text.

    One row per input row: key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. The next text is that of the next key; the last row is
    followed by the first, a lone row by itself. Null texts count as empty.
    """
    kind = dict(documents.select(key).dtypes)[key]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, which waits for its successor
        for batch in batches:
            if not batch.num_rows:
                continue
            part, guest, keys = batch["part"].to_pylist(), batch["guest"].to_pylist(), batch["key"].to_pylist()
            texts = [x or "" for x in batch["text"].to_pylist()]
            prints = signatures(*utf8(pa.array(texts, pa.large_string())))
            if held:
                part, guest, keys, texts = [held[0], *part], [held[1], *guest], [held[2], *keys], [held[3], *texts]
                prints = np.vstack([held[4], prints])
            held = part[-1], guest[-1], keys[-1], texts[-1], prints[-1:]
            own = [i for i in range(len(part) - 1) if not guest[i]]
            edited = [half_replaced(texts[i], texts[i + 1]) for i in own]
            changed = signatures(*utf8(pa.array(edited, pa.large_string())))
            own = np.array(own, int)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([keys[i] for i in own], batch.schema.field("key").type),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                "fingerprint": pa.array(as_hex(prints[own]), pa.string()),
                "edited_fingerprint": pa.array(as_hex(changed), pa.string()),
                "near_edited": likeness(prints[own], changed),
                "near_next": likeness(prints[own], prints[own + 1]),
            })

    compared = with_following(documents, key, text).mapInArrow(compare, (
        f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    ))
    return compared.withColumnRenamed("key", key)
