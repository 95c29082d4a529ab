"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Besides a weight, every feature has a short vector; the product of two features' vectors
is the weight of their meeting in one text. The sum over all pairs comes from the sum of
squares, so scoring takes time in proportion to a text's different words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyline.llm.text_arrays import blocks, cut_hash, running_hash, utf8, word_bounds

#: Buckets that words are hashed to, and the length of the features' vectors.
BUCKETS = 1 << 14
RANK = 4
#: Labelled documents of either class that the machine is fitted on, at most.
TRAINING_ROWS = 2_000
THRESHOLD = 0.3
#: Passes over the training documents, documents of a step, length of a step, and how much weights shrink.
EPOCHS = 30
BATCH_ROWS = 256
STEP = 0.02
DECAY = 1e-3
#: Standardised statistics further from the mean than this count as this far.
FARTHEST = 4.0

#: Kinds of bytes whose share of a text is a statistic.
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_KINDS = [_UPPER, _LETTER, _DIGIT, (_BYTES > 32) & ~_LETTER & ~_DIGIT, _BYTES >= 128, _BYTES == 10]


def _running_count(flags: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(flags))


def _describe(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of each text; and the text, bucket and value of all texts' different words."""
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    starts, ends, first = word_bounds(data, offsets)
    text, words = np.repeat(np.arange(texts), np.diff(first)), np.diff(first)
    lowered = np.where(_UPPER[data], data + np.uint8(32), data)
    keys = cut_hash(running_hash(lowered), starts, ends)
    spoken = _running_count((_LETTER | _DIGIT)[data])

    def count(which: np.ndarray) -> np.ndarray:
        return np.bincount(text[which], minlength=texts)

    again = [np.flatnonzero((keys[back:] == keys[:-back]) & (text[back:] == text[:-back])) for back in (1, 2)]
    found, times = np.unique(text * BUCKETS + (keys % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    row = found // BUCKETS
    norm = np.sqrt(np.bincount(row, times.astype(float) ** 2, texts))
    some, many = np.maximum(sizes, 1), np.maximum(words, 1)
    statistics = np.column_stack([
        np.log1p(sizes), np.log1p(words), np.minimum(sizes / many, 50), np.bincount(row, minlength=texts) / many,
        *(count(a) / many for a in again), count(spoken[ends] == spoken[starts]) / many,
        *(np.diff(_running_count(kind[data])[offsets]) / some for kind in _KINDS)])
    return statistics, row, found % BUCKETS, times / norm[row]


def features(texts: pa.Array, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What `_describe` returns, block by block, with a column of statistics for each column of `numbers`.

    A null text counts as empty. Numbers that are missing stay missing.
    """
    data, offsets = utf8(texts)
    for a, b in blocks(offsets):
        statistics, *words = _describe(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        yield np.column_stack([statistics, np.log1p(np.abs(numbers[a:b]))]), *words


@dataclass
class FactorisationMachine:
    """Weights (first column) and vectors (the others) of all features: word buckets, then statistics, then a constant."""

    centre: np.ndarray
    scale: np.ndarray
    factors: np.ndarray

    def _standard(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -FARTHEST, FARTHEST)
        return np.column_stack([np.where(np.isfinite(x), x, 0), np.ones(len(x))])

    def _sums(self, x: np.ndarray, row: np.ndarray, bucket: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its features' summed factors; and its log-odds of being good."""
        words, dense = self.factors[bucket] * value[:, None], self.factors[BUCKETS:]
        sums, squares = x @ dense, x**2 @ dense[:, 1:] ** 2
        for f in range(sums.shape[1]):
            sums[:, f] += np.bincount(row, words[:, f], len(x))
            if f:
                squares[:, f - 1] += np.bincount(row, words[:, f] ** 2, len(x))
        return sums, sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2

    def scores(self, statistics: np.ndarray, row: np.ndarray, bucket: np.ndarray, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(self._standard(statistics), row, bucket, value)[1], -30, 30)))

    @classmethod
    def fit(cls, statistics: np.ndarray, words: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, worth: np.ndarray):
        """Learn from texts that count `worth` times, in small batches with steps of adapted length."""
        draw = np.random.default_rng(1)
        present = np.isfinite(statistics)
        counts = np.maximum(present.sum(axis=0), 1)
        centre = np.where(present, statistics, 0).sum(axis=0) / counts
        scale = np.sqrt((np.where(present, statistics - centre, 0) ** 2).sum(axis=0) / counts) + 1e-6
        factors = draw.normal(0, 0.02, (BUCKETS + len(centre) + 1, 1 + RANK))
        factors[:, 0] = 0
        machine = cls(centre, scale, factors)
        x = machine._standard(statistics)
        mean, spread = np.zeros_like(factors), np.zeros_like(factors)
        steps = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(x))
            for start in range(0, len(x), BATCH_ROWS):
                own = order[start : start + BATCH_ROWS]
                row = np.repeat(np.arange(len(own)), [len(words[i][0]) for i in own])
                bucket, value = (np.concatenate([words[i][side] for i in own]) for side in (0, 1))
                sums, odds = machine._sums(x[own], row, bucket, value)
                miss = worth[own] * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good[own]) / len(own)
                weighted, squared = miss[row] * value, miss[row] * value**2
                slope = DECAY * factors / len(own)
                for f in range(1 + RANK):
                    pull = weighted * sums[row, f] - squared * factors[bucket, f] if f else weighted
                    slope[:BUCKETS, f] += np.bincount(bucket, pull, BUCKETS)
                slope[BUCKETS:, 0] += miss @ x[own]
                slope[BUCKETS:, 1:] += (x[own] * miss[:, None]).T @ sums[:, 1:] - (miss @ x[own] ** 2)[:, None] * factors[BUCKETS:, 1:]
                steps += 1
                mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
                factors -= STEP * mean / (1 - 0.9**steps) / (np.sqrt(spread / (1 - 0.99**steps)) + 1e-6)
        return machine


def is_held_out(key: str) -> Column:
    """Whether a document's label is kept for tests: 5 divides the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          numbers: tuple[str, ...] = ("n_chars",), rows: int = TRAINING_ROWS) -> FactorisationMachine | None:
    """Fit a machine on the labelled documents that are not held out, at most `rows` of each class.

    Which ones are taken depends on a hash of their keys alone. None if a class has no document.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~is_held_out(key)).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    taken = [usable.where(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(rows) for c in (0, 1)]
    chosen = F.broadcast(taken[0].unionByName(taken[1]))  # at most twice `rows` keys
    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.array(*(F.col(c).cast("double") for c in numbers)).alias("numbers"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, len(numbers))
            done = 0
            for statistics, row, bucket, value in features(batch.column("text"), given):
                cuts = pa.array(np.searchsorted(row, np.arange(len(statistics) + 1)), pa.int32())
                part = batch.slice(done, len(statistics))
                done += len(statistics)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("label"), pa.array(list(statistics)),
                     pa.ListArray.from_arrays(cuts, pa.array(bucket)), pa.ListArray.from_arrays(cuts, pa.array(value))],
                    names=["key", "label", "statistics", "buckets", "worths"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        sample = pd.concat(parts)
        sample = sample.iloc[np.lexsort([sample["buckets"].map(len), sample["label"], sample["key"]])]
        good = sample["label"].to_numpy() == 1
        if good.all() or not good.any():
            return
        worth = np.where(good, sizes[1] / good.sum(), sizes[0] / (~good).sum())
        words = list(zip(sample["buckets"], sample["worths"]))
        machine = FactorisationMachine.fit(np.stack(sample["statistics"]), words, good, worth / worth.mean())
        yield pd.DataFrame({"machine": [pickle.dumps(machine)]})

    key_type = found.schema["key"].dataType.simpleString()
    described = found.join(chosen, "key").mapInArrow(
        describe, f"key {key_type}, label int, statistics array<double>, buckets array<long>, worths array<double>")
    # One executor fits the machine; a sampled text has no more numbers than there are buckets, however long it is.
    fitted = described.repartition(1).mapInPandas(fit, "machine binary").collect()
    return pickle.loads(fitted[0].machine) if fitted else None


def score_documents(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    numbers: tuple[str, ...] = ("n_chars",), threshold: float = THRESHOLD) -> DataFrame:
    """(key, held_out, score, predicted) of every document, by a machine fitted on labels that are not held out.

    `numbers` names columns of metadata. Null texts count as empty, missing numbers as average.
    Without labelled documents of both classes all scores are 0.5. Repeated rows are kept.
    """
    machine = learn(documents, labels, key, text, numbers=numbers)
    shared = documents.sparkSession.sparkContext.broadcast(machine)  # BUCKETS x RANK numbers

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for texts, *given in batches:
            columns = np.column_stack([g.to_numpy(float, na_value=np.nan) for g in given]) if given else np.zeros((len(texts), 0))
            if shared.value is None:
                yield pd.Series(np.full(len(texts), 0.5))
            else:
                parts = [shared.value.scores(*f) for f in features(pa.array(texts, pa.large_string()), columns)]
                yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    scored = score(F.col(text), *(F.col(c).cast("double") for c in numbers))
    return documents.select(F.col(key), is_held_out(key).alias("held_out"), scored.alias("score")).select(
        key, "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
