"""Toxicity scores from class-conditional Kneser-Ney models of how words are spelled.

Two models, one of toxic and one of ordinary documents, predict each letter of a word from
the letters before it. Long contexts are counted for each class of labelled documents, short
ones over all documents together, so an expression that is rare in either class is judged by
how the whole corpus spells. A
document's score comes from the difference of the two log-likelihoods for each word, over
the whole text and over its worst passage.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyline.llm.text_arrays import blocks, cut_hash, running_hash, utf8, word_bounds

#: Letters that predict the next one, at most; contexts up to SHARED letters are counted over all documents together.
CONTEXT = 6
SHARED = 2
DISCOUNT = 0.75
#: Words of the passages that are compared within a document.
PASSAGE_WORDS = 12
#: Labelled documents of either class that the models are fitted on, at most; this bounds their size.
TRAINING_ROWS = 2_000
THRESHOLD = 0.7
BLOCK_BYTES = 1 << 19
#: Words whose letters are counted or scored together.
FIT_WORDS = 20_000
#: Scored words that a Python worker remembers before it starts over.
REMEMBERED_WORDS = 1_000_000
#: Letter sequences that a task gathers before it passes them on.
GATHERED_SEQUENCES = 1 << 20
_START, _END = 2, 3


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with CONTEXT start marks before and an end mark after each; and the places to predict, word by word."""
    lengths = ends - starts
    first = np.cumsum(lengths + CONTEXT + 1) - lengths - 1
    out = np.full(int((lengths + CONTEXT + 1).sum()), _START, np.uint8)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(first, lengths) + within] = data[np.repeat(starts, lengths) + within]
    out[first + lengths] = _END
    steps = np.arange(int((lengths + 1).sum())) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    return out, np.repeat(first, lengths + 1) + steps


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _merge_sequences(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct sequences, the context and the ending of each, and its summed counts."""
    keys, before, shorter, amounts = (np.concatenate(column) for column in zip(*parts))
    keys, one, where = np.unique(keys, return_index=True, return_inverse=True)
    return keys, before[one], shorter[one], np.column_stack([np.bincount(where, amounts[:, c], len(keys)) for c in (0, 1)])


def _count_sequences(words: list[str], counts: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The sequences with a context of n letters in some words, as `_merge_sequences` returns them."""
    data, offsets = utf8(pa.array(words, pa.large_string()))
    letters, places = _spelled(data, offsets[:-1], offsets[1:])
    each, sums = np.repeat(counts, np.diff(offsets) + 1, axis=0), running_hash(letters)
    return _merge_sequences([(cut_hash(sums, places - n, places + 1), cut_hash(sums, places - n, places),
                              cut_hash(sums, places - max(n - 1, 0), places + 1), each)])


def _shared_sequences(sequences: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The last n + 1 letters of packed sequences, the context among these, and what is left without its first letter."""
    letters = sequences.astype(">u4").view(np.uint8)
    ends, sums = np.arange(4, len(letters) + 1, 4), running_hash(letters)
    keys, one = np.unique(cut_hash(sums, ends - n - 1, ends), return_index=True)
    ends = ends[one]
    return keys, cut_hash(sums, ends - n - 1, ends - 1), cut_hash(sums, ends - max(n, 1), ends), one


@dataclass
class SpellingModels:
    """For each context length and class: discounted probabilities of sequences, and what contexts leave to shorter ones."""

    sequences: list[list[tuple[np.ndarray, np.ndarray]]]
    contexts: list[list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def fit(cls, words: list[str], counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> SpellingModels:
        """`counts` has a row for each word: how often toxic and ordinary documents use it.

        `shared` holds all sequences of SHARED + 1 letters of the corpus, and how many letters precede each.
        """
        sequences, contexts, longer = [], [], np.zeros(0, np.uint64)
        for n in range(CONTEXT, -1, -1):  # one length at a time, as the counts take much more room than what stays of them
            if n > SHARED:
                keys, before, _, amounts = _merge_sequences([
                    _count_sequences(words[a : a + FIT_WORDS], counts[a : a + FIT_WORDS], n) for a in range(0, len(words), FIT_WORDS)])
            else:  # in how many longer contexts a sequence occurs, for both classes at once
                keys, before, shorter, one = _shared_sequences(shared[0], n)
                found = shared[1][one] if n == SHARED else np.bincount(np.searchsorted(keys, longer), minlength=len(keys))
                amounts, longer = np.repeat(found[:, None].astype(float), 2, axis=1), shorter
            before, context = np.unique(before, return_inverse=True)
            own_sequences, own_contexts = [], []
            for amount in amounts.T:
                total = np.bincount(context, amount, len(before))
                kinds = np.bincount(context, amount > 0, len(before))
                share = np.maximum(amount - DISCOUNT, 0) / np.maximum(total[context], 1e-9)
                left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1e-9), 1.0)
                own_sequences.append((keys[share > 0], share[share > 0]))
                own_contexts.append((before, left))
            sequences.append(own_sequences)
            contexts.append(own_contexts)
        return cls(sequences[::-1], contexts[::-1])

    def differences(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word in toxic documents, less that in ordinary ones."""
        letters, places = _spelled(data, starts, ends)
        sums = running_hash(letters)
        chance = [np.full(len(places), 1 / 256) for _ in (0, 1)]
        for n in range(CONTEXT + 1):
            whole, before = cut_hash(sums, places - n, places + 1), cut_hash(sums, places - n, places)
            for c in range(1 if n <= SHARED else 2):
                chance[c] = _look_up(*self.sequences[n][c], whole, 0.0) + _look_up(*self.contexts[n][c], before, 1.0) * chance[c]
            if n <= SHARED:
                chance[1] = chance[0]
        first = np.cumsum(ends - starts + 1) - (ends - starts) - 1
        return np.add.reduceat(np.log(chance[0]) - np.log(chance[1]), first)


class WordDifferences:
    """Differences of words by their hash, remembered between batches."""

    def __init__(self, models: SpellingModels):
        self.models = models
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0)

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys, one, where = np.unique(cut_hash(running_hash(data), starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        values = np.zeros(len(keys))
        values[known] = self.values[at[known]]
        new = one[~known]
        if len(new):
            parts = [new[a : a + FIT_WORDS] for a in range(0, len(new), FIT_WORDS)]
            values[~known] = np.concatenate([self.models.differences(data, starts[part], ends[part]) for part in parts])
            if len(self.keys) > REMEMBERED_WORDS:
                self.keys, self.values = keys, values
            else:
                order = np.argsort(merged := np.concatenate([self.keys, keys[~known]]), kind="stable")
                self.keys, self.values = merged[order], np.concatenate([self.values, values[~known]])[order]
        return values[where]


def features(data: np.ndarray, offsets: np.ndarray, words: WordDifferences) -> np.ndarray:
    """For each text: mean difference of its words, highest mean of a passage, and highest difference of a word."""
    out = np.zeros((len(offsets) - 1, 3))
    for a, b in blocks(offsets, BLOCK_BYTES):
        lo, hi = offsets[a], offsets[b]
        part = _lowered(data[lo:hi])
        starts, ends, first = word_bounds(part, offsets[a : b + 1] - lo)
        if not len(starts):
            continue
        each = words.of(part, starts, ends)
        full, counts = np.flatnonzero(np.diff(first)), np.diff(first)
        at = first[:-1][full]
        sums = np.append(0, np.cumsum(each))
        last = np.minimum(np.arange(len(each)) + PASSAGE_WORDS, np.repeat(first[1:], counts))
        passage = (sums[last] - sums[:-1]) / PASSAGE_WORDS
        out[a + full] = np.column_stack([
            np.add.reduceat(each, at) / counts[full], np.maximum.reduceat(passage, at), np.maximum.reduceat(each, at)])
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, worth: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights (the last for a constant) of a logistic regression over rows that count `worth` times."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (worth * (p - y)) + 1e-2 * weights
        weights -= np.linalg.solve((design.T * (worth * p * (1 - p))) @ design + 1e-2 * np.eye(len(weights)), slope)
    return centre, scale, weights


def _count_words(texts: list[str], toxic: np.ndarray) -> tuple[list[str], np.ndarray]:
    counts = Counter(), Counter()
    for text, label in zip(texts, toxic):
        counts[0 if label else 1].update(text.encode().lower().split())
    words = list(counts[0] | counts[1])
    return [w.decode() for w in words], np.array([[counts[0][w], counts[1][w]] for w in words], float).reshape(-1, 2)


@dataclass
class ToxicityModel:
    """Spelling models of both classes, and how their differences become a score."""

    models: SpellingModels | None
    scoring: tuple[np.ndarray, np.ndarray, np.ndarray] | None

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, worth: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> ToxicityModel:
        """Learn from labelled texts and the `shared` letter sequences of the corpus.

        Each half is scored by models of the other half to fit the scoring.

        `worth` says how many labelled documents each text stands for. Without a word of
        both classes there is nothing to tell them apart by, and all scores are 0.5.
        """
        if not (toxic.any() and (~toxic).any() and any(x.split() for x in texts)):
            return cls(None, None)
        half = np.arange(len(texts)) % 2 == 0
        found = np.zeros((len(texts), 3))
        for own in (half, ~half):
            words, counts = _count_words([x for x, o in zip(texts, own) if o], toxic[own])
            if words:
                others = pa.array([x for x, o in zip(texts, own) if not o], pa.large_string())
                found[~own] = features(*utf8(others), WordDifferences(SpellingModels.fit(words, counts, shared)))
        return cls(SpellingModels.fit(*_count_words(texts, toxic), shared), fit_logistic(found, toxic, worth / worth.mean()))

    def scores(self, texts: pa.Array, words: WordDifferences | None) -> np.ndarray:
        if words is None or self.scoring is None:
            return np.full(len(texts), 0.5)
        centre, scale, weights = self.scoring
        x = (features(*utf8(texts), words) - centre) / scale
        return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))

    def parts(self) -> Iterator[object]:
        """What `from_parts` takes: the scoring, then the sequences and the contexts of each length."""
        yield self.scoring
        if self.models:
            yield from self.models.sequences
            yield from self.models.contexts

    @classmethod
    def from_parts(cls, parts: list) -> ToxicityModel:
        scoring, *tables = parts
        half = len(tables) // 2
        return cls(SpellingModels(tables[:half], tables[half:]) if tables else None, scoring)


@dataclass
class SharedModel:
    """A fitted model that every task can read. It is sent out in parts, so the driver never holds it whole."""

    parts: list[Broadcast]

    def load(self) -> ToxicityModel:
        return ToxicityModel.from_parts([part.value for part in self.parts])


def is_held_out(key: str) -> Column:
    """Whether a document's label is kept for tests: the checksum of its key leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _gather_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different sequences of SHARED + 2 letters in some texts, packed into numbers."""
    found = np.zeros(0, np.uint32)
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        for a, b in blocks(offsets, BLOCK_BYTES):
            part = _lowered(data[offsets[a] : offsets[b]])
            starts, ends, _ = word_bounds(part, offsets[a : b + 1] - offsets[a])
            letters, places = _spelled(part, starts, ends)
            packed = np.zeros(len(places), np.uint32)
            for back in range(SHARED + 1, -1, -1):
                packed = packed << np.uint32(8) | letters[places - back]
            found = np.union1d(found, packed)
            if len(found) > GATHERED_SEQUENCES:
                yield pa.RecordBatch.from_pydict({"sequence": found.astype(np.int64)})
                found = found[:0]
    yield pa.RecordBatch.from_pydict({"sequence": found.astype(np.int64)})


def letter_sequences(documents: DataFrame, text: str = "text") -> DataFrame:
    """(sequence, preceding): all sequences of SHARED + 1 letters in words of the texts, and how many letters precede each.

    A sequence is the number that its bytes make up, so there are at most 2**24 of them, however many the texts.
    """
    longer = documents.select(text).mapInArrow(_gather_sequences, "sequence long").distinct()
    return longer.groupBy((F.col("sequence") % (1 << 8 * (SHARED + 1))).alias("sequence")).agg(F.count(F.lit(1)).alias("preceding"))


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = TRAINING_ROWS) -> SharedModel:
    """Fit a model on the labelled documents that are not held out, at most `rows` of each class.

    What the classes share, the short letter sequences, is gathered from all documents.
    Which ones are taken depends on a hash of their keys alone. Labels that are null count
    for nothing; a document with several labels is taken as often.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~is_held_out(key)).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    taken = [usable.where(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(rows) for c in (0, 1)]
    chosen = F.broadcast(taken[0].unionByName(taken[1]))  # at most twice `rows` keys
    found = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(chosen, "key")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, sequences = [], []
        for batch in batches:
            labelled = batch["label"].notna()
            texts.append(batch.loc[labelled, ["key", "text", "label"]])
            sequences.append(batch.loc[~labelled, ["sequence", "preceding"]].astype("int64"))
        all_found = pd.concat(texts).sort_values(["key", "text"], kind="stable") if texts else pd.DataFrame()
        if all_found.empty:
            return
        shared = pd.concat(sequences).sort_values("sequence")
        toxic = all_found["label"].to_numpy() == 1
        worth = np.where(toxic, sizes.get(1, 0) / max(toxic.sum(), 1), sizes.get(0, 0) / max((~toxic).sum(), 1))
        model = ToxicityModel.fit(all_found["text"].tolist(), toxic, worth, (shared["sequence"].to_numpy(), shared["preceding"].to_numpy()))
        for place, part in enumerate(model.parts()):
            yield pd.DataFrame({"place": [place], "part": [pickle.dumps(part)]})

    # One executor fits the models, whose memory the driver need not have; texts are bounded by `rows`, sequences by their length.
    fitted = found.unionByName(letter_sequences(documents, text), allowMissingColumns=True).repartition(1).mapInPandas(fit, "place int, part binary")
    context = documents.sparkSession.sparkContext
    spread = fitted.repartition(2 * CONTEXT + 3)  # about a part each, as the driver fetches whole partitions
    sent = {row.place: context.broadcast(pickle.loads(row.part)) for row in spread.toLocalIterator()}
    return SharedModel([sent[place] for place in sorted(sent)] or [context.broadcast(None)])


def toxicity(documents: DataFrame, model: SharedModel, text: str = "text") -> Column:
    """Score from 0 to 1 of each text, higher if it is likelier toxic. A null text counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = model.load()
        words = WordDifferences(fitted.models) if fitted.models else None
        for batch in batches:
            yield pd.Series(fitted.scores(pa.array(batch, pa.large_string()), words))

    return score(F.col(text))


def score_documents(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """(key, held_out, score, predicted) of every document, by a model of the labels that are not held out.

    Null and empty texts get the score of a text without a word; repeated rows are scored each.
    """
    model = learn(documents, labels, key, text)
    return documents.select(F.col(key), is_held_out(key).alias("held_out"), toxicity(documents, model, text).alias("score")).select(
        key, "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, whose score is below the threshold."""
    return documents.where(toxicity(documents, learn(documents, labels, key, text), text) < threshold)
