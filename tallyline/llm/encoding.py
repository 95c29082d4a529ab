"""Byte-pair encoding and decoding with a lexicon of the corpus's own frequent words.

Words are counted over all documents. The most frequent are encoded once and compiled into
a transducer that every executor maps from a file; the rest are merged when they occur.
Both ways give the ids that the tokenizer file defines.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyline.llm.byte_pairs import cut, load
from tallyline.llm.lexicon import Lexicon, compile_words
from tallyline.llm.text_arrays import blocks, utf8
from tallyline.session import work_dir

#: Words in the lexicon, at most; this bounds the file that each executor fetches to a few MB.
LEXICON_WORDS = 1 << 16
#: Rare words whose ids a Python worker remembers before it starts over.
REMEMBERED_WORDS = 50_000
#: Bytes of text that are encoded together.
BLOCK_BYTES = 1 << 19
#: Steps in which counts double, for finding out how frequent a word of the lexicon has to be.
LEVELS = 8


def frequent_words(documents: DataFrame, tokenizer: str, text: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent pieces of all documents: all that reach a count which no more than `most` pieces reach."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = load(tokenizer)
        for batch in batches:
            seen: Counter[str] = Counter()
            for x in batch.column(0):
                for part in rules.parts(x.as_py() or "")[::2]:
                    seen.update(cut(rules.pattern, part))
            yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counts = documents.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    folder = work_dir(documents.sparkSession, "piece-counts")
    counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").select(
        "word", F.floor(F.log2("n") * LEVELS).cast("int").alias("level")).write.parquet(folder)
    found = documents.sparkSession.read.parquet(folder)
    sizes = found.groupBy("level").count().orderBy(F.desc("level")).collect()  # at most LEVELS for each doubling
    reached = accumulate(r["count"] for r in sizes)
    levels = [r.level for r, total in zip(sizes, reached) if total <= most]
    return [r.word for r in found.where(F.col("level") >= levels[-1]).select("word").collect()] if levels else []


def publish_lexicon(documents: DataFrame, tokenizer: str, text: str = "text", most: int = LEXICON_WORDS) -> str:
    """Compile the frequent words and hand the file to every executor; returns the name to find it by."""
    rules = load(tokenizer)
    words = (w.encode() for w in frequent_words(documents, tokenizer, text, most))
    flat = compile_words((w, rules.merged(rules.symbols(w))) for w in words)
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")  # the driver serves it from here
    with os.fdopen(handle, "wb") as file:
        np.save(file, flat)
    documents.sparkSession.sparkContext.addFile(os.path.realpath(path))
    return os.path.basename(path)


class _Merged(dict):
    """Packed ids of rare words, merged when first asked for."""

    def __init__(self, tokenizer: str):
        self.rules = load(tokenizer)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.rules.merged(self.rules.symbols(word.encode())), np.uint32).tobytes()
        return ids


def _encode(texts: list[str], lexicon: Lexicon, rare: _Merged) -> list[bytes]:
    """Ids of each text, as little-endian unsigned 32-bit numbers in a row."""
    rules, pieces, counts = rare.rules, [], []
    special: list[tuple[int, int]] = []
    for text in texts:
        before = len(pieces)
        for i, part in enumerate(rules.parts(text)):
            if i % 2:
                special.append((len(pieces), rules.special[part]))
                pieces.append("")
            elif part:
                pieces += cut(rules.pattern, part)
        counts.append(len(pieces) - before)
    if not pieces:
        return [b""] * len(texts)
    codes, words = pd.factorize(np.array(pieces, object))
    lengths = np.zeros(len(words), np.int64)
    encoded = [w.encode() for w in words]
    ends = np.cumsum([0, *map(len, encoded)])
    places = lexicon.find(np.frombuffer(b"".join(encoded), np.uint8), ends)
    known = np.flatnonzero(places >= 0)
    unknown = np.flatnonzero(places < 0)
    merged = [rare[words[i]] for i in unknown]
    table = np.concatenate([lexicon.ids.view(np.uint32), np.frombuffer(b"".join(merged), np.uint32)])
    starts = np.zeros(len(words), np.int64)
    starts[known] = lexicon.starts[places[known]]
    lengths[known] = lexicon.starts[places[known] + 1] - lexicon.starts[places[known]]
    lengths[unknown] = [len(m) // 4 for m in merged]
    starts[unknown] = len(lexicon.ids) + np.cumsum(lengths[unknown]) - lengths[unknown]
    start, length = starts[codes], lengths[codes]
    if special:
        where, ids = map(np.array, zip(*special))
        start[where], length[where] = len(table) + np.arange(len(where)), 1
        table = np.concatenate([table, ids.astype(np.uint32)])
    total = np.cumsum(length)
    flat = table[np.repeat(start - total + length, length) + np.arange(total[-1])].astype("<u4")
    cuts = np.append(0, total)[np.cumsum([0, *counts])]
    return [flat[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def _text_of(ids: bytes, table: list[bytes]) -> str:
    return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of packed ids; bytes that form no character become the replacement character."""

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = load(tokenizer).token_bytes()
        for batch in batches:
            yield batch.map(lambda x: _text_of(x, table))

    return decode(ids)


def encode_documents(documents: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns with n_tokens, ids and text: each row's token ids, and what they decode to.

    `ids` is binary: each id as a little-endian unsigned 32-bit number. Null and empty texts
    have no ids and decode to an empty text. A special token's string in a text becomes that
    token. Repeated rows are kept. Columns that are not named are left out.
    """
    name = publish_lexicon(documents, tokenizer, text)
    given = documents.select(F.col(text).alias("_text"), *keep)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, rare = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")), _Merged(tokenizer)
        table = rare.rules.token_bytes()
        for batch in batches:
            for first, last in blocks(utf8(batch.column(0))[1], BLOCK_BYTES):  # small blocks, so that little is held at once
                part = batch.slice(first, last - first)
                ids = _encode([x or "" for x in part.column(0).to_pylist()], lexicon, rare)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([_text_of(x, table) for x in ids], pa.string())], names=[*keep, "n_tokens", "ids", "text"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[1:])
    return given.mapInArrow(encode, f"{kept}, n_tokens long, ids binary, text string")


def round_trip(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of what they decode to."""
    return encode_documents(documents, tokenizer, (key,), text).select(
        key, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
