"""Removal of repeated passages with suffix arrays.

A byte goes if it lies in a stretch of `length` bytes that also starts anywhere else, in the
same text or another. Texts are cut into runs so that equal stretches are filed under the
same hash; each file's runs are laid out in one shard, whose suffix array and common
prefixes show every repeat. Copies of a text or a run are worked on once.

Stretches can be counted in words instead: then only whole words go, and the suffix array is
that of the words' codes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.repeat_runs import CODE, runs, word_codes, word_places, word_runs
from tallyline.llm.suffix_array import permuted_common_prefixes, suffix_array
from tallyline.llm.text_arrays import running_hash, utf8
from tallyline.session import work_dir

LENGTH = 400
#: Bytes that share a suffix array, about. A file larger than this makes a larger one.
SHARD_BYTES = 1 << 21
#: Stands between runs; it occurs in no UTF-8 text.
BREAK = b"\xff"


def _stretches(marks: np.ndarray, length: int) -> list[tuple[int, int]]:
    """What windows starting at the marked places cover, as (start, end) without overlaps."""
    starts = np.flatnonzero(marks)
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def repeated_stretches(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text, the bytes that lie in a stretch of `length` bytes with another occurrence in any of them."""
    flat = np.frombuffer(BREAK.join([*texts, b""]), np.uint8)
    previous, shared = permuted_common_prefixes(flat, suffix_array(flat))
    repeats = shared >= length
    repeats[previous[repeats]] = True
    ends = np.cumsum([len(t) + 1 for t in texts])
    out = []
    for text, end in zip(texts, ends):
        start = end - 1 - len(text)
        out.append(_stretches(repeats[start : max(start, end - length)], length))
    return out


def repeated_passages(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text, the bytes of words that lie in a passage of `length` words with another occurrence in any of them."""
    flat = [np.frombuffer(t, np.uint8) for t in texts]
    places = [word_places(t) for t in flat]
    codes = [word_codes(running_hash(t), *p).tobytes() for t, p in zip(flat, places)]
    out = []
    for (starts, ends), found in zip(places, repeated_stretches(codes, length * CODE)):
        whole = [(-(-a // CODE), b // CODE) for a, b in found]
        out.append([(int(starts[a]), int(ends[b - 1])) for a, b in whole if b - a >= length])
    return out


def _kept_by_text(frame: DataFrame, partitions: int) -> DataFrame:
    """Write rows bucketed by `of` to the shared folder, so that later joins on it don't move them again."""
    spark, name = frame.sparkSession, f"texts_{uuid.uuid4().hex}"
    frame.write.bucketBy(partitions, "of").option("path", work_dir(spark, "texts")).saveAsTable(name)
    kept = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files stay as long as the folder
    return kept


def text_name(text: Column) -> Column:
    """A short name for a text's content."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def repeats_by_text(documents: DataFrame, text: str = "text", length: int = LENGTH, in_words: bool = False) -> tuple[DataFrame, DataFrame]:
    """Distinct texts (of, copies, text), and where they repeat: (of, spans of start and end)."""
    spark = documents.sparkSession
    runs_of, repeats_in = (word_runs, repeated_passages) if in_words else (runs, repeated_stretches)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = _kept_by_text(documents.select(text_name(F.col(text)).alias("of"), F.coalesce(F.col(text), F.lit("")).alias("text")).groupBy("of").agg(
        F.count(F.lit(1)).alias("copies"), F.first("text").alias("text")), partitions)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            found = [runs_of(data[a:b], length) for a, b in zip(offsets, offsets[1:])]
            if not found:
                continue
            row = np.repeat(np.arange(len(found)), [len(f["file"]) for f in found])
            columns = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
            yield pa.RecordBatch.from_pydict({
                "of": batch["of"].take(pa.array(row)), "copies": batch["copies"].take(pa.array(row)),
                "file": columns["file"], "content": columns["content"], "start": columns["start"].astype(np.int32),
                "size": columns["size"].astype(np.int32), "again": columns["again"].astype(bool)})

    folder = work_dir(spark, "runs")
    texts.select("of", "copies", "text").mapInArrow(
        cut, "of binary, copies long, file long, content long, start int, size int, again boolean").write.parquet(folder)
    found = spark.read.parquet(folder)

    files = found.groupBy("file").agg(
        F.sum("copies").alias("all"), F.max("again").alias("again"), (F.min("content") != F.max("content")).alias("differ")
    ).where(F.col("again") | (F.col("all") > 1)).select("file", (F.col("again") | F.col("differ")).alias("compare"))
    repeating = found.join(files, "file")
    span = F.array(F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end")))
    same = repeating.where(~F.col("compare")).select("of", span.alias("spans"))  # all of the file's runs are equal

    compared = repeating.where("compare").groupBy("file", "content").agg(
        F.sum("copies").alias("times"), F.min(F.struct("of", "start", "size")).alias("at"))
    wanted = compared.groupBy(F.col("at.of").alias("of")).agg(
        F.collect_list(F.struct("file", "content", "times", F.col("at.start").alias("start"), F.col("at.size").alias("size"))).alias("runs"))
    laid_out = texts.join(wanted, "of").select(F.col("text").cast("binary").alias("text"), F.explode("runs").alias("r")).select(
        "r.file", "r.content", "r.times", F.substring("text", F.col("r.start") + 1, F.col("r.size")).alias("bytes"))
    volume = compared.agg(F.sum("at.size")).first()[0] or 0
    shards = max(1, volume // SHARD_BYTES)

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found = repeats_in(shard["bytes"].tolist(), length)
        spans = [[(0, len(b))] if n > 1 else s for b, n, s in zip(shard["bytes"], shard["times"], found)]
        rows = [(f, c, [{"from": a, "to": b} for a, b in s]) for f, c, s in zip(shard["file"], shard["content"], spans) if s]
        return pd.DataFrame(rows, columns=["file", "content", "parts"])

    results = laid_out.withColumn("shard", F.pmod(F.xxhash64("file"), F.lit(shards))).groupBy("shard").applyInPandas(
        compare, "file long, content long, parts array<struct<`from` int, `to` int>>")
    partly = found.join(results, ["file", "content"]).select("of", F.transform("parts", lambda p: F.struct(
        (F.col("start") + p["from"]).alias("start"), (F.col("start") + p["to"]).alias("end"))).alias("spans"))
    return texts, same.unionByName(partly).groupBy("of").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH, in_words: bool = False,
                   readable: bool = False) -> DataFrame:
    """What is left of each distinct text: (of, n_bytes, n_removed, n_spans, kept).

    `of` is `text_name` of the text and `kept` the bytes that stay. All occurrences of a
    repeat go, the first one too. Null and empty texts are one text without bytes. If `kept`
    has to be readable, characters that a removal cut in two go as well.
    """
    texts, repeats = repeats_by_text(documents, text, length, in_words)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for of, content, spans in zip(batch["of"], batch["text"], batch["spans"]):
                data = content.encode()
                left, end, removed, count = [], 0, 0, 0
                for a, b in sorted((s["start"], s["end"]) for s in ([] if spans is None else spans)):
                    if a > end or not count:
                        left.append(data[end:a])
                        count += 1
                        removed += b - a
                        end = b
                    elif b > end:
                        removed += b - end
                        end = b
                left.append(data[end:])
                kept = b"".join(left)
                rows.append((of, len(data), removed, count, kept.decode("utf-8", "ignore").encode() if readable else kept))
            yield pd.DataFrame(rows, columns=["of", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(repeats, "of", "left").select("of", "text", "spans").mapInPandas(
        remove, "of binary, n_bytes long, n_removed long, n_spans long, kept binary")


def removal_report(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) of every row."""
    digests = remove_repeats(documents, text, length).select("of", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return documents.select(F.col(key).alias("key"), text_name(F.col(text)).alias("of")).join(digests, "of").select(
        F.col("key").alias(key), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH, in_words: bool = False) -> DataFrame:
    """The documents, with all their columns, their texts without repeated stretches of `length` bytes, or words."""
    kept = remove_repeats(documents, text, length, in_words, readable=True).select(
        F.col("of").alias("_of"), F.col("kept").cast("string").alias("_kept"))
    row = F.struct(*[documents[c] for c in documents.columns if c != text]).alias("_row")
    joined = documents.select(row, text_name(documents[text]).alias("_of")).join(kept, "_of")
    return joined.select(*[F.col("_kept").alias(c) if c == text else F.col("_row")[c].alias(c) for c in documents.columns])
