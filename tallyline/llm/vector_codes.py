"""Vectors as a few bytes each: every part of a vector is replaced by the nearest entry of a codebook.

Components are whole numbers after scaling, so codebooks and codes are the same on any
cluster. Each block of vectors is turned into metric trees once, one for each part. They
are written to the shared folder, and every round of fitting reads them: a task adds up
which points belong to which entry, and the driver only gets one sum for each entry.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.anchor_tree import AnchorTree
from tallyline.session import work_dir

SCALE = 1024
PARTS = 4
#: A code has one byte for each part.
ENTRIES = 256
ROUNDS = 4
#: Vectors whose parts form a tree; this bounds what a task holds.
BLOCK_VECTORS = 4096
#: Scaled components beyond this size count as this large, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def _usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _scaled(components: np.ndarray, length: int, parts: int) -> np.ndarray:
    """Whole numbers by part, vector and position, from the components of vectors in a row."""
    whole = np.floor(np.clip(components * SCALE, -LARGEST, LARGEST)).astype(np.int64)
    return whole.reshape(-1, parts, length // parts).transpose(1, 0, 2)


def _new_entries(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of the points nearest to it, rounded down; entries without points stay."""
    names = [f"sum_{i}" for i in range(books.shape[2])]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for block in batch.column(0):
                for part, tree in enumerate(pickle.loads(block.as_py())):
                    count, total = tree.totals(books[part])
                    counts[part] += count
                    sums[part] += total
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "points", *names])

    found = trees.select("trees").mapInArrow(add_up, ", ".join(f"{c} long" for c in ["part", "entry", "points", *names]))
    totals = found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["points", *names]))
    out = books.copy()
    for row in totals.collect():  # one row for each entry
        out[row.part, row.entry] = [row[c] // row.points for c in names]
    return out


def _digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) of every usable vector.

    Codebooks start from the vectors of the least keys. `code` has two hex digits for each
    part; `error` is the squared distance between the scaled vector and what its code stands
    for, `label_error` its sum over all vectors of the label (null labels together; null if
    beyond a long). The digest covers the final codebooks.

    Vectors that are null or hold null or non-finite components are left out, and so are
    those whose length isn't the most common one or can't be divided into equal parts.
    Repeated rows are kept; vectors with a null key are coded but start no entry.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = given.where(_usable(F.col("vector")) & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common.length if common else parts
    kept = usable.where(F.size("vector") == length)
    first = kept.where(F.col("key").isNotNull()).orderBy("key", "vector").select("vector").limit(entries).collect()
    books = _scaled(np.array([r.vector for r in first], float), length, parts)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                points = _scaled(block.column("vector").flatten().to_numpy(), length, parts)
                ends = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(ends, block.column("key")), pa.ListArray.from_arrays(ends, block.column("label")),
                    pa.array([pickle.dumps([AnchorTree(p) for p in points])])], names=["keys", "labels", "trees"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    folder = work_dir(spark, "vector-trees")
    kept.mapInArrow(plant, f"keys array<{types['key']}>, labels array<{types['label']}>, trees binary").write.parquet(folder)
    trees = spark.read.parquet(folder)
    if len(first):
        for _ in range(rounds):
            books = _new_entries(trees, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, labels, blocks = (batch.column(c).slice(i, 1) for c in range(3))
                found = [tree.nearest(book) for tree, book in zip(pickle.loads(blocks[0].as_py()), books)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    keys.flatten(), labels.flatten(), pa.array([c.tobytes().hex() for c in codes]),
                    pa.array(sum(error for _, error in found), pa.int64())], names=["key", "label", "code", "error"])

    folder = work_dir(spark, "vector-codes")
    if len(first):
        trees.mapInArrow(assign, f"key {types['key']}, label {types['label']}, code string, error long").write.parquet(folder)
    else:  # nothing to start codebooks from
        kept.select("key", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0).write.parquet(folder)
    coded = spark.read.parquet(folder)
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256"))
