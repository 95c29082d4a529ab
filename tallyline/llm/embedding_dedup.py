"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by fast random rotations (sign flips and Hadamard transforms) and hashed
to the nearest signed axis. Vectors that share a bucket in any table, counting each one's
runner-up axes too, are compared by their exact cosine in double precision.

Groups are compared in blocks of bounded size, and each pair is counted in one bucket
only, so counts of links leave a task and not the links themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from tallyline.operators.graph import components
from tallyline.session import ensure_checkpoint_dir

SIMILARITY = 0.95
TABLES = 12
#: Hashes that make up a bucket of a table: 2 million buckets for 64 dimensions, so that unlike vectors rarely meet.
HASHES = 3
ROTATIONS = 3
#: Vectors of one bucket that meet in one task, at most twice: a larger bucket is compared block by block.
BLOCK_ROWS = 1024
#: Rows of small buckets that are handed to a task together, about.
SHARD_ROWS = 1 << 13


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row; the length is a power of two."""
    size, step = x.shape[-1], 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], size // (2 * step), 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(size)


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, seed: int = 17) -> np.ndarray:
    """Buckets of each row: for every table its own one, and those with one hash replaced by its runner-up."""
    rows, length = vectors.shape
    size = 1 << max(1, (length - 1).bit_length())
    padded = np.zeros((rows, size))
    padded[:, :length] = vectors
    signs = np.random.default_rng([seed, length]).choice([-1.0, 1.0], (tables, HASHES, ROTATIONS, size))
    out = []
    for t in range(tables):
        best = []
        for h in range(HASHES):
            turned = padded
            for flips in signs[t, h]:
                turned = _hadamard(turned * flips)
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            strength = np.take_along_axis(turned, near, 1)
            order = np.argsort(-np.abs(strength), axis=1)
            near, strength = np.take_along_axis(near, order, 1), np.take_along_axis(strength, order, 1)
            best.append(2 * near + (strength > 0))
        choices = [[0] * HASHES, *([int(i == h) for i in range(HASHES)] for h in range(HASHES))]
        for choice in choices:
            key = np.full(rows, t, np.int64)
            for h, which in enumerate(choice):
                key = key * (2 * size) + best[h][:, which]
            out.append(key * 4096 + length % 4096)
    return np.column_stack(out) if out else np.zeros((rows, 0), np.int64)


def _usable(x) -> bool:
    if x is None or not len(x):
        return False
    v = np.asarray(x, float)
    return bool(np.isfinite(v).all() and v.any())


def _already_met(a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
    """Which rows of a and b, given by their sorted buckets, also share a bucket before `key`."""
    met = np.zeros((len(a), len(b)), bool)
    members: dict[int, tuple[list[int], list[int]]] = {}
    for side, rows in enumerate((a, b)):
        where, place = np.nonzero(rows < key)
        for i, bucket in zip(where.tolist(), rows[where, place].tolist()):
            members.setdefault(bucket, ([], []))[side].append(i)
    for ours, theirs in members.values():
        if ours and theirs:
            met[np.ix_(ours, theirs)] = True
    return met


def near_duplicates(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding",
                    similarity: float = SIMILARITY) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    `n_links` counts other rows with a cosine of at least `similarity`; `component_id` is the
    smallest key that links reach; `kept` says whether it is the row's own. Null, empty and
    zero vectors and those with null or non-finite components have no links. Vectors of
    different lengths are never linked. Equal vectors are compared once, and rows that repeat
    a key count each. A null key has a null component unless links lead to others.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    @F.pandas_udf(BinaryType())
    def packed(embeddings: pd.Series) -> pd.Series:
        def pack(x):
            if not _usable(x):
                return None
            v = np.asarray(x, float) / np.max(np.abs(np.asarray(x, float)))
            return (v / np.linalg.norm(v)).astype("<f8").tobytes()

        return embeddings.map(pack)

    @F.pandas_udf(ArrayType(LongType()))
    def buckets(units: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(units), dtype=object)
        lengths = units.map(len)
        for length in lengths.unique():
            where = np.flatnonzero(lengths == length)
            keys = bucket_keys(np.frombuffer(b"".join(units.iloc[where]), "<f8").reshape(len(where), -1))
            for i, row in zip(where, np.sort(keys, axis=1)):
                out[i] = row
        return out

    rows = vectors.select(F.col(key).alias("key"), packed(F.col(embedding)).alias("unit")).withColumn(
        "of", F.xxhash64("unit", F.sha2("unit", 256))).checkpoint()
    sound = rows.where(F.col("unit").isNotNull())
    distinct = sound.groupBy("of").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"), F.first("unit").alias("unit"))
    hashed = distinct.select("of", "copies", "unit", buckets("unit").alias("buckets")).checkpoint()
    posted = hashed.select("of", F.explode("buckets").alias("bucket")).distinct()
    sizes = posted.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("of", "bucket"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    meeting = (
        posted.join(sizes, "bucket").select("of", "bucket", blocks.alias("blocks"))
        .select("of", "bucket", own.alias("block"), other)
        .select("of", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(hashed, "of")
    )

    shards = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // SHARD_ROWS

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["bucket", "low", "high"], kind="stable")
        where = shard[["bucket", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1
        units, keys = shard["unit"].to_numpy(), shard["buckets"].to_numpy()
        of, copies, block = (shard[c].to_numpy() for c in ("of", "copies", "block"))
        counts, joined = [], []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shard)]):
            bucket, low, high = where[a].tolist()
            sides = [a + np.flatnonzero(block[a:b] == side) for side in (low, high)]
            if not (len(sides[0]) and len(sides[1])):
                continue
            left, right = (np.frombuffer(b"".join(units[side]), "<f8").reshape(len(side), -1) for side in sides)
            found = left @ right.T >= similarity
            if low == high:
                np.fill_diagonal(found, False)
            if not found.any():
                continue
            joined.append(_spanning(found, [of[side] for side in sides], low == high))
            found &= ~_already_met(np.stack(keys[sides[0]]), np.stack(keys[sides[1]]), bucket)
            counts.append((of[sides[0]], found @ copies[sides[1]]))
            if low != high:
                counts.append((of[sides[1]], found.T @ copies[sides[0]]))
        out = [pd.DataFrame({"of": i, "n": n, "to": i})[n > 0] for i, n in counts]
        out += [pd.DataFrame({"of": i, "n": 0, "to": to}) for i, to in joined]
        return pd.concat(out) if out else pd.DataFrame({"of": [], "n": [], "to": []})

    found = (
        meeting.withColumn("shard", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(shards))).groupBy("shard")
        .applyInPandas(compare, "of long, n long, to long").groupBy("of", "to").agg(F.sum("n").alias("n")).checkpoint()
    )
    labels = components(found.where("of != to").select(F.col("of").alias("src"), F.col("to").alias("dst"))).withColumnRenamed("vertex", "of")
    classes = distinct.select("of", "copies", "least").join(labels, "of", "left").withColumn("label", F.coalesce("label", "of"))
    least = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    links = found.groupBy("of").agg(F.sum("n").alias("links"))
    known = classes.join(least, "label").join(links, "of", "left").select(
        "of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = sound.select("key", "of").join(known, "of").select("key", "n_links", "component_id")
    alone = rows.where(F.col("unit").isNull()).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def _spanning(found: np.ndarray, ids: list[np.ndarray], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up whatever the links of a block join up, one for each vector at most."""
    height, width = found.shape
    side = np.arange(height), np.arange(width) if same else height + np.arange(width)
    names = ids[0] if same else np.concatenate(ids)
    label = np.arange(len(names))
    while True:
        before = label.copy()
        top = np.where(found, label[side[1]][None, :], len(names)).min(axis=1, initial=len(names))
        np.minimum.at(label, side[0], top)
        down = np.where(found, label[side[0]][:, None], len(names)).min(axis=0, initial=len(names))
        np.minimum.at(label, side[1], down)
        label = label[label]
        if (label == before).all():
            away = label != np.arange(len(label))
            return names[away], names[label[away]]
