"""URL verdicts from rules, and from character models where no rule fits.

URLs that a rule accepts and URLs that a rule rejects each train a Markov model whose
contexts have up to three characters, smoothed towards shorter ones. Other URLs are
judged by the difference of their log-likelihoods for each character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyline.llm.text_arrays import utf8

#: Characters that are told apart: letters whatever their case, digits as one, some signs by themselves.
SIGNS = "./-_%=~:@+"
KINDS = 40
_BEGIN = KINDS - 1
_KIND = np.full(256, 38)
_KIND[[*range(97, 123)]] = _KIND[[*range(65, 91)]] = range(26)
_KIND[[*range(48, 58)]] = 26
_KIND[[*map(ord, SIGNS)]] = range(27, 27 + len(SIGNS))
_KIND[128:] = 37

#: Steps in which differences are counted to find the best limit.
STEPS = 2000
WIDEST = 10.0


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, where the path begins with the rule's."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark, hash sign or the end, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name of the longest rule that fits, else null."""
    found = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.name))
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character with the three before it, and the text that each belongs to."""
    data, offsets = utf8(texts)
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place, kinds = np.arange(len(data)) - offsets[text], _KIND[data]
    number = kinds.copy()
    for back in (1, 2, 3):
        number += KINDS**back * np.where(place >= back, np.roll(kinds, back), _BEGIN)
    return number, text


def _chances(counts: np.ndarray) -> np.ndarray:
    """Probability of each character after each three, from counts of sequences of four.

    A context gives as much weight to the shorter one as it has seen different characters.
    """
    chance = np.full(KINDS, 1 / KINDS)
    for length in range(4):
        seen = counts.reshape(-1, *[KINDS] * (length + 1)).sum(axis=0)
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        total = seen.sum(axis=-1, keepdims=True)
        chance = np.where(total > 0, (seen + kinds * chance) / np.maximum(total + kinds, 1), chance)
    return chance


def fit_differences(addresses: DataFrame) -> np.ndarray:
    """Log-likelihood of each sequence of four in accepted addresses, less that in rejected ones.

    `addresses` has columns (address, allow). The counts have at most KINDS**4 rows,
    however many addresses there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, text = _sequences(batch["address"])
            allow = batch["allow"].to_numpy(zero_copy_only=False).astype(np.int64)
            keys, counts = np.unique(number * 2 + allow[text], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys, "n": counts.astype(np.int64)})

    rows = addresses.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * KINDS**4)
    counts[rows["key"].to_numpy(np.int64)] = rows["n"]
    rejected, accepted = (np.log(_chances(counts[side::2])) for side in (0, 1))
    return (accepted - rejected).astype(np.float32).reshape(-1)


def difference(address: Column, table: np.ndarray, addresses: DataFrame) -> Column:
    """Mean difference for each character of an address; 0 for an empty one."""
    shared = addresses.sparkSession.sparkContext.broadcast(table)  # KINDS**4 numbers

    @F.pandas_udf(DoubleType())
    def of(addresses: pd.Series) -> pd.Series:
        number, text = _sequences(pa.array(addresses, pa.large_string()))
        sums = np.bincount(text, shared.value[number], len(addresses))
        return pd.Series(sums / np.maximum(np.bincount(text, minlength=len(addresses)), 1))

    return of(address)


def best_limit(judged: DataFrame) -> float:
    """The difference that best parts accepted from rejected addresses, both classes weighing the same.

    `judged` has columns (difference, allow). Without one of the classes the limit is 0.
    """
    step = F.floor((F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), F.col("difference"))) + WIDEST) / (2 * WIDEST) * (STEPS - 1))
    rows = judged.groupBy(step.cast("int").alias("step"), "allow").count().collect()
    seen = np.zeros((2, STEPS))
    for r in rows:
        seen[int(r["allow"]), r["step"]] += r["count"]
    if not seen.sum(axis=1).all():
        return 0.0
    rejected, accepted = np.cumsum(seen / seen.sum(axis=1, keepdims=True), axis=1)
    gain = rejected - accepted
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[0] + best[-1] + 2) / 2 / (STEPS - 1) * 2 * WIDEST - WIDEST)


def judge(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, difference) of every row.

    The longest fitting rule decides; where none fits, `rule` is null and the models do. A
    null URL, or one without ://, has an empty host and path and a difference of 0.
    """
    split = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    allowing = F.col("rule").isin([r.name for r in rules if r.allow])
    known = ruled.where(F.col("rule").isNotNull()).select("address", allowing.alias("allow"))
    table = fit_differences(known)
    limit = best_limit(known.select("allow", difference(F.col("address"), table, pages).alias("difference")))
    accepted = F.when(F.col("rule").isNotNull(), allowing).otherwise(F.col("difference") >= limit)
    return ruled.withColumn("difference", difference(F.col("address"), table, pages)).select(
        key, "host", "path", "rule", F.when(accepted, "allow").otherwise("block").alias("verdict"), "difference")
