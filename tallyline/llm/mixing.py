"""Mixing sources to target weights by Poisson replication.

A document of a source that is to be seen r times on average appears a Poisson(r)
distributed number of times. The number comes from a hash of the document, so a rerun or
a recomputed task repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import work_dir

#: Exponent of a source's size that gives its weight when none are set: 1 keeps the
#: sources' shares, 0 makes them equal.
SIZE_EXPONENT = 0.5
#: A higher mean is split into several draws with at most this mean each.
DRAW_MEAN = 16
#: Counts that a draw can return; a larger one has a probability below 1e-16.
DRAW_COUNTS = 80


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on nothing but the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... in a Poisson distribution."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(DRAW_COUNTS)), start,
        lambda s, k: F.struct((s.p * mean / k).alias("p"), F.array_append(s.sums, F.element_at(s.sums, -1) + s.p * mean / k).alias("sums")),
        lambda s: s.sums,
    )


def repetition_rates(documents: DataFrame, source: str = "source", weights: dict[str | None, float] | None = None,
                     size_exponent: float = SIZE_EXPONENT, total_rows: float | None = None) -> DataFrame:
    """(source, rows, rate): how often each source's documents are to appear on average.

    `weights` are relative shares of the output; a source without one gets none. Without
    weights, a source weighs its number of rows to the power `size_exponent`. The rates
    add up to `total_rows` expected rows, by default as many as there are documents.
    """
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("rows", F.lit(float(size_exponent))))
    else:
        given = documents.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "source string, weight double"
        ).withColumnRenamed("source", "named")
        weighed = sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "rows", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sums = weighed.agg(F.sum("weight").alias("weights"), F.sum("rows").alias("all_rows"))
    wanted = F.col("all_rows") if total_rows is None else F.lit(float(total_rows))
    return weighed.join(F.broadcast(sums)).select(
        "source", "rows",
        F.coalesce(F.try_divide(F.col("weight") * wanted, F.col("weights") * F.col("rows")), F.lit(0.0)).alias("rate"))


def mix_sources(documents: DataFrame, key: str = "doc_id", source: str = "source", weights: dict[str | None, float] | None = None,
                size_exponent: float = SIZE_EXPONENT, total_rows: float | None = None, seed: int = 1) -> DataFrame:
    """The documents, each as often as its source's rate asks for, in random order.

    All columns are kept. Documents of a source whose rate is below 1 may not appear.
    A null source is a source of its own; rows that repeat a key are drawn alike.
    """
    folder = work_dir(documents.sparkSession, "source-rates")
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / DRAW_MEAN)).cast("int")
    repetition_rates(documents, source, weights, size_exponent, total_rows).where("rate > 0").select(
        F.col("source").alias("of"), draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("cumulative")
    ).coalesce(1).write.parquet(folder)
    rates = documents.sparkSession.read.parquet(folder)  # its size is known, so it is broadcast only if small
    kept = F.struct(*[documents[c] for c in documents.columns]).alias("row")
    drawn = documents.select(kept, documents[key].alias("id"), documents[source].alias("from")).join(
        rates, F.col("from").eqNullSafe(F.col("of"))
    ).select("row", "id", "cumulative", F.explode(F.sequence(F.lit(1), F.col("draws"))).alias("draw"))
    u = _uniform(F.lit(seed), F.col("id"), F.col("draw"))
    copies = F.size(F.filter("cumulative", lambda c: c <= u))
    repeated = drawn.withColumn("copies", copies).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "id", "draw")
    place = F.xxhash64(F.lit(seed + 1), "id", "draw", "copy")
    return repeated.select("row", place.alias("place")).repartition("place").sortWithinPartitions("place").select("row.*")
