"""Products that a store does not sell yet, ranked by how well they would suit it."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.retail import sales_lines
from tallyline.session import ensure_checkpoint_dir

#: Length of the vectors that stores and products get, and how much weight a sold unit adds.
RANK = 8
WEIGHT = 5.0
PROPOSALS = 20


def range_strength(sales: DataFrame) -> DataFrame:
    """(store_key, prod_key, strength): how firmly a product belongs to a store's range, from the days on which it sold."""
    return sales_lines(sales).where("sales_qty > 0").groupBy("store_key", "prod_key").agg(
        F.log1p(F.count_distinct("trans_dt").cast("double")).alias("strength"))


def assortment_gaps(sales: DataFrame, proposals: int = PROPOSALS, seed: int = 1) -> DataFrame:
    """(store_key, rank, prod_key, score): for each store the products outside its range that suit it best.

    Stores and products get vectors whose products tell what is sold where (alternating least
    squares for implicit preferences), so a store is offered what stores with a similar range
    sell. Rank 1 suits best; ties go to the smaller key.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    strength = range_strength(sales).checkpoint()
    if strength.isEmpty():
        return strength.sparkSession.createDataFrame([], "store_key long, rank int, prod_key long, score double")
    numbered = strength
    for key in ("store_key", "prod_key"):  # training needs numbers of 32 bits, which keys need not be
        indexer = StringIndexer(inputCol=key, outputCol=f"{key}_no", stringOrderType="alphabetAsc")
        numbered = indexer.fit(numbered).transform(numbered).withColumn(f"{key}_no", F.col(f"{key}_no").cast("int"))
    model = ALS(rank=RANK, maxIter=10, regParam=0.05, alpha=WEIGHT, implicitPrefs=True, userCol="store_key_no", itemCol="prod_key_no",
                ratingCol="strength", seed=seed).fit(numbered)
    largest = strength.groupBy("store_key").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    offers = model.recommendForAllUsers(proposals + largest).select("store_key_no", F.explode("recommendations").alias("r")).select(
        "store_key_no", F.col("r.prod_key_no").alias("prod_key_no"), F.col("r.rating").cast("double").alias("score"))
    names = [numbered.select(key, f"{key}_no").distinct() for key in ("store_key", "prod_key")]
    new = offers.join(names[0], "store_key_no").join(names[1], "prod_key_no").join(strength, ["store_key", "prod_key"], "left_anti")
    best = Window.partitionBy("store_key").orderBy(F.desc("score"), "prod_key")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= proposals).select("store_key", "rank", "prod_key", "score")
