"""Named inputs of the jobs: the project tables under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.tables import read_table


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables below `root`; nothing is read until a plan runs."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
