"""Readers for the project's Parquet tables, in batch and as file streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def name_tables(spark: SparkSession, root: str, names: dict[str, str]) -> None:
    """Make tables available to SQL in this session; `names` maps SQL names to table names."""
    for sql_name, table in names.items():
        read_table(spark, root, table).createOrReplaceTempView(sql_name)


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table's files as a streaming source.

    The table may be one file or a folder of files. Every file landed in `root` under
    the table's name, or in such a folder, becomes part of the stream, so a feed that
    drops new Parquet files next to the first one is picked up by the next micro-batch.
    The schema is taken from the table as it stands, never inferred per batch.
    """
    files = os.path.join(root, f"{name}*.parquet")
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)

