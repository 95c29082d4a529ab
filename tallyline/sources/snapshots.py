"""Daily CSV snapshots: typed reads, validated loads and landing-folder listings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType, LongType

from tallyline.sinks.files import CSV_QUOTING, snapshot_name
from tallyline.sources.schemas import MAX_LENGTHS, NOT_NULL, SNAPSHOT_TABLES

_CORRUPT = "_corrupt_record"

# Stands for a field without quotes and content while a file is read, so that quoted empty text stays text.
_NO_VALUE = "\0"


def _csv_reader(spark: SparkSession, table: str) -> DataFrameReader:
    """Header CSV reader of a table. Only text can hold line breaks, so the fact tables' files stay splittable."""
    has_text = any(isinstance(f.dataType, StringType) for f in SNAPSHOT_TABLES[table][0])
    return spark.read.option("header", True).option("nullValue", _NO_VALUE).option("multiLine", has_text).options(**CSV_QUOTING)


def read_snapshot(spark: SparkSession, root: str, table: str, date: str | dt.date, typed: bool = True) -> DataFrame:
    """Header CSV scan of one day's snapshot, typed by position with the table's schema."""
    return read_snapshot_file(spark, os.path.join(root, snapshot_name(table, date)), table, typed)


def read_snapshot_file(spark: SparkSession, path: str, table: str, typed: bool = True) -> DataFrame:
    reader = _csv_reader(spark, table).option("mode", "FAILFAST")
    if typed:
        reader = reader.schema(SNAPSHOT_TABLES[table][0])
    return reader.csv(path)


def read_checked(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Positional typed read that keeps bad rows, flagging each with the first rule it breaks.

    Adds `_reject`: null for a clean row, else 'type', 'not_null:<col>' or
    'max_length:<col>'. Values that do not convert leave the raw line in the
    corrupt-record column instead of failing the scan.
    """
    schema: StructType = SNAPSHOT_TABLES[table][0]
    with_corrupt = StructType(schema.fields + [StructField(_CORRUPT, StringType(), True)])
    df = (
        _csv_reader(spark, table)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("enforceSchema", True)
        .schema(with_corrupt)
        .csv(path)
    )
    checks: list[Column] = [F.when(F.col(_CORRUPT).isNotNull(), F.lit("type"))]
    for column in NOT_NULL.get(table, []):
        checks.append(F.when(F.col(column).isNull(), F.lit(f"not_null:{column}")))
    for column, limit in MAX_LENGTHS.get(table, {}).items():
        checks.append(F.when(F.length(column) > limit, F.lit(f"max_length:{column}")))
    return df.withColumn("_reject", F.coalesce(*checks))


def list_folder(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Those of the named entries that `root` holds, as a listing table (path, size_bytes, modified_at).

    A snapshot written by Spark is a folder of part files; its size is the sum of
    its parts. Only the given names are looked up, through the Hadoop file system
    of the path, so a landing area may hold any number of other files.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for name in names:
        entry = jvm.org.apache.hadoop.fs.Path(p, name)
        if fs.exists(entry):
            st = fs.getFileStatus(entry)
            size = fs.getContentSummary(st.getPath()).getLength() if st.isDirectory() else st.getLen()
            modified = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=dt.timezone.utc)
            rows.append((os.path.join(root, st.getPath().getName()), int(size), modified))
    schema = StructType([
        StructField("path", StringType(), True), StructField("size_bytes", LongType(), True),
        StructField("modified_at", TimestampType(), True),
    ])
    return spark.createDataFrame(rows, schema)
