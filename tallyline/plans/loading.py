"""Load, export and scheduled-run jobs of the retail batch.

* export_snapshots: the nightly export of the five tables as dated header CSVs,
  facts limited to rows dated up to the as-of date (plus optional days ahead);
* load_tables: typed, positional load of header CSVs into table folders, replacing
  a table only when none of its rows breaks a type, length or not-null rule;
* daily_report_run: check that a date's five snapshots landed, read them typed,
  compute the weekly report and write that run date's partition;
* start_reports_when_ready: run that for each date once its snapshots have landed.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators import landing, report
from tallyline.plans.inputs import Tables
from tallyline.session import work_dir
from tallyline.sinks.files import as_date, read_metrics, write_metrics, write_snapshot
from tallyline.sinks.tables import hadoop_path
from tallyline.sources.schemas import FACT_DATE_COLUMN, SNAPSHOT_TABLES
from tallyline.sources.snapshots import list_folder, read_checked, read_snapshot_file
from tallyline.streaming import landing_watch

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2024-12-31"


def export_snapshots(spark: SparkSession, tables: dict[str, DataFrame], out: str, as_of: str | dt.date,
                     days_ahead: int = 0, single_file: bool = False) -> DataFrame:
    """Write <name>_<yyyy-MM-dd>.csv for the five snapshot tables; return rows unloaded per name.

    Counts come from an observation on the write itself, so each table is scanned once.
    """
    day = as_date(as_of) + dt.timedelta(days=days_ahead)
    results = []
    for name, (schema, _) in SNAPSHOT_TABLES.items():
        df = tables[name].select(*schema.names)
        if name in FACT_DATE_COLUMN:
            df = df.where(F.col(FACT_DATE_COLUMN[name]) <= F.lit(day))
        obs = Observation(f"export_{name}")
        write_snapshot(df.observe(obs, F.count(F.lit(1)).alias("rows")), out, name, day, single_file)
        results.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(results, "table_name string, rows_unloaded bigint")


def project_snapshot_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: getattr(t, source) for name, (_, source) in SNAPSHOT_TABLES.items()}


def snapshot_export(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_ahead: int = 0,
                    out: str | None = None, single_file: bool = False) -> DataFrame:
    out = out or os.path.join(work_dir(spark, "snapshot_export"), "landing")
    return export_snapshots(spark, project_snapshot_tables(spark, root), out, as_of, days_ahead, single_file)


def load_tables(spark: SparkSession, files: dict[str, str], warehouse: str) -> DataFrame:
    """Load each table's header CSV into <warehouse>/<table>, only if every row is clean.

    Rows are counted and checked while the clean ones are written to a staging folder, so
    each CSV is parsed once and nothing is cached; the table is replaced from there.
    Returns one row per table: rows read, rows rejected, whether it was loaded, and
    the alphabetically first rule that any row breaks (null when clean).
    """
    results = []
    for name, path in files.items():
        schema, staging, seen = SNAPSHOT_TABLES[name][0], work_dir(spark, f"staged-{name}"), Observation()
        checked = read_checked(spark, path, name).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count("_reject").alias("rejected"), F.min("_reject").alias("rule"))
        checked.where(F.col("_reject").isNull()).select(*schema.names).write.parquet(staging)
        rows, rejected, rule = (seen.get[part] for part in ("rows", "rejected", "rule"))
        loaded = rejected == 0
        if loaded:
            spark.read.schema(schema).parquet(staging).write.mode("overwrite").parquet(os.path.join(warehouse, name))
        else:
            log.warning("table %s not loaded: %d rejected rows, e.g. %s", name, rejected, rule)
        folder, fs = hadoop_path(spark, staging)
        fs.delete(folder, True)
        results.append((name, int(rows), int(rejected), loaded, rule))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_rejected bigint, loaded boolean, first_rule string"
    )


def landed_snapshots(spark: SparkSession, landing_dir: str, run_date: str | dt.date) -> dict[str, str]:
    """Path of each table's snapshot for `run_date` in `landing_dir`; month and day may lack their leading zero."""
    day = as_date(run_date)
    dates = {f"{day.year}-{month}-{d}" for month in (f"{day.month:02}", day.month) for d in (f"{day.day:02}", day.day)}
    names = [f"{table}_{date}.csv" for table in landing.SNAPSHOT_TABLES for date in sorted(dates)]
    files = landing.snapshot_files(list_folder(spark, landing_dir, names)).where(F.col("snapshot_date") == F.lit(day))
    return {r.table_name: r.path for r in files.orderBy(F.desc("path")).collect()}


def daily_report_run(spark: SparkSession, landing_dir: str, out: str, run_date: str | dt.date) -> tuple[DataFrame, list[str]]:
    """Run the weekly report for one date from its landed snapshots.

    When a snapshot is missing nothing is written; the result is empty and the
    missing table names are returned (the content of the alert). Otherwise the
    report is written under date=<run_date>, replacing only that date, and read back.
    """
    run_date = as_date(run_date)
    landed = landed_snapshots(spark, landing_dir, run_date)
    missing = [t for t in landing.SNAPSHOT_TABLES if t not in landed]
    if missing:
        log.warning("report for %s not run; missing snapshots: %s", run_date, ", ".join(missing))
        empty = report.weekly_metrics(*[read_empty(spark, t) for t in ("sales", "inventory", "calendar")])
        return empty, missing
    sales, stock, calendar = (read_snapshot_file(spark, landed[t], t) for t in ("sales", "inventory", "calendar"))
    write_metrics(report.weekly_metrics(sales, stock, calendar), out, run_date)
    return read_metrics(spark, out, run_date), []


def start_reports_when_ready(listing: DataFrame, root: str, out: str, work: str, available_now: bool = False) -> StreamingQuery:
    """Watch a stream of file listings and run a date's report as soon as its five snapshots are there.

    Listed paths are relative to `root`; each feed has its reports in its own folder of
    `out`. `work` keeps the announced dates and the place in the stream.
    """
    spark = listing.sparkSession
    return landing_watch.start_watch(
        listing, os.path.join(work, "ready"), os.path.join(work, "checkpoint"), available_now,
        on_ready=lambda feed, day: daily_report_run(spark, os.path.join(root, feed), os.path.join(out, feed), day))


def read_empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT_TABLES[table][0])
