"""CSV snapshots keep every text as it is; the daily run reads what has landed. All rows are made up for the test."""

import datetime as dt
import os
from decimal import Decimal

from tallyline.plans.loading import daily_report_run, load_tables
from tallyline.sources.schemas import CALENDAR, INVENTORY, PRODUCT, SALES, STORE

DAY = dt.date(2024, 3, 5)


def product(key, name):
    return (key, name, None, Decimal("1.50"), "b", 1, "active ", 1, "c", 2, "s")


def test_a_table_with_rejected_rows_is_not_replaced(spark, tmp_path):
    warehouse, header = str(tmp_path / "warehouse"), ",".join(PRODUCT.names)
    files = {}
    for name, key in (("good", "7"), ("bad", "seven")):
        path = tmp_path / f"{name}.csv"
        path.write_text(f"{header}\n1,p,,1.50,b,1,a,1,c,2,s\n{key},q,,1.50,b,1,a,1,c,2,s\n")
        files[name] = str(path)
    good, bad = (load_tables(spark, {"product": files[name]}, warehouse).first() for name in ("good", "bad"))
    assert tuple(good) == ("product", 2, 0, True, None) and tuple(bad) == ("product", 2, 1, False, "type")
    assert sorted(r.prod_key for r in spark.read.parquet(f"{warehouse}/product").collect()) == [1, 7]


def landed(spark, folder, name):
    calendar = [(DAY, "REG", "2", "Tue", 2024, 10, 202410, 3, 202403, 1, 20241)]
    sales = [(1, 7, 1, DAY, 0, Decimal(2), Decimal(3), Decimal(6), None, Decimal(1), Decimal(5), None)]
    tables = {"calendar": (calendar, CALENDAR), "inventory": ([], INVENTORY), "sales": (sales, SALES), "product": ([product(7, "p")], PRODUCT), "store": ([], STORE)}
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.option("header", True).csv(os.path.join(folder, name(table)))


def test_unpadded_names_are_read_and_a_missing_file_stops_the_run(spark, tmp_path):
    landing = str(tmp_path / "landing")
    landed(spark, landing, lambda table: f"{table}_2024-3-5.csv" if table != "sales" else "sales_2024-03-5.csv")
    report, missing = daily_report_run(spark, landing, str(tmp_path / "out"), DAY)
    assert not missing and [(r.store_key, r.prod_key) for r in report.collect()] == [(1, 7)]
    report, missing = daily_report_run(spark, landing, str(tmp_path / "none"), "2024-03-06")
    assert len(missing) == 5 and report.count() == 0 and not os.path.exists(tmp_path / "none")
