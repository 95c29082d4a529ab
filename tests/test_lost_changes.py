"""Breaks in the chain of row images, and column profiles of tables named in SQL."""

import json
import os

import duckdb

from tallyline.operators.cdc import lost_changes, parse_changes
from tallyline.plans.retail_jobs import retail_sql_catalog


def test_breaks_in_the_chain_of_images(spark):
    # made-up change messages for the test
    def message(offset, op, before, after):
        image = lambda kph: None if kph is None else {"record_id": 1, "id": 5, "routeId": 3, "kph": kph, "lat": 1.5, "lon": 2.5, "event_time": 9}
        return 0, offset, json.dumps({"payload": {"op": op, "before": image(before), "after": image(after)}})

    log = [message(1, "c", None, 10), message(2, "u", 10, 20), message(3, "u", 10, 20), message(4, "u", 25, 30),
           message(5, "d", 30, None), message(6, "u", 30, 40), message(7, "c", None, 50), (0, 8, None), (0, 9, "{")]
    found = lost_changes(parse_changes(spark.createDataFrame(log, "partition_id int, offset_id long, msg_value string")))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 4, "u", 2), (1, 0, 6, "u", 5)]
    first = lost_changes(parse_changes(spark.createDataFrame(log[3:4], "partition_id int, offset_id long, msg_value string")))
    assert [tuple(r) for r in first.collect()] == [(1, 0, 4, "u", None)]


def test_column_profiles(spark, odd):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_values) for r in retail_sql_catalog(spark, odd).collect()}
    for name, table in {"product": "products", "store": "stores", "sales": "store_sales"}.items():
        path = os.path.join(odd, f"{table}.parquet")
        for column in spark.table(name).columns:
            query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM read_parquet('{path}')"
            assert got.pop((name, column)) == duckdb.sql(query).fetchall()[0], column
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
    assert {name for name, _ in got} == {"calendar", "inventory"}
