"""Explicit schemas of the retail snapshot tables, the position row and the change envelope.

Snapshot files are loaded by position, so field order here is the column order of
the files. Declared text limits (characters) and not-null rules of the source
warehouse are kept beside the schemas; Spark string columns carry no length.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(38, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT = _schema(
    ("prod_key", LongType()), ("prod_name", StringType()), ("vol", MONEY), ("wgt", MONEY),
    ("brand_name", StringType()), ("status_code", IntegerType()), ("status_code_name", StringType()),
    ("category_key", IntegerType()), ("category_name", StringType()),
    ("subcategory_key", IntegerType()), ("subcategory_name", StringType()),
)

STORE = _schema(
    ("store_key", LongType()), ("store_num", StringType()), ("store_desc", StringType()),
    ("addr", StringType()), ("city", StringType()), ("region", StringType()),
    ("cntry_cd", StringType()), ("cntry_nm", StringType()), ("postal_zip_cd", StringType()),
    ("prov_state_desc", StringType()), ("prov_state_cd", StringType()), ("store_type_cd", StringType()),
    ("store_type_desc", StringType()), ("frnchs_flg", BooleanType()), ("store_size", DecimalType(19, 3)),
    ("market_key", IntegerType()), ("market_name", StringType()), ("submarket_key", IntegerType()),
    ("submarket_name", StringType()), ("latitude", DecimalType(19, 6)), ("longitude", DecimalType(19, 6)),
)

CALENDAR = _schema(
    ("cal_dt", DateType()), ("cal_type_desc", StringType()), ("day_of_wk_num", StringType()),
    ("day_of_wk_desc", StringType()), ("yr_num", IntegerType()), ("wk_num", IntegerType()),
    ("yr_wk_num", IntegerType()), ("mnth_num", IntegerType()), ("yr_mnth_num", IntegerType()),
    ("qtr_num", IntegerType()), ("yr_qtr_num", IntegerType()),
)

SALES = _schema(
    ("trans_id", LongType()), ("prod_key", LongType()), ("store_key", LongType()), ("trans_dt", DateType()),
    ("trans_time", IntegerType()), ("sales_qty", MONEY), ("sales_price", MONEY), ("sales_amt", MONEY),
    ("discount", MONEY), ("sales_cost", MONEY), ("sales_mgrn", MONEY), ("ship_cost", MONEY),
)

INVENTORY = _schema(
    ("cal_dt", DateType()), ("store_key", LongType()), ("prod_key", LongType()),
    ("inventory_on_hand_qty", MONEY), ("inventory_on_order_qty", MONEY), ("out_of_stock_flg", IntegerType()),
    ("waste_qty", MONEY), ("promotion_flg", BooleanType()), ("next_delivery_dt", DateType()),
)

# Snapshot table name -> (schema, name of the project table holding the same rows).
SNAPSHOT_TABLES: dict[str, tuple[StructType, str]] = {
    "calendar": (CALENDAR, "retail_calendar"),
    "inventory": (INVENTORY, "stock_levels"),
    "product": (PRODUCT, "products"),
    "sales": (SALES, "store_sales"),
    "store": (STORE, "stores"),
}

# Column holding the business date of each fact snapshot.
FACT_DATE_COLUMN = {"sales": "trans_dt", "inventory": "cal_dt"}

# Declared text limits of the source warehouse, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "store": {
        "store_num": 30, "store_desc": 150, "addr": 500, "city": 50, "region": 100, "cntry_cd": 30,
        "cntry_nm": 150, "postal_zip_cd": 10, "prov_state_desc": 30, "prov_state_cd": 30,
        "store_type_cd": 30, "store_type_desc": 150, "market_name": 150, "submarket_name": 150,
    },
    "calendar": {"cal_type_desc": 20, "day_of_wk_num": 30},
}

# Declared NOT NULL columns of the source warehouse.
NOT_NULL: dict[str, list[str]] = {"calendar": ["cal_dt"]}

# One vehicle position, as carried in change messages and poll responses.
POSITION = _schema(
    ("record_id", LongType()), ("id", IntegerType()), ("routeId", IntegerType()),
    ("directionId", StringType()), ("predictable", ShortType()), ("secsSinceReport", IntegerType()),
    ("kph", IntegerType()), ("heading", IntegerType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ("leadingVehicleId", IntegerType()), ("event_time", LongType()),
)
POSITION_COLUMNS = [f.name for f in POSITION.fields]

# Position fields reported by the vehicle-location API (the database fills the other two).
POLLED_FIELDS = [c for c in POSITION_COLUMNS if c not in ("record_id", "event_time")]

# The part of the change envelope the jobs read. `schema` is left out so the parser
# never materialises the per-message schema descriptor.
_SOURCE = _schema(
    ("version", StringType()), ("connector", StringType()), ("name", StringType()), ("ts_ms", LongType()),
    ("snapshot", StringType()), ("db", StringType()), ("sequence", StringType()), ("table", StringType()),
    ("server_id", LongType()), ("gtid", StringType()), ("file", StringType()), ("pos", LongType()),
    ("row", IntegerType()), ("thread", LongType()), ("query", StringType()),
)
ENVELOPE = StructType([
    StructField("payload", StructType([
        StructField("before", POSITION, True),
        StructField("after", POSITION, True),
        StructField("source", _SOURCE, True),
        StructField("op", StringType(), True),
        StructField("ts_ms", LongType(), True),
    ]), True),
])
