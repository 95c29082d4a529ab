"""Message schema and distances with hand-worked values."""

import pytest
from pyspark.sql import functions as F

from tallyline.functions.columns import haversine_km
from tallyline.operators.cdc import message_schema


def test_message_schema(spark):
    messages = [  # made up for the test
        '{"a": {"n": 1, "f": 1, "t": "x", "b": true, "gone": null}, "l": [1]}', '{"a": {"n": -2, "f": 2.0, "t": 3, "b": false}, "o": 1}',
        '{"o": {"in": 1e3}}', '{"a": null, "e": {}}', None, "", "[1]", '{"cut": 1', "7",
    ]
    got = {tuple(r) for r in message_schema(spark.createDataFrame([(m,) for m in messages], "msg_value string")).collect()}
    assert got == {("a.n", "bigint"), ("a.f", "double"), ("a.t", "string"), ("a.b", "boolean"), ("a.gone", "string"), ("l", "string"), ("o.in", "double")}


def test_distance(spark):
    points = [(0.0, 0.0, 0.0, 90.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 1.0, 1.0), (1.0, 1.0, 1.0, None)]
    got = [r[0] for r in spark.createDataFrame(points, "a double, b double, c double, d double").select(haversine_km(*map(F.col, "abcd"))).collect()]
    assert got[:3] == pytest.approx([10007.557, 0, 20015.115], abs=0.01) and got[3:] == [None, None]
