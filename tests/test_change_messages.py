"""Which change messages count as malformed. The messages are made up for the test."""

from tallyline.operators import cdc

GOOD = '{"payload":{"op":"c","after":{"record_id":1,"routeId":2,"kph":3}}}'


def test_a_message_is_one_json_value_and_nothing_else(spark):
    messages = {
        GOOD: "ok", f" {GOOD} ": "ok", GOOD.replace("3}", '"fast"}'): "ok", GOOD.replace('"c"', '"d"'): "delete", GOOD.replace("2,", "null,"): "no_key",
        None: "tombstone", f"{GOOD} trailing": "malformed", GOOD + GOOD: "malformed", f"{GOOD},{GOOD}": "malformed", GOOD[:-1]: "malformed",
        "": "malformed", "7": "malformed", "null": "malformed", "{}": "malformed", "]": "malformed", "],[": "malformed",
    }
    log = spark.createDataFrame([(m,) for m in messages], "msg_value string")
    parsed = cdc.parse_changes(log).select("msg_value", "outcome", "env.payload.after.record_id", "env.payload.after.kph").collect()
    assert {r.msg_value: r.outcome for r in parsed} == messages
    assert {r.kph for r in parsed if r.outcome == "ok"} == {3, None} and all(r.record_id == 1 for r in parsed if r.outcome == "ok")
