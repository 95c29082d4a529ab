"""Change-data-capture operators for the vehicle-position table.

A change message is `{schema, payload{before, after, source, op, ts_ms, transaction}}`
as text. Messages are parsed once with an explicit envelope schema (the bulky
`schema` descriptor is never materialised) and classified:

* tombstone: null message value;
* malformed: not a JSON object, no payload object, or an unknown operation;
* delete: op `d`;
* no_key: op c, r or u without an after image, or with a null record_id or routeId;
* ok: everything else.

Versions of a key `(routeId, record_id)` rank by event_time (null lowest), then
partition, then offset; the highest wins. Every operator here is a hash or sort
aggregate keyed on that identity, so the work spreads over the key space and
partial aggregation collapses repeated versions before the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.sources.schemas import ENVELOPE, POSITION_COLUMNS

KEY = ["routeId", "record_id"]
UPSERT_OPS = ("c", "r", "u")
OUTCOMES = ("ok", "delete", "tombstone", "malformed", "no_key")
LONG_MIN = -(2**63)


def parse_changes(changes: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add the parsed envelope (`env`) and the message outcome (`outcome`).

    Between brackets, a message is a list of one element if it is one JSON value and nothing
    else, so text after the value makes it malformed. Only a message with a field of the
    wrong type is parsed again, to keep its other fields.
    """
    raw = F.col(value_col).cast("string")
    bracketed = F.concat(F.lit("["), raw, F.lit("]"))
    # The one-element explode fences the parse: without it the optimizer inlines the
    # parsed struct into every filter and field that reads it, parsing each message
    # once per extracted field instead of once.
    values = F.from_json(bracketed, ArrayType(ENVELOPE))
    again = F.when(F.json_array_length(bracketed) == 1, F.from_json(raw, ENVELOPE))
    parsed = changes.select("*", F.explode(F.array(values)).alias("_values")).withColumn(
        "env", F.explode(F.array(F.when(F.size("_values") == 1, F.get("_values", F.lit(0))).when(F.col("_values").isNull(), again)))).drop("_values")
    payload = F.col("env.payload")
    after = F.col("env.payload.after")
    op = payload.getField("op")
    outcome = (
        F.when(F.col(value_col).isNull(), F.lit("tombstone"))
        .when(payload.isNull(), F.lit("malformed"))
        .when(op == "d", F.lit("delete"))
        .when(~F.coalesce(op.isin(*UPSERT_OPS), F.lit(False)), F.lit("malformed"))
        .when(
            after.isNull() | after.getField("record_id").isNull() | after.getField("routeId").isNull(),
            F.lit("no_key"),
        )
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("outcome", outcome)


def is_upsert(parsed: DataFrame) -> Column:
    """ok messages in the wide sense: op c, r or u with an after image (key may be null)."""
    return F.col("outcome").isin("ok", "no_key") & F.col("env.payload.after").isNotNull()


def after_image(parsed: DataFrame, extra: tuple[str, ...] = ("partition_id", "offset_id")) -> DataFrame:
    """One row per upsert message: delivery coordinates, op and the twelve after fields."""
    return parsed.where(is_upsert(parsed)).select(
        *extra,
        F.col("env.payload.op").alias("op"),
        *[F.col(f"env.payload.after.{c}").alias(c) for c in POSITION_COLUMNS],
    )


def version_rank(event_time: str = "event_time") -> Column:
    """Ordering of versions of one key: event_time (null lowest), partition, offset."""
    return F.struct(
        F.coalesce(F.col(event_time), F.lit(LONG_MIN)).alias("t"),
        F.col("partition_id").alias("p"),
        F.col("offset_id").alias("o"),
    )


def keyed_versions(parsed: DataFrame) -> DataFrame:
    """Versions with a complete key: the after image plus the delivery coordinates."""
    return after_image(parsed).where(F.col("routeId").isNotNull() & F.col("record_id").isNotNull())


def latest_per_key(versions: DataFrame) -> DataFrame:
    """The winning version of each key, keeping partition_id and offset_id for later merges.

    A single aggregate keyed on (routeId, record_id); repeated versions and
    redeliveries collapse in the map-side partial aggregate.
    """
    cols = [c for c in POSITION_COLUMNS if c not in KEY] + ["partition_id", "offset_id"]
    best = versions.groupBy(*KEY).agg(
        F.max_by(F.struct(*cols), version_rank()).alias("v")
    )
    return best.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in cols]).select(
        *POSITION_COLUMNS, "partition_id", "offset_id"
    )


def merge_rows(stored: DataFrame, batch_versions: DataFrame) -> DataFrame:
    """Merge a batch of versions into a stored keyed table.

    Stored rows compete with the batch's versions of their key and the highest-ranked
    one wins, so an older or null event_time arriving late never replaces a newer row. A
    stored row that the batch does not touch has no rival and stays as it is.
    """
    return latest_per_key(stored.unionByName(batch_versions.select(*stored.columns)))


def apply_deletes(parsed: DataFrame) -> DataFrame:
    """Latest versions with source deletes applied.

    A delete (op d with a before image) removes its key when it was delivered after
    every upsert of that key, compared by (partition_id, offset_id). One aggregate per
    key finds the winning version, the last upsert and the last delete.
    """
    deleted = F.col("outcome") == "delete"
    image = F.when(deleted, F.col("env.payload.before")).otherwise(F.col("env.payload.after"))
    versions = parsed.where(deleted | (F.col("outcome") == "ok")).select(
        image.alias("image"), deleted.alias("deleted"), "partition_id", "offset_id").select("image.*", "deleted", "partition_id", "offset_id")
    cols = [c for c in POSITION_COLUMNS if c not in KEY] + ["partition_id", "offset_id"]
    place = F.struct("partition_id", "offset_id")
    best = versions.where(F.col("routeId").isNotNull() & F.col("record_id").isNotNull()).groupBy(*KEY).agg(
        F.max_by(F.struct(*cols), F.when(~F.col("deleted"), version_rank())).alias("v"),
        F.max(F.when(~F.col("deleted"), place)).alias("last_upsert"),
        F.max(F.when(F.col("deleted"), place)).alias("last_delete"),
    )
    kept = best.where(F.col("last_upsert").isNotNull() & (F.col("last_delete").isNull() | (F.col("last_delete") < F.col("last_upsert"))))
    return kept.select(*KEY, "v.*").select(*POSITION_COLUMNS, "partition_id", "offset_id")


def lost_changes(parsed: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Updates and deletes whose old row image is not what the log last delivered for the record.

    Each one shows that changes before it are missing. A message repeated in its
    partition counts once. One row per break: record_id, partition_id, offset_id, op and
    prev_offset_id, the offset of the record's message before it (null if there is none).
    """
    before, after = F.col("env.payload.before"), F.col("env.payload.after")
    deleted = F.col("outcome") == "delete"
    messages = parsed.where(is_upsert(parsed) | (deleted & before.isNotNull())).select(
        F.when(deleted, before).otherwise(after).getField("record_id").alias("record_id"), "partition_id", "offset_id",
        F.col("env.payload.op").alias("op"), before.alias("before"), F.when(~deleted, after).alias("after"),
        F.sha2(F.col(value_col).cast("binary"), 256).alias("digest"),
    ).where(F.col("record_id").isNotNull())
    once = messages.groupBy("record_id", "partition_id", "digest").agg(
        F.min("offset_id").alias("offset_id"), F.first(F.struct("op", "before", "after")).alias("m"))
    order = Window.partitionBy("record_id").orderBy("partition_id", "offset_id")
    # A delete leaves no image, so whatever follows it differs from it.
    previous = F.lag(F.struct("offset_id", F.col("m.after").alias("after"))).over(order)
    return once.withColumn("previous", previous).where(
        F.col("m.op").isin("u", "d") & F.col("m.before").isNotNull() & ~F.col("m.before").eqNullSafe(F.col("previous.after"))
    ).select("record_id", "partition_id", "offset_id", F.col("m.op").alias("op"), F.col("previous.offset_id").alias("prev_offset_id"))


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Messages per outcome, all five outcomes present (zero allowed)."""
    counts = parsed.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    spark = parsed.sparkSession
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )


def route_moves(parsed: DataFrame) -> DataFrame:
    """Records seen on two or more routes; a route-partitioned key keeps each of them twice."""
    images = after_image(parsed).where(F.col("record_id").isNotNull())
    return (
        images.groupBy("record_id")
        .agg(F.array_sort(F.collect_set("routeId")).alias("routes"), F.count(F.lit(1)).alias("versions"))
        .where(F.size("routes") >= 2)
    )


def out_of_order_keys(parsed: DataFrame) -> DataFrame:
    """Keys whose last delivered version is older than their newest version."""
    versions = keyed_versions(parsed)
    per_key = versions.groupBy(*KEY).agg(
        F.max_by("event_time", F.struct("partition_id", "offset_id")).alias("last_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.count(F.lit(1)).alias("messages"),
    )
    lowest = F.lit(LONG_MIN)
    return per_key.where(
        F.coalesce("last_event_time", lowest) < F.coalesce("max_event_time", lowest)
    ).select("routeId", "record_id", "last_event_time", "max_event_time", "messages")


def redeliveries(changes: DataFrame) -> DataFrame:
    """Messages delivered more than once with identical text in the same partition.

    Candidates are found on a 64-bit hash and the length of the text, so the
    first shuffle moves only (partition, hash, length, offset); the exact text
    comparison then runs on the candidate rows alone.
    """
    msgs = changes.where(F.col("msg_value").isNotNull()).select(
        "partition_id", "offset_id", "msg_value",
        F.xxhash64("msg_value").alias("h"), F.length("msg_value").alias("n"),
    )
    candidates = (
        msgs.groupBy("partition_id", "h", "n").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).drop("c")
    )
    return (
        msgs.join(candidates, ["partition_id", "h", "n"], "left_semi")
        .groupBy("partition_id", "msg_value")
        .agg(
            F.min("offset_id").alias("first_offset_id"),
            F.max("offset_id").alias("last_offset_id"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("partition_id", "first_offset_id", "last_offset_id", "copies")
    )


def capture_latency(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of event_time: messages, approximate p50 and p95 and exact max of capture delay."""
    from tallyline.functions.columns import utc_hour_start

    rows = parsed.where(is_upsert(parsed) & (F.col("env.payload.after.event_time") > 0)).select(
        F.col("env.payload.after.event_time").alias("event_time"),
        (F.col("env.payload.source.ts_ms") - F.col("env.payload.after.event_time")).alias("latency_ms"),
    )
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (
        rows.groupBy(utc_hour_start("event_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("latency_ms").alias("max_ms"))
        .select(
            "hour_start", "messages",
            F.col("q")[0].cast("bigint").alias("p50_ms"),
            F.col("q")[1].cast("bigint").alias("p95_ms"),
            F.col("max_ms").cast("bigint").alias("max_ms"),
        )
    )


def _field_kinds(value: object, path: str) -> Iterator[tuple[str, str]]:
    """Path and kind of every field of a JSON object, nested objects included."""
    if isinstance(value, dict):
        if path:
            yield path, "object"
        for name, inner in value.items():
            yield from _field_kinds(inner, f"{path}.{name}" if path else name)
    elif value is None:
        yield path, "null"
    else:
        yield path, {bool: "boolean", int: "bigint", float: "double"}.get(type(value), "string")


def message_schema(changes: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """The messages' fields and their types, read from the messages themselves in one pass.

    One row per leaf field: field_path (names joined by dots) and spark_type, the
    narrowest of bigint, double and boolean that holds all values, else string.
    Messages that are null or no JSON object are passed over. Each task reports a
    field once per batch, so the shuffle grows with the fields, not the messages.
    """

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[str, str]] = set()
            for text in batch.column(0).to_pylist():
                try:
                    message = json.loads(text)
                except ValueError:
                    continue
                if isinstance(message, dict):
                    found.update(_field_kinds(message, ""))
            paths, names = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"field_path": pa.array(paths, pa.string()), "kind": pa.array(names, pa.string())})

    seen = (
        changes.where(F.col(value_col).isNotNull()).select(F.col(value_col).cast("string"))
        .mapInArrow(kinds, "field_path string, kind string")
        .groupBy("field_path").agg(F.array_remove(F.array_sort(F.collect_set("kind")), "null").alias("kinds"))
    )
    only = lambda *names: F.col("kinds") == F.array(*map(F.lit, names))
    return seen.where(~F.array_contains("kinds", "object")).select(
        "field_path",
        F.when(only("bigint"), "bigint").when(only("double") | only("bigint", "double"), "double")
        .when(only("boolean"), "boolean").otherwise("string").alias("spark_type"),
    )
