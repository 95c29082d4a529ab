-- Upsert messages with their after image as typed columns.
WITH ok AS (
    SELECT partition_id, offset_id, json_extract_string(msg_value, '$.payload.op') AS op,
           json_extract(msg_value, '$.payload.after') AS a,
           json_extract(msg_value, '$.payload.source.ts_ms')::BIGINT AS source_ts
    FROM bus_changes
    WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
      AND json_type(msg_value, '$.payload') = 'OBJECT'
      AND json_extract_string(msg_value, '$.payload.op') IN ('c', 'r', 'u')
      AND json_type(msg_value, '$.payload.after') = 'OBJECT'
), img AS (
    SELECT partition_id, offset_id, op, source_ts,
           (a->>'record_id')::BIGINT AS record_id, (a->>'id')::INTEGER AS id, (a->>'routeId')::INTEGER AS "routeId",
           a->>'directionId' AS "directionId", (a->>'predictable')::SMALLINT AS predictable,
           (a->>'secsSinceReport')::INTEGER AS "secsSinceReport", (a->>'kph')::INTEGER AS kph,
           (a->>'heading')::INTEGER AS heading, (a->>'lat')::DOUBLE AS lat, (a->>'lon')::DOUBLE AS lon,
           (a->>'leadingVehicleId')::INTEGER AS "leadingVehicleId", (a->>'event_time')::BIGINT AS event_time,
           (a->>'lat')::DECIMAL(20,10) AS lat_dec, (a->>'lon')::DECIMAL(20,10) AS lon_dec
    FROM ok
)
SELECT partition_id, offset_id, op, record_id, id, "routeId", "directionId", predictable, "secsSinceReport", kph, heading, lat, lon, "leadingVehicleId", event_time FROM img
