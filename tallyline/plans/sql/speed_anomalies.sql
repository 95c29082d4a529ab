-- Consecutive reports implying more than 150 km/h.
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
), pos AS (
    SELECT DISTINCT record_id, id, "routeId", "directionId", predictable, "secsSinceReport", kph, heading, lat, lon,
           "leadingVehicleId", event_time
    FROM img WHERE event_time > 0 AND id IS NOT NULL
), s AS (
    SELECT id, event_time, lat, lon, lag(event_time) OVER w AS prev_event_time, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
    FROM pos WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST)
), d AS (
    SELECT id, event_time, prev_event_time, CASE WHEN lat + lon + plat + plon IS NOT NULL THEN 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END AS distance_km FROM s WHERE event_time > prev_event_time
)
SELECT *, distance_km / ((event_time - prev_event_time)::DOUBLE / 3600000.0) AS implied_kph FROM d
WHERE distance_km / ((event_time - prev_event_time)::DOUBLE / 3600000.0) > 150
