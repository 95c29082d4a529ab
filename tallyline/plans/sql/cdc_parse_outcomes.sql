-- One outcome per change message, counted; all five outcomes present.
WITH v AS (
    SELECT msg_value, CASE WHEN json_valid(msg_value) THEN msg_value END::JSON AS j FROM bus_changes
), m AS (
    SELECT msg_value,
           coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', false) AS has_payload,
           json_extract_string(j, '$.payload.op') AS op,
           json_type(j, '$.payload.after') AS after_type,
           json_extract(j, '$.payload.after.record_id') AS rid,
           json_extract(j, '$.payload.after.routeId') AS route
    FROM v
), o AS (
    SELECT CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN NOT has_payload THEN 'malformed'
                WHEN op = 'd' THEN 'delete'
                WHEN op IS NULL OR op NOT IN ('c', 'r', 'u') THEN 'malformed'
                WHEN after_type IS DISTINCT FROM 'OBJECT' OR rid IS NULL OR rid = 'null'::JSON
                     OR route IS NULL OR route = 'null'::JSON THEN 'no_key'
                ELSE 'ok' END AS outcome
    FROM m
)
SELECT k.outcome, count(o.outcome) AS messages
FROM (SELECT unnest(['ok', 'delete', 'tombstone', 'malformed', 'no_key']) AS outcome) k
LEFT JOIN o ON o.outcome = k.outcome GROUP BY k.outcome
