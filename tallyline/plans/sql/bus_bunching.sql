WITH places AS (
    SELECT routeId, directionId, epoch_ms(event_time // 60000 * 60000) AS minute_start, id,
           arg_max({'lat': radians(lat::DOUBLE), 'lon': radians(lon::DOUBLE)}, (event_time, record_id)) AS p
    FROM vehicle_reports
    WHERE id IS NOT NULL AND routeId IS NOT NULL AND directionId IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_time > 0
    GROUP BY ALL
), pairs AS (
    SELECT a.routeId, a.directionId, a.minute_start, a.id AS id_a, b.id AS id_b,
           2 * 6371.0088 * asin(sqrt(sin((b.p.lat - a.p.lat) / 2) ** 2 + cos(a.p.lat) * cos(b.p.lat) * sin((b.p.lon - a.p.lon) / 2) ** 2)) AS distance_km
    FROM places a
    JOIN places b ON a.routeId = b.routeId AND a.directionId = b.directionId AND a.minute_start = b.minute_start AND a.id < b.id
)
SELECT * FROM pairs WHERE distance_km < 0.2
