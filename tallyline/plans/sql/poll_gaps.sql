-- Per route, successful polls and how often they were more than 240 seconds apart.
WITH good AS (SELECT DISTINCT ON (poll_id) poll_id, route_id, polled_at FROM route_polls WHERE status BETWEEN 200 AND 299),
steps AS (SELECT route_id, epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (PARTITION BY route_id ORDER BY polled_at, poll_id) AS us FROM good)
SELECT route_id, count(*) AS polls, count(*) FILTER (us > 240000000) AS gaps, max(us) / 1e6 AS max_gap_seconds
FROM steps GROUP BY route_id
