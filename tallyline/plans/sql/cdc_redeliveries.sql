-- Messages delivered more than once with identical text in one partition.
SELECT partition_id, min(offset_id) AS first_offset_id, max(offset_id) AS last_offset_id, count(*) AS copies
FROM bus_changes WHERE msg_value IS NOT NULL GROUP BY partition_id, msg_value HAVING count(*) >= 2
