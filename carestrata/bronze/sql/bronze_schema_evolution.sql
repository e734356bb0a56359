WITH objects AS (FROM $delivered_lines WHERE resource_type = 'Observation' AND document IS NOT NULL),
filled AS (
    SELECT DISTINCT line_id, batch_id, lower(member.key) AS column_name
    FROM objects, json_each(document) member WHERE member.type <> 'NULL'
)
SELECT column_name, min(batch_id) AS first_batch_id, count(*) AS filled_rows,
    (SELECT count(*) FROM landed_observations) + (SELECT count(*) FROM objects) - count(*) AS null_rows
FROM filled
WHERE column_name NOT IN (SELECT lower(column_name) FROM (DESCRIBE landed_observations))
GROUP BY column_name
