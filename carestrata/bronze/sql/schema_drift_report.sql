WITH RECURSIVE objects AS (FROM $delivered_lines WHERE document IS NOT NULL),
nodes(line_id, path, kind, content) AS (
    SELECT line_id, member.key, member.type, member.value FROM objects, json_each(document) member
    UNION ALL
    SELECT line_id, parent.path || if(kind = 'ARRAY', '[]', '.' || member.key), member.type, member.value
    FROM (FROM nodes WHERE kind IN ('OBJECT', 'ARRAY')) parent, json_each(content) member
), fields AS (
    SELECT resource_type, path,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(kind)
            ELSE 'number' END AS json_type,
        count(DISTINCT line_id) AS line_count, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM nodes JOIN objects USING (line_id) WHERE kind <> 'NULL' GROUP BY ALL
)
SELECT fields.*, first_batch_id > first_delivery AS is_new,
    count(*) OVER (PARTITION BY resource_type, path) > 1 AS has_conflict
FROM fields
JOIN (SELECT resource_type, min(batch_id) AS first_delivery FROM objects GROUP BY ALL) USING (resource_type)
