WITH landed AS $landed_rows,
grid AS (SELECT DISTINCT unnest(['patients', 'observations', 'encounters']) AS table_name, _batch_id FROM landed),
counts AS (
    SELECT table_name, _batch_id AS batch_id, count(_resource_type) AS row_count
    FROM grid LEFT JOIN landed USING (table_name, _batch_id) GROUP BY ALL
)
SELECT *, lag(row_count) OVER (PARTITION BY table_name ORDER BY batch_id) AS previous_count,
    (row_count - previous_count) / nullif(previous_count, 0) AS relative_change,
    (2 * abs(row_count - previous_count) > previous_count) IS TRUE AS drifted
FROM counts
