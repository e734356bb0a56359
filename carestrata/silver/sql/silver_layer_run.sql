WITH ids AS (
    SELECT table_name, _batch_id, CASE WHEN lower(trim(id, ' ')) NOT IN ('', 'null') THEN id END AS id
    FROM (VALUES ('patients'), ('observations'), ('encounters')) names(table_name)
    LEFT JOIN $landed_rows USING (table_name)
)
SELECT table_name, count(_batch_id) AS bronze_rows, count(_batch_id) - count(id) AS rejected_rows,
    count(id) - count(DISTINCT id) AS superseded_rows, count(DISTINCT id) AS silver_rows
FROM ids GROUP BY table_name
