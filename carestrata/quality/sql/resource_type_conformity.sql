SELECT table_name, _batch_id AS batch_id, count(*) AS total_rows, count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (NOT missing AND resourceType <> _resource_type) AS mismatched_rows,
    missing_rows + mismatched_rows = 0 AS passed
FROM (SELECT *, lower(trim(coalesce(resourceType, ''), ' ')) IN ('', 'null') AS missing FROM $landed_rows)
GROUP BY table_name, _batch_id
