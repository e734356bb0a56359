SELECT line_id, batch_id, source_file, resource_type,
    CASE WHEN document IS NULL THEN 'malformed'
        WHEN (document ->> 'resourceType') IS DISTINCT FROM resource_type THEN 'wrong_type'
        WHEN lower(trim(coalesce(document ->> 'id', ''), ' ')) IN ('', 'null') THEN 'missing_id' END AS reason,
    line AS raw
FROM $delivered_lines WHERE reason IS NOT NULL
