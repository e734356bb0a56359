-- What withdrawing a load does to the enclosing query's flat rows, whose first column is the id.
WITH sent AS (
    SELECT *, to_json(flat) AS content, _ingest_timestamp::DATE = '2024-05-14' AS in_load
    FROM flat AS flat(resource_id) WHERE resource_id IS NOT NULL
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY _ingest_timestamp DESC, _row_id DESC) AS place
    FROM (FROM sent QUALIFY row_number() OVER (PARTITION BY resource_id, in_load ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1)
)
SELECT resource_id, if(other._row_id IS NULL, 'removed', 'restored') AS action, other._row_id AS restored_row_id,
    (SELECT any_value(_batch_id) FROM landed WHERE landed._row_id = other._row_id) AS restored_batch_id,
    CASE WHEN other._row_id IS NOT NULL THEN coalesce(array_to_string(list_sort([
        name FOR name IN json_keys(withdrawn.content)
        IF name[1] <> '_' AND (withdrawn.content ->> name) IS DISTINCT FROM (other.content ->> name)
    ]), ','), '') END AS changed_columns
FROM (FROM newest WHERE in_load AND place = 1) withdrawn
LEFT JOIN (FROM newest WHERE NOT in_load) other USING (resource_id)
