WITH subjects AS (
    SELECT *, nullif(regexp_extract(text, '(?s)(?:^|/)Patient/([A-Za-z0-9.-]{1,64})(?:/_history/.*)?\z', 1), '') AS patient_id
    FROM (
        SELECT 'observations' AS table_name, subject.reference AS text FROM landed_observations
        UNION ALL SELECT 'encounters', subject.reference FROM landed_encounters
    )
)
SELECT table_name,
    CASE WHEN lower(trim(coalesce(text, ''), ' ')) IN ('', 'null') THEN 'missing'
        WHEN patient_id IS NULL THEN 'unresolved'
        WHEN contains(text, 'Patient/' || patient_id || '/_history/') THEN 'versioned'
        WHEN text = 'Patient/' || patient_id THEN 'relative' ELSE 'absolute' END AS form,
    count(*) AS row_count, count(DISTINCT patient_id) AS patient_count
FROM subjects GROUP BY ALL
