WITH sent AS (
    SELECT 'observations' AS table_name, observation_id AS resource_id, patient_id, status,
        effective_datetime AS event_ts, _ingest_timestamp, _row_id
    FROM $flat_observations
    UNION ALL
    SELECT 'encounters', encounter_id, patient_id, status, admit_ts, _ingest_timestamp, _row_id
    FROM $flat_encounters
), events AS (
    FROM sent WHERE resource_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, resource_id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
)
SELECT table_name, resource_id, patient_id, event_ts, CASE
    WHEN event_ts::DATE < birth_date THEN 'before_birth'
    WHEN event_ts > _ingest_timestamp AND coalesce(status, '') NOT IN ('planned', 'cancelled')
        THEN 'after_landing' END AS reason
FROM events LEFT JOIN $silver_patients USING (patient_id)
WHERE reason IS NOT NULL
