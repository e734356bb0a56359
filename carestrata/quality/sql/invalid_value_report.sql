SELECT table_name, column_name, invalid_value, count(*) AS row_count, min(id) AS example_id
FROM (
    SELECT 'patients' AS table_name, 'gender' AS column_name, gender AS invalid_value, patient_id AS id
    FROM $silver_patients WHERE gender NOT IN ('male', 'female', 'other', 'unknown')
    UNION ALL
    SELECT 'observations', 'status', status, observation_id FROM $silver_observations WHERE status NOT IN $observation_statuses
    UNION ALL
    SELECT 'encounters', 'status', status, encounter_id FROM $silver_encounters WHERE status NOT IN $encounter_statuses
) GROUP BY ALL
