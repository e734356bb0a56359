WITH lines AS $delivered_lines, encounters AS $delivered_encounters,
landed_patients AS (
    SELECT *, delivered_at AS _ingest_timestamp, [_source_file, sha256(_raw)] AS _row_id FROM $parsed_patients
), suites AS (
    SELECT 'patients' AS table_name, failing_rows
    FROM (WITH checked AS $silver_patients, faults AS $patient_faults FROM $suite_verdict)
    UNION ALL
    SELECT 'observations', failing_rows
    FROM (WITH checked AS $delivered_observations, faults AS $observation_faults FROM $suite_verdict)
), marts AS (
    SELECT 'encounter_summary' AS table_name, count(*) AS size FROM $monthly_summary
    UNION ALL SELECT 'patient_demographics', count(*) FROM $gold_patient_demographics
)
SELECT 'bronze' AS layer, lower(resource_type) || 's' AS table_name, 'written' AS status, count(line) AS row_count
FROM (VALUES ('Patient'), ('Observation'), ('Encounter')) labels(resource_type)
LEFT JOIN lines USING (resource_type) GROUP BY resource_type
UNION ALL SELECT 'silver', 'patients', 'written', count(*) FROM $silver_patients
UNION ALL SELECT 'silver', 'observations', 'written', count(*) FROM $delivered_observations
UNION ALL SELECT 'silver', 'encounters', 'written', count(*) FROM encounters
UNION ALL SELECT 'quality', table_name, if(failing_rows = 0, 'passed', 'failed'), failing_rows FROM suites
UNION ALL
SELECT 'gold', table_name, if(passed, 'written', 'blocked'), CASE WHEN passed THEN size END
FROM (SELECT *, (SELECT max(failing_rows) = 0 FROM suites) AS passed FROM marts)
