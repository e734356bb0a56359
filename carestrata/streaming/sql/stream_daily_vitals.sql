SELECT patient_id, loinc_code, value_unit, effective_datetime::DATE AS reading_date, count(*) AS reading_count,
    min(value_numeric) AS min_value, max(value_numeric) AS max_value, avg(value_numeric) AS mean_value
FROM (
    SELECT DISTINCT observation_id, patient_id, loinc_code, value_unit, value_numeric, effective_datetime
    FROM $flat_observations
    WHERE status = 'final' AND _ingest_timestamp BETWEEN effective_datetime AND effective_datetime + INTERVAL 720 HOUR
)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
