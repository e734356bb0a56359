WITH sizes AS (
    SELECT (SELECT count(*) FROM $silver_patients) AS patients, (SELECT count(*) FROM $silver_observations) AS observations,
        (SELECT count(*) FROM $silver_encounters) AS encounters
), results AS (
    SELECT 'patients' AS suite, check_name, failing_rows, total_rows FROM $quality_patients WHERE stage = 'silver'
    UNION ALL SELECT 'observations', check_name, failing_rows, total_rows FROM $quality_observations WHERE stage = 'silver'
    UNION ALL SELECT 'encounters', check_name, failing_rows, total_rows FROM $quality_encounters WHERE stage = 'silver'
    UNION ALL SELECT 'production', 'orphan_records', count(*), (SELECT observations + encounters FROM sizes) FROM $orphan_records
    UNION ALL SELECT 'production', 'vital_range_violations', count(*), (SELECT observations FROM sizes) FROM $vital_range_violations
    UNION ALL SELECT 'production', 'patient_freshness', count(*), (SELECT patients FROM sizes) FROM $patient_freshness
    UNION ALL SELECT 'production', 'row_count_drift', count(*) FILTER (drifted), count(*)
    FROM (FROM $row_count_drift QUALIFY batch_id = max(batch_id) OVER ())
    UNION ALL SELECT 'production', 'value_distribution_drift', count(*) FILTER (drifted), count(*)
    FROM $value_distribution_drift WHERE year_month = '2024-12'
)
SELECT *, bool_and(passed OR NOT blocking) OVER () AS gate_passed
FROM (SELECT *, failing_rows = 0 AS passed, check_name <> 'patient_freshness' AS blocking FROM results)
