WITH sent AS $delivered_observations, merged AS (
    SELECT *, true AS from_export FROM sent
    UNION ALL
    SELECT *, false FROM $silver_observations WHERE observation_id NOT IN (SELECT observation_id FROM sent)
)
SELECT observation_id, patient_id, status, loinc_code, value_numeric, value_unit, effective_datetime,
    strftime(effective_datetime, '%Y-%m') AS year_month, from_export
FROM merged WHERE status IS DISTINCT FROM 'entered-in-error'
