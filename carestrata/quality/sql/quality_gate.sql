WITH suites AS (
    SELECT 'patients' AS name, * FROM (WITH checked AS $silver_patients, faults AS $patient_faults FROM $suite_verdict)
    UNION ALL
    SELECT 'observations', * FROM (WITH checked AS $silver_observations, faults AS $observation_faults FROM $suite_verdict)
)
SELECT coalesce(name, 'all') AS suite, sum(total_rows)::BIGINT AS total_rows, sum(failing_rows)::BIGINT AS failing_rows,
    sum(checks_run)::INTEGER AS checks_run, sum(checks_failed)::INTEGER AS checks_failed, sum(checks_failed) = 0 AS passed
FROM suites GROUP BY ROLLUP (name)
