SELECT 'flattened' AS stage, * FROM (WITH checked AS $flat_patients, faults AS $patient_faults FROM $check_results)
UNION ALL
SELECT 'silver', * FROM (WITH checked AS $silver_patients, faults AS $patient_faults FROM $check_results)
