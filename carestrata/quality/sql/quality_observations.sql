SELECT 'flattened' AS stage, * FROM (WITH checked AS $flat_observations, faults AS $observation_faults FROM $check_results)
UNION ALL
SELECT 'silver', * FROM (WITH checked AS $silver_observations, faults AS $observation_faults FROM $check_results)
