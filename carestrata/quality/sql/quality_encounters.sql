SELECT 'flattened' AS stage, * FROM (WITH checked AS $flat_encounters, faults AS $encounter_faults FROM $check_results)
UNION ALL
SELECT 'silver', * FROM (WITH checked AS $silver_encounters, faults AS $encounter_faults FROM $check_results)
