SELECT 'patients' AS table_name, *
FROM (WITH landed AS (FROM landed_patients), flat AS $flat_patients FROM $restored_versions)
UNION ALL SELECT 'observations', *
FROM (WITH landed AS (FROM landed_observations), flat AS $flat_observations FROM $restored_versions)
UNION ALL SELECT 'encounters', *
FROM (WITH landed AS (FROM landed_encounters), flat AS $flat_encounters FROM $restored_versions)
