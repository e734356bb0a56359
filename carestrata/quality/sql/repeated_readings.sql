SELECT patient_id, loinc_code, value_numeric, value_unit, effective_datetime,
    min(observation_id) AS first_observation_id, count(*) AS copies
FROM $silver_observations
WHERE coalesce(status, '') NOT IN ('cancelled', 'entered-in-error')
    AND patient_id IS NOT NULL AND loinc_code IS NOT NULL AND value_numeric IS NOT NULL
    AND value_unit IS NOT NULL AND effective_datetime IS NOT NULL
GROUP BY ALL HAVING copies > 1
