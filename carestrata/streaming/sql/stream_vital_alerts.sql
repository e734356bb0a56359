SELECT DISTINCT observation_id, patient_id, o.loinc_code, value_numeric, value_unit, effective_datetime,
    if(value_numeric < low, 'low', 'high') AS direction
FROM $flat_observations o JOIN vital_ranges r ON r.loinc_code = o.loinc_code AND unit = value_unit
WHERE observation_id IS NOT NULL AND coalesce(status, '') NOT IN ('cancelled', 'entered-in-error')
    AND (value_numeric < low OR value_numeric > high)
