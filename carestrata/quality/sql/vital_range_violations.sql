SELECT observation_id, patient_id, o.loinc_code, value_numeric, value_unit, effective_datetime, low, high,
    if(value_numeric < low, 'low', 'high') AS direction
FROM $silver_observations o JOIN vital_ranges r ON r.loinc_code = o.loinc_code AND unit = value_unit
WHERE value_numeric < low OR value_numeric > high
