SELECT observation_id, patient_id, o.loinc_code, effective_datetime,
    value_numeric * factor + addend AS standard_value, standard_unit
FROM $silver_observations o
JOIN unit_conversions c ON c.loinc_code = o.loinc_code AND c.unit = value_unit
LEFT JOIN vital_ranges r ON r.loinc_code = o.loinc_code AND r.unit = standard_unit
WHERE patient_id IS NOT NULL AND effective_datetime IS NOT NULL AND value_numeric IS NOT NULL
    AND coalesce(status, '') NOT IN ('cancelled', 'entered-in-error')
    AND (standard_value < low OR standard_value > high) IS NOT TRUE
