SELECT o.loinc_code, value_unit, CASE
    WHEN used.observation_id IS NOT NULL THEN 'used'
    WHEN status IN ('cancelled', 'entered-in-error') THEN 'withdrawn'
    WHEN o.patient_id IS NULL THEN 'no_patient'
    WHEN o.effective_datetime IS NULL THEN 'no_time'
    WHEN value_numeric IS NULL THEN 'no_value'
    WHEN c.unit IS NULL THEN 'no_conversion'
    ELSE 'out_of_range' END AS outcome,
    count(*) AS observation_count
FROM $silver_observations o
LEFT JOIN $standard_readings used ON used.observation_id = o.observation_id
LEFT JOIN unit_conversions c ON c.loinc_code = o.loinc_code AND c.unit = value_unit
GROUP BY ALL
