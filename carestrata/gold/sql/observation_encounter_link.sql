SELECT observation_id, o.patient_id, effective_datetime, encounter_id, class_code, facility_id,
    (epoch_us(effective_datetime) - epoch_us(admit_ts)) / 3600e6 AS hours_since_admit
FROM $silver_observations o
LEFT JOIN $silver_encounters e ON e.patient_id = o.patient_id AND effective_datetime BETWEEN admit_ts AND discharge_ts
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY admit_ts DESC, encounter_id DESC) = 1
