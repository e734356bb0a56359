SELECT encounter_id, patient_id, facility_id, admit_ts,
    lag(encounter_id) OVER timeline AS prior_encounter_id, lag(discharge_ts) OVER timeline AS prior_discharge_ts
FROM $silver_encounters WHERE class_code = 'IMP' AND patient_id IS NOT NULL AND admit_ts IS NOT NULL
WINDOW timeline AS (PARTITION BY patient_id ORDER BY admit_ts, encounter_id)
QUALIFY admit_ts <= prior_discharge_ts + INTERVAL 720 HOUR
