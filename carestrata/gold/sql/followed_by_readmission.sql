WITH encounters AS $silver_encounters, successors AS (
    SELECT encounter_id, lead(encounter_id) OVER timeline AS next_encounter_id, lead(admit_ts) OVER timeline AS next_admit_ts
    FROM encounters WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY admit_ts, encounter_id)
)
SELECT encounter_id, patient_id, discharge_ts, next_encounter_id, next_admit_ts,
    (next_admit_ts <= discharge_ts + INTERVAL 720 HOUR) IS TRUE AS readmitted
FROM encounters LEFT JOIN successors USING (encounter_id)
