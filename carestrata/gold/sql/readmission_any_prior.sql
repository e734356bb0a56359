WITH encounters AS $silver_encounters
SELECT e.encounter_id, e.patient_id, e.admit_ts, max(p.discharge_ts) AS last_discharge_ts,
    (epoch_us(e.admit_ts) - epoch_us(last_discharge_ts)) / 3600e6 AS gap_hours,
    (gap_hours <= 720) IS TRUE AS is_readmission
FROM encounters e
LEFT JOIN encounters p ON p.patient_id = e.patient_id AND p.admit_ts < e.admit_ts AND p.discharge_ts <= e.admit_ts
GROUP BY e.encounter_id, e.patient_id, e.admit_ts
