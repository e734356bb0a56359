WITH completed AS (
    FROM $silver_encounters WHERE status = 'finished' AND patient_id IS NOT NULL AND admit_ts <= discharge_ts
), starts AS (
    SELECT DISTINCT patient_id, admit_ts AS start_ts FROM completed e
    WHERE NOT EXISTS (
        FROM completed o WHERE o.patient_id = e.patient_id AND o.admit_ts < e.admit_ts AND e.admit_ts <= o.discharge_ts
    )
)
SELECT e.patient_id, (row_number() OVER (PARTITION BY e.patient_id ORDER BY start_ts))::INTEGER AS episode_no,
    start_ts, max(discharge_ts) AS end_ts, count(*) AS encounter_count, count(DISTINCT facility_id) AS facility_count,
    bool_or(class_code = 'IMP') IS TRUE AS has_inpatient
FROM completed e ASOF JOIN starts s ON s.patient_id = e.patient_id AND admit_ts >= start_ts
GROUP BY e.patient_id, start_ts
