WITH waits AS (
    SELECT s.encounter_id, s.facility_id, min(epoch_us(v.admit_ts) - epoch_us(s.discharge_ts)) / 3600e6 AS wait
    FROM $index_stays s
    LEFT JOIN $silver_encounters v ON v.patient_id = s.patient_id AND v.admit_ts > s.discharge_ts
        AND v.status = 'finished' AND v.class_code IN ('AMB', 'VR', 'HH')
    GROUP BY ALL
)
SELECT facility_id, count(*) AS index_stays, count(*) FILTER (wait <= 168) AS within_7_days,
    count(*) FILTER (wait <= 720) AS within_30_days, within_30_days / count(*) AS follow_up_rate,
    avg(wait) FILTER (wait <= 720) AS avg_wait_hours
FROM waits GROUP BY facility_id
