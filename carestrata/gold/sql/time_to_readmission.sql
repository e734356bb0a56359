WITH stays AS $inpatient_stays,
admissions AS (
    SELECT patient_id, admit_ts FROM stays
    UNION ALL SELECT patient_id, admit_ts FROM $silver_encounters
    WHERE class_code = 'IMP' AND status IN ('arrived', 'triaged', 'in-progress', 'onleave')
), followed AS (
    SELECT s.type_code, min(later.admit_ts) AS back_at,
        ceil((epoch_us(coalesce(back_at, '2025-01-01')) - epoch_us(s.discharge_ts)) / 86400e6) AS last_day
    FROM stays s LEFT JOIN admissions later
        ON later.patient_id = s.patient_id AND later.admit_ts > s.discharge_ts AND later.admit_ts < '2025-01-01'
    WHERE s.discharge_ts < '2025-01-01'
    GROUP BY s.encounter_id, s.type_code, s.discharge_ts
), days AS (
    SELECT d.type_code, day, count(*) AS at_risk, count(back_at) FILTER (last_day = day) AS readmitted
    FROM (SELECT DISTINCT type_code, last_day::INTEGER AS day FROM followed) d
    JOIN followed f ON f.type_code IS NOT DISTINCT FROM d.type_code AND last_day >= day
    GROUP BY d.type_code, day
)
SELECT *, 1 - product(1 - readmitted / at_risk) OVER (PARTITION BY type_code ORDER BY day) AS share_readmitted
FROM days
