WITH stays AS $inpatient_stays
SELECT *, EXISTS (
    FROM stays later WHERE later.patient_id = s.patient_id
        AND later.admit_ts > s.discharge_ts AND later.admit_ts <= s.discharge_ts + INTERVAL 720 HOUR
) AS readmitted
FROM stays s WHERE discharge_ts < '2024-12-02'
