WITH persons AS $patient_identity_clusters,
stays AS (
    SELECT admit_ts, coalesce(person_id, patient_id) AS person
    FROM $inpatient_stays LEFT JOIN persons USING (patient_id)
), judged AS (
    SELECT facility_id, readmitted, EXISTS (
        FROM stays later WHERE later.person = coalesce(person_id, s.patient_id)
            AND later.admit_ts > s.discharge_ts AND later.admit_ts <= s.discharge_ts + INTERVAL 720 HOUR
    ) AS came_back
    FROM $index_stays s LEFT JOIN persons USING (patient_id)
)
SELECT facility_id, count(*) AS index_stays, count(*) FILTER (readmitted) AS readmitted_by_record,
    count(*) FILTER (came_back) AS readmitted_by_person, avg(came_back::INTEGER) AS readmission_rate
FROM judged GROUP BY facility_id
