WITH RECURSIVE links AS (
    SELECT patient_id, nullif(regexp_extract(
        ([entry.other.reference FOR entry IN link IF entry.type = 'replaced-by'])[1],
        '(?s)(?:^|/)Patient/([A-Za-z0-9.-]{1,64})(?:/_history/.*)?\z', 1), '') AS successor
    FROM $current_landed_patients
), ended(patient_id, outcome, survivor_id, hops) AS (
    SELECT patient_id, if(successor IS NULL, 'active', 'dangling'),
        CASE WHEN successor IS NULL THEN patient_id END, CASE WHEN successor IS NULL THEN 0 END
    FROM links WHERE successor IS NULL OR successor NOT IN (SELECT patient_id FROM links)
    UNION ALL
    SELECT links.patient_id, if(outcome = 'active', 'merged', outcome), survivor_id, hops + 1
    FROM ended JOIN links ON successor = ended.patient_id
)
SELECT patient_id, coalesce(outcome, 'loop') AS outcome, survivor_id, hops
FROM links LEFT JOIN ended USING (patient_id)
