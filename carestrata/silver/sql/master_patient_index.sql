WITH RECURSIVE records AS MATERIALIZED (
    FROM (
        FROM $flat_patients WHERE patient_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
    )
    JOIN $patient_identity_clusters USING (patient_id) JOIN $patient_merge_survivors USING (patient_id)
), bonds AS (
    SELECT a.patient_id AS one, b.patient_id AS other FROM records a JOIN records b USING (person_id)
    UNION SELECT a.patient_id, b.patient_id FROM records a JOIN records b USING (survivor_id)
), bound(patient_id, reached) AS (
    FROM bonds UNION SELECT patient_id, other FROM bound JOIN bonds ON one = reached
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY outcome = 'active' DESC, _ingest_timestamp DESC, _row_id DESC) AS place,
        CASE WHEN coalesce(city, state, postal_code) IS NOT NULL THEN [city, state, postal_code] END AS address
    FROM records
    JOIN (SELECT patient_id, min(reached) AS master_id FROM bound GROUP BY 1) USING (patient_id)
    LEFT JOIN (SELECT patient_id, count(*) AS stays FROM $silver_encounters GROUP BY 1) USING (patient_id)
    LEFT JOIN (SELECT patient_id, count(*) AS results FROM $silver_observations GROUP BY 1) USING (patient_id)
)
SELECT master_id, count(*) AS record_count, arg_min(first_name, place) AS first_name,
    arg_min(last_name, place) AS last_name, arg_min(gender, place) AS gender,
    arg_min(birth_date, place) AS birth_date, arg_min(mrn, place) AS mrn, arg_min(address, place)[1] AS city,
    arg_min(address, place)[2] AS state, arg_min(address, place)[3] AS postal_code,
    count(DISTINCT birth_date) > 1 AS birth_date_conflict, coalesce(sum(stays), 0)::BIGINT AS encounter_count,
    coalesce(sum(results), 0)::BIGINT AS observation_count
FROM ranked GROUP BY master_id
