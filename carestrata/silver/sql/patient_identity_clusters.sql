WITH RECURSIVE held AS (
    FROM (
        SELECT DISTINCT patient_id, entry_system, entry_value FROM $patient_identifiers_and_contacts
        WHERE kind = 'identifier'
    )
    QUALIFY count(*) OVER (PARTITION BY entry_system, entry_value) <= 10
), ties AS (
    SELECT a.patient_id AS one, b.patient_id AS other FROM held a JOIN held b USING (entry_system, entry_value)
), reach(patient_id, reached) AS (
    SELECT patient_id, patient_id FROM $current_landed_patients
    UNION
    SELECT patient_id, other FROM reach JOIN ties ON one = reached
)
SELECT patient_id, min(reached) AS person_id, count(*) AS record_count FROM reach GROUP BY patient_id
