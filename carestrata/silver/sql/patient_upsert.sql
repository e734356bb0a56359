WITH held AS $silver_patients, sent AS $delivered_patients
SELECT *, if(patient_id IN (SELECT patient_id FROM held), 'updated', 'inserted') AS action
FROM (FROM sent EXCEPT FROM held)
UNION ALL
SELECT *, 'unchanged' FROM held
WHERE patient_id NOT IN (SELECT patient_id FROM (FROM sent EXCEPT FROM held))
