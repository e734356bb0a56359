-- The rows of each bronze and silver table, and each group of the marts with its size.
SELECT 'bronze' AS layer, table_name, '' AS mart_group, bronze_rows AS stored, 0 AS size FROM $silver_layer_run
UNION ALL SELECT 'silver', table_name, '', silver_rows, 0 FROM $silver_layer_run
UNION ALL SELECT 'gold', unnest(['encounter_summary', 'patient_demographics']), '', 0, 0
UNION ALL SELECT 'gold', 'encounter_summary', to_json([year_month, class_code, facility_name]) || '', 1, encounter_count
FROM $gold_encounter_summary
UNION ALL SELECT 'gold', 'patient_demographics', to_json([age_band, gender, state]) || '', 1, patient_count
FROM $gold_patient_demographics
