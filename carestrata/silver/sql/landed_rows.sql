SELECT 'patients' AS table_name, id, resourceType, _resource_type, _batch_id FROM landed_patients
UNION ALL SELECT 'observations', id, resourceType, _resource_type, _batch_id FROM landed_observations
UNION ALL SELECT 'encounters', id, resourceType, _resource_type, _batch_id FROM landed_encounters
