SELECT 'patients' AS table_name, * FROM (WITH profiled AS $silver_patients FROM $column_counts)
UNION ALL
SELECT 'observations', * FROM (
    WITH profiled AS (SELECT * REPLACE (if(value_numeric = 0, 0, value_numeric) AS value_numeric) FROM $silver_observations)
    FROM $column_counts
)
UNION ALL
SELECT 'encounters', * FROM (WITH profiled AS $silver_encounters FROM $column_counts)
