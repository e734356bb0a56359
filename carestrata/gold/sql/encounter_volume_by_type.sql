SELECT strftime(admit_ts, '%Y-%m') AS year_month, facility_name, type_code, count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count
FROM $silver_encounters GROUP BY ALL
