-- The encounter mart of the enclosing query's encounters.
SELECT strftime(admit_ts, '%Y-%m') AS year_month, class_code, facility_name, count(*) AS encounter_count,
    avg(los_hours) AS avg_los_hours, count(*) FILTER (is_readmission) AS readmission_count,
    avg(is_readmission::INTEGER) AS readmission_rate
FROM $flagged_timelines GROUP BY ALL
