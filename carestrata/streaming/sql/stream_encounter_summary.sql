SELECT strftime(admit_ts, '%Y-%m') AS year_month, class_code, facility_name, count(*) AS encounter_count,
    count(*) - count(discharge_ts) AS open_count, avg(los_hours) AS avg_los_hours
FROM $flagged_encounters GROUP BY ALL
