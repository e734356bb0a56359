SELECT class_code, count(*) AS encounter_count, count(los_hours) AS measured_count,
    count(*) FILTER (los_hours < 0) AS negative_count, avg(los_hours) AS avg_los_hours,
    median(los_hours) AS median_los_hours, max(los_hours) AS max_los_hours
FROM $flagged_encounters GROUP BY ALL
